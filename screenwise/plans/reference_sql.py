"""Reference SQL (DuckDB dialect, each input table registered as a view under its
name) stating the exact result of queries fully determined by the tables.

The statements are built once from the indicator list; value ranges are read
from the ``feature_spec`` view, as the jobs read them.
"""

from __future__ import annotations

from screenwise.indicators import INDICATORS, RAW_LABEL, risk_sql

_LO = "(SELECT min_value FROM feature_spec WHERE feature = '{f}')"
_HI = "(SELECT max_value FROM feature_spec WHERE feature = '{f}')"


def _missing(f: str) -> str:
    return f"({f} IS NULL OR isnan({f}))"


def _range(f: str) -> str:
    return f"({f} <> floor({f}) OR {f} < {_LO.format(f=f)} OR {f} > {_HI.format(f=f)})"


def _first(pred) -> str:
    whens = " ".join(f"WHEN {pred(f)} THEN '{f}'" for f in INDICATORS)
    return f"CASE {whens} END"


_COLS = ", ".join(["resp_id", RAW_LABEL, *INDICATORS])

# Distinct survey rows with the first reason each fails, and the failing feature.
CHECKED_SURVEY = f"""
checked AS (
  SELECT *,
    CASE WHEN {RAW_LABEL} IS NULL OR {RAW_LABEL} NOT IN (0, 1) THEN 'label'
         WHEN {_first(_missing)} IS NOT NULL THEN 'missing'
         WHEN {_first(_range)} IS NOT NULL THEN 'range' END AS reason,
    CASE WHEN {RAW_LABEL} IS NULL OR {RAW_LABEL} NOT IN (0, 1) THEN NULL
         ELSE coalesce({_first(_missing)}, {_first(_range)}) END AS feature
  FROM (SELECT DISTINCT {_COLS} FROM health_survey)
),
passing AS (SELECT * FROM checked WHERE reason IS NULL),
ambiguous AS (SELECT resp_id FROM passing GROUP BY resp_id HAVING count(*) > 1),
clean AS (SELECT {_COLS} FROM passing WHERE resp_id NOT IN (SELECT resp_id FROM ambiguous))
"""

CLEAN_SURVEY_TABLE = f"WITH {CHECKED_SURVEY} SELECT * FROM clean"

CLEAN_SURVEY_REJECTS = f"""WITH {CHECKED_SURVEY}
SELECT resp_id, reason, feature FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT resp_id, 'ambiguous' AS reason, CAST(NULL AS VARCHAR) AS feature
FROM passing WHERE resp_id IN (SELECT resp_id FROM ambiguous)
"""


def _quota(src: str, kept: str, held: str) -> str:
    """Largest-remainder quotas with held fraction 1/5 over a (label, n_c) table."""
    return f"""(
  SELECT label, n_c, base + CASE WHEN rk <= n_keep - sum(base) OVER () THEN 1 ELSE 0 END AS kept
  FROM (
    SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk
    FROM (
      SELECT label, n_c, n_keep,
             (CAST(n_c AS HUGEINT) * n_keep) // n AS base,
             (CAST(n_c AS HUGEINT) * n_keep) % n AS rem
      FROM (SELECT label, n_c, n, n - (n + 4) // 5 AS n_keep
            FROM (SELECT label, n_c, sum(n_c) OVER () AS n FROM {src}))
    )
  )
)"""


SPLIT_CLASS_COUNTS = f"""WITH {CHECKED_SURVEY},
c1 AS (SELECT CAST({RAW_LABEL} AS INTEGER) AS label, count(*) AS n_c FROM clean GROUP BY 1),
s1 AS {_quota('c1', 'offline', 'online')},
c2 AS (SELECT label, kept AS n_c FROM s1),
s2 AS {_quota('c2', 'train', 'test')}
SELECT 'offline' AS side, label, CAST(kept AS BIGINT) AS rows FROM s1
UNION ALL SELECT 'online', label, CAST(n_c - kept AS BIGINT) FROM s1
UNION ALL SELECT 'train', label, CAST(kept AS BIGINT) FROM s2
UNION ALL SELECT 'test', label, CAST(n_c - kept AS BIGINT) FROM s2
UNION ALL SELECT 'fold0', label, CAST((kept + 1) // 2 AS BIGINT) FROM s2
UNION ALL SELECT 'fold1', label, CAST(kept // 2 AS BIGINT) FROM s2
"""


def _health_view() -> str:
    def b(i: int) -> str:
        return f"('0x' || substr(h, {2 * i - 1}, 2))::INTEGER"

    v = {
        "HighBP": f"({b(1)} < 110)::INTEGER", "HighChol": f"({b(2)} < 108)::INTEGER",
        "CholCheck": f"({b(3)} < 246)::INTEGER", "BMI": f"15 + {b(4)} % 16 + {b(5)} % 16",
        "GenHlth": f"1 + {b(15)} % 5", "Age": f"1 + {b(20)} % 13", "Income": f"1 + {b(22)} % 8",
        "HeartDiseaseorAttack": f"({b(8)} < 24)::INTEGER",
    }
    risk = (
        f"12 * ({v['HighBP']}) + 8 * ({v['HighChol']}) + ({v['BMI']}) + 6 * ({v['GenHlth']})"
        f" + 2 * ({v['Age']}) - ({v['Income']}) + 5 * ({v['HeartDiseaseorAttack']})"
    )
    return f"""view AS (
  SELECT o_orderkey AS row_id,
         CASE WHEN {risk} + {b(23)} % 32 + {b(24)} % 32 >= 120 THEN 1 ELSE 0 END AS label
  FROM (SELECT o_orderkey, sha256('health:' || CAST(o_orderkey AS VARCHAR)) AS h FROM orders)
)"""


HEALTH_VIEW_SPLIT_COUNTS = f"""WITH {_health_view()},
c1 AS (SELECT label, count(*) AS n_c FROM view GROUP BY 1),
s1 AS {_quota('c1', 'offline', 'online')},
c2 AS (SELECT label, kept AS n_c FROM s1),
s2 AS {_quota('c2', 'train', 'test')}
SELECT 'offline' AS side, label, CAST(kept AS BIGINT) AS rows FROM s1
UNION ALL SELECT 'online', label, CAST(n_c - kept AS BIGINT) FROM s1
UNION ALL SELECT 'train', label, CAST(kept AS BIGINT) FROM s2
UNION ALL SELECT 'test', label, CAST(n_c - kept AS BIGINT) FROM s2
"""

MULTICLASS_SPLIT_COUNTS = f"""WITH
c1 AS (SELECT label, count(*) AS n_c FROM embeddings WHERE label IS NOT NULL GROUP BY 1),
s1 AS {_quota('c1', 'kept', 'held')}
SELECT label, CAST(n_c AS BIGINT) AS total, CAST(kept AS BIGINT) AS kept, CAST(n_c - kept AS BIGINT) AS held FROM s1
"""

_VALUE_ROWS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM health_survey" for f in (*INDICATORS, RAW_LABEL)
)
INDICATOR_VALUE_HISTOGRAM = f"SELECT feature, value, count(*) AS rows FROM ({_VALUE_ROWS}) GROUP BY feature, value"

_CLEAN_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, CAST({RAW_LABEL} AS INTEGER) AS label, resp_id FROM clean"
    for f in INDICATORS
)

INDICATOR_MEANS_BY_OUTCOME = f"""WITH {CHECKED_SURVEY}
SELECT feature, label, count(*) AS rows, avg(value) AS mean, stddev_samp(value) AS stddev
FROM ({_CLEAN_LONG}) GROUP BY feature, label"""

OUTCOME_RATE_BY_INDICATOR_VALUE = f"""WITH {CHECKED_SURVEY}
SELECT feature, value, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS rate
FROM ({_CLEAN_LONG}) GROUP BY feature, value"""

FEATURE_VECTOR_POSITIONS = f"""WITH {CHECKED_SURVEY}
SELECT c.resp_id, s.position, s.feature, c.value
FROM ({_CLEAN_LONG}) c JOIN feature_spec s ON s.feature = c.feature"""

_RISK = risk_sql()

RULE_CONFUSION_AND_F1 = f"""WITH {CHECKED_SURVEY},
scored AS (SELECT CASE WHEN resp_id % 5 = 0 THEN 'held' ELSE 'kept' END AS side,
                  {RAW_LABEL} AS y, CASE WHEN {_RISK} >= 80 THEN 1 ELSE 0 END AS p FROM clean),
per AS (SELECT side, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
               count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y <> 1 AND p = 0) AS tn
        FROM (SELECT side, y, p FROM scored UNION ALL SELECT 'all', y, p FROM scored) GROUP BY side)
SELECT side, tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM per"""

RISK_THRESHOLD_SWEEP = f"""WITH {CHECKED_SURVEY},
r AS (SELECT CAST({_RISK} AS INTEGER) AS risk, {RAW_LABEL} AS y FROM clean),
t AS (SELECT range AS t FROM range((SELECT min(risk) FROM r), (SELECT max(risk) FROM r) + 1)),
c AS (SELECT t.t, count(*) FILTER (WHERE r.y = 1 AND r.risk >= t.t) AS tp,
             count(*) FILTER (WHERE r.y <> 1 AND r.risk >= t.t) AS fp,
             count(*) FILTER (WHERE r.y = 1 AND r.risk < t.t) AS fn
      FROM t, r GROUP BY t.t)
SELECT CAST(t AS INTEGER) AS t, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c"""

_DISTINCT_POS = "(SELECT topic, kafka_partition, kafka_offset, any_value(msg_ts) AS msg_ts FROM health_messages GROUP BY ALL)"

TOPIC_PARTITION_OFFSETS = """
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(*) AS records, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       min(ts_min) AS first_ts, max(ts_max) AS last_ts
FROM (SELECT topic, kafka_partition, kafka_offset, count(*) AS n, min(msg_ts) AS ts_min, max(msg_ts) AS ts_max
      FROM health_messages GROUP BY ALL)
GROUP BY topic, kafka_partition"""

LATE_RECORD_REPORT = f"""
SELECT topic, kafka_partition, kafka_offset, msg_ts,
       (epoch_us(prior_max) - epoch_us(msg_ts)) / 1e6 AS lag_seconds
FROM (SELECT *, max(msg_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM {_DISTINCT_POS})
WHERE msg_ts < prior_max"""

PAYLOAD_SIZE_PROFILE = """
SELECT topic, count(*) AS records, count(*) FILTER (WHERE msg_value IS NULL) AS null_payloads,
       min(octet_length(msg_value)) AS min_bytes, max(octet_length(msg_value)) AS max_bytes,
       avg(octet_length(msg_value)) AS avg_bytes, count(*) FILTER (WHERE octet_length(msg_value) > 4096) AS over_4k
FROM health_messages GROUP BY topic"""

HEAVY_HITTER_SITES = """
SELECT site, records FROM (
  SELECT CAST(msg_key AS VARCHAR) AS site, count(*) AS records, sum(count(*)) OVER () AS n
  FROM health_messages WHERE msg_key IS NOT NULL GROUP BY 1)
WHERE records >= 0.01 * n"""

DEDUPE_TOPIC_RECORDS = """
WITH pos AS (SELECT topic, kafka_partition, kafka_offset, any_value(msg_ts) AS msg_ts, any_value(msg_key) AS msg_key,
                    any_value(msg_value) AS msg_value, count(*) AS copies
             FROM health_messages GROUP BY topic, kafka_partition, kafka_offset)
SELECT p.topic, p.kafka_partition, p.kafka_offset, p.msg_ts, p.msg_key, p.msg_value, p.copies,
       EXISTS (SELECT 1 FROM pos q WHERE q.topic = p.topic AND q.kafka_partition = p.kafka_partition
               AND q.kafka_offset < p.kafka_offset AND p.msg_value IS NOT NULL AND q.msg_value = p.msg_value
               AND q.msg_key IS NOT DISTINCT FROM p.msg_key) AS resend
FROM pos p"""

SHARED_LABEL_WEIGHTS = """
WITH f AS (SELECT 'quality' AS flag, quality AS value FROM labels WHERE quality IS NOT NULL
           UNION ALL SELECT 'toxic', toxic FROM labels WHERE toxic IS NOT NULL),
c AS (SELECT flag, CAST(value AS INTEGER) AS value, count(*) AS rows FROM f GROUP BY ALL)
SELECT flag, value, rows,
       sum(rows) OVER (PARTITION BY flag)::DOUBLE / (count(*) OVER (PARTITION BY flag) * rows) AS weight,
       CASE WHEN sum(CASE WHEN value = 1 THEN rows ELSE 0 END) OVER (PARTITION BY flag) = 0 THEN NULL
            ELSE sum(CASE WHEN value = 0 THEN rows ELSE 0 END) OVER (PARTITION BY flag)::DOUBLE
                 / sum(CASE WHEN value = 1 THEN rows ELSE 0 END) OVER (PARTITION BY flag) END AS ratio
FROM c"""


PREPARE_OFFLINE_ONLINE_SETS = f"""WITH
c1 AS (SELECT CAST({RAW_LABEL} AS BIGINT) AS label, count(*) AS n_c FROM health_survey
       WHERE {RAW_LABEL} IN (0, 1) GROUP BY 1),
s1 AS {_quota('c1', 'offline', 'online')}
SELECT 'offline' AS side, label, CAST(kept AS BIGINT) AS rows FROM s1
UNION ALL SELECT 'online', label, CAST(n_c - kept AS BIGINT) FROM s1
"""

_TRAIN_COUNTS = f"""{CHECKED_SURVEY},
c1 AS (SELECT CAST({RAW_LABEL} AS INTEGER) AS label, count(*) AS n_c FROM clean GROUP BY 1),
s1 AS {_quota('c1', 'offline', 'online')},
c2 AS (SELECT label, kept AS n_c FROM s1),
s2 AS {_quota('c2', 'train', 'test')},
sides AS (SELECT 'online' AS side, label, n_c - kept AS rows FROM s1
          UNION ALL SELECT 'train', label, kept FROM s2
          UNION ALL SELECT 'test', label, n_c - kept FROM s2)"""

ALL_ONES_BASELINE_F1 = f"""WITH {_TRAIN_COUNTS}
SELECT side, CAST(sum(CASE WHEN label = 1 THEN rows ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(rows) AS BIGINT) AS rows,
       CASE WHEN sum(rows) = 0 THEN 0.0
            ELSE 2.0 * sum(CASE WHEN label = 1 THEN rows ELSE 0 END) / (sum(CASE WHEN label = 1 THEN rows ELSE 0 END) + sum(rows)) END AS f1
FROM sides GROUP BY side"""

BALANCED_CLASS_WEIGHTS = f"""WITH {_TRAIN_COUNTS}
SELECT label, CAST(rows AS BIGINT) AS rows,
       sum(rows) OVER ()::DOUBLE / (count(*) OVER () * rows) AS weight
FROM sides WHERE side = 'train'"""

NEGATIVE_POSITIVE_RATIO = f"""WITH {_TRAIN_COUNTS}
SELECT CAST(sum(CASE WHEN label = 0 THEN rows ELSE 0 END) AS BIGINT) AS negatives,
       CAST(sum(CASE WHEN label = 1 THEN rows ELSE 0 END) AS BIGINT) AS positives,
       CASE WHEN sum(CASE WHEN label = 1 THEN rows ELSE 0 END) = 0 THEN NULL
            ELSE sum(CASE WHEN label = 0 THEN rows ELSE 0 END)::DOUBLE / sum(CASE WHEN label = 1 THEN rows ELSE 0 END) END AS ratio
FROM sides WHERE side = 'train'"""

_GRID = """grid(family, candidate, threshold, ord) AS (VALUES
  ('risk', 0, 70.0, 0), ('risk', 1, 75.0, 0), ('risk', 2, 80.0, 0), ('risk', 3, 85.0, 0), ('risk', 4, 90.0, 0),
  ('bmi', 0, 25.0, 1), ('bmi', 1, 30.0, 1), ('bmi', 2, 35.0, 1))"""

_RULE_SCORES = f"""{CHECKED_SURVEY}, {_GRID},
scored AS (
  SELECT g.family, g.candidate, g.threshold, g.ord, c.resp_id, c.{RAW_LABEL} AS y,
         CASE WHEN (CASE WHEN g.family = 'risk' THEN {_RISK} ELSE c.BMI END) >= g.threshold THEN 1 ELSE 0 END AS p
  FROM clean c, grid g),
cv AS (
  SELECT family, candidate, threshold, ord, list(f1 ORDER BY fold) AS fold_f1, avg(f1) AS mean_f1
  FROM (SELECT family, candidate, threshold, ord, resp_id % 2 AS fold,
               CASE WHEN 2 * count(*) FILTER (WHERE y = 1 AND p = 1) + count(*) FILTER (WHERE y <> 1 AND p = 1)
                         + count(*) FILTER (WHERE y = 1 AND p = 0) = 0 THEN 0.0
                    ELSE 2.0 * count(*) FILTER (WHERE y = 1 AND p = 1)
                         / (2 * count(*) FILTER (WHERE y = 1 AND p = 1) + count(*) FILTER (WHERE y <> 1 AND p = 1)
                            + count(*) FILTER (WHERE y = 1 AND p = 0)) END AS f1
        FROM scored WHERE resp_id % 5 <> 0 GROUP BY ALL)
  GROUP BY family, candidate, threshold, ord),
best AS (SELECT * FROM cv QUALIFY row_number() OVER (PARTITION BY family ORDER BY mean_f1 DESC, candidate) = 1),
test AS (
  SELECT family, candidate,
         CASE WHEN 2 * count(*) FILTER (WHERE y = 1 AND p = 1) + count(*) FILTER (WHERE y <> 1 AND p = 1)
                   + count(*) FILTER (WHERE y = 1 AND p = 0) = 0 THEN 0.0
              ELSE 2.0 * count(*) FILTER (WHERE y = 1 AND p = 1)
                   / (2 * count(*) FILTER (WHERE y = 1 AND p = 1) + count(*) FILTER (WHERE y <> 1 AND p = 1)
                      + count(*) FILTER (WHERE y = 1 AND p = 0)) END AS test_f1
  FROM scored WHERE resp_id % 5 = 0 GROUP BY family, candidate)"""

CV_F1_OF_RULE_GRID = f"""WITH {_RULE_SCORES}
SELECT family, candidate, threshold, fold_f1, mean_f1 FROM cv"""

BEST_CANDIDATE_PER_FAMILY = f"""WITH {_RULE_SCORES}
SELECT family, candidate, threshold, mean_f1 FROM best"""

FAMILY_LEADERBOARD = f"""WITH {_RULE_SCORES},
board AS (SELECT b.family, b.candidate, b.threshold, b.mean_f1 AS cv_f1, t.test_f1, b.ord
          FROM best b JOIN test t USING (family, candidate))
SELECT family, candidate, threshold, cv_f1, test_f1,
       (test_f1 > 0 AND family = (SELECT family FROM board WHERE test_f1 > 0 ORDER BY test_f1 DESC, ord LIMIT 1)) AS chosen
FROM board"""

_ALL_CELLS = " UNION ALL ".join(
    f"SELECT '{f}' AS col, CAST({f} AS DOUBLE) AS value, "
    + ("0.0 AS lo, 1.0 AS hi" if f == RAW_LABEL else f"{_LO.format(f=f)} AS lo, {_HI.format(f=f)} AS hi")
    + " FROM health_survey"
    for f in (RAW_LABEL, *INDICATORS)
)

SURVEY_QUALITY_REPORT = f"""
SELECT col AS "column", count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(value)) AS nans,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND (value <> floor(value) OR value < lo OR value > hi)) AS out_of_range,
       count(DISTINCT value) AS distinct_values,
       CAST(NULL AS BIGINT) AS repeated_rows, CAST(NULL AS BIGINT) AS repeated_ids
FROM ({_ALL_CELLS}) GROUP BY col
UNION ALL
SELECT '__rows__', NULL, NULL, NULL, NULL, NULL,
       (SELECT count(*) FROM health_survey) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM health_survey)),
       (SELECT count(*) FROM (SELECT resp_id FROM (SELECT DISTINCT {_COLS} FROM health_survey) GROUP BY resp_id HAVING count(*) > 1))
"""

_VARS = [*INDICATORS, RAW_LABEL]
INDICATOR_CORRELATION_MATRIX = f"""WITH {CHECKED_SURVEY}
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM clean"
    for a in _VARS for b in _VARS if a != b
)

REFERENCE_SQL: dict[str, str] = {
    "clean_survey_table": CLEAN_SURVEY_TABLE,
    "clean_survey_rejects": CLEAN_SURVEY_REJECTS,
    "split_class_counts": SPLIT_CLASS_COUNTS,
    "health_view_split_counts": HEALTH_VIEW_SPLIT_COUNTS,
    "multiclass_stratified_split": MULTICLASS_SPLIT_COUNTS,
    "indicator_value_histogram": INDICATOR_VALUE_HISTOGRAM,
    "indicator_means_by_outcome": INDICATOR_MEANS_BY_OUTCOME,
    "outcome_rate_by_indicator_value": OUTCOME_RATE_BY_INDICATOR_VALUE,
    "feature_vector_positions": FEATURE_VECTOR_POSITIONS,
    "rule_confusion_and_f1": RULE_CONFUSION_AND_F1,
    "risk_threshold_sweep": RISK_THRESHOLD_SWEEP,
    "topic_partition_offsets": TOPIC_PARTITION_OFFSETS,
    "late_record_report": LATE_RECORD_REPORT,
    "payload_size_profile": PAYLOAD_SIZE_PROFILE,
    "heavy_hitter_sites": HEAVY_HITTER_SITES,
    "dedupe_topic_records": DEDUPE_TOPIC_RECORDS,
    "shared_label_weights": SHARED_LABEL_WEIGHTS,
    "prepare_offline_online_sets": PREPARE_OFFLINE_ONLINE_SETS,
    "all_ones_baseline_f1": ALL_ONES_BASELINE_F1,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS,
    "negative_positive_ratio": NEGATIVE_POSITIVE_RATIO,
    "cv_f1_of_rule_grid": CV_F1_OF_RULE_GRID,
    "best_candidate_per_family": BEST_CANDIDATE_PER_FAMILY,
    "family_leaderboard": FAMILY_LEADERBOARD,
    "survey_quality_report": SURVEY_QUALITY_REPORT,
    "indicator_correlation_matrix": INDICATOR_CORRELATION_MATRIX,
}
