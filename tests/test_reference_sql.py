"""Compare jobs with their reference SQL run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from screenwise.plans import message_jobs as mj
from screenwise.plans import profile_jobs as pj
from screenwise.plans import survey_jobs as sj
from screenwise.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "clean_survey_table": sj.clean_survey,
    "clean_survey_rejects": sj.clean_survey_rejects,
    "split_class_counts": sj.split_class_counts,
    "health_view_split_counts": sj.health_view_split_counts,
    "multiclass_stratified_split": sj.multiclass_stratified_split,
    "indicator_value_histogram": sj.indicator_value_histogram,
    "indicator_means_by_outcome": pj.indicator_means_by_outcome,
    "outcome_rate_by_indicator_value": pj.outcome_rate_by_indicator_value,
    "feature_vector_positions": sj.feature_vector_positions,
    "rule_confusion_and_f1": pj.rule_confusion_and_f1,
    "risk_threshold_sweep": pj.risk_threshold_sweep,
    "topic_partition_offsets": mj.topic_partition_offsets,
    "late_record_report": mj.late_record_report,
    "payload_size_profile": mj.payload_size_profile,
    "heavy_hitter_sites": mj.heavy_hitter_sites,
    "dedupe_topic_records": mj.dedupe_topic_records,
    "shared_label_weights": pj.shared_label_weights,
    "prepare_offline_online_sets": sj.prepare_offline_online_sets,
    "all_ones_baseline_f1": pj.all_ones_baseline_f1,
    "balanced_class_weights": pj.balanced_class_weights,
    "negative_positive_ratio": pj.negative_positive_ratio,
    "cv_f1_of_rule_grid": pj.cv_f1_of_rule_grid,
    "best_candidate_per_family": pj.best_candidate_per_family,
    "family_leaderboard": pj.family_leaderboard,
    "survey_quality_report": sj.survey_quality_report,
    "indicator_correlation_matrix": pj.indicator_correlation_matrix,
}

TABLES = ["health_survey", "health_messages", "feature_spec", "orders", "embeddings", "labels", "events"]


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)):
        return int(v)
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    df = JOBS[name](spark, folder)
    got = rows_of(df.collect())
    con = duck(folder)
    rel = con.sql(REFERENCE_SQL[name])
    want = rows_of(rel.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want
