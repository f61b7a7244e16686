from screenwise.indicators import INDICATORS
from screenwise.plans.csv_jobs import prepare_sets_from_csv_exports
from screenwise.sources import csv_exports as cx

HEADER = ",".join(["Diabetes_binary", *INDICATORS])
SHUFFLED = ",".join(["DiabetesBinary", *reversed(INDICATORS)])


def values(label, base):
    return [label] + [base + i for i in range(len(INDICATORS))]


def test_binding_by_header_and_rejects(spark):
    # Made-up export lines covering each rule: BOM, CR, quotes, blanks, comments, bad tokens.
    v = values(1.0, 0.0)
    lines = [
        ("a.csv", 1, "﻿" + HEADER + "\r"),
        ("a.csv", 2, ",".join(str(x) for x in v) + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "# trailer"),
        ("a.csv", 5, HEADER),
        ("a.csv", 6, ",".join(['"1.0"'] + [f" {x} " for x in v[1:]])),
        ("a.csv", 7, ",".join(["NA"] + [str(x) for x in v[1:]])),
        ("a.csv", 8, ",".join(str(x) for x in v[:-1])),
        ("a.csv", 9, ",".join([""] + [str(x) for x in v[1:]])),
        ("b.csv", 1, SHUFFLED),
        ("b.csv", 2, ",".join([str(v[0])] + [str(x) for x in reversed(v[1:])])),
        ("b.csv", 3, ",".join([str(v[0])] + [str(x) for x in reversed(v[1:])]) + ',"a, long text"'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows, rejects = cx.parse_exports(df)
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 6), ("a.csv", 9), ("b.csv", 2)}
    for key in [("a.csv", 2), ("a.csv", 6), ("b.csv", 2)]:
        r = got[key]
        assert r.Diabetes_binary == 1.0
        assert [r[n] for n in INDICATORS] == v[1:]
    assert got[("a.csv", 9)].Diabetes_binary is None
    bad = {(r.file_name, r.line_no): (r.reason, r.cell) for r in rejects.collect()}
    assert bad == {("a.csv", 7): ("token", 1), ("a.csv", 8): ("cells", None), ("b.csv", 3): ("cells", None)}
    audit = {r.file_name: r for r in cx.header_audit(df).collect()}
    assert audit["a.csv"].label_name == "Diabetes_binary" and audit["a.csv"].in_order
    assert audit["b.csv"].label_name == "DiabetesBinary" and not audit["b.csv"].in_order
    assert audit["a.csv"].missing == 0 and audit["a.csv"].unknown == 0
    assert audit["a.csv"].data_lines == 6


def test_short_lines_do_not_stop_the_preparation(spark, scratch):
    # Made-up export lines: every fifth is cut off before its label, or holds a word in its place.
    lines = [("a.csv", 1, SHUFFLED.replace("DiabetesBinary,", "") + ",DiabetesBinary")]
    for n in range(2, 102):
        good = ",".join(["1.0"] * len(INDICATORS) + [str(float(n % 2))])
        lines.append(("a.csv", n, good if n % 5 else ["1.0", good[:-3] + "yes"][n % 2]))
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(scratch + "/survey_csv_lines.parquet")
    counts = prepare_sets_from_csv_exports(spark, scratch, scratch + "/out").collect()
    assert {(r.side, r.label): r.rows for r in counts} == {(s, c): n for s, n in (("offline", 32), ("online", 8)) for c in (0, 1)}
