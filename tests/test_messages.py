import math

from pyspark.sql import functions as F

from screenwise.functions.messages import all_finite, encode_json, float_schema, with_decoded

# Made-up payloads for the test, one per edge case: (payload, a, b, reason).
CASES = [
    (b'{"a":1.0,"b":2}', 1.0, 2.0, "ok"),
    (b'{"b":2,"a":1,"z":9}', 1.0, 2.0, "ok"),
    (b'{"a":1,"a":3,"b":2}', 3.0, 2.0, "ok"),
    (b'{"a":16777217,"b":26.6}', 16777216.0, 26.600000381469727, "ok"),
    (b'{"a":1}', 1.0, None, "missing"),
    (b'{"a":null,"b":2}', None, 2.0, "missing"),
    (b'{"A":1,"b":2}', None, 2.0, "missing"),
    (b'{}', None, None, "missing"),
    (b'{"a":NaN,"b":2}', "nan", 2.0, "not_finite"),
    (b'{"a":Infinity,"b":1e40}', "inf", "inf", "not_finite"),
    (b'{"a":"1.5","b":2}', None, 2.0, "not_number"),
    (b'{"a":true,"b":2}', None, 2.0, "not_number"),
    (b'{"a":"NaN","b":2}', None, 2.0, "not_number"),
    (b'{"a":1,"b":', None, None, "not_object"),
    (b"junk", None, None, "not_object"),
    (b'[{"a":1,"b":2}]', None, None, "not_object"),
    (b"", None, None, "not_object"),
    (None, None, None, "null_payload"),
    (b'{"a":1,"b":2,"c":"\xff"}', 1.0, 2.0, "not_utf8"),
    # Of a repeated field the last value counts, with its kind.
    (b'{"a":1,"a":"7x","b":2}', None, 2.0, "not_number"),
    (b'{"a":1,"a":"1","b":2}', None, 2.0, "not_number"),
    (b'{"a":1,"a":null,"b":2}', None, 2.0, "missing"),
    (b'{"a":"x","a":1,"b":2}', 1.0, 2.0, "ok"),
    (b'{"a":-Infinity,"b":-0.5}', "-inf", -0.5, "not_finite"),
    (b'{"a":[1],"b":{"c":2}}', None, None, "not_number"),
    # Text that goes on behind its object, and text that is no strict JSON.
    (b' {"a":1,"b":2} \n', 1.0, 2.0, "ok"),
    (b'{"a":1,"b":2} junk', None, None, "not_object"),
    (b'{"a":1,"b":2}}', None, None, "not_object"),
    (b'{"a":1,"b":2}]', None, None, "not_object"),
    (b'{"a":1,"b":2}{"a":1,"b":2}', None, None, "not_object"),
    (b'{"a":1,"b":2},{"a":1,"b":2}', None, None, "not_object"),
    (b"{'a':1,'b':2}", None, None, "not_object"),
    (b"null", None, None, "not_object"),
]


def same(x, expected):
    if expected is None:
        return x is None
    if expected == "nan":
        return x is not None and math.isnan(x)
    if expected == "inf":
        return x == math.inf
    if expected == "-inf":
        return x == -math.inf
    return x == expected


def test_decoding_and_reasons(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, v binary")
    out = {r.i: r for r in with_decoded(df, "v", ["a", "b"]).collect()}
    for i, (_, a, b, reason) in enumerate(CASES):
        r = out[i]
        assert r.reason == reason, (CASES[i], r)
        assert same(r.a, a) and same(r.b, b), (CASES[i], r)
        assert r.valid == (reason == "ok")


def test_filter_on_validity_keeps_values(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, v binary")
    good = with_decoded(df, "v", ["a", "b"]).where("valid").orderBy("i").collect()
    assert [r.i for r in good] == [i for i, c in enumerate(CASES) if c[3] == "ok"]
    assert good[3].a == 16777216.0


def test_json_encoding_round_trips(spark):
    rows = [(1.0, None), (float("nan"), 2.5), (26.6, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    enc = df.select("a", "b", encode_json(["a", "b"]).alias("j")).collect()
    assert enc[0].j == '{"a":1.0}'
    assert enc[1].j == '{"a":"NaN","b":2.5}'
    back = spark.createDataFrame([(r.j,) for r in enc], "j string").select(
        F.from_json("j", float_schema(["a", "b"])).alias("m")
    ).collect()
    assert abs(back[2].m.a - 26.6) < 1e-5 and back[0].m.b is None


def test_all_finite(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("inf"),), (float("nan"),)], "x float")
    assert [r.ok for r in df.select(all_finite([F.col("x")]).alias("ok")).collect()] == [True, False, False, False]
