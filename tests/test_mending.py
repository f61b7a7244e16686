import json

import pytest
from pyspark.sql import functions as F

from screenwise.functions.mending import mended_numbers
from screenwise.indicators import INDICATORS

# Made-up payloads: a valid one, and the same with mistakes.
NUMBERS = {name: float(i) for i, name in enumerate(INDICATORS)}
BODY = json.dumps(NUMBERS)
REST = BODY[1:]


def changed(**fields):
    return json.dumps(NUMBERS | fields)


MENDED = {
    "array around it": (f" [\n{BODY} ] ", {}),
    "other case": (BODY.lower(), {}),
    "text": (changed(BMI=" 2.5e1\n", Age="7"), {"BMI": 25.0, "Age": 7.0}),
    "all together": ("[" + changed(BMI="31").upper() + "]", {"BMI": 31.0}),
    "last of several names": (BODY[:-1] + ', "bmi": 40, "Bmi": "41"}', {"BMI": 41.0}),
    "last of one name": ('{"BMI": "x", ' + REST, {}),
    "other fields": ('{"comment": {"BMI": [1]}, "x": null, ' + REST.lower(), {}),
}
LEFT = {
    "no payload": None,
    "empty": "",
    "empty array": "[]",
    "two objects": f"[{BODY}, {BODY}]",
    "object and null": f"[{BODY}, null]",
    "array in an array": f"[[{BODY}]]",
    "cut off": BODY[:-1],
    "text behind it": f"[{BODY}] x",
    "missing": json.dumps({k: v for k, v in NUMBERS.items() if k != "Sex"}),
    "null": changed(BMI=None),
    "last is null": BODY[:-1] + ', "bmi": null}',
    "boolean": changed(Smoker=True),
    "too large": changed(BMI="1e40"),
    "no JSON number": changed(BMI="+1"),
    "leading zero": changed(BMI="01"),
    "not a number": changed(BMI="NaN"),
    "empty text": changed(BMI=""),
    "two numbers": changed(BMI="1 2"),
    "letter beyond A to Z": BODY.replace("Smoker", "Smo\u212aer"),
}


@pytest.fixture(scope="module")
def found(spark):
    payloads = {name: text for name, (text, _) in MENDED.items()} | LEFT
    rows = [(name, None if text is None else bytearray(text.encode())) for name, text in payloads.items()]
    rows.append(("not UTF-8", bytearray(BODY.encode() + b"\xff")))
    df = spark.createDataFrame(rows, "name string, v binary").select("name", mended_numbers(F.col("v")).alias("numbers"))
    return {r.name: r.numbers for r in df.collect()}


@pytest.mark.parametrize("name", MENDED)
def test_clear_payloads_are_mended(found, name):
    assert found[name] == list((NUMBERS | MENDED[name][1]).values())


def test_nothing_is_guessed(found):
    assert {name: n for name, n in found.items() if name not in MENDED and n is not None} == {}
