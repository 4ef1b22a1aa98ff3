from pyspark.sql import functions as F

from rowfreight.functions.values import double_text, variant_is_empty, variant_kind, variant_text


def _eval(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "j string").select(fn(F.parse_json("j")).alias("x"))
    return [r.x for r in df.collect()]


def test_text_forms(spark):
    cases = {
        "null": None,
        '"héllo"': "héllo",
        "30": "30",
        "30.0": "30",
        "2.50": "2.5",
        "12345678901234567890123": "12345678901234567890123",
        "9007199254740993": "9007199254740993",
        "1e7": "10000000",
        "1.5e300": "1.5e+300",
        "0.000001": "0.000001",
        "1e-7": "1e-7",
        "true": "true",
        '[1, "a", null]': '[1,"a",null]',
        '{"b": 1, "a": "ế"}': '{"a":"ế","b":1}',
    }
    got = _eval(spark, list(cases), variant_text)
    assert dict(zip(cases, got)) == cases


def test_emptiness_and_kind(spark):
    cases = {
        "null": (True, "null"),
        '""': (True, "string"),
        "[]": (True, "array"),
        "{}": (True, "object"),
        '" "': (False, "string"),
        "0": (False, "number"),
        "false": (False, "boolean"),
        "[null]": (False, "array"),
        '[""]': (False, "array"),
        '{"a": null}': (False, "object"),
    }
    empty = _eval(spark, list(cases), variant_is_empty)
    kind = _eval(spark, list(cases), variant_kind)
    assert {k: (e, t) for k, e, t in zip(cases, empty, kind)} == cases


def test_double_text(spark):
    vals = [0.1, 123.456, 1e21, 1e20, 5e-324, -2.5e-5]
    df = spark.createDataFrame([(v,) for v in vals], "d double").select(double_text(F.col("d")).alias("t"))
    assert [r.t for r in df.collect()] == ["0.1", "123.456", "1e+21", "100000000000000000000", "4.9e-324", "-0.000025"]


def test_strict_json_refuses_trailing_text(spark):
    from rowfreight.functions.values import strict_parse_json

    # Invented reply bodies: one value with and without trailing text.
    cases = {'{"x": 1}': True, ' [1, 2] ': True, '"s"': True, "12": True, "{}\n": True,
             '{"x": 1} junk': False, '{"x":1}{"y":2}': False, "[1,2] ]": False, "[1,2]}": False,
             "1, 2": False, '1, "a": 2': False, "12 13": False, "": False, "<html>": False}
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    got = {r.b: r.ok for r in df.select("b", strict_parse_json(F.col("b")).isNotNull().alias("ok")).collect()}
    assert got == cases
