"""Rename, default, require and the unmapped policy, on both record forms."""

from pyspark.sql import functions as F

from rowfreight.operators import mapping as M

MAPS = "job_id string, position int, source_field string, target_field string, required boolean, default_value string"
JOBS = "job_id string, job_name string, source_type string, paging string, next_cursor_path string, batch_size int, unmapped_fields string"


def _run(spark, recs, maps, policy=None, form=M.STRING_FORM, rec_type="map<string,string>"):
    jobs = spark.createDataFrame([("j", "J", "csv", None, None, None, policy)], JOBS)
    fm = spark.createDataFrame(maps, MAPS)
    df = spark.createDataFrame([(i, r) for i, r in enumerate(recs)], f"record_index bigint, rec {rec_type}")
    df = df.withColumn("job_id", F.lit("j"))
    out = M.apply_mapping(df, jobs, fm, form).orderBy("record_index").collect()
    return [(r.error, None if r.mapped is None else dict(r.mapped)) for r in out]


def test_truth_table_string_form(spark):
    maps = [
        ("j", 1, "a", "A", False, "dflt"),  # optional with default
        ("j", 2, "b", "B", True, None),  # required, no default
        ("j", 3, "c", "C", False, None),  # optional, no default
    ]
    recs = [
        {"a": None, "b": "x", "c": ""},  # empty values: default used only where given
        {"b": "x"},  # absent optional fields
        {"a": "v", "c": "w"},  # absent required field
        {"a": " ", "b": "0", "c": "false"},  # not empty
    ]
    got = _run(spark, recs, maps)
    assert got[0] == (None, {"A": "dflt", "B": "x", "C": ""})
    assert got[1] == (None, {"A": "dflt", "B": "x", "C": None})
    assert got[2] == ("Missing required field: b", None)
    assert got[3] == (None, {"A": " ", "B": "0", "C": "false"})


def test_swaps_repeats_and_unmapped(spark):
    maps = [
        ("j", 1, "x", "y", False, None),
        ("j", 2, "y", "x", False, None),
        ("j", 3, "z", "x", False, None),  # repeated target: the higher position wins
    ]
    got = _run(spark, [{"x": "1", "y": "2", "z": "3", "q": "4", "Email": "e"}], maps, policy="error")
    assert got[0] == ("Transformation failed: Unmapped source fields: Email, q", None)
    got = _run(spark, [{"x": "1", "y": "2", "z": "3"}], maps, policy="warn")
    assert got[0] == (None, {"y": "1", "x": "3"})


def test_variant_form(spark):
    maps = [("j", 1, "t", "T", False, "[]"), ("j", 2, "n", "N", True, None), ("j", 3, "u", "U", False, "d")]
    df = spark.createDataFrame(
        [(0, '{"t": [], "n": null, "u": [null]}'), (1, '{"t": {"k": 1}, "n": 12345678901234567890}')],
        "record_index bigint, j string",
    ).select("record_index", F.parse_json("j").alias("v"))
    df = df.select("record_index", F.try_variant_get("v", "$", "map<string,variant>").alias("rec"), F.lit("j").alias("job_id"))
    jobs = spark.createDataFrame([("j", "J", "restapi", None, None, None, None)], JOBS)
    out = M.apply_mapping(df, jobs, spark.createDataFrame(maps, MAPS), M.VARIANT_FORM).orderBy("record_index")
    rows = [(r.error, dict(r.mapped), r.payload) for r in out.select("error", "mapped", F.to_json("values").alias("payload")).collect()]
    assert rows[0][1] == {"T": "[]", "N": None, "U": "[null]"}
    assert rows[1][1] == {"T": '{"k":1}', "N": "12345678901234567890", "U": "d"}
    assert '"N":12345678901234567890' in rows[1][2]
    assert '"N":null' in rows[0][2]


def test_validation_rules(spark):
    jobs = spark.createDataFrame(
        [
            ("a", " ", "csv", None, None, 10, None),
            ("b", "B", "csv", None, None, 10, None),
            ("c", "C", "excel", None, None, 10, None),
            ("d", "D", "csv", None, None, 0, None),
            ("e", "E", "restapi", "cursor", "", None, None),
            ("f", "F", "restapi", "cursor", "next", None, None),
        ],
        JOBS,
    )
    fm = spark.createDataFrame([(j, 1, "x", "y", False, None) for j in "acdef"], MAPS)
    got = {r.job_id: r.failed_rule for r in M.validate_jobs(jobs, fm).collect()}
    assert got == {"a": "empty_name", "b": "empty_mapping", "c": "unsupported_source", "d": "bad_batch_size", "e": "bad_paging", "f": None}
