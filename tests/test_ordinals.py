import random

from pyspark.sql import functions as F

from rowfreight.operators.ordinals import exclusive_prefix_sums, global_rank, ordinal_in_order


def test_prefix_sums_match_python(spark):
    random.seed(7)
    rows = [(p, i, random.randint(0, 5)) for p in ("a", "b") for i in range(200)]
    df = spark.createDataFrame(rows, "p string, i long, v long")
    out = exclusive_prefix_sums(df, ["p"], ["i"], [F.floor(F.col("i") / 7)], {"s": F.col("v")})
    got = {(r.p, r.i): r.s for r in out.collect()}
    for p in ("a", "b"):
        acc = 0
        for i in range(200):
            assert got[(p, i)] == acc
            acc += [r for r in rows if r[0] == p][i][2]


def test_ordinal_and_rank(spark):
    df = spark.createDataFrame([("j", i, i % 3 != 0) for i in range(50)], "job_id string, record_index long, ok boolean")
    out = ordinal_in_order(df, ["job_id"], "record_index", F.col("ok"), "n", bucket_size=4)
    got = [r.n for r in out.orderBy("record_index").collect()]
    exp, k = [], 0
    for i in range(50):
        exp.append(k if i % 3 != 0 else None)
        k += i % 3 != 0
    assert got == exp
    ranked = global_rank(spark.range(100).repartition(5).withColumnRenamed("id", "x"), [F.desc("x")], "rank")
    assert {r.x: r.rank for r in ranked.collect()} == {x: 100 - x for x in range(100)}
