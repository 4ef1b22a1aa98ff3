"""Every operator and stage hands back the user's own columns, whatever their names."""

from collections import Counter

import corpus_pipeline
import pytest
from rowfreight.llm import exact_dedup, mixing, nearest, ngram_join, secret_scan, sharding, toxicity

# Names that the operators use for themselves.
NAMES = """kept keep_id group_size row _row d doc _doc p _p p_toxic p_junk is_toxic size head shared digit bucket bit
bits _bucket _start _spread _bit _may_assign _queue _cut place copies round turn finish at target secrets slot""".split()


def own_rows():
    texts = [None, "", "one two three", *(f"text {i} " + "word " * i for i in range(20)), "text 5 " + "word " * 5]
    rows = [(i, t, "ab"[i % 2], *(f"{n} of {i}" for n in NAMES)) for i, t in enumerate(texts)]
    return [*rows, rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    schema = ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in NAMES)])
    return spark.createDataFrame(own_rows(), schema)


OPERATORS = {
    "exact copies": (exact_dedup.mark_copies, {"kept", "keep_id", "group_size"}),
    "shards": (lambda d: sharding.shuffle_into_shards(d, 4), {"slot", "shard"}),
    "mix": (lambda d: mixing.mix(d, (1, 1)), {"size", "source_size", "target", "copies"}),
    "secrets": (secret_scan.find_secrets, {"secrets"}),
    "toxicity": (lambda d: toxicity.score_documents(d, toxicity.np.zeros((1, toxicity.FEATURES + 1)), ("toxic",)), {"p_toxic"}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_other_columns(docs, name):
    operator, new = OPERATORS[name]
    cols = [c for c in docs.columns if c not in new]
    out = operator(docs)
    assert set(out.columns) == set(docs.columns) | new
    assert Counter(map(tuple, out.select(*cols).collect())) == Counter(map(tuple, docs.select(*cols).collect()))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, docs, small, name, stage):
    out = stage(spark, docs, small)
    assert out.columns == docs.columns
    found = set(map(tuple, out.collect()))
    assert found and found <= set(own_rows())


def test_dropping_copies_keeps_whole_rows(docs):
    rows = own_rows()
    expected = {(t or ""): max(r for r in rows if (r[1] or "") == (t or "")) for _, t, *_ in rows}
    found = exact_dedup.drop_copies(docs).collect()
    assert {r.text or "": tuple(r) for r in found} == expected and len(found) == len(expected)
    assert set(map(tuple, ngram_join.drop_near_copies(docs).collect())) <= set(rows)


def test_a_repeated_query_is_one_query(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    queries = rows.where("vec_id = 3")
    out = nearest.nearest_neighbours(rows, queries.unionByName(queries), k=20).collect()
    assert len({r.vec_id for r in out}) == 20 and sorted(r["rank"] for r in out) == list(range(1, 21))


def test_mix_is_sorted_by_finish_time(spark):
    """Two sources of equal weight take turns; the smaller one is repeated."""
    texts = [(i, "word " * 10, "a" if i < 60 else "b") for i in range(90)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    order = [r.source for r in mixing.mixed_documents(docs, (1, 1)).collect()]
    assert len(order) == 90 and order.count("a") == 45
    assert all(abs(order[:n].count("a") - order[:n].count("b")) <= 1 for n in range(90))
