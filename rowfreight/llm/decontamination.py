"""Benchmark passages in a corpus, found by a prefix-filtered set join.

Every run of ``window`` words of a benchmark item is a set of three-word
shingles that a document must hold completely. So one shingle is enough to
find all candidates, and the rarest one finds the fewest:

1. The shingles are ordered by how often the corpus holds them. A window with a
   shingle that no document holds cannot occur and is dropped.
2. Documents are joined with the windows on each window's rarest shingle.
3. The shingle's place gives the window's place, which must lie inside the
   document; there the words are compared one by one.

Everything runs as built-in Spark expressions over whole texts. Windows are
joined in blocks of bounded size, each of which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfreight.session import materialize

SHINGLE = 3
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_BYTES = 32 << 20  # of windows that are broadcast at once


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case; null is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words_of(text: Column) -> Column:
    """Runs of digits, a-z and all characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(text), BREAKS), "")


def shingles(words: Column, lengths: Sequence[int]) -> Column:
    """For each length in turn the hash of the shingle that starts at each word."""

    def each(length: int) -> Column:
        return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + F.lit(k)) for k in range(1, length)]))

    return F.concat(*map(each, lengths))


def benchmark_windows(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``item, words`` for each run of ``window`` words; a shorter item is one window."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all"))
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))).alias("first")
    runs = items.where(F.size("all") > 0).select("item", "all", first)
    return runs.select("item", F.slice("all", F.col("first"), F.lit(window)).alias("words"))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``id, text_hash, start, end, number`` for each place where one of ``windows`` occurs."""
    length = F.least(F.size("words"), F.lit(SHINGLE))
    lengths = sorted(r[0] for r in windows.select(length).distinct().collect())  # three values at most
    if not lengths:
        lengths = [SHINGLE]
    held = reduce(
        DataFrame.unionByName,
        [
            windows.where(length == n)
            .select("number", "words", F.posexplode(shingles(F.col("words"), [n])).alias("offset", "shingle"))
            .where(F.col("offset") <= F.size("words") - n)
            for n in lengths
        ],
    )
    held = materialize(held, "window-shingles")
    found = docs.select(F.explode(shingles(F.col("words"), lengths)).alias("shingle"))
    found = found.join(F.broadcast(held.select("shingle").distinct()), "shingle").groupBy("shingle").count()
    counted = held.join(materialize(found, "shingle-counts"), "shingle", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest")
    prefixes = counted.groupBy("number").agg(rarest, F.first("words").alias("window")).where("rarest.count > 0")
    prefixes = materialize(prefixes.select("number", "window", "rarest.shingle", "rarest.offset"), "window-prefixes")

    at = docs.select("id", "text_hash", "words", F.posexplode(shingles(F.col("words"), lengths)).alias("at", "shingle"))
    start = (F.col("at") % F.size("words") - F.col("offset")).alias("start")
    near = at.join(F.broadcast(prefixes), "shingle").select("*", start, F.size("window").alias("size"))
    inside = near.where("start >= 0 AND start + size <= size(words)")
    same = inside.where("slice(words, start + 1, size) = window")
    return same.select("id", "text_hash", "start", (F.col("start") + F.col("size")).alias("end"), "number")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any window that occurs in the document,
    each once; ``items`` lists the benchmark items of those windows as sorted
    strings. Words are compared without regard to the case of A-Z. Null and
    empty texts have no words, on either side. Rows with the same id are
    judged each by its own text. Repeated items count once, and an item
    without an id marks words but is not listed. An empty table on either
    side gives no hits. Other columns of both tables are not used.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words_of(F.col(text_col)).alias("words"))
    windows = materialize(benchmark_windows(benchmark, window, item_col, text_col), "benchmark-windows")
    numbered = windows.select("words").distinct().withColumn("number", F.monotonically_increasing_id())
    numbered = materialize(numbered, "distinct-windows")
    size = numbered.agg(F.sum(F.octet_length(F.array_join("words", " ")) + 16 * F.size("words") + 64)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    parts = [_occurrences(rows, numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b)) for b in range(blocks)]
    hits = materialize(reduce(DataFrame.unionByName, parts), "benchmark-passages")

    # At most ten windows start at one word, so a document's passages grow with its text alone.
    spans = hits.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("hit"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["hit"].cast("long"),
    )
    named = windows.join(numbered, "words").select("number", "item").distinct()
    items = hits.select("id", "text_hash", "number").distinct().join(named, "number")
    items = items.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("item")).alias("items"))
    marks = spans.select("id", "text_hash", covered.alias("n_hit")).alias("s")

    def same_row(a: str, b: str) -> Column:
        return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))

    every = rows.select("id", "text_hash", F.size("words").cast("long").alias("n_words")).alias("d")
    return (
        every.join(marks, same_row("d", "s"), "left")
        .join(items.alias("i"), same_row("d", "i"), "left")
        .select(
            F.col("d.id").alias("doc_id"),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
