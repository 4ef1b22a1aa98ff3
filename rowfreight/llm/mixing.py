"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded random order, repeated
up to ``max_epochs`` times. A document's virtual finish time is the number of
its source's words served by then, divided by the source's weight. Merging all
queues by finish time and cutting at the budget gives each source its share;
a source that runs dry leaves its share to the others by weight. Documents are
taken whole, so a source is off its share by half a document at most.

The cut falls at one place in each source's order, so how often a document is
taken follows from one small row per source: full rounds taken, and the last
document of the round that was cut. Where the mix itself is wanted, all taken
documents are sorted by their finish times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.operators.ordinals import exclusive_prefix_sums
from rowfreight.session import config_side, materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024  # slices of the random order and of virtual time that are summed on their own


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order_key(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int, budget: int) -> DataFrame:
    """``source, source_size`` with each source's ``weight`` and ``target`` words.

    Sources are numbered by code point, null last, and take ``weights`` in
    turn. A target above ``max_epochs`` times the source's size is lowered to
    it and the excess is shared again by weight until none is above.
    """
    # One row per source: a narrow table, numbered in one sorted window.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    sources = materialize(sources.withColumn("most", F.col("source_size") * max_epochs), "sources")
    level, before = 0.0, -1.0
    while level != before:
        before = level
        full = F.col("most") <= F.col("weight") * level
        spent, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        level = (budget - spent) / open_weight
    return sources.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level)).drop("most")


def _serve(
    docs: DataFrame, weights: Sequence[float], max_epochs: int, seed: int, id_col: str, text_col: str, source_col: str
) -> tuple[DataFrame, DataFrame]:
    """When the queues are served: ``_queue, place, finish`` for each document's
    first time, and ``_queue, source_size, target, round, _cut`` for each source."""
    narrow = materialize(
        docs.select(
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _order_key(seed, id_col, text_col).alias("key"),
        ),
        "sizes",
    )
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = narrow.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = source_targets(sizes, weights, max_epochs, budget)

    named = narrow.withColumn("_queue", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    slice_of_key = F.floor(F.shiftrightunsigned("key", 1) / F.lit(2**63 // SLICES)).cast("int")
    # The order inside a source is the unsigned key, so that slices follow it.
    named = named.withColumn("place", F.shiftrightunsigned("key", 1)).withColumn("slice", slice_of_key)
    queued = exclusive_prefix_sums(named, ["_queue"], ["place", "size"], [F.col("slice")], {"before": F.col("size")})
    shares = targets.select(
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("_queue"), "source_size", "weight", "target"
    )
    served = queued.join(config_side(shares), "_queue").select(
        "_queue",
        "place",
        (F.col("source_size") / F.col("weight")).alias("round"),
        # A document counts as finished when half of it is served, which rounds each source to its nearest document.
        ((F.col("before") + F.col("size") / 2) / F.col("weight")).alias("finish"),
    )
    epochs = served.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
    # The queues share one clock; they have been served the whole budget when it shows this time.
    spent = targets.agg(F.max(F.col("target") / F.col("weight"))).first()[0] or 0.0
    cut = epochs.where(F.col("finish") + F.col("epoch") * F.col("round") <= F.lit(float(spent))).groupBy("_queue")
    cut = cut.agg(F.max(F.struct("epoch", "place")).alias("_cut"))
    plan = shares.join(cut, "_queue", "left").select("_queue", "source_size", "target", (F.col("source_size") / F.col("weight")).alias("round"), "_cut")
    # Equal rows share a place in their queue; the first one's time is that of all.
    return served.groupBy("_queue", "place").agg(F.min("finish").alias("finish")), materialize(plan, "mix-plan")


def _taken(docs: DataFrame, plan: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with its place and how often it is taken."""
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce(F.concat(F.lit("s"), source_col), F.lit("")).alias("_queue"),
        F.shiftrightunsigned(_order_key(seed, id_col, text_col), 1).alias("place"),
        word_count(F.col(text_col)).alias("size"),
    )
    copies = F.coalesce(F.col("_cut.epoch") + (F.col("place") <= F.col("_cut.place")).cast("int"), F.lit(0))
    return rows.join(config_side(plan), "_queue", "left").withColumn("copies", copies)


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    The budget is the size of all documents. ``copies`` (0 to ``max_epochs``)
    is how often the mix takes the whole document. A null text has size 0, a
    null source is a source of its own, rows equal in id and text share one
    decision, and an empty table gives an empty result. Columns of ``docs``
    with the names of the new ones are replaced. Reruns agree.
    """
    new, names = ("size", "source_size", "target", "copies"), (id_col, text_col, source_col)
    _, plan = _serve(docs, weights, max_epochs, seed, *names)
    kept = [f"doc.{c}" for c in docs.columns if c not in new]
    return _taken(docs, plan, seed, *names).select(*kept, *new)


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float],
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: every row as often as it is taken, sorted by the time at which it is served.

    All columns of ``docs`` come back unchanged; the rules are those of ``mix``.
    """
    names = (id_col, text_col, source_col)
    served, plan = _serve(docs, weights, max_epochs, seed, *names)
    taken = _taken(docs, plan, seed, *names).where("copies > 0").join(served, ["_queue", "place"])
    epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    queued = taken.select("doc", "finish", "round", epoch)
    queued = queued.select("doc", (F.col("finish") + F.col("epoch") * F.col("round")).alias("at"))
    return queued.repartitionByRange("at").sortWithinPartitions("at").select("doc.*")
