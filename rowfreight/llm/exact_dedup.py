"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split by their length and first bytes, then every group that
still holds several documents is split by the next, longer run of bytes,
until a group is a single document or its texts have ended. Two texts that
stay together to the end are equal byte for byte; no digest is involved.

Only documents that share their length and head with another one go past the
first split, so later splits move little text. The first run of bytes is long,
since the more documents there are, the more differ only after a short head of
the same length. Which heads are shared is noted in a bitmap of fixed size; a
document that it lets through by mistake is found to be alone at the next split.
Group sizes are counted with partial aggregates and stored, so that the joins
that hand a group's number back to its rows deal both sides anew and Spark can
split a hot group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfreight.llm.bitmaps import number_set, with_membership
from rowfreight.session import materialize

FIRST_BYTES = 512
GROWTH = 16


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs`` as the struct ``d``, with ``keep_id``, ``group_size`` and ``kept``."""
    data = F.coalesce(F.col(f"d.{text_col}"), F.lit("")).cast("binary")
    size = F.octet_length(data)
    rows = docs.select(F.struct(*docs.columns).alias("d")).select(
        "d", size.alias("size"), F.xxhash64(size, F.substring(data, 1, FIRST_BYTES)).alias("head")
    )
    several = rows.groupBy("head").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = with_membership(rows, "head", materialize(number_set(several, "head"), "shared-heads"), "shared")
    stored = materialize(marked.select("d", "size", F.monotonically_increasing_id().alias("row"), "shared"), "copies")
    open_rows = stored.where("shared")
    # The first split is repeated on the stored rows to number its groups.
    state = open_rows.select(
        "row",
        "size",
        F.lit(0).cast("long").alias("group"),
        F.col(f"d.{id_col}").alias("id"),
        F.coalesce(F.col(f"d.{text_col}"), F.lit("")).cast("binary").alias("rest"),
    )
    longest = stored.where("shared").agg(F.max("size")).first()[0]
    settled, at, width = [], 0, FIRST_BYTES
    while longest is not None:
        keys = ["group", "size", "digit"]
        # What follows the digit travels apart from it, so that no byte is moved twice.
        state = state.select(
            "row",
            "size",
            "group",
            "id",
            F.substring("rest", 1, width).alias("digit"),
            F.when(F.col("size") > at + width, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        )
        groups = (
            state.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("next")).where("n > 1")
        )
        groups = materialize(groups, "radix-groups")
        at += width
        split = state.join(groups, keys).select(
            "row",
            "size",
            "id",
            F.col("next").alias("group"),
            "rest",
        )
        split = materialize(split, "radix")
        settled.append(split.where(F.col("size") <= at).select("row", "id", "group"))
        state = split.where(F.col("size") > at)
        width *= GROWTH
        if at >= longest:
            break
    alone = [F.col(f"d.{id_col}").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")]
    single = stored.where("not shared").select("d", *alone)
    if not settled:
        return single
    members = reduce(DataFrame.unionByName, settled)
    groups = members.groupBy("group").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    marks = members.join(materialize(groups, "copy-groups"), "group").select("row", "keep", "group_size")
    open_rows = open_rows.join(marks, "row", "left").select(
        "d",
        F.when(F.col("keep").isNull(), F.col(f"d.{id_col}")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
    return single.unionByName(open_rows)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    A null text counts as empty. Of equal texts the row with the largest id
    stays (a null id is the smallest); of rows equal in text and id exactly
    one stays. An empty table gives an empty result. Columns of ``docs`` named
    like the three new ones are replaced; any other column is passed on.
    """
    new = ("keep_id", "group_size", "kept")
    return _marked(docs, id_col, text_col).select(*[f"d.{c}" for c in docs.columns if c not in new], *new)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    return _marked(docs, id_col, text_col).where("kept").select("d.*")
