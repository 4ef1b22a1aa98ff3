"""Finding secrets with a trigram index in front of the rules' regular expressions.

From each rule's expression follows a Boolean query of trigrams: any text that
matches must hold all trigrams of at least one alternative. The index keeps,
for each trigram that the rules ask for, a posting bitmap of the documents
that hold it. Intersecting the postings leaves few candidates, and only they
are matched against the expression. A rule without mandatory trigrams, such as
a run of hexadecimal digits, scans every text.

Everything runs as built-in Spark expressions over whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfreight.session import config_side, materialize

MAX_ALTERNATIVES = 64
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the value (``group``) must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # A run of 16 or more digits is the same span as a whole run that is long enough.
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives of trigrams, lower-cased: a match holds all of one alternative.

    None when some way to match holds no certain trigram, so that every text
    must be scanned.
    """
    runs: list[list[str]] = [[""]]  # literal runs of each alternative; the last one is still open

    def walk(items, runs: list[list[str]]) -> list[list[str]]:
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                runs = [[*r[:-1], r[-1] + chr(value).lower()] for r in runs]
            elif name == "SUBPATTERN":
                runs = walk(value[-1], runs)
            elif name == "BRANCH":
                runs = [r for branch in value[1] for r in walk(branch, runs)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                runs = [*runs, *walk(value[2], runs)]
            elif name == "MAX_REPEAT" and value[0] > 0:
                runs = [[*r, ""] for r in walk(value[2], runs)]
            else:
                runs = [[*r, ""] for r in runs]
            if len(runs) > MAX_ALTERNATIVES:
                return [[""]]
        return runs

    found = walk(re._parser.parse(pattern), runs)
    queries = [{run[i : i + 3] for run in r for i in range(len(run) - 2)} for r in found]
    return queries if all(queries) else None


def candidate_postings(docs: DataFrame, rules: Sequence[Rule], id_col: str, text_col: str) -> DataFrame:
    """``bucket, kind, bits``: the documents that may match each indexed rule, as bitmaps."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    asked = sorted(set().union(*(a for q in queries.values() for a in q)))
    wanted = [(kind, i, len(a), t) for kind, q in queries.items() for i, a in enumerate(q) for t in sorted(a)]
    lower = F.col("lower")
    held = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("lower")).select(
        F.bitmap_bucket_number("id").alias("bucket"),
        F.bitmap_bit_position("id").alias("bit"),
        F.explode(F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in asked]))).alias(
            "trigram"
        ),
    )
    postings = held.where("bucket IS NOT NULL").groupBy("trigram", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    terms = docs.sparkSession.createDataFrame(wanted, "kind string, alternative int, terms int, trigram string")
    both = postings.join(F.broadcast(terms), "trigram").groupBy("kind", "alternative", "terms", "bucket")
    every = both.agg(F.bitmap_and_agg("bits").alias("bits"), F.count(F.lit(1)).alias("found")).where("found = terms")
    return every.groupBy("kind", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap, in code points."""
    pattern = F.lit(rule.pattern)
    pieces = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.zip_with(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)),
            lambda whole, value: F.struct(F.length(whole).alias("length"), F.length(value).alias("value")),
        ),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS {SPANS})").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + piece["match"]["length"]
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        good = piece["match"]["value"] >= rule.least
        return F.struct(
            F.coalesce(end, begin).alias("at"),
            F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, rank, kind, end`` by start, then rule.

    ``end`` is exclusive. A null or empty text has no secrets; rows with a
    null id are always scanned, and repeated ids are each scanned when one of
    them is a candidate. An empty table gives an empty result. A column of
    ``docs`` named ``secrets`` is replaced.
    """
    cols = [c for c in docs.columns if c != "secrets"]
    kinds = [r.kind for r in rules if trigram_query(r.pattern)]
    place = (F.bitmap_bucket_number(id_col).alias("_bucket"), F.bitmap_bit_position(id_col).alias("_bit"))
    out = docs.select(F.struct(*cols).alias("doc"), F.col(text_col).alias("text"), *place)
    if kinds:
        postings = materialize(candidate_postings(docs, rules, id_col, text_col), "postings")
        by_bucket = postings.groupBy(F.col("bucket").alias("_bucket")).agg(
            *[F.first(F.when(F.col("kind") == k, F.col("bits")), ignorenulls=True).alias(f"_may_{k}") for k in kinds]
        )
        out = out.join(config_side(materialize(by_bucket, "candidates")), "_bucket", "left")
    text, found = F.col("text"), []
    for rank, rule in enumerate(rules):
        match = F.rlike(text, F.lit(rule.pattern))
        if rule.kind in kinds:
            byte = F.substring(F.col(f"_may_{rule.kind}"), (F.col("_bit") / 8).cast("int") + 1, F.lit(1))
            bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int"))
            match = (F.col("_bucket").isNull() | (F.coalesce(bit, F.lit(0)) == 1)) & match
        found.append(F.when(match, _spans(text, rule, rank)).otherwise(F.expr(f"CAST(array() AS {SPANS})")))
    return out.select("doc.*", F.array_sort(reduce(lambda a, b: F.concat(a, b), found)).alias("secrets"))
