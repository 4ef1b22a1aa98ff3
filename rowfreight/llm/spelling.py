"""Spelling variants of a vocabulary: words one edit apart, found in sorted lists.

Two words that differ by one edit agree in everything before and after it. So
each word's letters are halved, and words that agree in one half (and in their
length, give or take one) meet in a group that is sorted by the other half, the
open one. A group that is too large is halved again, until its open part is
short enough or a single letter.

Inside a group every word scans the sorted list with an edit matrix that is
only three cells wide. Rows are kept for the prefix that the next word
shares with the last one, and all words behind a prefix that already needs two
edits are skipped at once. The scans of a group run side by side as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfreight.llm.decontamination import ascii_lower
from rowfreight.session import config_side, materialize, ship_package

LETTERS = r"[a-zÀ-ÿ]+"
GROUP_LETTERS = 1 << 19  # open letters of the words that meet in one group
FAR = 2  # stands for every distance above one


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for each run of letters (A-Z lower-cased) of whole texts; a null text has none."""
    runs = F.explode(F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0)))
    return docs.select(F.col(id_col).alias("doc_id"), runs.alias("word"))


def _halves(rows: DataFrame) -> DataFrame:
    """Each row (``word, n, length, a, b``) twice, with either half of its open letters ``a`` to ``b``."""
    middle = ((F.col("a") + F.col("b")) / 2).cast("int")
    parts = F.array(
        F.struct(F.col("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("b"))
    )
    whole = F.array(F.struct("a", "b"))
    part = F.explode(F.when(F.col("b") - F.col("a") > 1, parts).otherwise(whole)).alias("part")
    return rows.select("word", "n", "length", part).select("word", "n", "length", "part.a", "part.b")


def _group_key() -> Column:
    """Length and open part, then the letters that all words of a group share."""
    tail = F.expr("substring(word, b + char_length(word) - length + 1)")
    numbers = [F.lpad(F.col(c).cast("string"), 9, "0") for c in ("length", "a", "b")]
    return F.concat(*numbers, F.expr("substring(word, 1, a)"), tail)


def grouped_words(words: DataFrame, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """``word, n, length, a, b, key``: the groups in which near words meet, each pair in one.

    ``length`` is that of a group's shorter words; the others have one letter more.
    """
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("length")
    rows = words.select("word", "n", shorter).where("length > 0")
    rows = _halves(rows.select("*", F.lit(0).alias("a"), F.col("length").alias("b")))
    rows = materialize(rows.withColumn("key", _group_key()), "word-groups")
    while True:
        open_letters = F.count(F.lit(1)) * (F.first("b") - F.first("a") + 1)
        large = rows.where("b - a > 1").groupBy("key").agg(open_letters.alias("open")).where(F.col("open") > group_letters)
        large = materialize(large.select("key"), "large-groups")
        if large.isEmpty():
            return rows
        split = _halves(rows.join(config_side(large), "key", "left_semi")).withColumn("key", _group_key())
        rows = materialize(rows.join(config_side(large), "key", "left_anti").unionByName(split), "word-groups")


def shared_letters(letters: np.ndarray, start: np.ndarray, size: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; -1 where a group begins."""
    shared = np.zeros(len(start) + 1, np.int64)
    shared[[0, -1]] = -1
    shared[1:-1][group[1:] != group[:-1]] = -1
    at, depth = np.flatnonzero(shared == 0), 0
    while len(at):
        at = at[(size[at] > depth) & (size[at - 1] > depth)]
        at = at[letters[start[at] + depth] == letters[start[at - 1] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def next_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value; the last value is the smallest."""
    found, waiting = [0] * len(values), []
    for i, value in enumerate(values.tolist()):
        while waiting and waiting[-1][1] > value:
            found[waiting.pop()[0]] = i
        waiting.append((i, value))
    return np.array(found, np.int64)


def near_pairs(opened: list[str], group: np.ndarray, asks: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(u, v)`` of words one edit apart, in groups sorted by their open letters.

    ``asks`` marks the words that scan their group: those of the shorter length.
    ``last`` marks groups whose open letters end the word. A letter added to a
    run of equal letters fits in several groups; only the last of them reports it.
    """
    letters = np.frombuffer("".join(opened).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(o) for o in opened], np.int64)
    start = np.cumsum(size) - size
    shared = shared_letters(letters, start, size, group)
    jump = next_smaller(shared)
    bounds = np.append(np.flatnonzero(np.diff(group, prepend=group[0] - 1)), len(group))
    number = np.searchsorted(bounds, np.arange(len(group)), "right")

    query = np.flatnonzero(asks)
    end, own = bounds[number[query]], query
    row_at = np.cumsum(size[query] + 3) - size[query] - 3  # each query's matrix, one row for each depth
    matrix = np.full((int((size[query] + 3).sum()), 3), FAR, np.int8)
    matrix[row_at] = (FAR, 0, 1)
    word, depth = bounds[number[query] - 1], np.zeros(len(query), np.int64)
    found_u, found_v = [], []

    def differs(letter: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = (at >= 0) & (at < size[own])
        return np.where(inside, letters[start[own] + np.where(inside, at, 0)] != letter, FAR)

    while len(own):
        above, letter = matrix[row_at + depth], letters[start[word] + depth]
        less = np.minimum(above[:, 0] + differs(letter, depth - 1), above[:, 1] + 1)
        same = np.minimum(np.minimum(above[:, 1] + differs(letter, depth), above[:, 2] + 1), less + 1)
        same = np.where(depth < size[own], same, FAR)
        more = np.where(depth + 1 < size[own], np.minimum(above[:, 2] + differs(letter, depth + 1), same + 1), FAR)
        row = np.minimum(np.column_stack([less, same, more]), FAR)
        depth = depth + 1
        matrix[row_at + depth] = row

        done = depth == size[word]
        longer = size[word] > size[own]
        near = done & (np.where(longer, row[:, 0], row[:, 1]) < FAR) & (word != own)
        near &= ~longer | last[own] | (above[:, 1] > 0)
        found_u.append(own[near])
        found_v.append(word[near])

        # Go on in this word, or to the next one that does not share the prefix that failed.
        moves = done | (row.min(axis=1) >= FAR)
        limit = np.where(done & (row.min(axis=1) < FAR), np.iinfo(np.int64).max, depth)
        word = np.where(moves, word + 1, word)
        behind = moves & (shared[word] >= limit)
        while behind.any():
            word = np.where(behind, jump[word], word)
            behind &= shared[word] >= limit
        depth = np.where(moves, shared[word], depth)
        left = word < end
        own, end, row_at, word, depth = own[left], end[left], row_at[left], word[left], depth[left]
    return np.concatenate([*found_u, own]), np.concatenate([*found_v, own])


NEAR = "word string, n_near long, near_n long, near string"


def _near_words(table: pa.Table) -> pa.RecordBatch:
    """For each word of some whole groups: how many near words it has there, and the most frequent of them."""
    words, opened = table["word"].to_pylist(), table["open"].to_pylist()
    n, b, length = (table[c].to_numpy() for c in ("n", "b", "length"))
    size = np.array([len(w) for w in words])
    group = np.cumsum(np.array(table["new"]))
    u, v = near_pairs(opened, group, size == length, b == length)
    longer = size[v] > size[u]
    u, v = np.concatenate([u, v[longer]]), np.concatenate([v, u[longer]])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[v], -n[v], u))
    u, v = u[order], v[order]
    first = np.flatnonzero(np.diff(u, prepend=-1))
    count = np.diff(np.append(first, len(u)))
    near = [words[i] for i in v[first].tolist()]
    found = [[words[i] for i in u[first].tolist()], count, n[v[first]], near]
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(f, t) for f, t in zip(found, types)], ["word", "n_near", "near_n", "near"])


def _scan_groups(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[pa.RecordBatch]:
    """Cuts a task's sorted rows into runs of whole groups and finds near words in each run."""
    held, letters = [], 0

    def marked(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table["key"].chunk(0)
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:].to_numpy(zero_copy_only=False) != keys[:-1].to_numpy(zero_copy_only=False)
        return table.append_column("new", pa.array(new)), new

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        letters += int((batch["b"].to_numpy() - batch["a"].to_numpy() + 1).sum())
        if letters >= at_once:
            table, new = marked(held)
            cut = int(np.flatnonzero(new)[-1])
            if cut:
                yield _near_words(table.slice(0, cut))
                held = table.slice(cut).drop(["new"]).to_batches()
                letters = 0
    if held:
        yield _near_words(marked(held)[0])


def spelling_variants(runs: DataFrame, least_letters: int = 5, least_count: int = 3, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` of ``runs``.

    Words with fewer letters or occurrences take no part. ``n_near`` counts the
    words that differ by one inserted, deleted or replaced character. A word's
    ``form`` is the most frequent of them (of ties the smallest by code point)
    if it occurs at least twice as often, else null; ``root`` is where following
    forms ends. Null words are left out, repeated rows are occurrences, and
    an empty table gives an empty result.
    """
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))
    words = materialize(counts, "vocabulary")
    ship_package(runs.sparkSession)
    opened = F.expr("substring(word, a + 1, b - a + char_length(word) - length)").alias("open")
    groups = grouped_words(words, group_letters).select("*", opened).repartition("key").sortWithinPartitions("key", "open")
    near = groups.mapInArrow(partial(_scan_groups, at_once=group_letters), NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    formed = F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best.near")).alias("form")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed, (-F.col("best.less")).alias("near_n")
    )
    known = materialize(known, "near-words")

    # Counts double with each step, so that the longest chain has few steps; each round doubles the reach.
    links = materialize(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(links.join(ahead, "root", "left"), "forms")
        links = reached.select("word", F.coalesce("next", "root").alias("root"))
        if reached.where("next IS NOT NULL").isEmpty():
            break
    return known.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n")
    )
