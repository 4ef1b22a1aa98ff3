"""Phrases whose words occur together more often than their parts suggest.

Phrases are counted length by length, so that a phrase is only counted where
both phrases one word shorter inside it were frequent. That is looked up in a
bitmap of fixed size, which at worst lets rare phrases through to be counted.

Each task counts in a HAT-trie: shallow nodes over the ids of a phrase's first
words, with hash tables below them that burst into a further node when they
grow too large. When the trie's memory is used up, its largest subtrees
leave as sorted runs, and the runs of one partition of prefixes are merged in
a later task. A prefix that holds a large share of the corpus is dealt to
partitions by the whole phrase.

A word's id is a hash of its language and spelling. All distinct words are
checked for equal ids; should two ever meet, another seed is taken.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.llm.bitmaps import SLOTS, number_set
from rowfreight.session import materialize, ship_package

PIECE_ENDS = ".,;:!?\n\v\f\r"
# Every piece ends with a full stop after this, and words are parted by spaces.
PLAIN = bytes.maketrans(
    (PIECE_ENDS + "\t" + ascii_uppercase).encode(), ("." * len(PIECE_ENDS) + " " + ascii_lowercase).encode()
)
STOP = b"."

HEAVY = 1024  # a prefix with more than this part of all words is dealt by the whole phrase
BURST = 1 << 15  # phrases in one hash table
ROOM = 700_000  # phrases in one task's trie
WORDS_AT_ONCE = 1 << 18
PARTITION_BYTES = 4 << 20  # of text whose phrases are merged in one task


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, and a full stop after each piece."""
    return (text or b"").translate(PLAIN).replace(STOP, b" . ").split()


class WordIds(dict):
    """Ids of one language's words; the stop between pieces is 0. Long words are not kept."""

    def __init__(self, lang: str, seed: int):
        super().__init__({STOP: 0})
        self._seed = xxhash.xxh64_intdigest(lang, seed)

    def __missing__(self, word: bytes) -> int:
        value = (xxhash.xxh64_intdigest(word, self._seed) | 1) - (1 << 63)
        if len(word) <= 64:
            if len(self) > 200_000:
                self.clear()
                self[STOP] = 0
            self[word] = value
        return value


def digest(phrases: np.ndarray) -> np.ndarray:
    """One number for each phrase (a column of ids); a single word's is its id."""
    total = phrases[0].view(np.uint64)
    for ids in phrases[1:]:
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids.view(np.uint64)
        total ^= total >> np.uint64(32)
    return total.view(np.int64)


class PhraseTrie:
    """Counts of phrases, each stored under the leading bytes of its prefix's number."""

    def __init__(self, depth: int = 0):
        self._depth = depth
        self._below: dict[int, Counter | PhraseTrie] = defaultdict(Counter)

    def __len__(self) -> int:
        return sum(map(len, self._below.values()))

    def add(self, prefix: np.ndarray, phrases: np.ndarray, times: np.ndarray | None = None) -> None:
        """``phrases`` has one row of ids for each phrase; without ``times`` each counts once."""
        branch = (prefix.view(np.uint64) >> np.uint64(56 - 8 * self._depth)).astype(np.uint8)
        order = np.argsort(branch, kind="stable")
        branch, prefix, phrases = branch[order], prefix[order], np.ascontiguousarray(phrases[order])
        first = np.flatnonzero(np.diff(branch, prepend=-1))
        names = phrases.view(f"V{phrases.shape[1] * 8}").ravel()
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(branch)]):
            below = self._below[int(branch[a])]
            if isinstance(below, PhraseTrie):
                below.add(prefix[a:b], phrases[a:b], None if times is None else times[order[a:b]])
            elif times is None:
                below.update(names[a:b].tolist())
            else:
                below.update(dict(zip(names[a:b].tolist(), times[order[a:b]].tolist())))

    def burst(self, prefix_of, words: int) -> None:
        """Turn hash tables that have grown too large into nodes."""
        for branch, below in self._below.items():
            if isinstance(below, PhraseTrie):
                below.burst(prefix_of, words)
            elif len(below) > BURST and self._depth < 3:
                phrases, times = as_arrays(below, words)
                self._below[branch] = node = PhraseTrie(self._depth + 1)
                node.add(prefix_of(phrases.T), phrases, times)

    def take_largest(self, room: int) -> Iterator[dict[bytes, int]]:
        """Remove whole subtrees, the largest first, until ``room`` phrases are left."""
        held = len(self)
        for branch in sorted(self._below, key=lambda b: -len(self._below[b])):
            if held <= room:
                break
            below = self._below.pop(branch)
            held -= len(below)
            yield from below.take_largest(-1) if isinstance(below, PhraseTrie) else [below]


def as_arrays(counts: dict[bytes, int], words: int) -> tuple[np.ndarray, np.ndarray]:
    phrases = np.frombuffer(b"".join(counts), np.int64).reshape(-1, words)
    return phrases, np.fromiter(counts.values(), np.int64, len(counts))


def merged(phrases: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases (columns of ids) in order, with the sum of their counts."""
    order = np.lexsort(phrases[::-1])
    phrases, times = phrases[:, order], times[order]
    new = np.ones(len(order), bool)
    new[1:] = (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return phrases[:, first], np.add.reduceat(times, first)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes | None]]:
    for batch in batches:
        yield from zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()))


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``lang, word, id, n`` for each distinct word of ``docs`` (``lang, text``)."""

    def tallied(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(STOP, None)
            ids = WordIds(lang, seed)
            spelt = list(words)
            for a in range(0, len(spelt), 50_000):
                part = spelt[a : a + 50_000]
                columns = [[lang] * len(part), part, [ids[w] for w in part], [words[w] for w in part]]
                types = (pa.string(), pa.binary(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "word", "id", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for lang, text in _texts(batches):
            counts[lang].update(tokens(text.as_py()))
            if sum(map(len, counts.values())) > ROOM:
                yield from tallied(counts)
                counts = defaultdict(Counter)
        yield from tallied(counts)

    found = docs.mapInArrow(tally, "lang string, word binary, id long, n long")
    return found.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def frequent_table(counts: DataFrame) -> np.ndarray:
    """A bitmap of ``SLOTS`` bits with one bit for the digest of each row."""
    table = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for part in number_set(counts, "digest").collect():
        table[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return table.ravel()


def count_phrases(
    docs: DataFrame, words: int, seed: int, least: int, frequent: Broadcast, heavy: np.ndarray, partitions: int
) -> DataFrame:
    """``ids, digest, n`` for each phrase of ``words`` words that occurs ``least`` times.

    ``frequent`` and ``heavy`` tell of the phrases one word shorter which may be
    frequent, and which hold so large a share that their longer ones are spread.
    """

    def prefix_of(phrases: np.ndarray) -> np.ndarray:
        prefix = digest(phrases[:-1])
        spread = np.isin(prefix, heavy)
        prefix = np.where(spread, digest(phrases), prefix)
        return digest(np.stack([prefix, prefix]))  # evenly spread over all leading bytes

    def run(counts: dict[bytes, int]) -> pa.RecordBatch:
        phrases, times = as_arrays(counts, words)
        part = ((prefix_of(phrases.T).view(np.uint64) >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int32)
        order = np.lexsort([*phrases.T[::-1], part])
        part, phrases, times = part[order], phrases[order], times[order].astype(np.uint32)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*first[1:].tolist(), len(part)]
        cut = list(zip(first.tolist(), ends))
        return pa.record_batch(
            [
                pa.array(part[first]),
                pa.array([phrases[a:b].T.tobytes() for a, b in cut], pa.binary()),
                pa.array([times[a:b].tobytes() for a, b in cut], pa.binary()),
            ],
            ["part", "phrases", "times"],
        )

    def count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, trie, known, held, size = frequent.value, PhraseTrie(), {}, [], 0

        def add() -> None:
            ids = np.concatenate(held)
            shorter = digest(np.stack([ids[i : len(ids) - words + 2 + i] for i in range(words - 1)]))
            slot = shorter & (SLOTS - 1)
            good = (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
            whole = np.convolve(ids == 0, np.ones(words, int), "valid") == 0
            at = np.flatnonzero(good[:-1] & good[1:] & whole)
            if len(at):
                phrases = np.stack([ids[at + i] for i in range(words)])
                trie.add(prefix_of(phrases), phrases.T)
                trie.burst(prefix_of, words)

        for lang, text in _texts(batches):
            if lang not in known:
                known[lang] = WordIds(lang, seed)
            spelt = tokens(text.as_py())
            held.append(np.fromiter(map(known[lang].__getitem__, spelt), np.int64, len(spelt)))
            held.append(np.zeros(words, np.int64))
            size += len(spelt)
            if size >= WORDS_AT_ONCE:
                add()
                held, size = [], 0
                if len(trie) > ROOM:
                    yield from map(run, trie.take_largest(ROOM // 2))
        if held:
            add()
        yield from map(run, trie.take_largest(-1))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b["phrases"].to_pylist(), b["times"].to_pylist())]
        if not rows:
            return
        phrases = np.concatenate([np.frombuffer(p, np.int64).reshape(words, -1) for p, _ in rows], axis=1)
        phrases, times = merged(phrases, np.concatenate([np.frombuffer(t, np.uint32) for _, t in rows]).astype(np.int64))
        phrases, times = phrases[:, times >= least], times[times >= least]
        ids = pa.array(list(phrases.T), pa.list_(pa.int64()))
        yield pa.record_batch([ids, pa.array(digest(phrases)), pa.array(times)], ["ids", "digest", "n"])

    runs = docs.mapInArrow(count_task, "part int, phrases binary, times binary")
    return runs.repartitionById(partitions, F.col("part")).mapInArrow(merge, "ids array<long>, digest long, n long")


def _scored(phrases: DataFrame, words: int, shorter: dict[int, DataFrame]) -> DataFrame:
    """``ids, a, l, r, score`` by the cut with the lowest score."""
    out = phrases.select("ids", F.col("n").alias("a"))
    cuts = []
    for cut in range(1, words):
        for side, first, size in (("l", 1, cut), ("r", cut + 1, words - cut)):
            part = shorter[size].select(F.col("ids").alias(f"{side}{cut}_ids"), F.col("n").alias(f"{side}{cut}"))
            out = out.join(part, F.slice("ids", first, size) == F.col(f"{side}{cut}_ids")).drop(f"{side}{cut}_ids")
        a, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", f"l{cut}", f"r{cut}"))
        out = out.withColumn(f"_top{cut}", (a * a * F.lit(1_000_000)).cast("decimal(38,0)"))
        out = out.withColumn(f"_low{cut}", (left * right).cast("decimal(38,0)"))
        score = F.expr(f"_top{cut} div _low{cut}").cast("long").alias("score")
        cuts.append(F.struct(score, F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    return out.select("ids", "a", F.array_min(F.array(*cuts)).alias("best")).select("ids", "a", "best.l", "best.r", "best.score")


def _spelt(phrases: DataFrame, words: int, names: DataFrame) -> DataFrame:
    """``phrases`` with ``lang`` and ``phrase`` in place of ``ids``."""
    for i in range(words):
        name = names.select(F.col("id").alias(f"id{i}"), F.col("word").alias(f"word{i}"), F.col("lang").alias(f"lang{i}"))
        phrases = phrases.join(name, F.get("ids", F.lit(i)) == F.col(f"id{i}"))
    phrase = F.concat_ws(" ", *[F.col(f"word{i}") for i in range(words)])
    return phrases.select(F.col("lang0").alias("lang"), phrase.alias("phrase"), "a", "l", "r", "score")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to ``longest`` words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut at which they
    explain it best, ``n`` all words. The score is a million times a*a/(l*r),
    rounded down. A phrase of which a longer frequent one makes up half is left
    out. Ties go to the larger ``a``, then to the phrase first in byte order.
    A null language is ``und``, a null text is empty, repeated rows count each
    time, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    for seed in count(17):
        words = materialize(count_words(docs, seed), "words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            break
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    every, size = words.agg(F.sum("n"), F.sum(F.col("n") * (F.octet_length("word") + 1))).first()
    partitions = max(16, (size or 0) // PARTITION_BYTES)

    names = words.where(F.col("n") >= least)
    counted = {1: names.select(F.array("id").alias("ids"), F.col("id").alias("digest"), "n")}
    for length in range(2, longest + 1):
        shorter = counted[length - 1]
        heavy = shorter.where(F.col("n") > F.lit((every or 0) // HEAVY)).select("digest").collect()  # at most HEAVY
        heavy = np.array([r.digest for r in heavy], np.int64)
        frequent = context.broadcast(frequent_table(shorter))
        found = count_phrases(docs, length, seed, least, frequent, heavy, partitions)
        counted[length] = materialize(found, "phrases")

    parts = []
    for length in range(2, longest + 1):
        scored = _scored(counted[length], length, counted)
        if length < longest:
            inner = F.explode(F.array(F.slice("ids", 1, length), F.slice("ids", 2, length))).alias("ids")
            longer = counted[length + 1].select(inner, "n").groupBy("ids").agg(F.max("n").alias("longer"))
            scored = scored.join(longer, "ids", "left").where("longer IS NULL OR 100 * longer < 50 * a")
        parts.append(_spelt(scored, length, names.withColumn("word", F.col("word").cast("string"))))
    phrases = materialize(reduce(DataFrame.unionByName, [p.select("lang", "phrase", "a", "l", "r", "score") for p in parts]), "scored")

    # Each share of a language is cut to the top first, so that no task sorts all its phrases.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    inside = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best)))
    ranked = inside.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    ranked = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
