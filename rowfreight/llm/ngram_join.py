"""Near-duplicate documents by a blocked sparse product of documents and word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. The documents' incidence matrix is cut into
tiles (a run of documents by a block of shingles), which are packed arrays, so
Spark moves few rows:

1. Each block counts in how many documents its shingles occur.
2. A document can only have a partner when at least ``threshold`` of its
   shingles occur elsewhere. The others are discarded here, which is nearly all.
3. Of the rest, documents that share one of their rarest shingles (as many as
   the sizes require of a linked pair) may be linked. These candidate groups
   are small; one that is larger than a block is compared block by block.
4. Within a group overlaps are accumulated row by row of the product. A
   document that has been linked to a component is not compared with the rest
   of that component, so groups of copies do not cost all their pairs.

Shingles are compared by hash: the shingle block and 32 more bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfreight.llm.components import connected_components
from rowfreight.llm.workers import frugal
from rowfreight.session import materialize, ship_package

WORDS = 5
BLOCK_TEXT = 8 << 20  # bytes of text whose shingles fill one block
TILE_TEXT = 8 << 20  # bytes of text in one run of documents
GROUP_ROWS = 8192  # documents compared in one task
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    """64-bit hashes of one task's words; 40 MB at most, since long words are not kept."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) > 250_000:
                self.clear()
            self[word] = value
        return value


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(WORDS, len(h))
    total = np.full(len(h) - span + 1, span, np.uint64)
    for i in range(span):
        total += h[i : len(h) - span + 1 + i] * FACTORS[i]
    return np.unique(_mix(total))


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a document of ``size`` must share with any linked partner."""
    return -(-percent * size // 100)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


TILES = "tile long, block int, docs binary, owners binary, grams binary, seen binary"
TILE_DOCS = 4096  # an owner, the document's place in its run, fits in two bytes


def _tile_rows(tile, block, docs, owners, grams, seen) -> pa.RecordBatch:
    columns = [pa.array(tile, pa.int64()), pa.array(block, pa.int32()), *map(_binary, (docs, owners, grams, seen))]
    return pa.record_batch(columns, ["tile", "block", "docs", "owners", "grams", "seen"])


def incidence_tiles(docs: DataFrame, blocks: int, id_col: str, text_col: str) -> DataFrame:
    """The incidence matrix in tiles; one tile of each run also lists its documents.

    Tiles without shingles are left out, and a tile's size follows from its
    shingles alone, so that the matrix grows in proportion to the texts.
    ``docs`` holds id, whether it is null, set size and set digest per document.
    """
    nothing = np.zeros(0, np.int64)

    def run(tile: int, ids: list[int | None], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        digest = [xxhash.xxh3_64_intdigest(s.tobytes(), len(s)) for s in sets]
        about = np.column_stack(
            [
                np.array([i or 0 for i in ids], np.int64),
                np.array([i is None for i in ids], np.int64),
                sizes,
                np.array(digest, np.uint64).view(np.int64),
            ]
        )
        grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
        block = ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        grams, owner, block = grams[order].astype(np.uint32), owner[order], block[order]
        used = np.union1d(block, [tile % blocks])
        ends = np.searchsorted(block, used[1:])
        listed = [about if b == tile % blocks else nothing for b in used.tolist()]
        return _tile_rows([tile] * len(used), used, listed, np.split(owner, ends), np.split(grams, ends), [nothing] * len(used))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        sets: list[np.ndarray] = []
        held, hashes = 0, WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                value = text.as_py()
                ids.append(doc_id)
                sets.append(shingles(value, hashes))
                held += len(value or "")
                if held >= TILE_TEXT or len(ids) >= TILE_DOCS:
                    yield run(tile, ids, sets)
                    tile, ids, sets, held = tile + 1, [], [], 0
        if ids:
            yield run(tile, ids, sets)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(frugal(tiles), TILES)


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block: keep the shingles that several documents hold, with their number (``seen``)."""
    tiles = [row for batch in batches for row in batch.to_pylist()]
    if not tiles:
        return
    grams = [np.frombuffer(t["grams"], np.uint32) for t in tiles]
    _, place, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    seen = np.split(count[place].astype(np.uint32), np.cumsum([len(g) for g in grams])[:-1])
    for tile, gram, times in zip(tiles, grams, seen):
        owner, shared = np.frombuffer(tile["owners"], np.uint16), times > 1
        docs = np.frombuffer(tile["docs"], np.int64)
        if shared.any() or len(docs):
            yield _tile_rows([tile["tile"]], [tile["block"]], [docs], [owner[shared]], [gram[shared]], [times[shared]])


def _candidates(percent: int):
    """Documents of one run that may have a partner, with their rarest shared shingles."""

    def select(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(np.frombuffer(r["docs"], np.int64).reshape(-1, 4) for r in rows if r["docs"])
        grams = [np.frombuffer(r["grams"], np.uint32).astype(np.int64) | r["block"] << 32 for r in rows]
        owner = [np.frombuffer(r["owners"], np.uint16) for r in rows]
        seen = np.concatenate([np.frombuffer(r["seen"], np.uint32) for r in rows])
        gram, owner = np.concatenate(grams), np.concatenate(owner)
        order = np.lexsort((gram, seen, owner))
        gram, shared = gram[order], np.bincount(owner, minlength=len(about))
        start, size = np.cumsum(shared) - shared, about[:, 2]
        least = least_overlap(size, percent)
        chosen = np.flatnonzero((size > 0) & (shared >= least))
        sets = [gram[start[i] : start[i] + shared[i]] for i in chosen]
        # Shingles that no other document holds come first in this order and can't be shared.
        rare = [s[: shared[i] - least[i] + 1] for i, s in zip(chosen, sets)]
        return pa.table(
            {
                "node": pa.array(about[chosen, 3]),
                "size": pa.array(size[chosen]),
                "grams": _binary(sets),
                "rare": pa.array(rare, pa.list_(pa.int64())),
            }
        )

    return select


def link_components(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the first one of its component under the links between ``sets``.

    One row of the product at a time: a document's overlaps with all documents
    that no component has taken yet.
    """
    total = len(sizes)
    lengths = np.array([len(s) for s in sets])
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    root, free = np.full(total, -1), np.ones(total, bool)

    def postings() -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(total), lengths)
        kept = free[owner]
        order = np.argsort(gram[kept], kind="stable")
        return owner[kept][order], np.concatenate([[0], np.cumsum(np.bincount(gram[kept], minlength=gram.max() + 1))])

    holders, at = postings()
    listed = total
    for first in np.argsort(-lengths / sizes, kind="stable"):
        if not free[first]:
            continue
        free[first], root[first], reached = False, first, [first]
        while reached:
            doc = reached.pop()
            left = int(free.sum())
            if not left:
                break
            if left < listed / 2:
                holders, at = postings()
                listed = left
            mine = gram[bounds[doc] : bounds[doc + 1]]
            begin, count = at[mine], at[mine + 1] - at[mine]
            spread = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap = np.bincount(holders[spread], minlength=total)
            linked = np.flatnonzero(free & (100 * overlap >= percent * (sizes + sizes[doc] - overlap)) & (overlap > 0))
            free[linked], root[linked] = False, first
            reached += linked.tolist()
    return root


def near_copies(
    docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP_ROWS
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included. Documents without words are linked with nothing, and so keep
    their own id; equal sets are always linked. Null ids never name a
    component that has another id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text_bytes = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    blocks = max(16, -(-text_bytes // BLOCK_TEXT))
    tiles = incidence_tiles(docs, blocks, id_col, text_col)
    shared = materialize(tiles.repartitionById(blocks, F.col("block")).mapInArrow(frugal(_shared_grams), TILES), "shared-grams")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["docs"].to_pylist():
                about = np.frombuffer(data, np.int64).reshape(-1, 4)
                ids = pa.array(about[:, 0], mask=about[:, 1] == 1)
                yield pa.record_batch([ids, pa.array(about[:, 2]), pa.array(about[:, 3])], ["doc_id", "n_shingles", "node"])

    members = shared.where("octet_length(docs) > 0").select("docs")
    members = members.mapInArrow(listed, "doc_id long, n_shingles long, node long")

    may_link = shared.groupBy("tile").applyInArrow(
        _candidates(percent), "node long, size long, grams binary, rare array<long>"
    )
    # Documents with equal sets are one node from here on.
    may_link = materialize(may_link, "may-link").dropDuplicates(["node"])
    may_link = materialize(may_link, "link-nodes")
    by_gram = may_link.select("node", F.explode("rare").alias("gram"))
    first = by_gram.groupBy("gram").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    groups = connected_components(by_gram.join(materialize(first, "hubs"), "gram").select(F.col("node").alias("a"), "b"))

    # A group beyond one task's rows is cut into parts, and every two parts meet in a task.
    groups = materialize(groups, "groups")
    parts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(group_rows)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = groups.join(materialize(parts, "group-parts"), "component").select("node", "component", "parts", part.alias("part"))
    placed = placed.select("*", other.alias("other")).where("parts = 1 OR part <> other")
    placed = placed.select("node", "component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def link(table: pa.Table) -> pa.Table:
        node, sizes = table["node"].to_numpy(), table["size"].to_numpy()
        sets = [np.frombuffer(g, np.int64) for g in table["grams"].to_pylist()]
        root = link_components(sizes, sets, percent)
        moved = root != np.arange(len(root))
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    links = placed.join(may_link, "node").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
    labels = connected_components(materialize(links, "links"))
    rows = members.join(materialize(labels, "labels"), "node", "left")
    rows = materialize(rows.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("set")), "members")
    smallest = rows.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    smallest = materialize(smallest.where("n > 1").select("set", "least"), "components")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id"))
    return rows.join(smallest, "set", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of each component the one with the smallest id.

    Rows are told apart by their place, not by id: of rows with the same id, those
    with other texts are judged each for itself, and of near copies one stays. Rows
    with a null id always stay.
    """
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = materialize(numbered, "numbered-documents")
    texts = numbered.select("row", F.col("doc")[text_col].alias("text"))
    found = near_copies(texts, percent, "row", "text").where("doc_id <> component_id")
    linked = materialize(found.select(F.col("doc_id").alias("row"), "component_id"), "near-copies")
    firsts = linked.select(F.col("component_id").alias("row"), "component_id").distinct()
    ids = numbered.select("row", F.col("doc")[id_col].alias("id")).where("id IS NOT NULL")
    members = materialize(linked.unionByName(firsts).join(ids, "row"), "near-copy-ids")
    kept = members.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first")).select("first.row")
    dropped = members.select("row").join(kept, "row", "left_anti")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
