"""Nearest neighbours by inner product from low-dimensional stable projections.

Vectors are given one more component so that the largest inner product is the
smallest distance, and are projected on eight random Gaussian directions. A
projected distance then follows the true one with a chi-square law. Each block
of rows indexes its projections in a kd-tree. A query takes the tree's leaves
in order of projected distance and verifies their rows on the original
vectors, until the chi-square test says that a row as near as its current last
neighbour would, with probability ``certainty``, have been met already.

Rows and queries are both dealt over blocks of bounded size, and every block of
queries meets every block of rows, so nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.session import ship_package

DIRECTIONS = 8
LEAF_ROWS = 256
ROW_BLOCK = 1 << 16
QUERY_BLOCK = 1 << 14


def chi_square_cdf(x: np.ndarray) -> np.ndarray:
    """Chi-square distribution function for ``DIRECTIONS`` (an even number) degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=np.float64) / 2, 700.0)
    terms = sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))
    return 1.0 - np.exp(-half) * terms


def kd_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest direction."""
    open_nodes, leaves = [np.arange(len(points))], []
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        part = points[rows]
        axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        middle = len(rows) // 2
        order = np.argpartition(part[:, axis], middle)
        open_nodes += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products, summed in the same order for equal vectors."""
    return np.add.reduce(np.ascontiguousarray(a * b), axis=1)


def search_block(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    certainty: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query_id, vec_id, score`` of each query's best ``k`` rows found in one block."""
    squares = (vectors * vectors).sum(axis=1)
    bound = squares.max()
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
    points = vectors @ directions[:-1] + np.sqrt(np.maximum(bound - squares, 0))[:, None] * directions[-1]
    leaves = kd_leaves(points)
    low = np.array([points[r].min(axis=0) for r in leaves])
    high = np.array([points[r].max(axis=0) for r in leaves])
    at = queries @ directions[:-1]
    reach = np.zeros((len(queries), len(leaves)))
    for d in range(DIRECTIONS):
        gap = np.maximum(np.maximum(low[None, :, d] - at[:, None, d], at[:, None, d] - high[None, :, d]), 0)
        reach += gap * gap
    visits = np.argsort(reach, axis=1, kind="stable")
    length = (queries * queries).sum(axis=1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = visits[active, step]
        last = scores[active, -1]
        # Distance to the last neighbour so far, in the space with the added component.
        distance = np.where(np.isfinite(last), np.maximum(length[active] + bound - 2 * last, 1e-12), np.inf)
        done = chi_square_cdf(reach[active, leaf] / distance) >= certainty
        active, leaf = active[~done], leaf[~done]
        if not len(active):
            break
        order = np.argsort(leaf, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            rows, who = leaves[leaf[some[0]]], active[some]
            rough = queries[who] @ vectors[rows].T
            slack = 1e-9 * (1 + np.abs(rough).max())
            near = (rough >= scores[who, -1:] - slack) & (ids[rows][None, :] != query_ids[who][:, None])
            q, r = np.nonzero(near)
            if not len(q):
                continue
            exact = _exact(queries[who[q]], vectors[rows[r]])
            owner = np.concatenate([np.repeat(np.arange(len(who)), k), q])
            score = np.concatenate([scores[who].ravel(), exact])
            vec = np.concatenate([found[who].ravel(), ids[rows[r]]])
            best = np.lexsort((vec, -score, owner))
            owner = owner[best]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            best = best[rank < k]
            scores[who], found[who] = score[best].reshape(-1, k), vec[best].reshape(-1, k)
    held = np.isfinite(scores)
    return np.repeat(query_ids, held.sum(axis=1)), found[held], scores[held]


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    certainty: float = 0.97,
    seed: int = 17,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    row_block: int = ROW_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest other rows.

    Nearness is the inner product in double precision, ties go to the smaller
    id. Rows whose id or vector is null, or whose vector is all zero or holds
    a null or non-finite component, take no part; vectors of another length
    than the query's are not compared with it. A query with fewer candidates
    gets them all, and empty tables give an empty result. A query id that
    repeats is one query, with the smallest of its vectors; repeated candidates
    are each found.
    """
    vector = F.col(vector_col).cast("array<double>")

    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where("id IS NOT NULL")
        return df.where(sound & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))

    rows = usable(rows)
    queries = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    # Blocks follow from row counts alone; small tables still use every core.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks = max(1, -(-n_rows // row_block), min(cores, n_rows // 4096))
    query_blocks = max(1, -(-n_queries // query_block))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return df.select("id", "vector", "length", block.alias(own)).select("*", every.alias(other))

    keys = ["length", "row_block", "query_block"]

    def matrix(table: pa.Table) -> np.ndarray:
        values = table["vector"].combine_chunks()
        return values.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if left.num_rows and right.num_rows:
            out = search_block(
                left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right), k, certainty, seed
            )
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, out))))

    ship_package(rows.sparkSession)
    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
