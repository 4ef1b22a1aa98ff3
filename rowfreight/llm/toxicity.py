"""Toxicity by a chain of linear classifiers over whole texts.

Categories are predicted one after another. Each model is a logistic
regression on hashed words, and from the second category on it also sees the
log-odds of the earlier ones. Those inputs are made out of fold while
training: a document's earlier predictions come from models that never saw
it, so that later models learn how far to trust them.

Only the training rows are bounded (``max_rows``, taken by a seeded hash of
the id), and one task fits the chain on them; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfreight.llm.workers import frugal
from rowfreight.session import ship_package

FEATURES = 1 << 18
BREAKS = r"[^\p{L}\p{N}]+"
# Of 2^18 unrelated words, one in all would seem to be related this strongly (chi-square, one degree).
LEAST_EVIDENCE = 23.0


def hashed_words(text: Column) -> Column:
    """The distinct words of a text as hashed feature numbers."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS)
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(FEATURES))))


def _log_odds(features: np.ndarray, row: np.ndarray, rows: int, earlier: np.ndarray, model: np.ndarray) -> np.ndarray:
    """``model``: the words' weights, then one weight per earlier category, then the constant."""
    words = np.bincount(row, weights=model[features], minlength=rows)
    return words + earlier @ model[FEATURES:-1] + model[-1]


def related_words(features: np.ndarray, truth: np.ndarray, share: float) -> np.ndarray:
    """Which words occur with the category more or less often than chance explains (G-test).

    Labels hold errors, and a model that may use every rare word learns them.
    """
    seen = np.bincount(features, minlength=FEATURES).astype(np.float64)
    yes = np.bincount(features, weights=truth, minlength=FEATURES)
    evidence = np.zeros(FEATURES)
    for count, part in ((yes, share), (seen - yes, 1 - share)):
        evidence += 2 * count * np.log(np.where(count > 0, count / np.maximum(seen * part, 1e-9), 1))
    return evidence >= LEAST_EVIDENCE


def fit_linear(
    features: np.ndarray, row: np.ndarray, earlier: np.ndarray, truth: np.ndarray, penalty: float = 0.05, steps: int = 200
) -> np.ndarray:
    """Weights of a logistic regression on the words related to the category.

    Plain gradient steps scaled per weight by its past gradients. A category
    with one class only gets a constant far on that side.
    """
    rows, model = len(truth), np.zeros(FEATURES + earlier.shape[1] + 1)
    positive = truth.sum()
    if not rows or positive in (0, rows):
        model[-1] = 10.0 if rows and positive else -10.0
        return model
    kept = related_words(features, truth[row], positive / rows)[features]
    features, row = features[kept], row[kept]
    past = np.full(len(model), 1e-8)
    for _ in range(steps):
        odds = _log_odds(features, row, rows, earlier, model)
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - truth
        slope = np.concatenate(
            [np.bincount(features, weights=error[row], minlength=FEATURES), earlier.T @ error, [error.sum()]]
        )
        slope[:-1] += penalty * model[:-1]
        past += slope * slope
        model -= 0.3 * slope / np.sqrt(past)
    return model


def fit_chain(features: np.ndarray, row: np.ndarray, truth: np.ndarray, fold: np.ndarray, folds: int) -> np.ndarray:
    """One model per column of ``truth`` (1, 0 or not a number), padded to the same length."""
    rows, categories = truth.shape
    earlier, models = np.zeros((rows, 0)), np.zeros((categories, FEATURES + categories))

    def fit(chosen: np.ndarray, labels: np.ndarray) -> np.ndarray:
        number = np.cumsum(chosen) - 1
        kept = chosen[row]
        return fit_linear(features[kept], number[row[kept]], earlier[chosen], labels[chosen])

    for n in range(categories):
        labels = truth[:, n]
        known = ~np.isnan(labels)
        model = fit(known, labels)
        models[n, : FEATURES + n], models[n, -1] = model[:-1], model[-1]
        if n + 1 < categories:
            held_out = np.zeros(rows)
            for f in range(folds):
                part = _log_odds(features, row, rows, earlier, fit(known & (fold != f), labels))
                held_out = np.where(fold == f, part, held_out)
            earlier = np.column_stack([earlier, np.clip(held_out, -10, 10)])
    return models


def _ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows, and the row of each."""
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), sizes)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    folds: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """Fit one model per category on documents that ``labels`` covers (1, 0 or null).

    Labels without an id are not used. Without labelled rows every
    probability is near 0.
    """
    chosen = labels.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("truth")
    )
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), "id"), "id", "truth").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(folds)).cast("int")
    rows = rows.select("id", hashed_words(F.col("text")).alias("words"), "truth", fold.alias("fold"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("id").combine_chunks()
            features, row = _ragged(table["words"].chunk(0))
            truth = np.array(table["truth"].to_pylist(), dtype=np.float64)
            models = fit_chain(features, row, truth, table["fold"].to_numpy(), folds)
            yield pa.record_batch([pa.array([models.astype("<f4").tobytes()], pa.binary())], ["models"])

    ship_package(docs.sparkSession)
    found = rows.repartition(1).mapInArrow(frugal(fit), "models binary").collect()
    width = FEATURES + len(categories)
    if not found:
        models = np.zeros((len(categories), width), dtype=np.float32)
        models[:, -1] = -10
        return models
    return np.frombuffer(bytes(found[0][0]), "<f4").reshape(-1, width)


def score_documents(
    docs: DataFrame, models: np.ndarray, categories: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """``docs`` with one probability column ``p_<category>`` for each category.

    Whole texts are scored; a null or empty text has no words and gets the
    models' constant; repeated rows are each scored. Columns of ``docs`` with
    the new names are replaced.
    """
    names = [f"p_{c}" for c in categories]
    cols = [c for c in docs.columns if c not in names]
    shared = docs.sparkSession.sparkContext.broadcast(models)  # categories x 2^18 floats, whatever the corpus

    @F.arrow_udf("array<double>")
    def probabilities(words: pa.Array) -> pa.Array:
        features, row = _ragged(words)
        earlier = np.zeros((len(words), 0))
        for n, model in enumerate(shared.value.astype(np.float64)):
            used = np.append(model[: FEATURES + n], model[-1])
            odds = _log_odds(features, row, len(words), earlier, used)
            earlier = np.column_stack([earlier, np.clip(odds, -10, 10)])
        flat = 1 / (1 + np.exp(-earlier))
        return pa.array(list(flat), pa.list_(pa.float64()))

    ship_package(docs.sparkSession)
    scored = docs.select(F.struct(*cols).alias("doc"), probabilities(hashed_words(F.col(text_col))).alias("p"))
    return scored.select("doc.*", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])
