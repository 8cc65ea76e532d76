"""A quality classifier whose score is a sum of table entries, one for each property of a text and some pairs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes counted together, each as a share of all bytes.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"-()",
    "shout": b"!?",
    "bar": b"|/\\_~<>[]{}",
    "symbol": b"#$%&*+=@^`",
    "non_ascii": bytes(range(128, 256)),
}
_MEMBERS = np.array([[b in members for members in CLASSES.values()] for b in range(256)], float)
FEATURES = [*CLASSES, "log_bytes", "bytes_per_word", "words_per_line", "new_words", "new_lines", "commonest_word"]


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` for each text, all finite; NULL counts as empty."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        words, lines = raw.lower().split(), raw.split(b"\n")
        size, n = max(len(raw), 1), max(len(words), 1)
        counts = Counter(words)
        out[i, : len(CLASSES)] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _MEMBERS / size
        out[i, len(CLASSES) :] = np.log(size), size / n, n / len(lines), len(counts) / n, len(set(lines)) / len(lines), max(counts.values(), default=0) / n
    return out


@dataclass
class AdditiveModel:
    """Bin edges for each feature, a table for each feature, and a table for each listed pair of features."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = _bins(features, self.edges)
        total = np.full(len(features), self.bias)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(edges)]


def _split(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, h = gradient.cumsum(), weight.cumsum()
    gain = g**2 / (h + penalty) + (g[-1] - g) ** 2 / (h[-1] - h + penalty) - g[-1] ** 2 / (h[-1] + penalty)
    at = int(gain[:-1].argmax()) if len(g) > 1 else 0
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, penalty: float, depth: int = 2) -> np.ndarray:
    """Leaf values of a shallow tree over a row of bins."""
    if depth and len(gradient) > 1:
        gain, at = _split(gradient, weight, penalty)
        if gain > 1e-9:
            return np.concatenate([_tree(gradient[:at], weight[:at], penalty, depth - 1), _tree(gradient[at:], weight[at:], penalty, depth - 1)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + penalty))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts one feature and then, in each half, the other."""
    best = (-1.0, np.zeros_like(gradient))
    for turn in (False, True):
        g, h = (gradient.T, weight.T) if turn else (gradient, weight)
        _, at = _split(g.sum(1), h.sum(1), penalty)
        leaves = np.vstack([np.tile(_tree(x.sum(0), y.sum(0), penalty, 1), (len(x), 1)) for x, y in ((g[:at], h[:at]), (g[at:], h[at:])) if len(x)])
        gain = float((leaves * g).sum())
        best = max(best, (gain, leaves.T if turn else leaves), key=lambda b: b[0])
    return best


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 150, pairs: int = 6, rate: float = 0.2, penalty: float = 5.0) -> AdditiveModel:
    """Cyclic boosting: each round gives every feature in turn, then every chosen pair, a shallow tree on what is left.

    The pairs are those whose first tree gains most once the single features are fitted.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T] if len(labels) else [np.zeros(0)] * features.shape[1]
    binned, sizes = _bins(features, edges), [len(e) + 1 for e in edges]
    mean = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(n) for n in sizes], {})
    total = np.full(len(labels), model.bias)

    def residuals(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for i, cells in enumerate(binned):
            step = rate * _tree(*residuals(cells, sizes[i]), penalty)
            model.tables[i] += step
            total += step[cells]
    cells = {(i, j): binned[i] * sizes[j] + binned[j] for i in range(len(sizes)) for j in range(i)}
    tree = lambda ij: _pair_tree(*(x.reshape(sizes[ij[0]], sizes[ij[1]]) for x in residuals(cells[ij], sizes[ij[0]] * sizes[ij[1]])), penalty)
    chosen = sorted(cells, key=lambda ij: -tree(ij)[0])[:pairs]
    model.pairs.update({ij: np.zeros((sizes[ij[0]], sizes[ij[1]])) for ij in chosen})
    for _ in range(rounds // 3):
        for ij in chosen:
            step = rate * tree(ij)[1]
            model.pairs[ij] += step
            total += step.ravel()[cells[ij]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", max_rows: int = 50_000) -> AdditiveModel:
    """Learns from the labelled documents where ``training``, a condition on the labels table, holds.

    At most about ``max_rows`` labels are used, chosen by a hash of the id; NULL ids and labels are left out.
    Only the features of the labelled texts reach the driver.  Without labels every text scores 0.5.
    """
    known = labels.where(training & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("double").alias("label"))
    share = max_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    features = F.pandas_udf(lambda texts: pd.Series(list(text_features(texts.tolist()))), "array<double>")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(known), "id").select(features("text").alias("features"), "label").toPandas()
    return fit_additive(np.array(rows.features.tolist(), float).reshape(-1, len(FEATURES)), rows.label.to_numpy(float))


def quality_score(model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function that gives each text its probability of good quality."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts.tolist())))

    return score


def _training() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all ``documents``; one in five labels is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    score = quality_score(fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), _training()))
    return docs.select("doc_id", F.coalesce(~_training(), F.lit(False)).alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    return docs.where(quality_score(fit_quality(docs, labels, _training()))(F.col("text")) >= threshold)
