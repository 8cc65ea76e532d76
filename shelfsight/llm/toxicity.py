"""Toxicity scores from weak supervision.

Many weak voters, each a short lexicon or a pattern, look for abuse in a sample of texts.  A generative
model of their votes estimates how often each one is right and which ones repeat each other, and gives
every text a probability of being toxic.  A linear classifier over words learns from these
probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.texts import text_slices

#: English words of abuse, for the voters that need no labels.
INSULTS = (
    "bastard", "clown", "crap", "disgusting", "dumb", "filth", "fool", "garbage", "idiot", "imbecile", "jerk",
    "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
_INSULT = "|".join(INSULTS)
#: Patterns that may go with abuse; the label model finds out whether they do.
PATTERNS = tuple(re.compile(p) for p in (
    rf"(?i)\byou(?:'re| are)?\W+(?:\w+\W+){{0,2}}(?:{_INSULT})\b",  # an insult addressed to the reader
    r"(?:\b[A-Z]{3,}\b\W+){3}",  # three shouted words
    r"[!?]{3,}",  # repeated marks
    r"\b[A-Za-z]+\*+[A-Za-z]+\b",  # a word masked with stars
))
LEXICONS = 8
STARTS = (4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str) -> set[str]:
    """The distinct lower-case words of a text, the starts of longer ones, marked by a hyphen, and by two where several words share it."""
    words = set(_WORD.findall(text.lower()))
    terms = set(words)
    for n in STARTS:
        once = set()
        for start in [w[:n] for w in words if len(w) > n]:
            terms.add(start + ("--" if start in once else "-"))
            once.add(start)
    return terms


def lexicon_of(term: str) -> int:
    """The learned lexicon that holds a term; terms with the same start share one."""
    return zlib.crc32(term[:3].encode()) % LEXICONS


@dataclass
class ToxicityModel:
    """A weight for each term of the lexicons, added to ``bias``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        found = text_terms(text) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[t] for t in sorted(found)))))


def votes(text: str, terms: set[str]) -> list[bool]:
    """Each voter's vote: the insults, the learned lexicons, then the patterns."""
    hit = {lexicon_of(t) for t in terms}
    words = set(_WORD.findall(text.lower()))
    return [not words.isdisjoint(INSULTS), *(i in hit for i in range(LEXICONS)), *(p.search(text) is not None for p in PATTERNS)]


def _dependence(joint: np.ndarray) -> np.ndarray:
    """How much each two voters tell about each other within a class, from ``joint[a, b, vote a, vote b]``."""
    total = joint.sum((2, 3), keepdims=True)
    share = joint / total
    expected = share.sum(3, keepdims=True) * share.sum(2, keepdims=True)
    return (total * share * np.log(share / expected)).sum((2, 3))


def _dependence_tree(dependence: np.ndarray) -> np.ndarray:
    """Each voter's parent in the tree of greatest total dependence; the first voter is its own."""
    parents = np.zeros(len(dependence), int)
    best, outside = dependence[0].copy(), set(range(1, len(dependence)))
    while outside:
        a = max(outside, key=lambda i: best[i])
        outside.remove(a)
        closer = [i for i in outside if dependence[a, i] > best[i]]
        best[closer], parents[closer] = dependence[a, closer], a
    return parents


def label_probabilities(voted: np.ndarray, prior: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of the positive class for each row of votes, from a latent-class model with dependent voters.

    ``prior`` is each row's probability before the votes are seen.  Within each class every voter depends
    on one other, along the tree that holds most of the dependence between them; expectation
    maximisation estimates the tables.  A voter that repeats another adds little, and one that fires
    alike in both classes adds nothing.
    """
    m = voted.shape[1]
    cases, of, times = np.unique(np.column_stack([voted, prior]), axis=0, return_inverse=True, return_counts=True)
    bits, q = cases[:, :m].astype(int), cases[:, m]
    odds = np.log(q / (1 - q))
    sides = np.stack([1 - bits, bits], 2).astype(float)
    for _ in range(rounds):
        joints = [np.einsum("p,pax,pby->abxy", times * weight, sides, sides) + 0.5 for weight in (1 - q, q)]
        parents = _dependence_tree(sum(_dependence(joint) for joint in joints))
        logs = []
        for joint in joints:
            total = np.zeros(len(cases))
            for a, b in enumerate(parents):
                table = joint[b, a] / joint[b, a].sum(1, keepdims=True) if b != a else np.tile(np.diag(joint[a, a]) / np.trace(joint[a, a]), (2, 1))
                total += np.log(table[bits[:, b], bits[:, a]])
            logs.append(total)
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] - odds, -50, 50)))
        settled = np.abs(new - q).max(initial=0) < 1e-4
        q = new
        if settled:
            break
    return q[of.ravel()]


def fit_linear(rows: list[list[int]], targets: np.ndarray, size: int, steps: int = 400, penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model; each row lists the features it has, each target is a probability."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([i for r in rows for i in r], np.int64)
    weights, bias = np.zeros(size), 0.0
    # Each feature has a step of its own, from its number of rows and how many features these have.
    widest = np.bincount(row, minlength=len(rows)) + 1.0
    step = 4 / (np.bincount(column, widest[row], size) + 4 * penalty)
    bias_step = 4 / max(widest.sum(), 1)
    ahead, ahead_bias = weights, bias
    for k in range(steps):
        total = np.bincount(row, ahead[column], len(rows)) + ahead_bias
        miss = targets - 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        new = ahead + step * (np.bincount(column, miss[row], size) - penalty * ahead)
        new_bias = ahead_bias + bias_step * miss.sum()
        ahead, ahead_bias = new + k / (k + 3) * (new - weights), new_bias + k / (k + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def _copy_group(text: str) -> int:
    """A number that copies of a text mostly share: the least checksum of its runs of three words."""
    words = text.split()
    return min((zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(len(words) - 2, 1))), default=0)


def _telling_terms(texts: DataFrame, most: int) -> list[str]:
    """The terms that stand mostly in positive texts, and more often than chance lets any of so many terms do.

    Copies of a text count once, or the words of one text copied often would seem to tell something.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cut in text_slices(batches):
            for label, text in zip(rows.column("label").to_pylist(), cut):
                decoded = text.decode()
                found = list(text_terms(decoded))
                yield pa.record_batch({"term": pa.array(found, pa.string()), "label": np.full(len(found), label), "copies": np.full(len(found), _copy_group(decoded))})

    classes = texts.groupBy("label").count().collect()
    positive, negative = (sum(r["count"] for r in classes if r.label == side) for side in (1.0, 0.0))
    counts = texts.mapInArrow(terms, "term string, label double, copies long").distinct().groupBy("term").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    # The log likelihood that the term's own share of positive texts gains over the share of all.
    share, own = (positive + 1) / (positive + negative + 2), F.col("t") / (F.col("t") + F.col("c"))
    log = lambda n, p, q: F.when(n > 0, n * F.log(p / F.lit(q))).otherwise(0.0)
    gain = log(F.col("t"), own, share) + log(F.col("c"), 1 - own, 1 - share)
    counts = counts.where(own > 0.5).withColumn("gain", gain)
    found = counts.where(F.col("gain") >= 14).orderBy(F.desc("gain"), "term").limit(most).collect()
    # A start is left out if a longer term finds nearly the same positive texts and fewer others.
    sharper = lambda r: any(o.term.startswith(r.term.rstrip("-")) and o.t >= 0.9 * r.t and o.c < r.c for o in found)
    return [r.term for r in found if not (r.term.endswith("-") and sharper(r))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", max_rows: int = 20_000, max_terms: int = 1_000) -> ToxicityModel:
    """Learns from the labelled documents where ``training``, a condition on the labels table, holds.

    Labels choose the terms of the learned lexicons, and the label model weighs them with the votes as it
    would a voter of known accuracy; the classifier learns from its probabilities.  At most
    about ``max_rows`` labels are used, chosen by a hash of the id; NULL ids and labels are left out, and
    of several labels the largest counts.  NULL texts count as empty.  The driver gets the votes and the
    terms found in these texts, no more.  Without labels only ``INSULTS`` have weights.
    """
    known = labels.where(training & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("double").alias("label"))
    share = max_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(known), "id").select("text", "label")
    learned = _telling_terms(texts, max_terms)
    names = sorted({*learned, *INSULTS})
    numbers, lexicon = {t: i for i, t in enumerate(names)}, set(learned)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cut in text_slices(batches):
            decoded = [t.decode() for t in cut]
            found = [text_terms(t) & numbers.keys() for t in decoded]
            yield pa.record_batch({"label": rows.column("label"), "votes": pa.array([votes(t, f & lexicon) for t, f in zip(decoded, found)], pa.list_(pa.bool_())), "terms": pa.array([sorted(numbers[t] for t in f) for f in found], pa.list_(pa.int32()))})

    rows = texts.mapInArrow(judged, "label double, votes array<boolean>, terms array<int>").collect()
    if not rows:
        return ToxicityModel({t: 3.0 for t in INSULTS}, -3.0)
    voted = np.array([r.votes for r in rows])
    believed = np.clip([r.label for r in rows], 0.05, 0.95)
    weights, bias = fit_linear([r.terms for r in rows], label_probabilities(voted, believed), len(names))
    return ToxicityModel({t: float(w) for t, w in zip(names, weights) if w}, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, score)`` for every row: the probability that its whole text is toxic.

    NULL and empty texts get the score of a text without any known term.  Repeated rows are scored
    alike, texts may have any length, and other columns are not read.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cut in text_slices(batches):
            yield pa.record_batch({id_column: rows.column("id"), "score": np.array([model.score(t.decode()) for t in cut])})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(scored, f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, score double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all ``documents``; one in four labels is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = toxicity_scores(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), ~_held_out()))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
