"""Toxicity scores by held-out accuracy on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsight.llm import toxicity

SCHEMA = "doc_id long, text string, id string, score string, label int, votes int"


def _texts(n=900):
    """Made-up texts; a third holds an insult in English or, in another made-up language, a word that starts with 'grumpf'."""
    rng = np.random.default_rng(8)
    syllables = ["la", "mo", "ti", "re", "su", "no", "ke", "pa"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 5)))
    rows, toxic = [], {}
    for i in range(n):
        words = [word() for _ in range(rng.integers(5, 120))]
        toxic[i] = int(i % 3 == 0)
        if toxic[i]:
            words.insert(rng.integers(len(words)), str(rng.choice(["idiot", "Scum", "loser!"])) if i % 2 else "grumpf" + word())
        rows.append((i, " ".join(words), "clash", "clash", 1, 2))
    return rows, toxic


@pytest.fixture(scope="module")
def scored(spark):
    rows, toxic = _texts()
    odd = [(5000, None), (5001, ""), (5002, " \n"), (5003, "lamo " * 50_000), (5004, "lamo " * 50_000 + "you idiot, you scum"), (None, "no id"), (1, rows[1][1])]
    docs = spark.createDataFrame([*rows, *((i, t, "", "", 1, 1) for i, t in odd)], SCHEMA).repartition(3)
    labels = spark.createDataFrame([*toxic.items(), (None, 1), (5000, None), (3, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 4 != 2)
    return toxic, model, toxicity.toxicity_scores(docs, model).collect()


def test_finds_held_out_toxic_texts_and_leaves_others_alone(scored):
    toxic, _, rows = scored
    held_out = [(toxic[r.doc_id], r.score) for r in rows if r.doc_id in toxic and r.doc_id % 4 == 2]
    assert np.mean([s >= 0.3 for t, s in held_out if t]) > 0.95
    assert np.mean([s >= 0.3 for t, s in held_out if not t]) < 0.02


def test_learns_word_starts(scored):
    assert scored[1].score("lamo grumpfzzz") > 0.3 > scored[1].score("lamo zzz")


def test_odd_rows_have_scores(scored):
    _, model, rows = scored
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 907 and all(0 <= r.score <= 1 for r in rows)
    assert scores[5000] == scores[5001] == scores[5002] == scores[5003] == model.score("") < 0.3 < scores[5004]


def test_without_labels_the_insults_count(spark):
    docs = spark.createDataFrame([(1, "you idiot, you scum", "", "", 1, 1), (2, "good day", "", "", 1, 1)], SCHEMA)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert scores[1] > 0.5 > scores[2]
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_label_model_discounts_voters_that_repeat_another():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.3
    vote = lambda right, wrong: np.where(truth, rng.random(len(truth)) < right, rng.random(len(truth)) < wrong)
    weak, strong, other = vote(0.6, 0.3), vote(0.9, 0.05), vote(0.8, 0.1)
    voted = np.column_stack([strong, other, *[weak] * 6])
    found = toxicity.label_probabilities(voted, np.where(strong, 0.7, 0.1))
    # Six copies of a weak voter can't outvote two good ones.
    assert found[~strong & ~other & weak].max() < 0.5 < found[strong & other & ~weak].min()
    assert ((found > 0.5) == truth).mean() > 0.9
