"""Documents and lines that share a passage but are not similar."""

import random

from shelfsight.llm import jaccard_join, line_dedup


def test_unlike_documents_with_one_passage_make_no_pairs(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(84))
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    # Made-up texts: 80 of their 100 shingles are shared, a similarity of 0.67; the last two reach 0.79 with each other.
    texts = [f"{passage} {own(i, 20)}" for i in range(30)] + [f"{passage} {own(30, 20)} {own(i, 13)}" for i in (31, 32)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made, crossing = [], jaccard_join._crossing

    def counted(*args):
        pairs = crossing(*args)
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_crossing", counted)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {i: min(i, 30) for i in range(32)}
    assert sum(made) <= 1


def test_unlike_lines_with_one_passage_are_not_compared_in_full(spark, monkeypatch):
    letters = random.Random(3)
    text = lambda n: "".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage = text(400)
    # Made-up lines: with 0.64 of their shingles shared, none is similar to another but the last two, which reach 0.85.
    lines = [passage + text(112) for _ in range(60)]
    lines.append(lines[-1] + text(90))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    compared, similar = [], line_dedup._similar

    def counted(pairs, *args):
        compared.append(pairs.count())
        return similar(pairs, *args)

    monkeypatch.setattr(line_dedup, "_similar", counted)
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect() if r.text} == set(range(60))
    # The first pairs are those of each line with the first of its bands.
    assert sum(compared[1:]) <= 5
