"""Collocations against a count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfsight.llm import phrases

SCHEMA = "text string, lang string, phrase string, words int, n long, chunk string"


def _expected(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + m] for p, a in candidates.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * f[p[i : i + m]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def _texts():
    rng = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(12)] + ["ñandú", "日本", "New", "york"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", " !? ", "\r\n", " ; "]
    rows = []
    for i in range(120):
        text = "".join(w + m for w, m in zip(rng.choice(vocabulary, 60), rng.choice(marks, 60, p=[0.2] * 4 + [0.2 / 7] * 7)))
        rows.append((text, (None, "en", "de")[i % 3]))
    passage = "one shared passage of many words that stands in every copy of this text"
    rows += [(passage, "en")] * 40 + [(None, "en"), ("", "en"), ("   \n ", None), ("x" * 50_000, "en"), ("long text " * 30_000, "fr"), (" lead and trail ", "en")]
    return [(*row, "clash", 1, 2, "clash") for row in rows]


@pytest.mark.parametrize("least,top", [(5, 2000), (30, 7)])
def test_equal_to_counting_every_phrase(spark, least, top):
    rows = _texts()
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _expected(rows, least, top)
    assert len(expected) > 5 and sorted(map(tuple, got.collect())) == expected


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None, "", 1, 1, "")], SCHEMA)).count() == 0


def test_every_phrase_lies_in_the_chunk_of_its_first_word():
    texts = [b"a b c. d", b"", b" e f  g h i j k l m n o p q r s t u v w x y z\n\n1 2", b"."]
    of, chunks, own = phrases.parse_chunks(texts)
    found = [(t, tuple(w[i : i + 4])) for t, w, n in zip(of, (c.split(b" ") for c in chunks), own) for i in range(n)]
    pieces = [(0, b"a b c"), (0, b"d"), (2, b"e f g h i j k l m n o p q r s t u v w x y z"), (2, b"1 2")]
    assert found == [(t, tuple(w[i : i + 4])) for t, p in pieces for w in [p.split()] for i in range(len(w))]
