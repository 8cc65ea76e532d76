"""Texts with very many secrets, all of them made up."""

from __future__ import annotations

import re

from shelfsight.llm.secret_scan import BASE_RULES, find_secrets


def test_every_match_of_a_long_list_is_placed(spark):
    texts = ["".join(f"ñ {i:024x};{'x' * (i % 5)}\n" for i in range(n)) for n in (1, 199, 200, 201, 40_000)]
    texts.append(" and ".join(f"token={'ab' * (i % 4 + 1)}" for i in range(500)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in find_secrets(docs, BASE_RULES).collect()}
    for i, text in enumerate(texts[:5]):
        assert found[i] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert found[5] == [m.span() for m in re.finditer(r"token=([a-z]+)", texts[5]) if len(m[1]) >= 6]
