"""Token ids found word by word equal those of whole texts."""

from __future__ import annotations

import random

import numpy as np

from shelfsight.llm import packing


def test_ids_of_words_are_those_of_the_text(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 300)  # words are forgotten and met again
    with open(packing.default_tokenizer_path(), encoding="utf-8") as file:
        words = packing._WordIds(file.read())
    # Made-up pieces whose borders are easy to get wrong: contractions, runs of signs, marks that join letters, special tokens.
    parts = ["don't", "DON'T", "'s", "''s", "'", "'LL", "x'$y", "$'t", "ab.'s", "5.0", "!", "?!", "a(b)", "_", "`", "e", "́", "̸", "=", "I", "̇", "İ", "ΑΣ", "é!!",
             "中文。", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", "\n", "\r\n", "\t", " ", "　", "\x85", "\x00"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(4000)] + ["", "Long word. " * 50_000]
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        expected = [np.array(e.ids, "<u4").tobytes() for e in words.tokenizer.encode_batch(some, add_special_tokens=False)]
        assert list(words.of([t.encode() for t in some])) == expected
