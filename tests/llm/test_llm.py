"""The training-text operators against brute force, on small rows that hold NULLs, blanks, repeats and ties."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsight.llm import decontamination, embedding_dedup, jaccard_join, language_model, line_dedup, packing, secret_scan, sharding, text_quality, token_counts, unigram

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int, word string"
WORDS = [f"w{i}" for i in range(400)]


def _documents():
    rng = np.random.default_rng(3)
    base = list(rng.choice(WORDS, 120))
    texts = [None, "", "  \n ", "One two", "one  TWO", "a b c d e", " ".join(base), " ".join(base).upper(), "ñandú 😀 x́y", "x" * 5000]
    for n in (1, 3, 6, 9, 14, 20):  # copies with more and more words changed
        copy = list(base)
        for i in rng.choice(len(copy), n, replace=False):
            copy[i] = f"changed{n}-{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(WORDS, n)) for n in (5, 30, 60, 200, 3000)]
    rows = [(i, t, "en", f"s{i % 3}", None, "x", 1, "y") for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, "a text without an id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(items, linked):
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_join_finds_all_groups(docs, empty):
    sets = {r[0]: _shingles(r[1]) for r in _documents() if r[0] is not None}
    want = _components(sets, lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0)
    rows = jaccard_join.similar_groups(docs).collect()
    assert len(rows) == docs.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in rows if r.doc_id is not None)
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*want.values(), None}
    assert jaccard_join.similar_groups(empty).count() == 0


def test_secrets_equal_python_matches(spark, empty):
    # Made-up credentials for the test.
    texts = [None, "", "Password: 'abc123' secret=token: abcdef token = short", "é AKIA" + "Q" * 16 + " and " + "0af" * 9, "api_key=" + "a1" * 20, "ghp_" + "x" * 36, "password=" * 3]
    rows = secret_scan.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    for row in rows:
        want = [(m.start(), i, m.end(), r.kind) for i, r in enumerate(secret_scan.BASE_RULES + secret_scan.SERVICE_RULES) for m in re.finditer(r.pattern, texts[row.doc_id] or "") if len(m[r.group]) >= r.min_length]
        assert [tuple(s) for s in row.secrets] == sorted(want)
    assert len(rows) == len(texts) and secret_scan.find_secrets(empty).count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query(r"(ab|cde)f*") is None
    assert secret_scan.trigram_query(r"[0-9a-f]{24,}") is None
    assert secret_scan.trigram_query(r"(token|key)=[0-9]+") == [{"tok", "oke", "ken", "en="}, {"key", "ey="}]


def test_shards_are_even_runs_of_the_curve(docs, empty):
    dimensions = {"source": sharding.text_rank(F.col("source")), "size": F.length("text")}
    rows = sharding.assign_shards(docs, dimensions, 4, ["doc_id"]).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.assign_shards(empty, dimensions, 4, ["doc_id"]).count() == 0


def test_neighbours_on_the_curve_touch(spark):
    cells = spark.createDataFrame([([a, b, c], [a, b, c]) for a in range(4) for b in range(4) for c in range(4)], "_cell array<int>, cell array<int>")
    path = [r.cell for r in sharding.with_hilbert_index(cells, 3, 2).orderBy("_curve").collect()]
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_repeated_lines_go(spark, empty):
    long = "The quick brown fox jumps over the lazy dog while seven wizards quietly watch from the old stone bridge nearby"
    texts = [f"first\n{long}\n\nlast", f"{long.replace('seven', 'eight')}\nown line here", "first", None, "", f"x\nx\n{long}"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, place int"))
    assert rows.columns == ["doc_id", "text", "key", "place"]
    assert {r.doc_id: r.text for r in rows.collect()} == {0: texts[0], 1: "own line here", 2: "", 3: None, 4: "", 5: "x"}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_similar_lines_meet_among_unlike_ones(spark):
    # Made-up lines: all share a passage, which alone makes none similar; each has one near copy.
    rng = np.random.default_rng(5)
    passage = " ".join(rng.choice(WORDS, 60))
    own = [" ".join(rng.choice(WORDS, 24)) for _ in range(40)]
    rows = [(i, f"{passage} {own[i % 40]}{' again' * (i // 40)}") for i in range(80)]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect() if r.text} == set(range(40))


def test_lines_are_read_to_their_end(spark):
    # Made-up lines, without spaces or different only at the end of a long word.
    lines = ["see https://example.org/page/1", "see https://example.org/page/2-with-another-title", "今日は天気がいいので公園へ散歩に行きました。", "今日は天気がいいので家で本を読んで過ごす。", "Andththwhwh.", "Andththwhes.", "x" * 9 + "0123456789", "x" * 9 + "9876543210"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    assert rows[0].text.split("\n") == lines
    sets = spark.createDataFrame([("Añ😀" + "b" * 8,), ("short",), ("see https://example.org/page/1",), ("see https://example.org/page/2",)], "line string").select(line_dedup.character_shingles(F.col("line"))).collect()
    assert [len(set(s)) for (s,) in sets] == [3, 1, 22, 22] and len(set(sets[2][0]) & set(sets[3][0])) == 21


def test_hardly_any_pair_of_similar_lines_is_missed(spark):
    # Made-up lines: each copy adds a third as many shingles, which leaves a similarity just above 0.75.
    rng = np.random.default_rng(7)
    letters = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 157)) for _ in range(2000)]
    rows = [(2 * i + j, text[: 120 + 37 * j]) for i, text in enumerate(letters) for j in range(2)]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert 2000 <= kept.where("text != ''").count() <= 2014


def test_packing_keeps_all_tokens_in_few_sequences(docs, empty):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(packing.default_tokenizer_path())
    pieces = packing.pack(packing.token_pieces(docs, packing.default_tokenizer_path(), 64), 64).collect()
    texts, got, bins = dict(r[:2] for r in _documents()), defaultdict(dict), defaultdict(list)
    for p in pieces:
        got[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        bins[p.sequence_id].append((p.offset, p.length))
    for doc, parts in got.items():
        assert sum((parts[s] for s in sorted(parts)), []) == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
    for parts in bins.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(bins) <= math.ceil(sum(p.length for p in pieces) / 64) + 1
    assert packing.packed_pieces(empty).count() == 0


def test_fullest_combination_is_best():
    assert sum(n * t for n, t in packing.fullest({7: 2, 5: 1, 3: 4}, 16).items()) == 16
    assert packing.fullest({9: 1}, 8) == {}


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    vectors = [*(centre + rng.normal(size=16) * s for s in (0, 0, 0.1, 0.2, 0.3, 0.4)), *rng.normal(size=(6, 16))]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    odd = [(20, None), (21, []), (22, [0.0] * 16), (23, [None] * 16), (24, [float("nan")] * 16), (25, [1.0, 2.0]), (None, rows[0][1])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    linked = lambda a, b: a != b and unit[a] @ unit[b] >= 0.95
    want = _components(unit, linked)
    for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), block=4).collect():
        known = r.vec_id in unit
        assert r.n_links == (sum(linked(r.vec_id, b) for b in unit) if known else 0)
        assert r.component_id == (want[r.vec_id] if known else r.vec_id)
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_quality_separates_held_out_labels(spark, sf001, docs, empty):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = text_quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    model = text_quality.fit_quality(empty, labels, F.lit(True))
    assert {r[0] for r in docs.select(text_quality.quality_score(model)(F.col("text"))).collect()} == {0.5}


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.load_vocabulary(unigram.default_model_path())


def _cuts(vocabulary, word):
    """Log weight and pieces of every segmentation."""
    weights, ids = vocabulary.weights(), {p: i for i, p in enumerate(vocabulary.pieces)}
    if not word:
        return [(0.0, 0)]
    out = []
    for k in range(1, len(word) + 1):
        if word[:k] in ids:
            head = (weights[ids[word[:k]]], 1)
        elif k == 1:
            size = len(word[0].encode())
            head = (weights[len(vocabulary.pieces) + size - 1], size)
        else:
            continue
        out += [(head[0] + w, head[1] + n) for w, n in _cuts(vocabulary, word[k:])]
    return out


def test_lattice_equals_all_segmentations(vocabulary):
    words = ["▁the", "▁there", "▁therein", "▁ñu😀", "▁a"]
    counts = unigram.trie_token_counts(vocabulary, words)
    for run, codes, lengths in unigram.matrices(words):
        for word, log_p in zip(run, unigram.Lattice(vocabulary, codes, lengths).log_probability()):
            cuts = _cuts(vocabulary, word)
            assert math.isclose(log_p, np.logaddexp.reduce([w for w, _ in cuts]))
            assert counts[word] == max(cuts)[1]


def test_token_counts_cover_all_rows(docs, empty, vocabulary):
    rows = token_counts.count_tokens(docs, vocabulary).collect()
    texts = dict(r[:2] for r in _documents())
    assert sorted(r.n_words for r in rows) == sorted(len((r[1] or "").split()) for r in _documents())
    assert all((r.n_tokens > 0) == bool((texts[r.doc_id] or "").split()) for r in rows)
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_language_model_scores(docs, empty, vocabulary):
    training = F.col("doc_id") % 3 != 0
    rows = language_model.score_texts(docs, vocabulary, training, dictionary_words=20).collect()
    words = lambda t: [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), b" "]
    seen = Counter(w for r in _documents() if r[0] is not None and r[0] % 3 for w in words(r[1]))
    total, texts = sum(seen.values()), dict(r[:2] for r in _documents())
    assert len(rows) == docs.count()
    for r in rows:
        want = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words(texts[r.doc_id]))
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.train_tokens == total
        assert r.n_known == sum(w in seen for w in words(texts[r.doc_id])) and -math.inf < r.score < 0
    assert language_model.score_texts(empty, vocabulary, training).count() == 0


def test_contamination_equals_brute_force(spark, docs, empty):
    text = dict(r[:2] for r in _documents())
    items = [(1, " ".join(text[6].split()[20:50])), (2, "One, two!"), (3, None), (4, "..."), (4, text[18].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, t in items:
        words = split(t)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    rows = decontamination.find_contamination(docs, benchmark, block=7).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words, hit, met = split(text[r.doc_id]), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    met |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(met))
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_pipeline_runs_to_packed_sequences(spark, sf001):
    import corpus_pipeline

    folder = os.path.join(os.path.dirname(sf001), "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0
