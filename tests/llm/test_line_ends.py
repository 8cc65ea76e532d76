"""Which lines count as blank, and columns named like those the line operator works with."""

from __future__ import annotations

from shelfsight.llm.line_dedup import drop_repeated_lines


def test_blank_lines_of_any_white_space_stay(spark):
    texts = ["a line that stands in two of these texts\r\n\r\none of its own here\r\n \t\r\nlast words", "something else to begin with\r\n\r\na line that stands in two of these texts\r\n\r\n\t\r\nend"]
    rows = [(i, t, [i], "kept", i, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places array<long>, document string, place long, row string, `a.b` string")
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert got[0].text == texts[0]
    assert got[1].text == "something else to begin with\r\n\r\n\r\n\t\r\nend"
    assert got[1].asDict() | {"text": texts[1]} == dict(zip(docs.columns, rows[1]))


def test_lines_like_brute_force_groups(spark):
    """Copies with one changed character of long lines; what shares nine-character runs enough is one group."""
    base = [f"{w} is what this particular line number {i} talks about at some length, more or less" for i, w in enumerate(("apples", "bridges", "clouds", "doors"))]
    lines = [x for b in base for x in (b, b.replace("length", "lengths"), b.replace(" or", "  or"))]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")

    def runs(line):
        return {line[i : i + 9] for i in range(max(len(line) - 8, 1))}

    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            x, y = runs(a), runs(b)
            if len(x & y) >= 0.75 * len(x | y) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    kept = {r.doc_id for r in drop_repeated_lines(docs).collect() if r.text}
    assert kept == set(root)
