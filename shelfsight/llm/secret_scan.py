"""Finding credentials in texts with regular expressions, narrowed down by an inverted index of trigrams."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

with warnings.catch_warnings():
    warnings.simplefilter("ignore", DeprecationWarning)
    import sre_parse


#: Matches of a text that are placed together.
BLOCK = 200


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern both Java and Python read, and the least length of a group (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that well-known services publish for their keys.
SERVICE_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
MAX_ALTERNATIVES = 64


def _alternatives(nodes) -> list[list[str]]:
    """The ways to match a parsed pattern, each as runs of characters that the text must hold; ``""`` parts runs."""
    out = [[""]]
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            parts = [[chr(value)]]
        elif name == "SUBPATTERN":
            parts = _alternatives(value[-1])
        elif name == "BRANCH":
            parts = [a for branch in value[1] for a in _alternatives(branch)]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            parts = [[chr(v)] for _, v in value]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [[""], *_alternatives(value[2])] if len(_alternatives(value[2])) == 1 else [["", ""]]
        elif name == "MAX_REPEAT" and value[0] == value[1] and value[0] < 9:
            parts = _alternatives(list(value[2]) * value[0])
        else:
            parts = [["", ""]]
        if len(out) * len(parts) > MAX_ALTERNATIVES:
            parts = [["", ""]]
        out = [[*a[:-1], a[-1] + p[0], *p[1:]] for a in out for p in parts]
    return out


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams; a text that matches holds all trigrams of one of the sets.  None: no trigram is sure."""
    sets = [{run[i : i + 3].lower() for run in runs for i in range(len(run) - 2)} for runs in _alternatives(sre_parse.parse(pattern))]
    return [s for i, s in enumerate(sets) if s not in sets[:i]] if all(sets) else None


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The inverted index ``(trigram, id)`` for the given trigrams over all texts, in lower case."""
    lowered = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("id", F.explode(held).alias("trigram")).select("trigram", "id")


def candidates(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """``(id, kinds)``: for each id, the rules one of whose trigram sets lies in its postings entirely."""
    wanted = F.array(*(F.struct(F.lit(kind).alias("kind"), F.array(*(F.array(*map(F.lit, sorted(s))) for s in sets)).alias("sets")) for kind, sets in queries.items()))
    met = F.filter(wanted, lambda q: F.exists(q["sets"], lambda s: F.size(F.array_except(s, F.col("held"))) == 0))
    return postings.groupBy("id").agg(F.collect_set("trigram").alias("held")).select("id", F.transform(met, lambda q: q["kind"]).alias("kinds")).where(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Places of a rule's matches: the texts between matches and the matches themselves, in turn, add up to them.

    Each step of a running sum copies the list it adds to, so matches are placed in blocks, each of
    which starts where the lengths of those before it end.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    length = lambda part: F.char_length(part["gap"]) + F.coalesce(F.char_length(part["match"]), F.lit(0))

    def step(done: Column, part: Column) -> Column:
        start, end = done["at"] + F.char_length(part["gap"]), done["at"] + length(part)
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        kept = F.coalesce(F.char_length(part["value"]) >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.reduce(block, F.lit(0), lambda n, part: n + length(part)))
        before = lambda i, all_: F.reduce(F.slice(all_, F.lit(1), i), F.lit(0), lambda n, more: n + more)
        return _bound(lengths, lambda all_: F.flatten(F.transform(blocks, lambda block, i: F.reduce(block, F.struct(before(i, all_).alias("at"), nothing.alias("spans")), step)["spans"])))

    cut = lambda whole: F.transform(F.sequence(F.lit(0), F.size(whole) - 1, F.lit(BLOCK)), lambda at: F.slice(whole, at + 1, F.lit(BLOCK)))
    return F.when(text.rlike(rule.pattern), _bound(_bound(parts, cut), placed)).otherwise(nothing)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, secrets)`` for every row: structs of start, order of the rule, end and kind, by start and order.

    Places count code points and ends are exclusive.  A rule's matches are leftmost and don't
    overlap; one whose group is too short is dropped.  A rule runs only over the texts of the ids
    that the trigram index gives for it, or over all texts if no trigram is sure to be in a match.
    NULL and empty texts have no secrets.  Rows that share an id share index entries but are scanned
    one by one; NULL is an id too.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    rows = docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    if queries:
        postings = trigram_postings(rows, sorted(set().union(*(t for q in queries.values() for t in q))), "doc", "text")
        found = candidates(postings, queries)
        rows = rows.join(found, rows["doc"].eqNullSafe(found["id"]), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    text = F.col("text")
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains("kinds", r.kind), _spans(text, r, i)).otherwise(nothing) if r.kind in queries else _spans(text, r, i) for i, r in enumerate(rules)]
    return rows.select(F.col("doc").alias(id_column), F.array_sort(F.concat(*spans)).alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all ``documents``: counts of the base kinds, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    base = [r.kind for r in BASE_RULES]
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
