"""Incremental maintenance of stored curated tables from newly arrived raw rows.

Both jobs touch only the keys a new batch can change and rewrite them in a
:class:`~shelfsight.sources.keyed.KeyedTable`; repeating a batch leaves the
table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.plans.answers import KEYS, reconciled_answers
from shelfsight.plans.curated import curated_visits
from shelfsight.sources.keyed import KeyedTable


def visits_table(spark, path: str, buckets: int = 64) -> KeyedTable:
    """Stored curated visits, keyed by visit id."""
    return KeyedTable(spark, path, ["visit_id"], buckets)


def answers_table(spark, path: str, buckets: int = 64) -> KeyedTable:
    """Stored reconciled answers, keyed by visit and question."""
    return KeyedTable(spark, path, KEYS, buckets)


def upsert_curated_visits(
    table: KeyedTable, new_visits: DataFrame, users: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert newly arrived raw visit rows by visit id and return the stored table.

    A visit arriving again replaces the stored one, one that is no longer
    active (or no longer by a rep) is removed, a new one is inserted.
    """
    curated = curated_visits(new_visits, users, cfg).distinct()
    table.replace_keys(curated, new_visits.select("visit_id"))
    return table.read()


def touched_answer_keys(
    new_auto: DataFrame, new_user: DataFrame, new_visits: DataFrame, all_auto: DataFrame, all_user: DataFrame
) -> DataFrame:
    """Visit and question keys whose reconciled rows a batch can change.

    The keys of new answer rows, plus every answered key of a visit whose
    row arrived in the batch.
    """
    visit_ids = new_visits.select("visit_id").distinct()
    of_new_visits = (
        all_auto.select(*KEYS).unionByName(all_user.select(*KEYS)).join(visit_ids, "visit_id", "left_semi")
    )
    return new_auto.select(*KEYS).unionByName(new_user.select(*KEYS)).unionByName(of_new_visits).distinct()


def merge_answers(
    table: KeyedTable,
    history: dict[str, DataFrame],
    batch: dict[str, DataFrame],
    questions: DataFrame,
    tasks: DataFrame,
    users: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge a batch of raw answers and visits into the stored reconciled answers.

    ``history`` and ``batch`` map ``automatic_responses``, ``responses`` and
    ``visits`` to the rows stored before and the rows that just arrived.
    Only touched keys are recomputed, from all raw rows of those keys, and
    their stored rows replaced; a key whose answer a newer one supersedes is
    rewritten with the new result.  Returns the stored table.
    """
    all_rows = {name: history[name].unionByName(batch[name]) for name in ("automatic_responses", "responses", "visits")}
    touched = touched_answer_keys(
        batch["automatic_responses"], batch["responses"], batch["visits"],
        all_rows["automatic_responses"], all_rows["responses"],
    )
    auto_rows = all_rows["automatic_responses"].join(touched, KEYS, "left_semi")
    user_rows = all_rows["responses"].join(touched, KEYS, "left_semi")
    visit_rows = all_rows["visits"].join(touched.select("visit_id").distinct(), "visit_id", "left_semi")
    visits = curated_visits(visit_rows, users, cfg)
    fresh = reconciled_answers(auto_rows, user_rows, questions, visits, tasks, cfg)
    table.replace_keys(fresh, touched)
    return table.read()


def initial_answers(table: KeyedTable, reconciled: DataFrame) -> DataFrame:
    """Store a full reconciled answers result as the table's starting contents."""
    table.overwrite(reconciled)
    return table.read()


def initial_visits(table: KeyedTable, visits_curated: DataFrame) -> DataFrame:
    """Store curated visits (exact duplicates removed) as the table's starting contents."""
    table.overwrite(visits_curated.distinct())
    return table.read()

