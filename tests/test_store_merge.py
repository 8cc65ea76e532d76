"""Merging the store master, and what the written tables keep."""

from __future__ import annotations

import pytest

from shelfsight.plans import store_merge
from shelfsight.sources import read_table
from shelfsight.sources.raw import RawTables
from shelfsight.sources.schemas import raw_schema
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_master_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(store_merge.store_master_merge(spark, root), root, store_merge.STORE_MASTER_MERGE_SQL) > 0


def test_everything_moves_to_the_surviving_store(spark):
    shop = lambda i, name, active, code=None, lat=19.0: (i, code, name, None, " ", None, None, None, None, i, "G", None, lat, -99.0, active)
    # Made-up stores: 1, 2 and 3 are one shop, of which only 3 is active and 1 has no code; 3 has no shelf plan.
    stores = [shop(1, "La Ñ", False, " "), shop(2, "la n", None, "B2"), shop(3, "LA-N", True), shop(3, "LA-N", True), shop(9, "other", True, "C9", 0.5)]
    frames = {
        "stores": stores,
        "visits": [(i, s, 7, None, None, None, True) for i, s in enumerate((1, 2, 3, 3, 9, 77))],
        "routes": [(1, 2, 7, True), (2, 9, 7, True), (2, 9, 7, True), (3, 77, 7, True)],
        "planograms": [(1, 1, 0, 1, 50), (2, 2, 0, 1, 51), (3, 2, 0, 2, 52), (4, 77, 0, 1, 53)],
    }
    raw = RawTables.from_frames(spark, {n: spark.createDataFrame(rows, raw_schema(n)) for n, rows in frames.items()})
    written = store_merge.merge_store_master(raw, "merge_case")
    table = lambda name, *columns: sorted(map(tuple, read_table(spark, written[name]).select(*columns).collect()))
    assert table("stores", "store_id", "merged_stores", "is_active", "codbi", "nomcli", "puertas", "plan_store_id", "visits", "routes") == [
        (1, 3, True, "B2", "LA-N", 3, 1, 4, 1), (9, 1, True, "C9", "other", 9, None, 1, 1)]
    assert table("visits", "visit_id", "store_id") == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 9), (5, 77)]
    assert table("routes", "route_id", "store_id") == [(1, 1), (2, 9), (2, 9), (3, 77)]
    assert table("planograms", "slot_id", "store_id") == [(1, 1), (4, 77)]
    assert read_table(spark, written["visits"]).columns == raw["visits"].columns
