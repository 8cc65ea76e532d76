"""A short travelling order for the stores on each rep's route."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfsight.functions.geography import EARTH_RADIUS_KM
from shelfsight.plans.curated import curated_routes
from shelfsight.plans.travel import store_positions
from shelfsight.sources.raw import RawTables

#: A change of order must save this many kilometres to be made, so that rounding can't go on for ever.
LEAST_GAIN_KM = 1e-6


def _km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kilometres along the globe between points given as unit vectors."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(((a - b) ** 2).sum(-1)) / 2, 1))


def _nearest_first(points: np.ndarray) -> np.ndarray:
    """An order that goes on to the nearest point left each time."""
    left, order = np.arange(1, len(points)), [0]
    while len(left):
        nearest = _km(points[left], points[order[-1]]).argmin()
        order.append(left[nearest])
        left = np.delete(left, nearest)
    return np.array(order)


def _best_reversal(path: np.ndarray, legs: np.ndarray, first: int) -> tuple[float, int]:
    """Kilometres saved by the best run to reverse from ``first`` on, and its last stop."""
    last = np.arange(first + 1, len(path))
    saved = np.append(legs[first + 1 :] - _km(path[first], path[first + 2 :]), 0)
    if first:
        saved = saved + legs[first - 1] - _km(path[first - 1], path[last])
    best = saved.argmax()
    return saved[best], last[best]


def _best_move(path: np.ndarray, legs: np.ndarray, stop: int) -> tuple[float, int]:
    """Kilometres saved by taking ``stop`` out and putting it back at the best place, and that place."""
    rest = np.delete(path, stop, 0)
    bridge = _km(path[stop - 1], path[stop + 1]) if 0 < stop < len(path) - 1 else 0.0
    freed = legs[max(stop - 1, 0) : stop + 1].sum() - bridge
    to = _km(rest, path[stop])
    added = np.concatenate([to[:1], to[:-1] + to[1:] - _km(rest[:-1], rest[1:]), to[-1:]])
    best = added.argmin()
    return freed - added[best], best


def short_order(points: np.ndarray) -> np.ndarray:
    """An order of the points that no reversed run and no moved point makes shorter.

    Needs memory in proportion to the points, and time to the square of their number.
    """
    order = _nearest_first(points)
    if len(points) < 3:
        return order
    steady, at = 0, 0
    while steady < len(points):  # every stop in turn, until a full turn changes nothing
        path = points[order]
        legs = _km(path[:-1], path[1:])
        steady += 1
        if at < len(points) - 1:
            saved, last = _best_reversal(path, legs, at)
            if saved > LEAST_GAIN_KM:
                order[at : last + 1] = order[at : last + 1][::-1].copy()
                steady = 0
                continue
        saved, place = _best_move(path, legs, at)
        if saved > LEAST_GAIN_KM:
            order = np.insert(np.delete(order, at), place, order[at])
            steady = 0
            continue
        at = (at + 1) % len(points)
    return order


def _planned(stores: pd.DataFrame) -> pd.DataFrame:
    """One rep's stores with ``stop`` and ``leg_km``."""
    located = stores[stores["lat"].notna()].sort_values("store_id")
    lat, lon = np.radians(located["lat"].to_numpy(float)), np.radians(located["lon"].to_numpy(float))
    points = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    if len(located):
        order = short_order(points)
        path = points[order]
        located = located.iloc[order].assign(stop=np.arange(1, len(order) + 1), leg_km=np.append(0.0, _km(path[:-1], path[1:])))
    rest = stores[stores["lat"].isna()]
    out = pd.concat([located, rest]).reindex(columns=["user_id", "store_id", "stop", "leg_km"])
    return out.astype({"stop": "Int32", "leg_km": "Float64"})


def rep_route_plan(routes_curated: DataFrame, stores: DataFrame) -> DataFrame:
    """Per rep and routed store: its number in a short travelling order and the kilometres from the stop before.

    The way starts at any store and doesn't return.  Stores without a usable
    position have neither number nor kilometres.  A rep's stores are put in
    order in one task; a route is what one person can visit.
    """
    routed = routes_curated.select("user_id", "store_id").distinct().join(store_positions(stores), "store_id", "left")
    return routed.groupBy("user_id").applyInPandas(_planned, "user_id bigint, store_id bigint, stop int, leg_km double")


def build_rep_route_plan(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_folder(spark, root)
    return rep_route_plan(curated_routes(raw["routes"], raw["users"]), raw["stores"])
