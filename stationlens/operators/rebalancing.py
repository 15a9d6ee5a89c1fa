"""Rebalancing: which bikes to move from crowded stations to nearby short ones."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .health import Thresholds

EARTH_RADIUS_M = 6_371_000
AHEAD = 32  # short stations that a giving one looks up at a time
BLOCK = 1 << 18  # pairs of stations in memory at a time
MOVES = "run_id string, from_station_id string, to_station_id string, distance_m long, bikes long"


def distances_m(lat: np.ndarray, lon: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distances between places, all in radians, in whole metres."""
    h = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))) + 0.5).astype(np.int64)


def directions(places: np.ndarray) -> np.ndarray:
    """Unit vectors from the centre of the earth to places in radians, one column each."""
    lat, lon = places.T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def nearest(places: np.ndarray, others: np.ndarray) -> Iterator[tuple[list[int], list[int]]]:
    """For each place the distances and rows of the ``AHEAD`` nearest others, equally near ones by row.

    Candidates are found by the cosine of their angle, which is quick to work out for
    all pairs of a block, with 2 m to spare as distances are compared in whole metres.
    """
    count, size = min(AHEAD, len(others)), max(1, BLOCK // len(others))
    towards = directions(others)
    for start in range(0, len(places), size):
        block = places[start:start + size]
        cosines = np.einsum("ki,kj->ij", directions(block), towards)
        last = np.arccos(np.clip(np.partition(cosines, -count)[:, -count], -1, 1))
        least = np.cos(np.minimum(last + 2 / EARTH_RADIUS_M, np.pi)) - 1e-15
        row, other = np.nonzero(~(cosines < least[:, None]))  # places that are not a number stay in
        metres = distances_m(*block[row].T, *others[other].T)
        first = np.searchsorted(row, np.arange(len(block)))
        picked = np.lexsort((other, metres, row))[first[:, None] + np.arange(count)]
        yield from zip(metres[picked].tolist(), other[picked].tolist())


def match_nearest(amounts: pd.DataFrame) -> pd.DataFrame:
    """Moves of one run, nearest pair of stations first.

    ``amounts`` has a row for each station that takes part: ``bikes`` above 0 to
    give, below 0 to get. Each giving station keeps only its nearest short station
    in a queue and takes the next one when that needs no more. It looks up a few at
    a time, so the pairs of a run are never listed and memory grows with its stations.
    """
    amounts = amounts.sort_values("station_id", key=lambda ids: ids.map(str.encode))
    ids, bikes = amounts.station_id.to_numpy(), amounts.bikes.to_numpy()
    places = np.radians(amounts[["latitude", "longitude"]].to_numpy())
    give, need = np.flatnonzero(bikes > 0), np.flatnonzero(bikes < 0)
    left, short = bikes[give].tolist(), -bikes[need]
    moves, queue = [], []

    def look_up(givers: np.ndarray) -> Iterator[Iterator[tuple[int, int]]]:
        """The nearest stations that are still short, for each of some giving stations."""
        if len(open_ := np.flatnonzero(short)):
            for metres, rows in nearest(places[give[givers]], places[need[open_]]):
                yield zip(metres, open_[rows].tolist())

    def look(g: int) -> None:
        """Queue the nearest station that is still short; of equally near ones the first by id."""
        while True:
            for metres, n in ahead[g]:
                if short[n]:
                    return heapq.heappush(queue, (metres, g, n))
            if not (more := list(look_up(np.array([g])))):
                return
            ahead[g] = more[0]

    if ahead := list(look_up(np.arange(len(give)))):
        for g in range(len(give)):
            look(g)
    while queue:
        metres, g, n = heapq.heappop(queue)
        if moved := min(left[g], int(short[n])):
            moves.append((g, n, metres, moved))
            left[g] -= moved
            short[n] -= moved
        if left[g]:
            look(g)
    g, n, metres, moved = np.array(moves, dtype=np.int64).reshape(-1, 4).T
    return pd.DataFrame({"run_id": amounts.run_id.iloc[0], "from_station_id": ids[give[g]], "to_station_id": ids[need[n]],
                         "distance_m": metres, "bikes": moved})


def rebalancing_plan(health: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Bike moves of every run: one row for each pair of stations with bikes to move between them.

    A station low on bikes gets as many as make it healthy, and one low on docks
    gives as many, but neither more than leaves its other count healthy too. Pairs
    are served by distance, then by the ids of the two stations. Runs are planned
    each in one task; a run has one row for each station of the network at most.
    """
    bikes, docks = F.col("bikes_available"), F.col("docks_available")
    enough, free = F.lit(thresholds.low_bike_threshold + 1), F.lit(thresholds.low_dock_threshold + 1)
    amount = (F.when(F.col("health_status") == "low_bikes", -F.least(enough - bikes, docks - free))
              .when(F.col("health_status") == "low_docks", F.least(free - docks, bikes - enough)))
    wanted = F.when(F.col("health_status") == "low_bikes", F.col("bikes") < 0).otherwise(F.col("bikes") > 0)
    rows = health.select("run_id", "station_id", "latitude", "longitude", "health_status", amount.cast("long").alias("bikes"))
    rows = rows.where(wanted & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).drop("health_status")
    return rows.groupBy("run_id").applyInPandas(match_nearest, MOVES)
