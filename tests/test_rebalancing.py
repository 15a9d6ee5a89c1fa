"""Bike moves against a plain list of all station pairs, on runs made up for the tests."""

import math
import random

import pandas as pd

from stationlens.operators import rebalancing
from stationlens.operators.health import Thresholds
from stationlens.operators.rebalancing import rebalancing_plan

COLUMNS = "run_id string, station_id string, latitude double, longitude double, health_status string, bikes_available int, docks_available int"


def amount(row, low_bike=3, low_dock=2):
    *_, status, bikes, docks = row
    if status == "low_bikes":
        return -max(0, min(low_bike + 1 - bikes, docks - low_dock - 1))
    return max(0, min(low_dock + 1 - docks, bikes - low_bike - 1)) if status == "low_docks" else 0


def metres(a, b):
    x, y, u, v = (math.radians(t) for t in (a[2], a[3], b[2], b[3]))
    h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(h)) + 0.5)


def expected(rows):
    left = {(r[0], r[1]): amount(r) for r in rows}
    pairs = sorted((r[0], metres(r, s), r[1].encode(), s[1].encode()) for r in rows for s in rows if r[0] == s[0] and amount(r) > 0 > amount(s))
    for run, d, a, b in pairs:
        a, b = a.decode(), b.decode()
        if bikes := min(left[run, a], -left[run, b]):
            left[run, a] -= bikes
            left[run, b] += bikes
            yield run, a, b, d, bikes


def test_plan_equals_a_walk_over_all_pairs(spark):
    rng = random.Random(8)
    rows = []
    for run in range(12):
        spots = [(40 + rng.randrange(5) / 100, -73 - rng.randrange(5) / 100) for _ in range(6)]  # many stations at equal distances
        for i in range(rng.choice((1, 2, 40, 90))):
            bikes, docks = rng.randrange(12), rng.randrange(12)
            status = "offline" if rng.random() < 0.1 else "low_bikes" if bikes <= 3 else "low_docks" if docks <= 2 else "healthy"
            rows.append((f"r{run}", f"é{i}" if i % 7 == 0 else f"Z{i}", *rng.choice(spots), status, bikes, docks))
    health = spark.createDataFrame(rows, COLUMNS)
    plan = rebalancing_plan(health, Thresholds(3, 2)).collect()
    assert sorted(map(tuple, plan)) == sorted(expected(rows)) and len(plan) > 30
    give, need = ({(r[0], r[1]): abs(amount(r)) for r in rows if amount(r) * sign > 0} for sign in (1, -1))
    for m in plan:
        give[m.run_id, m.from_station_id] -= m.bikes
        need[m.run_id, m.to_station_id] -= m.bikes
    assert min(*give.values(), *need.values()) == 0
    assert not {run for (run, _), n in give.items() if n} & {run for (run, _), n in need.items() if n}
    assert rebalancing_plan(health.limit(0), Thresholds(3, 2)).count() == 0


def test_distances_worked_out_grow_with_the_stations(monkeypatch):
    rng, sizes = random.Random(5), []
    rows = [("r", f"s{i}", 40 + rng.random(), -73 - rng.random(), rng.choice((-3, -2, -1, 1, 2, 3))) for i in range(4000)]
    worked_out = rebalancing.distances_m
    monkeypatch.setattr(rebalancing, "distances_m", lambda *places: sizes.append(len(places[-1])) or worked_out(*places))
    moves = rebalancing.match_nearest(pd.DataFrame(rows, columns=["run_id", "station_id", "latitude", "longitude", "bikes"]))
    given, needed = (sum(abs(r[-1]) for r in rows if r[-1] * sign > 0) for sign in (1, -1))
    assert moves.bikes.sum() == min(given, needed)
    assert sum(sizes) < 100 * len(rows)


def test_moves_do_not_depend_on_how_many_stations_are_looked_up_at_a_time(monkeypatch):
    rng = random.Random(6)
    rows = [("r", f"s{i}", 40 + rng.randrange(6) / 1000, -73 - rng.randrange(6) / 1000, status, *counts)
            for i in range(150) for status, counts in [rng.choice((("low_bikes", (rng.randrange(4), 9)), ("low_docks", (9, rng.randrange(3)))))]]
    amounts = pd.DataFrame([(*r[:4], amount(r)) for r in rows], columns=["run_id", "station_id", "latitude", "longitude", "bikes"])
    for ahead, block in ((1, 1), (3, 200), (500, 1 << 18)):
        monkeypatch.setattr(rebalancing, "AHEAD", ahead)
        monkeypatch.setattr(rebalancing, "BLOCK", block)
        moves = rebalancing.match_nearest(amounts)
        assert sorted(moves.itertuples(index=False, name=None)) == sorted(expected(rows))
