"""Hourly landing against batches that are landed one after the other, with deliveries made up for the test."""

import datetime as dt
import hashlib
import random

from conftest import normalize
from stationlens import schemas
from stationlens.plans import landing

FEEDS = ("station_information", "station_status", "weather")
START = dt.datetime(2026, 3, 1, 5, 40, tzinfo=dt.timezone.utc)


def deliveries():
    rng = random.Random(9)
    rows = []
    for i in range(240):
        at = START + dt.timedelta(minutes=rng.randrange(60 * 9))
        body = b"first" if rng.random() < 0.93 else b"other"
        rows.append((i, f"run{rng.randrange(9)}", rng.choice((*FEEDS, *FEEDS, "alerts")), "f.json", "http://x/", at, "live", body))
    return rows


def expected(rows, manifest):
    """Land hour after hour, keeping the copies of landed runs."""
    copies, out = {}, []
    for hour in sorted({r[5].replace(minute=0) for r in rows}):
        batch = sorted((r for r in rows if r[5].replace(minute=0) == hour), key=lambda r: (r[5], r[0]))
        for run in sorted({r[1] for r in batch}):
            mine = [r for r in batch if r[1] == run]
            first = {}
            for r in mine:
                first.setdefault(r[2], r[7])
            reference = {**first, **manifest.get(run, {}), **copies.get(run, {})}
            if set(FEEDS) - set(first) - set(copies.get(run, {})):
                outcome = "missing_feed"
            elif any(r[7] != reference[r[2]] for r in mine):
                outcome = "conflict"
            else:
                outcome = "identical" if run in copies else "landed"
                copies.setdefault(run, first)
            out.append((hour.replace(tzinfo=None), run, outcome, len(mine)))
    return sorted(out), copies


def test_hours_land_in_turn_and_again_without_changes(spark, tmp_path):
    rows, raw = deliveries(), str(tmp_path / "raw")
    manifest = {"run1": {f: b"first" for f in FEEDS}, "run2": {"weather": b"third"}}
    runs = [(run, START, "live", [(f, "f.json", "u", 5, hashlib.sha256(b).hexdigest()) for f, b in feeds.items()]) for run, feeds in manifest.items()]
    payloads = spark.createDataFrame(rows, schemas.FEED_PAYLOADS)
    captures = spark.createDataFrame(runs, schemas.CAPTURE_RUNS)
    want, copies = expected(rows, manifest)

    def stored():
        return sorted((r.run_id, r.feed, bytes(r.body)) for r in spark.read.parquet(f"{raw}/documents").collect())

    early = payloads.where(payloads.received_at < "2026-03-01 09:00:00")  # the first hours come alone
    part = [tuple(normalize(v) for v in r) for r in landing.land_hours(early, captures, raw).collect()]
    assert sorted(part) == [w for w in want if w[0].hour < 9]
    before = stored()
    for _ in range(2):
        got = sorted(tuple(normalize(v) for v in r) for r in landing.land_hours(payloads, captures, raw).collect())
        assert got == want
    assert set(before) <= set(stored()) and stored() == sorted((run, feed, body) for run, feeds in copies.items() for feed, body in feeds.items())
    assert {o for *_, o, _ in want} == {"landed", "identical", "conflict", "missing_feed"}
    assert spark.read.parquet(f"{raw}/manifest").count() == len(stored())
