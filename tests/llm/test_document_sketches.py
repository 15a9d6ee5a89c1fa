"""Sketches against the full shingle sets of texts made up for the tests."""

import random
from base64 import b64decode

from pyspark.sql import functions as F

from stationlens.llm import document_sketches as ds


def prose(rng, n):
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def pairs():
    rng = random.Random(2)
    out = [(None, None), ("", " \n"), ("a", None), (None, "a b"), ("one two", " one\ttwo "), ("a b c d e f", "a b c d e g"), ("x" * 50_000, "x " * 50_000)]
    for n in (3, 40, 130, 2000, 20_000):
        base = prose(rng, n)
        words = base.split()
        out += [(base, base), (base, prose(rng, n)), (base, " ".join(words[:n // 2]) + " " + prose(rng, n // 2)), (" ".join(words[:n // 3]), base)]
    return out


def test_estimates_are_near_the_full_sets(spark):
    rows = [(i, *p) for i, p in enumerate(pairs())]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string").select(
        "doc_id", ds.sketch(F.col("text")).alias("a"), ds.sketch(F.col("other")).alias("b"))
    a, b = F.col("a"), F.col("b")
    got = {r.doc_id: r for r in df.select("doc_id", "a", "b", ds.resemblance(a, b).alias("near"), ds.containment(a, b).alias("held"),
                                          ds.distinct_shingles(a).alias("n"), ds.fingerprint(a).alias("text")).collect()}
    for i, x, y in rows:
        one, two, row = shingles(x), shingles(y), got[i]
        exact = max(len(one), len(two), len(one | two)) <= ds.SIZE
        near = len(one & two) / len(one | two) if one | two else 1.0
        held = len(one & two) / len(one) if one else 1.0
        assert row.near == near if exact else abs(row.near - near) < 0.17, (i, row.near, near)
        assert row.held == held if exact else abs(row.held - held) < 0.25, (i, row.held, held)
        assert row.n == len(one) if len(one) < ds.SIZE else abs(row.n / len(one) - 1) < 0.4
        assert (row.a == row.b) == (one == two) and list(row.a) == sorted(set(row.a))
        assert b64decode(row.text) == b"".join(h.to_bytes(8, "big", signed=True) for h in row.a)


def test_sketches_of_parts_merge_into_the_whole(spark):
    rng = random.Random(4)
    texts = [(i, "hot" if i % 3 else None, prose(rng, rng.choice((0, 3, 90, 400)))) for i in range(60)] + [(99, "none", None), (99, "none", "")]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string").selectExpr("*", "1 AS sketch", "2 AS hash")
    parts = ds.fingerprint_documents(docs)
    assert parts.count() == len(texts) and ds.fingerprint_documents(docs.limit(0)).count() == 0
    parts = docs.select("source", ds.sketch(F.col("text")).alias("sketch"))
    merged = {r.source: r.sketch for r in ds.merge_sketches(parts, "source").collect()}
    for source in ("hot", None, "none"):
        hashes = {h for r in parts.where(F.col("source").eqNullSafe(source)).select("sketch").collect() for h in r.sketch}
        assert merged[source] == sorted(hashes)[:ds.SIZE]
    assert len(merged) == 3 and ds.merge_sketches(parts.limit(0), "source").count() == 0


def test_versions_are_compared_row_by_row(spark):
    rng = random.Random(6)
    base = prose(rng, 300)
    rows = [(1, base, base, prose(rng, 300)), (2, None, "", None), (None, "a b", "a c", "a b"), (1, base, base, base)]
    got = ds.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")).collect()
    assert [(r.near_edited, r.near_next) for r in got] == [(1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (1.0, 1.0)]
    assert [r.n_chars for r in got] == [len(base), 0, 3, len(base)] and got[0].fingerprint == got[3].edited_fingerprint
