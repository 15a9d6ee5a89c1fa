"""Fill-in-the-middle examples against a plain re-computation on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from stationlens.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    """The same example by splitting the text with a pattern."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    tokens = TOKEN.findall(text)
    assert "".join(tokens) == text
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "\n\t ", "a", " a", "a ", "wor d  \U0001F600\U0001F600 é", "x<P>y z", "no <M>ark", "<", "< <P", "a\x1cb \x0b c",
           "long" * 9000 + " " + "b " * 9000, "  ".join("w" * rng.choice((1, 1, 2, 900)) for _ in range(3000))]
    made = ["".join(rng.choices(["a", "bc", "é", "漢", " ", " ", "\n", "<", "P>", "M"], k=rng.randrange(60))) for _ in range(600)]
    return odd * 6 + made


def test_examples_equal_a_plain_split(spark):
    rows = list(enumerate(texts())) + [(None, "a text without an id"), (3, "a b c d e f"), (3, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS form", "2 AS boundaries", "3 AS output")
    made = fim.fill_in_middle(docs).withColumn("restored", fim.restore_text(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    got = sorted((tuple(r)[:6] for r in made), key=key)
    assert got == sorted((expected(*r) for r in rows), key=key)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in made) == sorted(t or "" for _, t in rows)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_other_seeds_cut_the_same_index_elsewhere(spark):
    docs = spark.createDataFrame([(i, "one two three four five six seven") for i in range(50)], "doc_id long, text string")
    indexed = docs.withColumn("boundaries", fim.boundary_index(F.col("text")))
    for seed in (42, 7):
        assert sorted(map(tuple, fim.cut_texts(indexed, seed).collect())) == sorted(expected(*r, seed) for r in docs.collect())


def test_segments_stay_within_their_error():
    rng = np.random.default_rng(1)
    widths = np.concatenate([rng.integers(1, 9, 5000), [40_000], rng.integers(1, 400, 5000), np.ones(5000, int)])
    at, starts = np.concatenate([[0], np.cumsum(widths), [0]]), np.array([0, len(widths) + 1])
    first, step, residual = fim.fit_segments(at, starts)
    assert 2 < len(first) < 2000 and np.abs(residual.astype(int)).max() <= fim.ERROR
    owner = np.searchsorted(first, np.arange(len(at)), "right") - 1
    predicted = at[first[owner]] + np.floor((np.arange(len(at)) - first[owner]) * step[owner]).astype(int)
    assert (predicted + residual == at).all()
