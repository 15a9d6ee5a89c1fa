"""SimHash groups against a brute-force version over every pair."""

import random

import numpy as np
import pytest
import xxhash

from stationlens.llm import near_duplicates as nd
from stationlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, node long"


def brute_force(rows, words, max_bits):
    """Groups from all pairs; hashes counted bit by bit."""
    prints = []
    for _, text in rows:
        w = [x for x in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
            {ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if x]
        grams = [" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)), key=str)


def texts():
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    rows, n = [], 100
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(60, 400))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((n, " ".join(copy)))
            n -= 1
    return rows + [(900, None), (901, ""), (902, " \n\t"), (903, "One word"), (903, "One word"), (None, "ÄB cd"),
                   (904, "a b c"), (905, "A\x0bB  C"), (906, "long " * 90_000)]


def test_groups_equal_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA)
    got = sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str)
    want = brute_force(rows, 4, 4)
    assert got == want
    assert len({r[2] for r in want}) < len(rows) - 20


def test_no_rows(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    """Cells far larger than a block: links between blocks are found as well."""
    rng = np.random.default_rng(3)
    near = [int(v) for v in np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 20, (900, 3)).astype(np.uint64), axis=1)]
    far = [(0b1111111 << 40) | v << 20 for v in range(60)]
    prints = sorted({v for v in near + far})
    monkeypatch.setattr(nd, "BLOCK", 64)
    got = nd.fingerprint_groups(spark.createDataFrame([(v,) for v in prints], "fingerprint long"), 4).collect()
    label = {v: v for v in prints}
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4 and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    found = {r["node"]: r["component"] for r in got}
    assert {v: found.get(v, v) for v in prints} == label


def test_unlinked_fingerprints_of_one_cell_are_split(spark, monkeypatch):
    """Thousands of fingerprints that share a cell but no link never meet in one task."""
    rng = np.random.default_rng(4)
    fixed = nd._grids(4)[0] & (2**64 - 1)
    prints = [int(v) & ~fixed & (2**64 - 1) for v in rng.integers(0, 2**64, 3000, np.uint64)]
    prints += [p ^ 1 << 63 for p in prints[:5]]
    monkeypatch.setattr(nd, "BLOCK", 64)
    monkeypatch.setattr(nd, "_crowded_links", lambda *_: pytest.fail("a finer cell is still crowded"))
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(set(prints))]
    got = nd.fingerprint_groups(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4).collect()
    values = np.array(sorted(set(prints)), np.uint64)
    near = {int(a) for i, a in enumerate(values) for b in values[np.bitwise_count(values ^ a) <= 4] if a != b}
    assert {r["node"] % 2**64 for r in got} == near and len(near) >= 10


def test_different_texts_under_one_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "x", 0), (1, "something else", "y", 0), (1, "something else", "y", 0), (2, text, "z", 0), (2, "third text", "z", 0)], SCHEMA)
    assert sorted((r["doc_id"], r["text"]) for r in nd.drop_near_duplicates(docs).collect()) == [(1, "something else"), (1, text), (2, "third text")]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, "x", 0), (1, text, "y", 0), (1, text, "y", 0), (2, "something else", "z", 0),
                                  (None, "no id", "q", 0)], SCHEMA)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 2, None]


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
