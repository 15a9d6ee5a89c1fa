"""Spelling variants against a comparison of all word pairs, on words made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from stationlens.llm import spelling_variants as sv

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(rows, typo_every=199):
    count = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(UPPER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % typo_every == 0:
                i = h % len(run)
                run = run[:i] + run[i + 1:]
            count[run] += 1
    words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v.encode()), default=None)
        if best is not None and words[best] >= 5 * words[w]:
            form[w] = best
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return sorted(out)


def variants_of(rng, word):
    i, letter = rng.randrange(len(word)), rng.choice("abnéÿ")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abné", k=rng.randrange(6, 11))) for _ in range(30)] + ["aabbaabb", "aaaaaaa", "Straßen", "ÉCOLES"]
    words = base + [variants_of(rng, w) for w in base for _ in range(12)]
    words += [variants_of(rng, w) for w in words[-150:]]
    text = []
    for w in words:
        text += [w] * rng.choice((1, 5, 6, 30, 200))
    rng.shuffle(text)
    rows = [(i, rng.choice((" ", ", ", "-1\n")).join(text[i::40])) for i in range(40)]
    rows += [(None, None), (None, "abcdefg " * 5), (7, ""), (8, "1 2 3"), rows[0], rows[0], (9, ("x" * 3000 + " ") * 5 + ("x" * 2999 + "y ") * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS word", "'x' AS id", "2 AS n", "3 AS near")
    want = expected(rows, 20)
    assert sorted(map(tuple, sv.spelling_variants(docs, typo_every=20).collect()), key=lambda r: r[0]) == want
    assert sum(r[1] is not None for r in want) > 50 and any(r[1] not in (None, r[2]) for r in want)
    assert sv.spelling_variants(docs.limit(0)).count() == 0


def test_forms_must_lead_to_more_frequent_words(spark):
    with pytest.raises(ValueError):
        sv.spelling_variants(spark.createDataFrame([], "doc_id long, text string"), times=1)
