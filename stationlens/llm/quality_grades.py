"""Quality classifier: ordinal regression on graded ratings over hashed text features.

A text has one score, the sum of the weights of its features. Ordered
thresholds turn it into grade probabilities: P(grade >= k) is the logistic
function of score minus threshold k, so all grades share the weights. The model
gives each document its expected grade and the probability of the top grade.

The weights are fitted on a bounded sample of rated documents; every document
is then scored whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.common import materialize, read_table

BUCKETS = 1 << 20
MEMO_WORDS = 200_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str | None) -> list[str]:
    """Distinct words and runs of marks, and in tenths how much tokens repeat and marks prevail."""
    tokens = _TOKEN.findall((text or "").lower())
    counts, total = Counter(tokens), len(tokens)
    if not total:
        return ["\0empty"]
    again = sum(map(eq, tokens, tokens[2:]))  # "so so so" and "so. so. so." alike
    marks = sum(n for t, n in counts.items() if not (t[0].isalnum() or t[0] == "_"))
    return [*counts, f"\0most {10 * max(counts.values()) // total}", f"\0marks {10 * marks // total}",
            f"\0again {10 * again // total}"]


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


class _Weights(dict):
    """Weight of each feature seen so far; hashes a feature when it is first met."""

    def __init__(self, by_bucket: dict[int, float]):
        super().__init__()
        self.by_bucket = by_bucket

    def __missing__(self, feature: str) -> float:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[feature] = self.by_bucket.get(_bucket(feature), 0.0)
        return value


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """Weights by feature bucket and the ascending thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1, a row for each score."""
        return _logistic(np.asarray(scores, float)[:, None] - self.thresholds)


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, min_docs: int = 5) -> GradeModel:
    """Fit weights and thresholds to the feature buckets and the grade (from 0) of each text.

    Features are scaled by their frequency, so a rare word can weigh as much as
    a common one. A first fit has an L1 penalty above what chance alone gives
    to a feature; a second one refits the few features left almost freely.
    """
    n = len(rows)
    row, bucket = np.repeat(np.arange(n), [len(r) for r in rows]), np.concatenate(rows)
    seen = np.bincount(bucket, minlength=BUCKETS)
    kept, bounds = seen >= min_docs, None
    for penalty, rounds in ((1.8 / np.sqrt(n), 100), (0.1 / np.sqrt(n), 300)):
        inside = kept[bucket]
        row, bucket = row[inside], bucket[inside]
        names, col = np.unique(bucket, return_inverse=True)
        scale = 1 / np.sqrt(seen[names] / n)
        weights, bounds = _descend(row, col, scale, grades, penalty, rounds, bounds)
        kept = np.zeros(BUCKETS, bool)
        kept[names[weights != 0]] = True
    return GradeModel({int(b): float(w) for b, w in zip(names, weights * scale) if w}, bounds)


def _descend(row, col, scale, grades, penalty: float, rounds: int, bounds):
    """Accelerated proximal gradient steps; the weights of the scaled features and the thresholds."""
    n, m, top = len(grades), len(scale), int(grades.max())
    value = scale[col]
    times = lambda w: np.bincount(row, weights=value * w[col], minlength=n)
    back = lambda r: np.bincount(col, weights=value * r[row], minlength=m) / n
    v, size = np.ones(m), 1.0
    for _ in range(15):  # the largest curvature, for the length of a step
        v = back(times(v))
        size = np.linalg.norm(v) or 1.0
        v /= size
    step = 1 / (0.3 * size)
    if bounds is None:
        share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(0.5 / n, 1 - 0.5 / n)
        bounds = -np.log(share / (1 - share))
    w, ahead, t = np.zeros(m), np.zeros(m), 1.0
    for _ in range(rounds):
        edges = np.r_[-np.inf, bounds, np.inf]
        s = times(ahead)
        lower, upper = _logistic(s - edges[grades]), _logistic(s - edges[grades + 1])
        lower[grades == 0], upper[grades == top] = 1.0, 0.0
        p = np.maximum(lower - upper, 1e-9)
        new = ahead - step * back(lower + upper - 1)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        pull = (np.bincount(grades, lower * (1 - lower) / p, top + 2) - np.bincount(grades + 1, upper * (1 - upper) / p, top + 2))
        bounds = np.sort(bounds - pull[1:top + 1] / n)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / after * (new - w), new, after
    return w, bounds


def rated_sample(docs: DataFrame, ratings: DataFrame, max_ratings: int) -> DataFrame:
    """Columns (grade, buckets) of at most ``max_ratings`` rated documents.

    ``ratings`` has doc_id and grade. Which ones are taken depends on a hash of
    the id only. The sample is bounded, so its ids can be broadcast.
    """
    chosen = materialize(ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select(
        F.col("doc_id").alias("__rated"), F.col("grade").cast("int").alias("__grade"))
        .orderBy(F.xxhash64("__rated"), "__rated", "__grade").limit(max_ratings))

    def run(batches):
        for batch in batches:
            found = [np.unique([_bucket(f) for f in features(t)]) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "buckets"])

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__rated"))
    return rated.select("__grade", "text").mapInArrow(run, "grade int, buckets array<int>")


def train(docs: DataFrame, ratings: DataFrame, max_ratings: int = 20_000) -> GradeModel | None:
    """Fit on at most ``max_ratings`` rated documents; None if fewer than two grades occur."""
    table = rated_sample(docs, ratings, max_ratings).toArrow()
    grades = table.column("grade").to_numpy().astype(int)
    if len(set(grades.tolist())) < 2:
        return None
    lists = table.column("buckets").combine_chunks()
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    return fit_grades([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], grades)


def grade_columns(model: GradeModel | None, text: Column) -> tuple[Column, Column]:
    """Expected grade and probability of the top grade of a text column.

    Without a model both are NULL.
    """
    if model is None:
        return F.lit(None).cast("double"), F.lit(None).cast("double")

    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = _Weights(model.weights)
        for part in parts:
            tail = model.at_least([sum(map(weight.__getitem__, features(t))) for t in part])
            yield pd.DataFrame({"expected": tail.sum(1), "top": tail[:, -1]})

    both = F.pandas_udf(scores, "expected double, top double")(text)
    return both["expected"], both["top"]


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity labels: 0 toxic, 1 poor, 2 good; unclear rows have no grade."""
    return labels.select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END")
                         .alias("grade"))


def graded_documents(docs: DataFrame, ratings: DataFrame, min_top: float = 0.5, max_ratings: int = 20_000) -> DataFrame:
    """Columns (doc_id, expected_grade, top_probability, kept), one row for each row of ``docs``.

    ``kept`` says whether the top grade has a probability of ``min_top`` or
    more. A NULL text counts as an empty one. Repeated rows get equal grades.
    If no two grades are rated, nothing can be learned: the grades are NULL and
    every document is kept. No rows give no rows.
    """
    expected, top = grade_columns(train(docs, ratings, max_ratings), F.col("text"))
    return (docs.select("doc_id", expected.alias("expected_grade"), top.alias("top_probability"))
            .withColumn("kept", F.coalesce(F.col("top_probability") >= min_top, F.lit(True))))


def keep_good(docs: DataFrame, ratings: DataFrame, min_top: float = 0.5, max_ratings: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that ``graded_documents`` keeps, with their own columns."""
    _, top = grade_columns(train(docs, ratings, max_ratings), F.col("text"))
    return docs.where(F.coalesce(top >= min_top, F.lit(True)))


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade of every document, learned from the labelled ones."""
    return graded_documents(read_table(spark, base_dir, "documents"), label_grades(read_table(spark, base_dir, "labels")))
