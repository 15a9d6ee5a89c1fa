"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``SIZE`` smallest distinct hashes of a text's shingles, in
order. That is a fair sample of them, and sketches of parts merge into the sketch
of the whole. Two of them tell how alike two texts are, how much of one the other
contains, and each tells how many distinct shingles there are. With at most
``SIZE`` shingles all of this is exact; otherwise a share p is off by about
``sqrt(p * (1 - p) / SIZE)``, 0.04 at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE, SHINGLE = 128, 5
_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row, also where the body uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """Hashes of every ``SHINGLE`` words in a row; fewer words are one shingle, and no words give none."""
    trimmed = F.trim(text, F.lit(_SPACE))
    words = F.transform(F.split(trimmed, f"[{_SPACE}]+"), lambda w: F.xxhash64(w))
    hashes = _let(words, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1))),
                                               lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))
    return F.when(trimmed != "", hashes).otherwise(F.array().cast("array<bigint>"))


def _smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, SIZE)


def sketch(text: Column) -> Column:
    """The sketch of a text column; a NULL or blank text has an empty one."""
    return _smallest(F.array_distinct(shingle_hashes(F.coalesce(text, F.lit("")))))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of both texts that they have in common; 1 for two empty sketches."""
    union = _smallest(F.array_union(a, b))
    share = _let(union, lambda u: F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.size(u))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of the first text that the second has.

    Only hashes up to the largest of a full sketch are known of its text. If none
    of the first text's are in that range, the share is unknown and NULL; for an
    empty first sketch it is 1.
    """
    known = F.filter(a, lambda h: (F.size(b) < SIZE) | (h <= F.element_at(b, -1)))
    return F.when(F.size(a) == 0, 1.0).otherwise(_let(known, lambda k: F.when(F.size(k) > 0, F.size(F.array_intersect(k, b)) / F.size(k))))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles: a full sketch tells it by how densely its hashes lie."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("long")).otherwise(F.round((SIZE - 1) / share).cast("long"))


def fingerprint(a: Column) -> Column:
    """A sketch as text: its hashes, eight bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Columns (doc_id, sketch), one row for each row of ``docs``.

    Equal texts have equal sketches, and so have texts that differ only in white
    space. A NULL or blank text has an empty sketch. Repeated rows and NULL ids
    keep their own rows; no rows give no rows. Other columns are not read.
    """
    return docs.select("doc_id", sketch(F.col("text")).alias("sketch"))


def merge_sketches(parts: DataFrame, *keys: str) -> DataFrame:
    """One sketch for all ``parts`` (column ``sketch``) of each key, such as the parts of a text or a source's documents.

    NULL keys are one group. A group may hold any share of the rows: its hashes are
    first made distinct over all tasks, and each task passes on only its smallest
    ones. Groups whose sketches are all empty keep an empty one.
    """
    hashes = parts.select(*keys, F.explode_outer("sketch").alias("__hash")).distinct()
    order = Window.partitionBy(*keys).orderBy(F.col("__hash").asc_nulls_last())
    least = hashes.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= SIZE)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("__hash")).alias("sketch"))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions of them, and how alike they are.

    ``versions`` has the columns (doc_id, text, edited, other): a text, an edited
    version and an unrelated text to compare with. Returns one row for each, with
    ``near_edited`` and ``near_next``, the resemblance to the two, the share of the
    text that the edited version still contains, and its distinct shingles.
    """
    made = versions.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[sketch(F.col(c)).alias(f"{c}_sketch") for c in ("text", "edited", "other")])
    own, edited, other = (F.col(f"{c}_sketch") for c in ("text", "edited", "other"))
    return made.select("doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
                       resemblance(own, edited).alias("near_edited"), resemblance(own, other).alias("near_next"),
                       containment(own, edited).alias("kept_in_edited"), distinct_shingles(own).alias("distinct_shingles"))
