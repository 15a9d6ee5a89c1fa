"""Fill-in-the-middle examples: texts cut at token boundaries and put in another order.

Where tokens end grows almost in a straight line with their number. A learned
index of a text keeps a few line segments that predict every boundary to within
``ERROR`` characters, and one byte for each boundary that corrects the prediction
exactly. It is a small part of the text's size and is made once; each epoch then
draws new cuts from it without splitting the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.common import read_table

# Farthest that a prediction may be off, so that a correction fits in one byte.
ERROR = 127
# Rows indexed together, which bounds the arrays of a task by the texts of as many documents.
ROWS = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INDEX = "struct<n: bigint, segments: array<struct<rank: bigint, at: bigint, step: double>>, residuals: binary>"


def token_boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of every text, one text after the other, and where each text's boundaries begin.

    A token is a run of other characters with the white space before it, or the
    white space that ends a text. Boundary 0 is the start of the text, boundary i
    the end of token i, both in code points.
    """
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([0, *map(len, texts)])
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    final = np.zeros(len(chars), bool)
    final[ends[1:][np.diff(ends) > 0] - 1] = True
    closes = np.flatnonzero(final | (~space & np.append(space[1:], True))) + 1
    first = np.searchsorted(closes, ends[:-1], "right")  # the first token of each text
    at = np.insert(closes, first, ends[:-1])
    starts = first + np.arange(len(texts))
    return at - np.repeat(ends[:-1], np.diff(np.append(starts, len(at)))), starts


def fit_segments(at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line segments that predict ``at`` to within ``ERROR``: their starts, steps and the corrections left.

    Each text begins with one line from its first to its last boundary. Lines that
    are too far off anywhere are halved until none is; a line over one boundary is
    exact.
    """
    while True:
        size = np.diff(np.append(starts, len(at)))
        last = starts + size - 1
        step = (at[last] - at[starts]) / np.maximum(size - 1, 1)
        rank = np.arange(len(at)) - np.repeat(starts, size)
        residual = at - np.repeat(at[starts], size) - np.floor(rank * np.repeat(step, size)).astype(np.int64)
        far = np.maximum.reduceat(np.abs(residual), starts) > ERROR
        if not far.any():
            return starts, step, residual.astype(np.int8)
        starts = np.sort(np.append(starts, starts[far] + size[far] // 2))


def _index(texts: list[str]) -> pa.StructArray:
    at, starts = token_boundaries(texts)
    first, step, residual = fit_segments(at, starts)
    owner = np.searchsorted(starts, first, "right") - 1
    cuts = np.append(np.searchsorted(first, starts), len(first)).astype(np.int32)
    segments = pa.StructArray.from_arrays([pa.array(first - starts[owner]), pa.array(at[first]), pa.array(step)], ["rank", "at", "step"])
    limits = np.append(starts, len(at)).astype(np.int32)
    binary = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(limits), pa.py_buffer(residual)])
    return pa.StructArray.from_arrays([pa.array(np.diff(limits) - 1, pa.int64()), pa.ListArray.from_arrays(cuts, segments), binary],
                                      ["n", "segments", "residuals"])


def boundary_index(text: Column) -> Column:
    """The learned index of a text column: token count, line segments and corrections."""
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            found = [_index([t or "" for t in part.slice(i, ROWS).to_pylist()]) for i in range(0, len(part), ROWS)]
            yield pa.concat_arrays(found) if found else _index([""]).slice(0, 0)

    return F.arrow_udf(run, INDEX)(text)


def boundary(index: Column, rank: Column) -> Column:
    """Where token ``rank`` ends: predicted by its segment, then corrected."""
    segment = F.element_at(F.filter(index["segments"], lambda s: s["rank"] <= rank), -1)
    byte = F.conv(F.hex(F.substring(index["residuals"], (rank + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return segment["at"] + F.floor((rank - segment["rank"]) * segment["step"]) + F.when(byte > ERROR, byte - 256).otherwise(byte)


def cut_texts(indexed: DataFrame, seed: int = 42, plain_share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Columns (doc_id, n, form, prefix_chars, middle_chars, output) from columns (doc_id, text, boundaries).

    Two boundaries, drawn by a hash of ``seed`` and doc_id, cut a text into
    prefix, middle and suffix. ``plain_share`` percent of the texts stay as they
    are (form 'plain'), and so does every text that is empty or contains one of
    the marks. Of the others, ``suffix_first`` percent begin with the suffix
    ('spm') and the rest with the prefix ('psm'). A NULL doc_id is hashed as an
    empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    drawn = indexed.select("doc_id", text.alias("text"), "boundaries", digest.alias("digest"), marked.alias("marked")).select(
        "doc_id", "text", "boundaries", (h1 % (F.col("boundaries.n") + 1)).alias("one"), (h2 % (F.col("boundaries.n") + 1)).alias("two"),
        F.when((F.col("text") == "") | F.col("marked") | (h3 % 100 >= 100 - plain_share), "plain")
        .when(h4 % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    cut = drawn.select("doc_id", "text", "form", F.col("boundaries.n").alias("n"), *[
        F.when(F.col("form") != "plain", boundary(F.col("boundaries"), pick("one", "two")).cast("int")).alias(name)
        for name, pick in (("start", F.least), ("stop", F.greatest))])
    prefix, middle = F.substring("text", F.lit(1), F.col("start")), F.substring("text", F.col("start") + 1, F.col("stop") - F.col("start"))
    suffix = F.substring("text", F.col("stop") + 1, F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    return cut.select("doc_id", "n", "form", F.col("start").cast("long").alias("prefix_chars"),
                      (F.col("stop") - F.col("start")).cast("long").alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    def between(left: str, right: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(left), F.lit(2)), F.lit(right), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_share: int = 50, suffix_first: int = 80) -> DataFrame:
    """``cut_texts`` of documents, one row for each row of ``docs``.

    A NULL or empty text has no tokens and stays plain. Repeated rows are cut
    alike. No rows give no rows. Other columns of ``docs`` are not read.
    """
    indexed = docs.select("doc_id", "text", boundary_index(F.col("text")).alias("boundaries"))
    return cut_texts(indexed, seed, plain_share, suffix_first)


def document_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
