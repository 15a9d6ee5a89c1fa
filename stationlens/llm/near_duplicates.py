"""SimHash near-duplicates: documents whose fingerprints differ in a few bits form one group.

Two fingerprints are compared only if they share a grid cell. The 64 bits are
cut into 32 segments of two bits and each segment is mapped to its number of
set bits, so the Manhattan distance of two such vectors never exceeds the
number of differing bits. The segments are dealt to ``max_bits + 2`` axes. Two
vectors within ``max_bits`` agree entirely on at least two axes, so one grid
per pair of axes, whose cells are the exact counts on those axes, holds every
near pair in some cell.

Links inside a cell are reduced to a spanning forest before they leave the
task: the output grows with the fingerprints, not with their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.llm.common import broadcast_within, materialize, one_row_per_text, read_table
from stationlens.llm.components import connected_components

SEED = 42
# Fingerprints compared with each other in one go; larger cells are cut into blocks.
BLOCK = 4096
# Cells up to this size are compared for many cells at once.
SMALL = 32
_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of word shingles as a signed integer; 0 for a text without words."""
    import xxhash

    found = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return 0
    grams = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    total, ones = 0, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams)
    while len(part := np.fromiter(_take(hashes, 65536), ">u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _take(items, n: int):
    for _, item in zip(range(n), items):
        yield item


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Columns (doc_id, fingerprint) for every row of ``docs``."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches):
        for batch in batches:
            values = [fingerprint(t, words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _counts(bits):
    """Set bits of each two-bit segment in unary (00, 01, 11), for a column or an array.

    In unary, the number of differing bits is the Manhattan distance.
    """
    if isinstance(bits, Column):
        half = F.shiftrightunsigned(bits, 1)
        some, both = bits.bitwiseOR(half).bitwiseAND(F.lit(_LOW_BITS)), bits.bitwiseAND(half).bitwiseAND(F.lit(_LOW_BITS))
        return some.bitwiseOR(F.shiftleft(both, 1))
    half, low = bits >> np.uint64(1), np.uint64(_LOW_BITS)
    return (bits | half) & low | (bits & half & low) << np.uint64(1)


def _grids(max_bits: int, fixed: int = 0) -> list[int]:
    """A mask for each grid: two of the ``max_bits + 2`` axes to which the segments outside ``fixed`` are dealt."""
    free = [s for s in range(32) if not fixed >> 2 * s & 1]
    axes = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(free, max_bits + 2)]
    masks = [a | b for a, b in combinations(axes, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _cells(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Columns (grid, cell, fingerprint): the cell of each fingerprint in every grid."""
    places = [F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
              for i, m in enumerate(_grids(max_bits))]
    return (distinct.select("fingerprint", _counts(F.col("fingerprint")).alias("counts"))
            .select("fingerprint", F.explode(F.array(*places)).alias("at")).select("at.grid", "at.cell", "fingerprint"))


def _near(a, b, counts_a, counts_b, max_bits: int):
    """Manhattan distance of the counts first, then the exact number of differing bits."""
    maybe = np.bitwise_count(counts_a ^ counts_b) <= max_bits
    return maybe & (np.bitwise_count(a ^ b) <= max_bits)


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what near pairs connect, at most one for each fingerprint."""
    counts, out = _counts(prints), []
    left, reached = np.arange(len(prints)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = _near(prints[left], prints[at], counts[left], counts[at], max_bits)
        if near.any():
            found = left[near]
            out.append((np.full(len(found), prints[at]), prints[found]))
            reached.extend(found)
            left = left[~near]
    return out


def _links_of_blocks(block: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal ``block`` numbers."""
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    sizes = np.diff(np.r_[starts, len(block)])
    out = []
    for s, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        out += _forest(prints[s:s + n], max_bits)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL), sizes))
    counts = _counts(prints)
    for step in range(1, SMALL):
        at = at[at + step < len(block)]
        at = at[block[at] == block[at + step]]
        if not len(at):
            break
        near = at[_near(prints[at], prints[at + step], counts[at], counts[at + step], max_bits)]
        out.append((prints[near], prints[near + step]))
    return out


def _links(blocks: DataFrame, max_bits: int) -> DataFrame:
    """Columns (a, b): links within each run of rows equal in (grid, cell, block).

    The rows of a block must follow each other in one partition; a block has a
    bounded number of rows, so a task holds one batch and one block at most.
    """
    def run(batches):
        kept = None
        for batch in batches:
            now = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            now = now if kept is None else np.concatenate([kept, now], axis=1)
            if not now.shape[1]:
                continue
            new = np.r_[False, (now[:3, 1:] != now[:3, :-1]).any(0)]
            last = int(np.flatnonzero(new)[-1]) if new.any() else 0
            kept = now[:, last:]
            yield from emit(np.cumsum(new)[:last], now[3, :last])
        if kept is not None:
            yield from emit(np.zeros(kept.shape[1], np.int64), kept[3])

    def emit(block, prints):
        found = _links_of_blocks(block, prints.astype(np.uint64), max_bits) if len(block) > 1 else []
        if found:
            a, b = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return blocks.select("grid", "cell", "block", "fingerprint").mapInArrow(run, "a long, b long").distinct()


def _crowded_links(cells: DataFrame, groups: DataFrame, max_bits: int) -> DataFrame:
    """Links that blocks of the same cell can have between them.

    ``cells`` holds the cells of more than one block. Most of such a cell
    already is one group; only fingerprints outside its largest group are
    compared with every block, so none is missed and the copies stay few.
    """
    key = ["grid", "cell"]
    named = cells.join(groups, cells["fingerprint"] == groups["node"], "left").select(
        *key, "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    sizes = named.groupBy(*key, "component").count()
    largest = sizes.groupBy(*key).agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                      F.ceil(F.sum("count") / BLOCK).cast("int").alias("blocks"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    blocks = named.join(largest, key).select(
        *key, F.explode(F.when(F.col("component") == F.col("largest"), own).otherwise(every)).alias("block"), "fingerprint")
    return _links(blocks.repartition(*key, "block").sortWithinPartitions(*key, "block"), max_bits)


def _split(cells: DataFrame, max_bits: int) -> DataFrame:
    """Finer cells: fingerprints of a cell with equal bits on two axes, now made of the segments that the cell leaves free.

    Two fingerprints within ``max_bits`` agree on at least two of these axes as
    well, so each near pair of a cell meets in a finer one.
    """
    by_grid = zip(*(_grids(max_bits, fixed) for fixed in _grids(max_bits)))
    places = [F.struct(F.lit(i).alias("grid"), F.xxhash64("grid", "cell", F.col("fingerprint").bitwiseAND(
        F.element_at(F.array(*map(F.lit, masks)), F.col("grid") + 1))).alias("cell")) for i, masks in enumerate(by_grid)]
    return cells.select("fingerprint", F.explode(F.array(*places)).alias("at")).select("at.grid", "at.cell", "fingerprint")


def _blocks(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``cells`` with each cut into blocks of at most ``BLOCK``, and the fingerprints of cells that need more than one."""
    order = Window.partitionBy("grid", "cell").orderBy("fingerprint")
    blocks = cells.withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK).cast("int"))
    crowded = materialize(cells.groupBy("grid", "cell").count().where(F.col("count") > BLOCK).select("grid", "cell"))
    return blocks, cells.limit(0) if crowded.isEmpty() else cells.join(crowded, ["grid", "cell"], "left_semi")


def fingerprint_groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Columns (node, component) of the distinct fingerprints that have a near one.

    Cells of more than one block are split into finer cells. Where one of those
    still is crowded, most of it is a single group, and the rest is compared with
    every block of it.
    """
    blocks, crowded = _blocks(_cells(distinct, max_bits))
    links = materialize(_links(blocks, max_bits))
    if not crowded.isEmpty():
        blocks, crowded = _blocks(materialize(_split(crowded, max_bits)))
        links = materialize(links.union(_links(blocks, max_bits)))
    groups = materialize(connected_components(links))
    if crowded.isEmpty():
        return groups
    return materialize(connected_components(links.union(_crowded_links(crowded, groups, max_bits))))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Columns (doc_id, fingerprint, component_id), one row for each row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits. ``component_id`` is the smallest
    doc_id that is reachable over fingerprints differing in at most ``max_bits``
    bits. A NULL or blank text has fingerprint zero and is linked like any
    other. Repeated rows and ids each give their own row; a NULL doc_id gets the
    group's smallest id, or NULL if the group has none. No rows give no rows.
    Other columns of ``docs`` are not read.
    """
    prints = materialize(fingerprints(docs, words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = fingerprint_groups(classes.select("fingerprint"), max_bits)
    member = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(member.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest doc_id.

    Texts that share a doc_id are told apart, so they only leave as near
    duplicates; of repeated rows one stays. Rows without a doc_id stay.
    """
    docs = one_row_per_text(docs)
    named = docs.where("doc_id IS NOT NULL").select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    found = near_duplicates(named, words, max_bits).where("doc_id != component_id")
    drop = materialize(found.select(F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.text_hash").alias("__hash")).distinct())
    return docs.join(broadcast_within(drop), (docs["doc_id"] == F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, up to four differing bits."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
