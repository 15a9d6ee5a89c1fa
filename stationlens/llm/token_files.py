"""Token files: the corpus as entropy-coded token ids that can be decoded in parallel.

Ids are coded with a static range asymmetric numeral system (rANS). One
frequency table, counted over all documents, serves every block. A block holds
whole documents and stands alone; its ids are dealt to interleaved lanes, each
with its own 64-bit state, and every ``SEGMENT`` steps the states are kept as a
checkpoint, from which a reader can start. A CRC-32 of the ids guards each block.

On storage a token file is a folder with two Parquet tables, ``table`` and
``blocks``, so Spark's writers commit it and any file system it knows can hold it.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stationlens.llm.common import read_table
from stationlens.session import scratch_dir

MEMO_WORDS = 500_000
ROWS = 256
# Frequencies add up to 2**PRECISION; states stay at or above 2**32 and give off 32 bits at a time.
PRECISION = 20
LANES, SEGMENT, BLOCK_IDS = 1024, 256, 1 << 19
_LOWEST = np.uint64(1 << 32)


def _by_word(tokenizer: str) -> bool:
    """Whether a tokenizer lower-cases, drops white space and merges each run of letters on its own."""
    spec = json.loads(tokenizer)
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    split, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    pattern = (split.get("pattern") or {}).get("Regex", "")
    return (steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
            and pattern.endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+") and [(r["type"], r["add_prefix_space"]) for r in rest] == [("ByteLevel", False)]
            and spec["model"]["type"] == "BPE" and not spec["model"].get("dropout") and not any(" " in t["content"] for t in spec["added_tokens"]))


class WordEncoder(dict):
    """Encodes texts; as a dictionary, the ids of the words met so far.

    If no token spans white space (see ``_by_word``), a text's ids are those of
    its words, and words of letters alone go straight to the merges. With any
    other tokenizer, whole texts go to the library.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.library, self.by_word = Tokenizer.from_str(tokenizer), _by_word(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the merges
        other = iter(range(256, 512))
        self.marks = {b: chr(b if b in plain else next(other)) for b in range(256)}

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ",." and word[:-1].lower().isalpha():
            return self[word[:-1]] + self[word[-1]]
        lower = word.lower()
        simple = lower.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word) and unicodedata.is_normalized("NFC", lower)
        if simple and lower != word:
            ids = self[lower]
        elif simple:
            letters = word if word.isascii() else "".join(map(self.marks.__getitem__, word.encode()))
            ids = array("I", [t.id for t in self.library.model.tokenize(letters)]).tobytes()
        else:
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if not self.by_word:
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def load_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**PRECISION; every id that occurs keeps at least one."""
    if not counts.sum():
        return np.zeros(len(counts), np.uint64)
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * ((1 << PRECISION) / counts.sum()))), 0).astype(np.int64)
    while rest := (1 << PRECISION) - int(scaled.sum()):
        most = np.argsort(scaled)[::-1][:max(1, int((scaled > 1).sum()))]
        share = np.maximum(1, scaled[most] * abs(rest) // scaled.sum()) * (1 if rest > 0 else -1)
        share = np.where(np.abs(np.cumsum(share)) <= abs(rest), share, 0)
        scaled[most] = np.maximum(1, scaled[most] + share)
    return scaled.astype(np.uint64)


class Coder:
    """Codes blocks of ids with one shared frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.low = np.cumsum(self.freq) - self.freq
        self.slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """The coded words of a block, and its checkpoints (step, words before it, states)."""
        lanes = max(1, min(LANES, len(ids) // 64))
        steps = -(-len(ids) // lanes)
        state, given, marks = np.full(lanes, _LOWEST), [], []
        for step in range(steps - 1, -1, -1):  # what is coded last is read first
            part = ids[step * lanes:(step + 1) * lanes]
            x, f = state[:len(part)], self.freq[part]
            full = x >= f << np.uint64(64 - PRECISION)
            given.append(x[full].astype("<u4"))
            x[full] >>= np.uint64(32)
            share = x // f
            state[:len(part)] = (share << np.uint64(PRECISION)) + (x - share * f) + self.low[part]
            if step % SEGMENT == 0:
                marks.append((step, len(given), state.astype("<u8").tobytes()))
        sizes = np.cumsum([0, *(len(g) for g in reversed(given))])
        return (np.concatenate(given[::-1] or [np.zeros(0, "<u4")]).tobytes(),
                [{"step": s, "word": int(sizes[len(given) - n]), "states": x} for s, n, x in reversed(marks)])

    def decode(self, data: bytes, checkpoints: list[dict], n_ids: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from checkpoint ``first`` up to, not including, checkpoint ``last``; by default all."""
        if not n_ids:
            return np.zeros(0, np.uint32)
        words, mask = np.frombuffer(data, "<u4"), np.uint64((1 << PRECISION) - 1)
        state = np.frombuffer(checkpoints[first]["states"], "<u8").astype(np.uint64)
        lanes, at, out = len(state), checkpoints[first]["word"], []
        end = -(-n_ids // lanes) if last is None or last >= len(checkpoints) else checkpoints[last]["step"]
        for step in range(checkpoints[first]["step"], end):
            x = state[:min(lanes, n_ids - step * lanes)]
            slot = x & mask
            found = self.slots[slot]
            x[:] = self.freq[found] * (x >> np.uint64(PRECISION)) + slot - self.low[found]
            short = np.flatnonzero(x < _LOWEST)
            x[short] = x[short] << np.uint64(32) | words[at:at + len(short)]
            at += len(short)
            out.append(found)
        return np.concatenate(out)


_BLOCKS = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("n_ids", T.LongType()),
    T.StructField("crc32", T.LongType()), T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("data", T.BinaryType()),
    T.StructField("checkpoints", T.ArrayType(T.StructType([
        T.StructField("step", T.IntegerType()), T.StructField("word", T.LongType()), T.StructField("states", T.BinaryType())]))),
])


def _code_blocks(ids: DataFrame, freq: np.ndarray) -> DataFrame:
    """Blocks of whole documents, in the order of the rows; ``part`` numbers the partition."""
    kind = ids.schema["doc_id"]

    def run(batches):
        from pyspark import TaskContext

        coder, part, number, names, texts, size = Coder(freq), TaskContext.get().partitionId(), 0, [], [], 0

        def block():
            raw = b"".join(texts)
            data, checkpoints = coder.encode(np.frombuffer(raw, "<u2"))
            row = {"doc_ids": names, "part": part, "block": number, "n_ids": len(raw) // 2, "crc32": zlib.crc32(raw),
                   "lengths": [len(t) // 2 for t in texts], "data": data, "checkpoints": checkpoints}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            if schema is None:
                schema = pa.schema([("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("part", pa.int32()), ("block", pa.int32()),
                                    ("n_ids", pa.int64()), ("crc32", pa.int64()), ("lengths", pa.list_(pa.int64())), ("data", pa.binary()),
                                    ("checkpoints", pa.list_(pa.struct([("step", pa.int32()), ("word", pa.int64()), ("states", pa.binary())])))])
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                names.append(name)
                texts.append(text.as_py())
                size += len(texts[-1]) // 2
                if size >= BLOCK_IDS:
                    yield block()
                    number, names, texts, size = number + 1, [], [], 0
        if names:
            yield block()

    return ids.select("doc_id", "ids").mapInArrow(run, T.StructType([T.StructField("doc_ids", T.ArrayType(kind.dataType)), *_BLOCKS.fields]))


def _narrow(ids: np.ndarray) -> bytes:
    if len(ids) and ids.max() >= 1 << 16:
        raise ValueError(f"token id {ids.max()} does not fit into a token file; ids must be below 65,536")
    return ids.astype("<u2").tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of every text, each followed by ``end_id``, to the new folder ``path`` in the order of doc_id.

    Ids are those of the library for the whole text without special tokens. A
    NULL or empty text has the end id only. Rows with a NULL doc_id come first;
    rows that share an id follow each other by their ids' bytes. No rows make
    an empty file. An id of 65,536 or more raises an error.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    end = _narrow(np.array([end_id]))

    def run(batches):
        encode = encoder(tokenizer).encode
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            found = [_narrow(np.frombuffer(encode(t or ""), "<u4")) + end for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    def count(batches):
        seen = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen += np.bincount(np.frombuffer(ids.as_py(), "<u2"), minlength=1 << 16)
        there = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(there, pa.int32()), pa.array(seen[there])], ["id", "n"])

    spark = docs.sparkSession
    docs.select("doc_id", "text").mapInArrow(run, schema).write.option("compression", "zstd").parquet(f"{path}/ids")
    ids = spark.read.schema(schema).parquet(f"{path}/ids")
    # At most one row for each of 65,536 ids, whatever the corpus.
    table = ids.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16, np.int64)
    counts[table.column("id").to_numpy()] = table.column("n").to_numpy()
    freq = frequencies(counts)
    used = np.flatnonzero(freq)
    spark.createDataFrame([(used.tolist(), freq[used].astype(int).tolist())], "ids array<int>, frequencies array<long>").write.parquet(f"{path}/table")
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    _code_blocks(ordered, freq).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Columns (doc_id, start, ids), decoded from a token file; ``start`` counts the ids of all documents before.

    ``ids`` are packed as little-endian unsigned 32-bit integers. A block whose
    checksum is wrong raises an error.
    """
    table = spark.read.parquet(f"{path}/table").first()
    freq = np.zeros(1 << 16, np.uint64)
    freq[table["ids"]] = table["frequencies"]
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    whole = sizes.select(F.col("part").alias("of_part"), F.sum("n").over(Window.orderBy("part")).alias("to_part"), "n")
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("inside"))
              .join(whole, F.col("part") == F.col("of_part"))
              .select("part", "block", (F.col("to_part") - F.col("n") + F.col("inside")).alias("first")))
    schema = T.StructType([T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    id_type = to_arrow_type(schema["doc_id"].dataType)

    def run(batches):
        coder = Coder(freq)
        for row in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(b.num_rows)):
            ids = coder.decode(row["data"], row["checkpoints"], row["n_ids"])
            if zlib.crc32(ids.astype("<u2").tobytes()) != row["crc32"]:
                raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
            ends = np.cumsum(row["lengths"])
            parts = [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, row["lengths"])]
            yield pa.record_batch([pa.array(row["doc_ids"], id_type), pa.array(row["first"] + ends - row["lengths"]), pa.array(parts, pa.binary())],
                                  ["doc_id", "start", "ids"])

    # Joined while still coded, which is a fraction of the decoded size.
    return blocks.join(starts, ["part", "block"]).mapInArrow(run, schema)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Columns (doc_id, start, n_tokens, ids_crc32) of a token file's documents."""
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of every document to a token file and read it back."""
    path = scratch_dir(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), path, load_tokenizer())
    return token_digests(read_tokens(spark, path))
