"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

The library normalises a text by the longest matching entries of the model's
compiled character map and tells where each result came from. That alignment is
projected onto the pieces, so each one gets a span of original bytes.

A model whose pieces hold no space or line end inside, and which maps no
characters, encodes each word on its own. Words are then looked up in a memo,
which gives the same ids as the whole text does.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.llm.common import read_table

MEMO_WORDS = 200_000
# Rows encoded together, so that the lists of a batch stay small.
ROWS = 256
_SPACE = "▁"


class PieceEncoder(dict):
    """Encodes texts; as a dictionary, the pieces of the words met so far."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, pieces = spec.normalizer_spec, [p.piece for p in spec.pieces]
        self.by_word = (not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.add_dummy_prefix
                        and rules.escape_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
                        and spec.trainer_spec.byte_fallback and not any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces))
        # Bytes of each piece after normalisation; a byte piece stands for one.
        self.sizes = [1 if p.type == p.BYTE else -1 if p.type == p.UNKNOWN else len(p.piece.encode()) for p in spec.pieces]

        # The same for text that is mapped to itself, where a mark is a space.
        self.plain = np.array([1 if p.type == p.BYTE else len(p.piece.replace(_SPACE, " ").encode()) for p in spec.pieces], np.int32)

    def aligned(self, text: str) -> np.ndarray:
        """Two rows: piece ids, and the byte of ``text`` at which each piece ends."""
        ids = self.library.encode(text)
        normal, origin = self.library.normalize(text, with_offsets=True)
        start = np.cumsum([0, *(len(c.encode("utf-8", "surrogatepass")) for c in text)])[origin]  # byte of the source for each character
        width = np.array([len(c.encode()) for c in normal], int)
        at = np.repeat(start[:-1], width) + np.concatenate([np.arange(w) for w in width] or [[]]).astype(int)
        at = np.append(np.minimum(at, np.repeat(start[1:], width)), start[-1])
        sizes = np.array([self.sizes[i] for i in ids], int)
        if (sizes < 0).any():  # an unknown piece has the text that the others leave
            sizes[sizes < 0] = [len(p.encode()) for p, s in zip(self.library.encode(text, out_type=str), sizes) if s < 0]
        return np.array([ids, at[np.cumsum(sizes)]], np.int32).reshape(2, -1)

    def __missing__(self, word: str) -> bytes:
        """Packed ids of a word that follows a space, or of a line end and the word after it."""
        if "\n" in word[1:]:
            cut = word.index("\n", 1)
            return self[word[:cut]] + self[word[cut:]]
        ids = self.library.encode(word)
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = array("i", ids[word[:1] == "\n":]).tobytes()  # a line end has no space before it
        return value

    def encode(self, text: str) -> np.ndarray:
        """Two rows: piece ids and the byte at which each piece ends; a piece starts where the one before ends."""
        if not text:
            return np.zeros((2, 0), np.int32)
        if not self.by_word or text[0] in " \n" or text[-1] == " " or any(x in text for x in ("  ", " \n", _SPACE)):
            return self.aligned(text)
        ids = np.frombuffer(b"".join(map(self.__getitem__, text.split(" "))), np.int32)
        return np.stack([ids, np.cumsum(self.plain[ids], dtype=np.int32) - 1])  # no space comes before the first word


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and Python process, so its memo serves all tasks there."""
    return PieceEncoder(model)


def load_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Columns (doc_id, ids, ends), one row for each row of ``docs``.

    ``ids`` are those of the library for the whole text, without begin or end
    ids. Piece i stands for the UTF-8 bytes from ``ends[i - 1]`` (or 0) to
    ``ends[i]`` of the text. A NULL or empty text has no pieces. Repeated rows
    and NULL ids keep their own rows; no rows give no rows.
    """
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("ids", numbers), T.StructField("ends", numbers)])

    def run(batches):
        encode = encoder(model).encode
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            both = [encode(t or "") for t in batch.column(1).to_pylist()]
            at = pa.array(np.cumsum([0, *(x.shape[1] for x in both)]), pa.int32())
            flat = np.concatenate(both, axis=1)
            yield pa.record_batch([batch.column(0), *(pa.ListArray.from_arrays(at, pa.array(row)) for row in flat)], ["doc_id", "ids", "ends"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the library makes of ``ids``."""
    def run(batches):
        decode = encoder(model).library.decode
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [decode(ids[i].values.to_numpy().tolist()) if len(ids[i]) else "" for i in range(len(ids))]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Columns (doc_id, n_tokens, ids_sha256, decoded_sha256, ends_hash) from the pieces, what they decode to and the bytes they stand for."""
    read = decode_pieces(encode_pieces(docs, model).select("doc_id", "ids", F.xxhash64("ends").alias("ends_hash")), model)
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"), "ends_hash")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of every document, encoded and decoded again."""
    return piece_digests(read_table(spark, base_dir, "documents"), load_model())
