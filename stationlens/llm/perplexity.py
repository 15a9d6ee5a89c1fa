"""Quality rules: plain counts, and the perplexity of a text under a model of its language.

The model is an interpolated modified Kneser-Ney model of letter 4-grams. Spark
counts the 4-grams of all documents; lower orders follow from them. Characters
are mapped to ``SYMBOLS`` classes, so a language has at most SYMBOLS**4 keys
whatever the corpus, which is what allows sending the model to every task. It is
stored as one sorted array of keys for each order, with the values beside it.

Letters cannot tell real words in random order from prose, nor noise in a script
that they lump together. So a second model reads words. Words fall into
``CLASSES`` classes by hash; it multiplies the Kneser-Ney probability of a class
after the one before it by the word's share of its class. The classes stay small,
but the words are counted one by one, however many the corpus holds: every part
of the corpus sends sorted arrays of word hashes to tasks that each own a range of
hashes, and gets back one sum for each of its texts.

A text is rejected if its letter perplexity lies outside its language's band: too
high is noise, too low is repetition. Its word perplexity has an upper bound only,
since a text that was copied often makes its own words frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.llm.common import materialize, read_table

SYMBOLS, ORDER = 40, 4
LANGUAGES = 8
OTHER = "other"
STRETCH = 200
ROWS = 256
MARKS = b"#*$%&|<>"
CLASSES, SLOTS = 256, 1 << 16
# Words that share a slot holding more than 1 / COMMON of all words are counted as one, so none of the others is a hot key.
COMMON = 8192
PART_TEXTS, PART_WORDS = 1 << 16, 2_000_000
RANGE_WORDS = 4_000_000
LETTER, CLASS, SLOT = range(3)


def _classes() -> np.ndarray:
    """Class of each code point below 0x3000: 0 space, 1 digit, 2-4 marks, 5-30 a-z, 31-39 other letters."""
    out = np.empty(0x3000, np.int64)
    for code in range(len(out)):
        c = chr(code)
        if "a" <= c <= "z":
            out[code] = 5 + code - ord("a")
        else:
            out[code] = 0 if c.isspace() or code < 32 else 1 if c.isdigit() else 31 + code % 9 if c.isalpha() else 2 if c in ".,;:!?" else 3 if c in "'\"()-" else 4
    return out


_CLASS = _classes()


def grams(text: str) -> np.ndarray:
    """Key of every 4-gram of a text in lower case, which three spaces come before."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    s = np.zeros(len(codes) + ORDER - 1, np.int64)
    s[ORDER - 1:] = np.where(codes < len(_CLASS), _CLASS[np.minimum(codes, len(_CLASS) - 1)], 31 + codes % 9)
    key = s[:len(codes)]
    for i in range(1, ORDER):
        key = key * SYMBOLS + s[i:i + len(codes)]
    return key


class GramModel:
    """Modified Kneser-Ney probabilities of symbols, from the sorted keys of their n-grams and the counts of these."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, symbols: int = SYMBOLS, order: int = ORDER):
        self.symbols, self.order = symbols, order
        levels = [(keys, counts)]
        for shorter in range(order - 1, 0, -1):  # how many different symbols come before each shorter gram
            levels.append(np.unique(levels[-1][0] % symbols ** shorter, return_counts=True))
        self.keys, self.chance, self.rest = [], [], []
        below = lambda k: np.full(len(k), 1 / symbols)
        for k, c in reversed(levels):
            seen = np.bincount(np.minimum(c, 5), minlength=5)[1:5].astype(float)
            y = seen[0] / max(1.0, seen[0] + 2 * seen[1])
            off = np.array([0, *(np.clip(n - (n + 1) * y * seen[n] / max(1.0, seen[n - 1]), 0.1 * n, 0.9 * n) for n in (1, 2, 3))])[np.minimum(c, 3)]
            context, at = np.unique(k // symbols, return_inverse=True)
            total, spare = np.bincount(at, c), np.bincount(at, off)
            self.keys.append(k)
            self.chance.append((c - off) / total[at] + (spare / total)[at] * below(k % symbols ** max(0, len(self.keys) - 1)))
            self.rest.append((context, spare / total))
            below = self._order(len(self.keys))

    def _order(self, order: int):
        return lambda k: self.probability(k, order)

    def probability(self, keys: np.ndarray, order: int | None = None) -> np.ndarray:
        """Of the last symbol of each gram after the ones before it."""
        order = self.order if order is None else order
        if not order:
            return np.full(len(keys), 1 / self.symbols)
        known, chance = self.keys[order - 1], self.chance[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = chance[at]
        missed = np.flatnonzero(known[at] != keys)
        if len(missed):
            context, rest = self.rest[order - 1]
            before = keys[missed] // self.symbols
            at = np.minimum(np.searchsorted(context, before), len(context) - 1)
            out[missed] = np.where(context[at] == before, rest[at], 1.0) * self.probability(keys[missed] % self.symbols ** (order - 1), order - 1)
        return out


def perplexities(texts: list[str], models: dict[str, GramModel]) -> list[float | None]:
    """Of each text over all its characters; an empty one has none.

    Each stretch of ``STRETCH`` characters is taken under the model that fits it
    best, so quotes in another language count as prose and noise counts in full.
    """
    keys = [grams(t) for t in texts]
    sizes = np.array([len(k) for k in keys])
    if not sizes.sum():
        return [None] * len(texts)
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    starts = np.concatenate([first + np.arange(0, n, STRETCH) for first, n in zip(np.cumsum(sizes) - sizes, sizes)])
    best = np.full(len(starts), -np.inf)
    for model in models.values():
        np.maximum(best, np.add.reduceat(np.log(model.probability(known))[at], starts), out=best)
    sums = np.bincount(np.repeat(np.arange(len(sizes)), -(-sizes // STRETCH)), best, len(sizes))
    return [float(np.exp(-total / n)) if n else None for total, n in zip(sums, sizes)]


class WordHashes(dict):
    """48-bit hash of each word, without case and the punctuation around it; remembers words up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = out = xxhash.xxh64_intdigest(word.strip(b".,;:!?\"'()")) >> 16
        return out

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts, and how many words each text has."""
        words = [t.lower().encode("utf-8", "surrogatepass").split() for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return np.fromiter((self[w] for text in words for w in text), np.int64, int(sizes.sum())), sizes


def class_pairs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Key of every word's class after that of the word before it; class 0 comes before a text."""
    now = words % CLASSES
    before = np.concatenate([[0], now[:-1]])[:len(now)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return before * CLASSES + now


class WordModel:
    """The bounded part of the word model: class pairs, and the words in each hash slot."""

    def __init__(self, pairs: tuple[np.ndarray, np.ndarray], slots: np.ndarray):
        self.total = int(slots.sum())
        self.ranges = 1 + self.total // RANGE_WORDS
        self.common = slots > self.total / COMMON
        self.slot = np.log(np.maximum(slots, 1))
        every = np.arange(CLASSES ** 2)
        chance = GramModel(*pairs, CLASSES, 2).probability(every) if len(pairs[0]) else np.ones(len(every))
        self.pair = np.log(chance) - np.log(np.maximum(slots.reshape(-1, CLASSES).sum(0), 1))[every % CLASSES]

    def known(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text but for the counts of its rarer words, and which words these are."""
        common = self.common[words % SLOTS]
        logs = self.pair[class_pairs(words, sizes)] + np.where(common, self.slot[words % SLOTS], 0)
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), logs, len(sizes)), ~common


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers of equally long columns, compressed byte by byte of their places."""
    table = np.stack([np.asarray(c, np.uint64) for c in columns])
    return zstandard.compress(table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1).tobytes(), 1)


def unpack(data: bytes, columns: int) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(places.transpose(0, 2, 1)).view(np.uint64)[..., 0]


def _by_range(part: int, words: list[np.ndarray], texts: list[np.ndarray], ranges: int):
    """Words of one part of the corpus with their texts, as one sorted array for each range of hashes."""
    pairs, times = np.unique(np.concatenate(words).astype(np.uint64) << np.uint64(16) | np.concatenate(texts).astype(np.uint64), return_counts=True)
    owner = (pairs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(owner, prepend=np.uint64(ranges)))
    for i, j in zip(starts, [*starts[1:], len(pairs)]):
        yield part, int(owner[i]), pack(np.diff(pairs[i:j], prepend=np.uint64(0)), times[i:j])


def _count_range(table: pa.Table) -> pa.Table:
    """Count the words of one range over all parts; for each part, the sum of log counts of every text."""
    blobs = [unpack(b, 2) for b in table["words"].to_pylist()]
    pairs, times = [np.cumsum(b[0], dtype=np.uint64) for b in blobs], [b[1].astype(np.int64) for b in blobs]
    _, at = np.unique(np.concatenate(pairs) >> np.uint64(16), return_inverse=True)
    logs = np.log(np.bincount(at, np.concatenate(times)))[at]
    sums, first = [], 0
    for p, n in zip(pairs, times):
        text, where = np.unique(p & np.uint64(0xFFFF), return_inverse=True)
        total = np.bincount(where, n * logs[first:first + len(p)])
        sums.append(pack(np.diff(text, prepend=np.uint64(0)), np.round(total * 256)))
        first += len(p)
    return pa.table({"part": table["part"], "sums": pa.array(sums, pa.binary())})


def _sum_part(table: pa.Table) -> pa.Table:
    """Add up what all ranges say about the texts of one part."""
    total = np.zeros(PART_TEXTS)
    for blob in table["sums"].to_pylist():
        text, value = unpack(blob, 2)
        total[np.cumsum(text).astype(np.int64)] += value / 256
    there = np.flatnonzero(total)
    return pa.table({"part": pa.array([table["part"][0].as_py()] * len(there), pa.int64()), "at": pa.array(there, pa.int32()), "rare": total[there]})


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, marks, repeated lines, and words inside repeated runs of three."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    chars = len(text) - (len(raw) - len(raw.translate(None, b" \t\n\x0b\x0c\r")))
    repeated = 0
    if n > 3:
        names: dict[bytes, int] = {}
        w = np.fromiter((names.setdefault(x, len(names)) for x in words), np.int64, n)
        pairs = np.unique(w[:-1] * len(names) + w[1:], return_inverse=True)[1]
        _, run, times = np.unique(pairs[:-1] * len(names) + w[2:], return_inverse=True, return_counts=True)
        often = times[run] > 1
        inside = np.zeros(n, bool)
        for i in range(3):
            inside[i:n - 2 + i] |= often
        repeated = int(inside.sum())
    return n, chars, len(raw) - len(raw.translate(None, MARKS)), len(lines) - len(set(lines)), repeated


def _named(docs: DataFrame, languages: list[str]) -> DataFrame:
    lang = F.when(F.col("lang").isin(languages), F.col("lang")).otherwise(OTHER)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))


def train_models(docs: DataFrame, languages: list[str]) -> tuple[dict[str, GramModel], WordModel]:
    """A letter model for each of ``languages`` and one for all others, and the word model, counted over all documents."""
    def count(batches):
        seen: dict[tuple[int, str], np.ndarray] = {}
        hashes = WordHashes()

        def add(kind, lang, keys, size):
            seen.setdefault((kind, lang), np.zeros(size, np.int64))
            seen[kind, lang] += np.bincount(keys, minlength=size)

        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            by: dict[str, list[np.ndarray]] = {}
            texts = batch.column(1).to_pylist()
            for text, lang in zip(texts, batch.column(2).to_pylist()):
                by.setdefault(lang, []).append(grams(text))
            for lang, keys in by.items():
                add(LETTER, lang, np.concatenate(keys), SYMBOLS ** ORDER)
            words, sizes = hashes.of(texts)
            add(CLASS, "", class_pairs(words, sizes), CLASSES ** 2)
            add(SLOT, "", words % SLOTS, SLOTS)
        for (kind, lang), counts in seen.items():
            there = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([kind] * len(there), pa.int32()), pa.array([lang] * len(there), pa.string()), pa.array(there, pa.int32()),
                                   pa.array(counts[there])], ["kind", "lang", "gram", "n"])

    table = (_named(docs, languages).mapInArrow(count, "kind int, lang string, gram int, n long")
             .groupBy("kind", "lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram"))
    columns = lambda rows: (rows["gram"].to_numpy().astype(np.int64), rows["n"].to_numpy())
    letters = {lang: GramModel(*columns(rows)) for lang, rows in table[table["kind"] == LETTER].groupby("lang")}
    slots = np.zeros(SLOTS, np.int64)
    at, n = columns(table[table["kind"] == SLOT])
    slots[at] = n
    return letters, WordModel(columns(table[table["kind"] == CLASS]), slots)


def judge_texts(docs: DataFrame, spread: float = 3.0, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Plain counts, perplexities and verdict, one row for each row of ``docs``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, perplexity, word_perplexity.
    ``base_failed`` means fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated runs of three. Of the others, those are
    kept whose log perplexity lies within ``spread`` times the range of the
    middle half of their language from that half, and whose log word perplexity
    does not lie further above. Every language in the column lang has its own
    bands; the most frequent ones have their own letter model and the others
    share one. A NULL lang is a language of its own. A NULL or empty text has no
    words and no perplexity. Repeated rows and NULL ids keep their own rows; no
    rows give no rows.
    """
    top = docs.where("lang IS NOT NULL").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    languages = [r["lang"] for r in top]
    sent = docs.sparkSession.sparkContext.broadcast(train_models(docs, languages))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # A row is either a text with its place in its part of the corpus, or a part's words in one range of hashes.
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("lang", T.StringType()), *(T.StructField(n, T.LongType()) for n in names),
                           T.StructField("perplexity", T.DoubleType()), T.StructField("known", T.DoubleType()), T.StructField("at", T.IntegerType()),
                           T.StructField("part", T.LongType()), T.StructField("range", T.LongType()), T.StructField("words", T.BinaryType())])

    def run(batches):
        letters, model = sent.value
        hashes, part = WordHashes(), TaskContext.get().partitionId() << 32
        held, owners, texts_held, words_held = [], [], 0, 0

        def flush(like):
            rows = list(_by_range(part, held, owners, model.ranges)) if words_held else []
            empty = [pa.nulls(len(rows), c.type) for c in like.columns[:-3]]
            return pa.record_batch([*empty, *(pa.array([r[i] for r in rows], like.column(i - 3).type) for i in range(3))], like.schema.names)

        out = None
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            if texts_held + batch.num_rows > PART_TEXTS or words_held > PART_WORDS:
                yield flush(out)
                held, owners, texts_held, words_held, part = [], [], 0, 0, part + 1
            texts = batch.column(1).to_pylist()
            counts = np.array([plain_counts(t) for t in texts]).reshape(-1, len(names))
            words, sizes = hashes.of(texts)
            known, rare = model.known(words, sizes)
            at = texts_held + np.arange(len(texts))
            held.append(words[rare])
            owners.append(np.repeat(at, sizes)[rare])
            texts_held, words_held = texts_held + len(texts), words_held + int(rare.sum())
            n = len(texts)
            out = pa.record_batch([batch.column(0), batch.column(2).cast(pa.string()), *(pa.array(c, pa.int64()) for c in counts.T),
                                   pa.array(perplexities(texts, letters), pa.float64()), pa.array(known), pa.array(at, pa.int32()),
                                   pa.array([part] * n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], schema.names)
            yield out
        if out is not None:
            yield flush(out)

    both = materialize(_texts(docs).mapInArrow(run, schema))
    rare = (both.where("words IS NOT NULL").select("part", "range", "words").groupBy("range").applyInArrow(_count_range, "part long, sums binary")
            .groupBy("part").applyInArrow(_sum_part, "part long, at int, rare double"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    word_level = -(F.col("known") + F.coalesce("rare", F.lit(0.0))) / F.expr("nullif(n_words, 0)")
    rows = materialize(both.where("words IS NULL").drop("range", "words").join(rare, ["part", "at"], "left")
                       .withColumn("base_failed", failed).withColumn("level", F.log("perplexity")).withColumn("word_level", word_level)
                       .drop("part", "at", "known", "rare"))
    quarters = lambda c: F.percentile_approx(c, [0.25, 0.75], 10_000)
    half = rows.where("NOT base_failed").groupBy("lang").agg(quarters("level").alias("half"), quarters("word_level").alias("word_half"))
    reach = lambda c: spread * (F.col(c)[1] - F.col(c)[0])
    inside = (F.col("level").between(F.col("half")[0] - reach("half"), F.col("half")[1] + reach("half"))
              & (F.col("word_level") <= F.col("word_half")[1] + reach("word_half")))
    return (rows.join(F.broadcast(half), "lang", "left")
            .select("doc_id", *names, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "perplexity",
                    F.exp("word_level").alias("word_perplexity")))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules over every document."""
    return judge_texts(read_table(spark, base_dir, "documents"))
