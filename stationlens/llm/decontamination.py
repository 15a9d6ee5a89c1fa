"""Benchmark decontamination that also catches re-parameterised questions.

A text becomes a template: numbers, names and units are replaced by typed
placeholders. Windows of template words from the benchmark are looked up in the
documents with a hash join, and beside them windows that keep the names, for copies
in other letter case, and windows that take every capitalised word for a name, as
sentences may start with one. A hit fixes how a document and an item line up; the
pair counts only if a long enough run of the item's template is there, and if
each value of the item is replaced by one and the same value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.common import broadcast_within, materialize, read_table, without_ids

# Documents are cut into blocks of this many words and looked up among the benchmark's windows at every
# word, so any shared run of ``SHORTEST`` words holds a block.
WINDOW = 5
SHORTEST = 2 * WINDOW - 1
NUMBER, UNIT, NAME = "0", "0u", "ꞏ"  # placeholders; the last is a letter that texts do not use
UNITS = ("km", "m", "cm", "mm", "mi", "miles", "kg", "g", "mg", "lb", "lbs", "oz", "l", "ml", "h", "hours", "hour",
         "min", "minutes", "minute", "s", "seconds", "days", "day", "weeks", "years", "dollars", "euros", "cents", "percent")
# A capitalised word, not in capitals, that follows a word and not the start of a sentence.
_NAMES = r"\p{Lu}(?<=[\p{L}\p{N},;:]\s{1,4}\p{Lu})\p{Ll}\p{L}*"
_CAPITALISED = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}\p{L}*"
_GAPS = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-case words after an empty one; the digits of a number are one word."""
    return F.split(F.concat(F.lit(" "), F.lower(F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", ""))), _GAPS)


def template(text: Column, names: str = _NAMES) -> Column:
    """The same words with placeholders, position by position."""
    named = F.regexp_replace(text, names, NAME)
    plain = F.lower(F.regexp_replace(named, "[0-9]+(?:[.,][0-9]+)*", NUMBER))
    return F.split(F.concat(F.lit(" "), F.regexp_replace(plain, rf"(?<=\b0 )(?:{'|'.join(UNITS)})\b", UNIT)), _GAPS)


def _forms(text: Column) -> list[Column]:
    """The words of a text, its template, and the template if every capitalised word is a name."""
    return [words(text).alias("words"), template(text).alias("template"), template(text, _CAPITALISED).alias("capitals")]


def _once(*columns: Column | str) -> Column:
    """The columns of a select, computed once a row; else Spark may compute them anew at each word that a later lambda looks at."""
    return F.inline(F.array(F.struct(*columns)))


def _windows(rows: DataFrame, key: str, step: int) -> DataFrame:
    """Columns (key, at, hash) of every ``step``-th window, a row for each different form of it."""
    named = F.zip_with("template", "words", lambda t, w: F.when(t == NAME, w).otherwise(t))
    starts = F.sequence(F.lit(1), F.size("template") - WINDOW, F.lit(step))
    forms = lambda i: F.array_distinct(F.array(*[F.xxhash64(F.slice(f, i + 1, WINDOW)) for f in ("template", "capitals", "named")]))
    hashed = F.transform(starts, lambda i: F.struct(i.alias("at"), forms(i).alias("hashes")))
    return (rows.select(key, _once("template", "words", "capitals")).select(key, _once("template", "capitals", named.alias("named")))
            .select(key, F.explode(F.when(F.size("template") > WINDOW, hashed)).alias("window"))
            .select(key, "window.at", F.explode("window.hashes").alias("hash")))


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, UNIT, NAME)


def _whole_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Columns (doc_id, item_id, run_words, same_values) of the ``items`` (item_id, item) whose words all follow each other in a document."""
    first = F.least(F.size("item"), F.lit(SHORTEST - 1))  # so many lengths of window at most
    lengths = [row[0] for row in items.select(first).distinct().collect()]
    known = broadcast_within(materialize(items.select("item_id", F.xxhash64(F.slice("item", F.lit(1), first)).alias("hash"))))
    plain = F.array_remove(words(F.col("text")), "")
    hashes = F.transform(F.sequence(F.lit(1), F.size("plain")), lambda i: F.struct(
        i.alias("at"), F.array(*[F.xxhash64(F.slice("plain", i, n)) for n in lengths]).alias("hashes")))
    hits = materialize(docs.select("doc_id", _once(plain.alias("plain"))).where(F.size("plain") > 0)
                       .select("doc_id", F.explode(hashes).alias("window")).select("doc_id", "window.at", F.explode("window.hashes").alias("hash"))
                       .join(known, "hash").groupBy("doc_id", "item_id").agg(F.collect_set("at").alias("places")))
    held = docs.select(F.col("doc_id").alias("held_id"), plain.alias("plain"))
    same = F.exists("places", lambda at: F.slice("plain", at, F.size("item")) == F.col("item"))
    return (hits.join(held, F.col("doc_id").eqNullSafe(F.col("held_id")))
            .join(broadcast_within(items.withColumnRenamed("item_id", "known_id"), 100_000), F.col("item_id").eqNullSafe(F.col("known_id")))
            .select("doc_id", "item_id", F.size("item").cast("long").alias("run_words"), F.lit(True).alias("same_values"), _once("plain", "item", "places"))
            .where(same).select("doc_id", "item_id", "run_words", "same_values").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, run_words: int = 13) -> DataFrame:
    """Columns (doc_id, item_id, run_words, same_values), a row for each document and item it holds.

    A document holds an item if ``run_words`` words of the item's template, or
    four fifths of a shorter item but 9 at least, follow each other there. ``same_values``
    tells a plain copy from a re-parameterised one. Items of fewer than 9 words,
    or with few besides numbers and names, have templates too common to tell;
    a document holds them if all their words follow each other there, numbers
    included. NULL or empty texts hold
    nothing. Repeated rows give one row; rows without an id give one with a
    NULL id. Other columns are not read.
    """
    items = materialize(benchmark.where("text IS NOT NULL").select(
        "item_id", *_forms(F.col("text"))).distinct())
    item = F.array_remove("words", "")
    literal = F.size(F.filter("template", lambda w: ~_is_slot(w)))
    common = (F.size(item) < SHORTEST) | (literal <= WINDOW)
    whole = materialize(items.where(common).select("item_id", item.alias("item")).where(F.size("item") > 0).distinct())
    items = items.where(~common)
    known = _windows(items, "item_id", 1)
    known = broadcast_within(materialize(known.select("item_id", F.col("at").alias("item_at"), "hash")))
    texts = docs.select("doc_id", *_forms(F.col("text")))
    hits = materialize(_windows(texts, "doc_id", WINDOW).join(known, "hash")
                       .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    ids = broadcast_within(materialize(hits.select(F.col("doc_id").alias("hit_id")).distinct()))
    held = materialize(docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi")
                       .select(F.col("doc_id").alias("held_id"), F.struct(*_forms(F.col("text"))).alias("held")))
    pairs = (hits.join(held, F.col("doc_id").eqNullSafe(F.col("held_id")))
             .join(broadcast_within(items.withColumnRenamed("item_id", "known_id"), 100_000), F.col("item_id").eqNullSafe(F.col("known_id"))))

    place = F.sequence(F.lit(1), F.size("template") - 1)
    there = lambda form, i: F.when(i + F.col("shift") >= 1, F.get(F.col("held")[form], i + F.col("shift")))
    agrees = lambda form, i: F.coalesce(there(form, i) == F.get(form, i), F.lit(False))
    lined = F.transform(place, lambda i: F.struct(
        F.get("template", i).alias("slot"), F.get("words", i).alias("value"), there("words", i).alias("other"),
        (agrees("template", i) | agrees("words", i)).alias("same"),
        (agrees("capitals", i) & (F.get("capitals", i) == NAME)).alias("names")))
    changes = lambda which: F.array_distinct(F.transform(F.filter("lined", which), lambda w: F.struct(w["value"].alias("a"), w["other"].alias("b"))))
    # Two capitalised words are names if the one stands for the other throughout.
    steady = lambda w: w["names"] & ~F.exists("renamed", lambda v: (v["a"] == w["value"]) & (v["b"] != w["other"]))
    marks = F.array_join(F.transform("lined", lambda w: F.when(w["same"] | steady(w), "x").otherwise(" ")), "")
    run = F.array_max(F.transform(F.split("marks", " "), F.char_length))
    held_run = F.slice("lined", F.instr(F.col("marks"), F.repeat(F.lit("x"), F.col("run"))), F.col("run"))
    found = (pairs.select("doc_id", "item_id", (F.size("template") - 1).alias("length"), lined.alias("lined"))
            .select("doc_id", "item_id", "length", _once("lined"))
            .select("doc_id", "item_id", "length", _once("lined", changes(lambda w: w["same"] & _is_slot(w["slot"])).alias("values"),
                                                         changes(lambda w: w["names"]).alias("renamed")))
            .withColumn("marks", marks).withColumn("run", run)
            .where(F.col("run") >= F.least(F.lit(run_words), F.greatest(F.ceil(F.col("length") * 0.8), F.lit(SHORTEST))))
            .where(F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["a"]))))
            .groupBy("doc_id", "item_id").agg(
                F.max("run").cast("long").alias("run_words"),
                F.bool_or(F.forall("values", lambda v: v["a"] == v["b"]) & F.forall(held_run, lambda w: w["value"] == w["other"])).alias("same_values")))
    return found if whole.isEmpty() else found.union(_whole_copies(docs, whole))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    return without_ids(docs, find_leaks(docs, benchmark).select("doc_id"))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
