"""Spelling variants: words of a corpus that are one letter apart, and the common form of each.

The vocabulary is a trie held as a table of edges. Search states (word, rest, node)
start at every node of their own word, make their one edit there, and are then
joined with the edges level by level; a state that reaches the end of another word
has found a neighbour.

Only edits in the second half of a word are sought, in the words as they are and
in the reversed words, which together covers every edit. So all states start deep
in the trie, where nodes have few edges, and no join passes the crowded root.
An inserted letter is the deletion seen from the longer word, so only deletions
and replacements are followed.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.common import materialize, read_table

LETTERS = "A-Za-zÀ-ÿ"
# One in so many (document, word) pairs loses a letter, as a typing error would.
TYPO_EVERY = 199


def occurrences(docs: DataFrame, typo_every: int = TYPO_EVERY) -> DataFrame:
    """One row (word) for each run of letters, with A-Z lower-cased.

    Where ``typo_every`` divides the CRC-32 of ``<doc_id>:<run>``, the run loses
    the letter that the same number picks.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select("doc_id", F.explode(F.split(lowered, f"[^{LETTERS}]+")).alias("run")).where("run != ''")
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    hashed = runs.select("run", h.alias("h"))
    lost = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))
    return hashed.select(F.when(F.col("h") % typo_every == 0, shorter).otherwise(F.col("run")).alias("word"))


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5, typo_every: int = TYPO_EVERY) -> DataFrame:
    """Columns (word, n): the words of at least ``min_length`` letters that occur ``min_count`` times or more."""
    found = occurrences(docs, typo_every).where(F.length("word") >= min_length)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _node(reversed_: Column, prefix: Column) -> Column:
    """A trie node is the hash of its prefix. Equal hashes could only add candidates, which are verified."""
    return F.xxhash64(reversed_, prefix)


def _half() -> Column:
    return F.floor(F.length("letters") / 2).cast("int")


def trie_edges(spelled: DataFrame) -> DataFrame:
    """Columns (parent, letter, child, words, only, tail): the lower half of the trie of ``spelled``, where words share nodes.

    ``words`` counts the words below an edge. For a single one, ``only`` is its id
    and ``tail`` the hash of what follows the letter. The end of a word is an edge
    with an empty letter. Nodes of a single word lead to no other and are left out;
    a node has at most one edge for each letter of the alphabet.
    """
    at = spelled.select("id", "back", "letters", F.explode(F.sequence(_half(), F.length("letters"))).alias("i"))
    steps = at.select(
        "id", _node(F.col("back"), F.substring("letters", F.lit(1), F.col("i"))).alias("parent"),
        F.substring("letters", F.col("i") + 1, F.lit(1)).alias("letter"),
        _node(F.col("back"), F.substring("letters", F.lit(1), F.col("i") + 1)).alias("child"),
        F.xxhash64(F.substring("letters", F.col("i") + 2, F.length("letters"))).alias("tail"))
    edges = (steps.repartition("parent").groupBy("parent", "letter", "child")
             .agg(F.count("*").alias("words"), F.min("id").alias("only"), F.min("tail").alias("tail")))
    nodes = edges.groupBy("parent").agg(F.sum("words").alias("total"), F.collect_list(F.struct("letter", "child", "words", "only", "tail")).alias("edges"))
    return nodes.where("total > 1").select("parent", F.inline("edges"))


def _follow(met: DataFrame, rest: Column) -> DataFrame:
    """States behind the edges that they ``met``; where one word is left there, it is a neighbour (``near``) or none."""
    alone = F.col("words") == 1
    return met.where(~alone | (F.col("tail") == F.xxhash64(rest))).select(
        "id", rest.alias("rest"), F.col("child").alias("node"), F.when(alone, F.col("only")).alias("near"))


def _rest(skipped: int) -> Column:
    return F.substring("rest", F.lit(skipped + 1), F.length("rest"))


def neighbours(words: DataFrame) -> DataFrame:
    """Columns (id, near), both ways: ids of ``words`` (id, word) that differ by one inserted, deleted or replaced letter.

    ``words`` holds each word once, under its own id. A few of the pairs may differ
    by more, where hashes agree by chance.
    """
    spelled = words.select("id", F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("letters")),
                                                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters")))).alias("s")).select("id", "s.*")
    edges = materialize(trie_edges(spelled))
    starts = spelled.select("id", "back", "letters", F.explode(F.sequence(_half(), F.length("letters") - 1)).alias("i")).select(
        "id", F.substring("letters", F.col("i") + 1, F.length("letters")).alias("rest"),
        _node(F.col("back"), F.substring("letters", F.lit(1), F.col("i"))).alias("node"))
    letter, following = F.substring("rest", 1, 1), F.substring("rest", 2, 1)
    # Of two words that differ in one letter, the one with the smaller letter finds the other.
    replaced = F.col("letter") > letter
    # Of equal letters in a row, only the last is deleted.
    deleted = (F.col("letter") == following) & (letter != following)
    first = materialize(starts.join(edges, (starts["node"] == edges["parent"]) & (replaced | deleted)))
    level = materialize(_follow(first.where(replaced), _rest(1)).union(_follow(first.where(deleted), _rest(2))))
    found = [level]
    while not (states := level.where("near IS NULL").drop("near")).isEmpty():
        level = materialize(_follow(states.join(edges, (states["node"] == edges["parent"]) & (F.col("letter") == letter)), _rest(1)))
        found.append(level)
    pairs = reduce(DataFrame.union, [f.where("near IS NOT NULL").select("id", "near") for f in found])
    return pairs.union(pairs.select("near", "id")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """Columns (word, root) from links (word, form) without a cycle: where the links lead in the end."""
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("at"), F.col("root").alias("next"))
        stepped = materialize(now.join(onward, now["root"] == onward["at"], "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        now = stepped.select("word", "root")
        if stepped.where("next IS NOT NULL").isEmpty():
            return now


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, typo_every: int = TYPO_EVERY) -> DataFrame:
    """Columns (word, form, root, n, n_near, form_n), one row for each word of the vocabulary.

    ``form`` is the most frequent word one letter away (of equally frequent ones
    the first in code-point order), if it occurs at least ``times`` as often as
    the word itself; otherwise it is NULL, and so is ``form_n``, its count.
    ``root`` is where the forms lead in the end, the word itself without one.
    ``n_near`` counts the words one letter away. A NULL or empty text has no
    words, repeated rows count each time, and no rows give no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms lead to ever more frequent words")
    words = materialize(vocabulary(docs, min_length, min_count, typo_every).withColumn("id", F.monotonically_increasing_id()))
    other = words.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    linked = neighbours(words.select("id", "word")).join(other, "near").join(words, "id").where(F.levenshtein("word", "near_word", 1) == 1)
    best = F.min_by(F.struct("near_word", "near_n"), F.struct(-F.col("near_n"), "near_word"))
    per_word = linked.groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = F.col("best.near_n") >= times * F.col("n")
    named = materialize(words.join(per_word, "id", "left").select(
        "word", F.when(taken, F.col("best.near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.near_n")).alias("form_n")))
    roots = follow_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants over all documents."""
    return spelling_variants(read_table(spark, base_dir, "documents"))
