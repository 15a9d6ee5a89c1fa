"""Secret scans over every version of a text, with a ledger of what was scanned.

A version is addressed by the SHA-256 of its content. The ledger holds one row
for each blob and rule version that was scanned, with the spans found. A run
scans only blobs that the ledger lacks for the current rules, adds them, and
joins the findings back to every row that has the blob.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.common import broadcast_within, joined, materialize, read_table
from stationlens.session import scratch_dir
from stationlens.sources.storage import path_exists

# Kinds in the order that breaks ties: pattern, words one of which occurs in every match, and the
# least length of the match or of its group "value".
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
               ("password", "passwd", "secret", "token", "apikey", "api_key"), 6),
    "access": (r"AKIA[A-Z0-9]+", ("akia",), 20),
    "hex": (r"[0-9a-f]{24,}", (), 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
                    ("private key-----",), 1),
    "code_host": (r"(?:gh[pousr]|github_pat|glpat)[_-][A-Za-z0-9_-]+", ("gh", "glpat"), 24),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", ("eyj",), 40),
}
SPANS = "array<struct<kind:string,start:int,end:int>>"
_COMPILED = {kind: (re.compile(pattern, re.ASCII), words, least) for kind, (pattern, words, least) in RULES.items()}


def rule_version() -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by kind as listed."""
    lower, found = text.lower(), []
    for order, (kind, (pattern, words, least)) in enumerate(_COMPILED.items()):
        if words and not any(w in lower for w in words):
            continue
        for m in pattern.finditer(text):
            if len(m["value"] if "value" in pattern.groupindex else m[0]) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _scan(blobs: DataFrame) -> DataFrame:
    """Columns (blob, spans) for rows of (blob, text)."""
    def run(batches):
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["blob", "spans"])

    return blobs.mapInArrow(run, f"blob binary, spans {SPANS}")


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Columns (doc_id, blob, spans), one row for each row of ``versions``.

    ``versions`` has doc_id, a number or text that may repeat for the versions
    of one document, and text. Only texts that the ledger lacks are scanned. ``ledger`` is a folder on shared storage that is created when
    missing and only ever added to; one run at a time may write it. A NULL text
    counts as an empty one; texts without secrets have no spans. NULL ids and
    repeated rows keep their own rows. No rows give no rows.
    """
    spark, rules = versions.sparkSession, rule_version()
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    short = F.xxhash64(F.coalesce("text", F.lit("")))
    paths = materialize(versions.select("doc_id", blob.alias("blob"), short.alias("short")))
    wanted = paths.groupBy("blob").agg(F.min("doc_id").alias("__first"), F.min("short").alias("__short"))
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).where(F.col("rules") == rules).select("blob")
        wanted = wanted.join(seen, "blob", "left_anti")
    # A blob is scanned where its first row lies, found by id and a short hash; one without any id wherever it is.
    first = broadcast_within(materialize(wanted.select("__first", "__short")))
    unseen = (versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(first, (F.xxhash64("text") == F.col("__short")) & F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")
              .select(F.unhex(F.sha2("text", 256)).alias("blob"), "text"))
    found = _scan(unseen).groupBy("blob").agg(F.first("spans").alias("spans"))
    if path_exists(spark, ledger):
        found = found.join(seen, "blob", "left_anti")
    found.withColumn("rules", F.lit(rules)).write.mode("append").parquet(ledger)
    spans = spark.read.parquet(ledger).where(F.col("rules") == rules).select("blob", "spans")
    return paths.join(spans, "blob").select("doc_id", "blob", "spans")


def redact_secrets(docs: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``scan_versions`` finds replaced by ``mark``.

    Overlapping spans are replaced together. An ``n_chars`` column follows the
    new text. Texts without secrets stay as they are.
    """
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _redacted(t, mark))

    dirty = materialize(scan_versions(docs, ledger).where(F.size("spans") > 0).select(F.col("blob").alias("__blob")).distinct())
    marked = docs.join(broadcast_within(dirty), F.unhex(F.sha2("text", 256)) == F.col("__blob"), "left")
    clean = marked.where("__blob IS NULL").select(*[docs[c] for c in docs.columns])
    new = marked.where("__blob IS NOT NULL").drop("__blob").withColumn("text", redact("text"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(new)


def _redacted(text: str, mark: str) -> str:
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, their digest, and all spans."""
    found = scan_versions(read_table(spark, base_dir, "documents"), scratch_dir(spark, "secret-ledger"))
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
