"""The corpus pipeline over small tables made up for the test."""

import random

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ran", "tel", "sor", "vik") for c in ("", "um", "est")]
ITEM = "a farmer in the north sells 12 km of rope to Maria and later 12 more to Maria before winter comes"


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choices(WORDS, k=150))
    good = [text() for _ in range(120)]
    bad = [text() + " scum" * 5 for _ in range(60)]  # an insult for the classifier to find
    texts = good + bad + [good[0], good[1], f"{text()} {ITEM} {text()}", f"{text()} password = 'hunter22' {text()}"]  # a made-up password
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in got.collect()}
    assert kept >= set(range(2, 120)) and not kept & set(range(120, 180)) and 182 not in kept and 183 in kept
    assert len(kept & {0, 180}) == len(kept & {1, 181}) == 1
