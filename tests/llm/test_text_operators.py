"""Text operators on small rows made up for the tests, odd ones included."""

import hashlib
import random
import unicodedata
import zlib

import numpy as np
import pytest

from stationlens.llm import (
    chat_windows, decontamination, license_scan, perplexity, piece_spans, quality_grades, secret_ledger, token_files, url_decisions,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ran", "tel", "sor", "vik", "dum", "pas")]


def documents(spark, texts):
    """Rows from texts, with one repeated row and columns whose names the operators use as well."""
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], DOCS).selectExpr("*", "1 AS window", "'x' AS template", "2 AS ids", "3 AS blob", "4 AS hash")


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n))


# --- benchmark decontamination

ITEM = "a farmer in the north sells 12 km of rope to Maria and later 12 more to Maria before winter comes"


def test_leaks_plain_and_with_new_values(spark):
    other = ITEM.replace("12", "31").replace("Maria", "Petra").replace("km", "miles")
    mixed = ITEM.replace("12", "31", 1).replace("Maria", "Petra", 1)  # one value became two
    texts = [f"{prose(1)} {ITEM} {prose(2)}", f"{prose(3)} {other}", f"{prose(4)} {mixed}", ITEM.upper(), prose(5), None, "", "1 2 3 " * 5000]
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert (0, 7) in got and got[0, 7] and got[1, 7] is False
    assert {d for d, _ in got} == {0, 1, 3} and not {2, 4, 5, 6, 7} & {d for d, _ in got}
    docs = documents(spark, texts)
    assert decontamination.drop_leaks(docs, benchmark).columns == docs.columns
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_names_at_sentence_starts_and_in_other_letter_case(spark):
    tom = "Tom has 5 apples. Tom buys 7 more. Tom eats 3. How many apples does Tom have now?"
    train = "The train that Maria takes to Paris leaves at 9 and the one that Petra takes to Rome leaves at 11 today"
    texts = [f"{prose(i)} {t} {prose(i + 9)}" for i, t in enumerate((
        tom.replace("Tom", "Anna"), tom.lower(), tom.upper(), train.lower(), train.upper(), train.replace(" Maria", "\nMaria").replace(" Rome", "\n  Rome"),
        train.lower().replace("9", "8")))]
    benchmark = spark.createDataFrame([(1, tom), (2, train)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1): False, (1, 1): True, (2, 1): True, (3, 2): True, (4, 2): True, (5, 2): True, (6, 2): False}


def test_leaks_of_short_items_and_of_mere_numbers(spark):
    sums, short = "What is 17 + 25 - 8 + 31 - 4 + 12 - 9?", "Who wrote the Iliad?"
    texts = [f"{prose(1)} {sums} {prose(2)}", f"{prose(3)} {short.upper()}", sums.replace("9", "7"), "who wrote the Odyssey", f"{short} " * 3000, None, ""]
    benchmark = spark.createDataFrame([(1, sums), (2, short), (3, "?"), (4, None)], "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect())
    assert got == [(0, 1, 9, True), (1, 2, 4, True), (4, 2, 4, True)]


# --- chat formatting

def test_windows_read_back_whole_within_the_budget(spark):
    rng, rows = random.Random(1), []
    for conv in range(12):
        if conv % 2:
            rows.append((conv, 0, "system", "be <|kind|> \\ and </s> brief"))
        rows += [(conv, t, ("user", "assistant")[t % 2], prose(conv * 100 + t, rng.randint(0, 60))) for t in range(1, rng.randint(2, 40))]
    rows += [(50, 0, None, None), (50, None, "assistant", "<\\|end|> [\\\\INST] [INST]"), (50, 0, None, None), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=300, history=80).collect()
    read = chat_windows.read_windows(chat_windows.format_conversations(turns, budget=300, history=80)).collect()
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=key)
        parts = sorted((r for r in read if r.conv_id == conv), key=lambda r: r.window)
        assert [(t.role, t.text) for p in parts for t in p.turns] == [(r[2] or "", r[3] or "") for r in own]
        assert [t for p in parts for t in p.targets] == [r[3] or "" for r in own if r[2] == "assistant"]
        if conv is not None and conv % 2:
            assert all("<|turn|>system<|text|>" in w.text for w in windows if w.conv_id == conv)
    assert max(w.window for w in windows) > 2 and any(w.repeated for w in windows)
    assert max(len(w.text.split()) for w in windows) <= 300
    assert chat_windows.conversation_digests(turns.limit(0)).count() == 0


def test_windows_are_mostly_full_and_digests_match_the_turns(spark):
    rng = random.Random(11)
    sizes = [[rng.randint(50, 400) for _ in range(rng.randint(1, 60))] for _ in range(8)] + [[40] * 300]
    rows = [(c, t, ("user", "assistant")[t % 2], prose(c * 1000 + t, n)) for c, turns in enumerate(sizes) for t, n in enumerate(turns)]
    rows += [(100, t, "assistant", "\u6f22\u5b57" * 500) for t in range(10)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS window", "2 AS size", "3 AS part", "4 AS span")
    windows = chat_windows.format_conversations(turns, budget=2048, history=0).collect()
    last = {c: max(w.window for w in windows if w.conv_id == c) for c in range(9)}
    full = [len(w.text.split()) > 1024 for w in windows if w.conv_id < 100 and w.window < last[w.conv_id]]
    assert np.mean(full) > 0.9 and max(len(w.text.split()) for w in windows) <= 2048
    assert max(len(w.text) for w in windows if w.conv_id == 100) < 2200
    for got in chat_windows.conversation_digests(turns).collect():
        own = [r for r in rows if r[0] == got.conv_id]
        loss = "".join(r[3] for r in own if r[2] == "assistant")
        assert (got.n_turns, got.loss_chars, got.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in own).encode()).hexdigest()


# --- quality classifier

def test_grades_hold_out(spark):
    rng, texts, labels = random.Random(3), [], []
    for i in range(600):
        grade = rng.choice((0, 1, 2, 2))
        text = prose(i, rng.randint(20, 90))
        texts.append(text + " scum" if grade == 0 else text.replace(" ", "%% ") if grade == 1 else text)  # an insult for the classifier to find
        labels.append((i, int(grade != 1), int(grade == 0)))
    docs = documents(spark, [*texts, None, ""])
    rated = quality_grades.label_grades(spark.createDataFrame(labels[:400] + [(None, 1, 0), (401, None, None)], "doc_id long, quality int, toxic int"))
    got = {r.doc_id: r for r in quality_grades.graded_documents(docs, rated).collect()}
    right = [got[i].kept == (q == 1 and t == 0) for i, q, t in labels[402:]]
    assert np.mean(right) > 0.95 and len(got) == 602
    assert quality_grades.graded_documents(docs, rated.limit(0)).where("kept").count() == docs.count()
    assert quality_grades.keep_good(docs, rated).columns == docs.columns


# --- token files

def test_tokens_equal_the_library(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [prose(1, 3000), None, "", "Ünï don't 3.14, İ. x\x1cy", "a\n\n b ", "word " * 200_000, "é́ Σ ΟΔΟΣ"]
    text = token_files.load_tokenizer()
    library, at = Tokenizer.from_str(text), 0
    token_files.write_tokens(documents(spark, texts), str(tmp_path / "t"), text)
    got = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    for row, value in zip(got, texts + texts[-1:], strict=True):
        want = library.encode(value or "", add_special_tokens=False).ids + [2]
        assert row.start == at and np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)
    digest = token_files.token_digests(token_files.read_tokens(spark, str(tmp_path / "t"))).where("start = 0").first()
    assert digest.ids_crc32 == zlib.crc32(bytes(got[0].ids))
    token_files.write_tokens(documents(spark, texts).limit(0), str(tmp_path / "e"), text)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_other_tokenizers_give_the_ids_of_the_library(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["Ünï  Don't\n\n 3.14", " Leading  and\ttrailing ", None, "A" * 3000]
    text = token_files.load_tokenizer(name="byte_bpe_50k.json")
    token_files.write_tokens(documents(spark, texts), str(tmp_path / "t"), text)
    got = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    want = [Tokenizer.from_str(text).encode(t or "", add_special_tokens=False).ids + [2] for t in texts + texts[-1:]]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want


def test_ids_that_do_not_fit_raise_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="65536"):
        token_files.write_tokens(documents(spark, ["a"]), str(tmp_path / "t"), token_files.load_tokenizer(), end_id=65536)


def test_reading_can_start_at_a_checkpoint():
    ids = np.random.default_rng(1).integers(0, 500, 600_000) ** 2 % 997
    coder = token_files.Coder(token_files.frequencies(np.bincount(ids, minlength=1000)))
    data, marks = coder.encode(ids)
    assert len(marks) > 2 and (coder.decode(data, marks, len(ids)) == ids).all()
    middle = slice(marks[1]["step"] * token_files.LANES, marks[2]["step"] * token_files.LANES)
    assert (coder.decode(data, marks, len(ids), 1, 2) == ids[middle]).all()


# --- pieces

def test_pieces_equal_the_library_and_cover_the_text(spark):
    model = piece_spans.load_model()
    library = piece_spans.PieceEncoder(model).library
    rng = random.Random(2)
    texts = [None, "", " ", "\n", "a", " a  b ", "▁x ▁", "日本 😀\n\nz", prose(1, 20_000), *("".join(rng.choices("ab \n.é日😀▁<", k=20)) for _ in range(200))]
    got = {r.doc_id: r for r in piece_spans.encode_pieces(documents(spark, texts), model).collect()}
    for i, t in enumerate(texts):
        assert got[i].ids == library.encode(t or "")
        assert (got[i].ends or [0])[-1] == len((t or "").encode()) and got[i].ends == sorted(got[i].ends)
    assert piece_spans.piece_digests(documents(spark, texts).limit(0), model).count() == 0


def test_mapped_characters_keep_their_place_in_the_text(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(piece_spans.load_model())
    spec.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    model = spec.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["\ufb01ne \u2460 \uff21\uff22 caf\u00e9 \u33a1", "plain words", "  two  spaces ", ""]
    got = {r.doc_id: r for r in piece_spans.encode_pieces(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text) and got[i].ends == sorted(got[i].ends)
        raw = text.encode()
        spans = [raw[a:b].decode() for a, b in zip([0, *got[i].ends], got[i].ends)]
        for piece, span in zip(library.encode(text, out_type=str), spans):
            if len(piece.strip("\u2581")) > 1 and span.strip():
                assert unicodedata.normalize("NFKC", span).strip() == piece.strip("\u2581")


# --- license scans

def test_licenses_in_text(spark):
    long = license_scan.TEMPLATES["MIT"][2]
    texts = [f"{prose(1)}\nReleased under the MIT License.", prose(2), f"{prose(3)} {long.upper()} {prose(4)}", None, "", "licensed " * 30_000,
             f"{prose(5)} Licensed under CC BY-NC 4.0. {prose(6)}", long.replace("publish", "print").replace("sell", "trade")]
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0"), (7, "MIT")}
    assert license_scan.find_licenses(documents(spark, texts).limit(0)).count() == 0


def test_short_notices_and_licenses_of_like_wording(spark):
    headers = {name: texts[1] for name, texts in license_scan.TEMPLATES.items() if "GPL" in name}
    texts = [f"{prose(1)}\nAll rights reserved.", *(f"{prose(2)} {t} {prose(3)}" for t in headers.values()), " ".join(headers.values()),
             "all rights are reserved", f"{prose(4)} {license_scan.TEMPLATES['GPL-2.0'][0]}"]
    got = {(r.doc_id, r.license): r.first_word for r in license_scan.find_licenses(documents(spark, texts)).collect()}
    want = {(0, "All rights reserved"): 80, **{(i, name): 80 for i, name in enumerate(headers, 1)}, (8, "GPL-2.0"): 80}
    assert {k: v for k, v in got.items() if k[0] != 6} == want
    assert {name for i, name in got if i == 6} == set(headers)


# --- quality rules

def test_plain_counts():
    assert perplexity.plain_counts("") == (0, 0, 0, 0, 0)
    assert perplexity.plain_counts("a b c a b c\n\nx #é\nx #é") == (10, 12, 2, 1, 6)
    assert perplexity.plain_counts("a a a a") == (4, 4, 0, 0, 4)


def test_noise_is_rejected_and_prose_kept(spark):
    rng = random.Random(4)
    noise = ["".join(rng.choices("qxzjwkv  ", k=600)) for _ in range(4)]
    texts = [*(prose(i, 150) for i in range(200)), *noise, None, "", "same words here " * 100]
    got = {r.doc_id: r for r in perplexity.judge_texts(documents(spark, texts)).collect()}
    assert sum(got[i].kept for i in range(200)) >= 198 and not any(got[i].kept for i in range(200, 207))
    assert got[204].n_words == 0 and got[204].base_failed and got[206].base_failed
    assert perplexity.judge_texts(documents(spark, texts).limit(0)).count() == 0


def test_noise_in_most_of_a_text_is_rejected_and_a_foreign_quote_kept(spark):
    rng = random.Random(5)  # languages, names and noise are made up for the test
    names = lambda n: " ".join("".join(rng.choices("abdeiklmnoprstu", k=6)) for _ in range(n))
    native = lambda seed: f"{prose(seed, 150)} {names(seed % 15)}"
    foreign = lambda seed: native(seed).translate(str.maketrans("aeioubklmn", "uoyaecgwzh"))
    noise = "".join(rng.choices("qxzjwkv  ", k=1200))
    texts = [*map(native, range(100)), f"{native(307)} {noise}", f"{native(307)} {foreign(308)}"]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(1000 + i, foreign(i), "xx") for i in range(100)]
    got = {r.doc_id: r.kept for r in perplexity.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got[100] and got[101]


def test_every_language_has_its_own_band(spark):
    rng = random.Random(6)  # languages and names are made up for the test
    letters = "abcdefghijklmnoprstuvwxy"
    text = lambda lang, seed: prose(seed, 150).translate(str.maketrans(letters, letters[lang:] + letters[:lang]))
    rows = [(lang * 1000 + i, text(lang, lang * 1000 + i), f"l{lang}") for lang in range(10) for i in range(60 - lang)]
    rows.append((99_999, "".join(rng.choices("qxzjwkv  ", k=900)), "l9"))
    got = {r.doc_id: r.kept for r in perplexity.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got.pop(99_999) and np.mean([kept for i, kept in got.items() if i >= 9000]) > 0.9


def test_words_in_random_order_and_noise_in_another_script_are_rejected(spark):
    rng = random.Random(8)  # grammar, words and noise are made up for the test
    nouns, verbs = [[f"{a}{b}{end}" for a in WORDS for b in WORDS[:10]] for end in ("o", "en")]
    clause = lambda: f"the {rng.choice(nouns)} of a {rng.choice(nouns)} will {rng.choice(verbs)} with {rng.choice(nouns)} and"
    texts = [" ".join(clause() for _ in range(rng.randint(15, 30))) for _ in range(300)]
    mixed = " ".join(rng.sample(words := texts[0].split(), len(words)))
    greek = str.maketrans("abdefhiklmnoprstuvw", "αβδεφηικλμνοπρστυξω")
    noise = " ".join("".join(rng.choices("αβδεφηικλμνοπρστυξω", k=rng.randint(2, 7))) for _ in range(200))
    rows = [(i, t, "en") for i, t in enumerate([*texts, mixed])] + [(1000 + i, t.translate(greek), "el") for i, t in enumerate(texts)] + [(2000, noise, "el")]
    got = {r.doc_id: r.kept for r in perplexity.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got.pop(300) and not got.pop(2000) and np.mean(list(got.values())) > 0.98


def test_word_perplexity_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "RANGE_WORDS", 500)  # several ranges of hashes
    texts = [*(prose(i, 5 + i) for i in range(60)), "rare words, Rare!", None, ""]
    docs = documents(spark, texts).repartition(3)
    seen = [t or "" for t in [*texts, texts[-1]]]
    hashes = perplexity.WordHashes()
    words, sizes = hashes.of(seen)
    times = dict(zip(*np.unique(words, return_counts=True)))
    slots = np.bincount(words % perplexity.SLOTS, minlength=perplexity.SLOTS)
    model = perplexity.WordModel(np.unique(perplexity.class_pairs(words, sizes), return_counts=True), slots)
    got = {r.doc_id: r.word_perplexity for r in perplexity.judge_texts(docs).collect()}
    assert got[61] is None and got[62] is None
    for i, text in enumerate(texts[:61]):
        own, size = hashes.of([text])
        logs = model.pair[perplexity.class_pairs(own, size)] + np.log([times[w] for w in own])
        assert got[i] == pytest.approx(np.exp(-logs.mean()), rel=0.01)


def test_letter_model_is_a_distribution():
    keys, counts = np.unique(perplexity.grams(prose(1, 5000)), return_counts=True)
    model = perplexity.GramModel(keys, counts)
    for context in (keys[5] // 40, 12345):
        assert model.probability(context * 40 + np.arange(40)).sum() == pytest.approx(1)


# --- secret scans

def test_ledger_scans_only_new_blobs(spark, tmp_path, monkeypatch):
    key = "AKIA" + "Z9" * 9  # made up
    texts = [f"é token = '{'ab12' * 8}' {key}", "nothing", None, "", "password:short", f"{'deadbeef' * 4}"]
    ledger, docs = str(tmp_path / "ledger"), documents(spark, texts)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_ledger.scan_versions(docs, ledger).collect()}
    assert got[0] == [("assign", 2, 43), ("hex", 11, 43), ("access", 45, 67)] and got[5] == [("hex", 0, 32)]
    assert got[1] == got[2] == got[3] == got[4] == []
    size = spark.read.parquet(ledger).count()
    assert secret_ledger.scan_versions(docs, ledger).count() == 7 and spark.read.parquet(ledger).count() == size == 5
    more = docs.unionByName(documents(spark, ["a new version"]))
    assert secret_ledger.scan_versions(more, ledger).count() == 9 and spark.read.parquet(ledger).count() == 6
    clean = secret_ledger.redact_secrets(docs, str(tmp_path / "other"))
    assert clean.columns == docs.columns and clean.where("doc_id = 0").first().text == "é [secret]' [secret]"
    assert secret_ledger.scan_versions(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_only_new_texts_are_scanned_and_ids_may_be_paths(spark, tmp_path, monkeypatch):
    scanned, scan = [], secret_ledger._scan
    monkeypatch.setattr(secret_ledger, "_scan", lambda blobs: scanned.append(blobs.count()) or scan(blobs))
    old = [("src/a.py", f"version {i}") for i in range(20)] + [(None, "no path"), (None, "no path either")]
    schema, ledger = "doc_id string, text string", str(tmp_path / "ledger")
    assert secret_ledger.scan_versions(spark.createDataFrame(old, schema), ledger).count() == 22
    new = [*old, ("src/a.py", "password = 'hunter22'"), ("src/copy.py", "version 3")]  # a made-up password
    found = secret_ledger.scan_versions(spark.createDataFrame(new, schema), ledger).where("size(spans) > 0").collect()
    assert scanned == [22, 1] and [r.doc_id for r in found] == ["src/a.py"]


# --- URL decisions

def test_block_reaches_aliases_unless_one_is_allowed(spark):
    pages = spark.createDataFrame([
        (1, "http://www.bad.net/x/?utm_source=a#t", ""), (2, "https://copy.net/x", '<link href="https://bad.net/x" rel="canonical">'),
        (3, "https://free.net/y", ""), (4, "https://other.net/y", '<meta http-equiv="refresh" content="0; url=https://free.net/y">'),
        (5, "https://mirror.net/y", '<link rel=canonical href="https://other.net/y">'), (6, None, None), (7, "no scheme", None),
        (8, "HTTP://Sub.Free.NET", ""), (8, "https://free.net/y/blocked/1", ""), (9, "https://bad.net/x", None),
    ], "page_id long, url string, html string").selectExpr("*", "1 AS rule", "2 AS component")
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("free.net", "/", "allow"), ("free.net", "/y/blocked", "block")], "a string, b string, c string")
    got = sorted((r.page_id, r.host, r.rule, r.verdict) for r in url_decisions.judge_pages(pages, rules).collect() if r.rule)
    assert got == [(1, "www.bad.net", "bad.net/", "block"), (3, "free.net", "free.net/", "allow"),
                   (8, "free.net", "free.net/y/blocked", "block"), (9, "bad.net", "bad.net/", "block")]
    rest = {(r.page_id, r.host): r.verdict for r in url_decisions.judge_pages(pages, rules).collect() if not r.rule}
    assert rest == {(2, "copy.net"): "block", (4, "other.net"): "allow", (5, "mirror.net"): "allow", (6, ""): "allow", (7, ""): "allow", (8, "sub.free.net"): "allow"}
    assert url_decisions.judge_pages(pages.limit(0), rules).count() == 0


def test_links_without_scheme_host_or_folder_carry_a_block(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "https://a.net/p/q", link("//www.bad.net/x/")), (2, "https://b.net/p", link("http://m.bad.net/x?utm_source=z")),
        (3, "https://c.net/d/e?f", link("bad.html")), (4, "https://c.net/d/bad.html", ""), (5, "https://c.net", link("d/bad.html")),
        (6, "https://c.net/free", link("mailto:a@b.net")), (7, "https://c.net/more", link("#top")), (8, "https://bad.net/x", ""),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.net", "/x", "block"), ("c.net", "/d/bad", "block")], "a string, b string, c string")
    got = {r.page_id: r.verdict for r in url_decisions.judge_pages(pages, rules).collect()}
    assert got == {i: "allow" if i in (6, 7) else "block" for i in range(1, 9)}
