"""Text operators against plain versions on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from goalpath.llm import bpe, contamination, jaccard, language, quality, repeats, sharding, toxicity, words

DRAW = random.Random(7)
BASES = [[DRAW.choice("abcdefghijkl") + str(DRAW.randrange(9)) for _ in range(n)] for n in (2, 5, 9, 40, 80)]


def _variant(base):
    out = list(base)
    for _ in range(DRAW.choice([0, 0, 1, 1, 2, 3])):
        out[DRAW.randrange(len(out))] = DRAW.choice("XYZ") + str(DRAW.randrange(99))
    return " ".join(out)


ODD = [None, "", " \n ", "a", "A", "a\x1cb c", "été É\nété É", "日本語 😀", "\n".join(["x y"] * 30), "z" * 5000]
TEXTS = [_variant(base) for base in BASES for _ in range(20)] + ODD + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "own", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, items string, n_words int").repartition(5)


def shingles(text, size):
    found = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "").encode().split()
    return frozenset(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))) if found else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_near_duplicate_classes_equal_all_pairs(docs, size, percent):
    sets = [shingles(text, size) for text in TEXTS]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = jaccard.near_duplicates(docs, size, percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (2, c), (3, d), (None, c), (4, None), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.remove_near_duplicates(spark, frame, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (None, b), (2, c), (3, d), (4, None), (4, None)]))


@pytest.mark.parametrize("least", [5, 12, 35])
def test_repeated_passages_equal_a_count_of_all_windows(docs, least):
    found = [(text or "").encode().split() for text in TEXTS]
    counts = collections.Counter(tuple(w[i : i + least]) for w in found for i in range(len(w) - least + 1))
    expected = []
    for i, w in enumerate(found):
        gone = {k for s in range(len(w) - least + 1) if counts[tuple(w[s : s + least])] > 1 for k in range(s, s + least)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    rows = repeats.remove_repeats(docs, least).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == expected
    assert all(r.kept_text == (TEXTS[r.doc_id] or "") for r in rows if not r.n_removed)


def test_contamination_equals_a_lookup_of_all_windows(docs, spark):
    items = [(1, TEXTS[70]), (2, "a1 b2 c3"), (3, None), (4, "..."), (None, TEXTS[90]), (5, TEXTS[45].upper()), (6, "été")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        found = split(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[i : i + size])].add(item)
    expected = []
    for i, text in enumerate(TEXTS):
        found, hit, owners = split(text), set(), set()
        for window, own in windows.items():
            for s in range(len(found) - len(window) + 1):
                if tuple(found[s : s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    owners |= own
        expected.append((i, len(found), len(hit), sorted(str(o) for o in owners if o is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (1 << 20, 200):
        rows = contamination.find_contamination(docs, benchmark, pass_bytes=pass_bytes).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == expected
    clean = contamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, _, hit, _ in expected if not hit]


def test_encoding_equals_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


@pytest.mark.parametrize("text", ["<|endoftext|>x", "ΑΣ ΣΑΣ İ", "I'll 'S 12½ _a_", "a\x1cb c", "abc" * 400, "ǅ ﬁ ẞ"])
def test_odd_texts_encode_like_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    assert np.frombuffer(own.encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 50)
    rows = [(7 if i % 3 == 0 else i, DRAW.randrange(1, 90)) for i in range(3000)] + [(None, None)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, size long"), "doc_id", "size", 6).collect()
    assert len(placed) == len(rows)
    total = sum(size or 0 for _, size in rows)
    for shard in range(6):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 6) <= 200
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, size long"), "doc_id", "size", 6).count() == 0


def test_counts_for_quality_rules(docs):
    for row in quality.document_stats(docs).collect():
        text = TEXTS[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        counts = collections.Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        again = {k for i in range(len(found) - 7) if counts[tuple(found[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(again))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_trees_are_accurate_and_monotone():
    numbers = np.random.default_rng(3)
    x = numbers.uniform(size=(4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.6).astype(float)
    trees = quality.fit_trees(x[:2000], y[:2000], (-1, 0, 0))
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    steps = np.column_stack((np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.5)))
    assert (np.diff(trees.score(steps)) <= 1e-12).all()


def test_cross_parsing_counts_the_fewest_phrases():
    training = {"x": b" abab cabb ", "y": b" zz "}
    automata = language.Automata(training)
    for word in (b"abab", b"abba", b"q", b"zzabz"):
        data = np.frombuffer(word, np.uint8)
        found = automata.phrases(data, np.array([0]), np.array([len(word)]))[0]
        for count, text in zip(found, training.values(), strict=True):
            rest, phrases = b" " + word + b" ", 0
            while rest:
                size = max([1, *(n for n in range(1, len(rest) + 1) if rest[:n] in text)])
                rest, phrases = rest[size:], phrases + 1
            assert count == phrases


def test_languages_are_told_apart_on_held_out_texts(spark):
    syllables = {"aa": ["ti", "on", "the"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, " ".join("".join(DRAW.choices(syllables[s], k=3)) for _ in range(20)), s) for i, s in enumerate(["aa", "bb"] * 60)]
    train = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    test = spark.createDataFrame([*rows[80:], (500, None, None), (501, "12 … 3", None)], train.schema)
    found = language.identify(test, language.training_text(train)).collect()
    assert {r.lang_pred for r in found if r.doc_id >= 500} == {"und"}
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 500)
    assert {r.lang_pred for r in language.identify(test, {}).collect()} == {"und"}


def test_training_text_comes_from_whole_documents(spark):
    # Every text opens with the same long notice, which says nothing about its language.
    texts = ["notice " * 2000 + " ".join(f"w{i}x{j}" for j in range(3000)) for i in range(40)]
    rows = spark.createDataFrame([(text, "aa") for text in texts], "text string, lang string")
    found = language.training_text(rows, document_chars=500)["aa"]
    assert len(found) > 10_000 and found.count(b"notice") * 7 < 0.7 * len(found)


def test_long_words_are_cut_between_characters():
    automata = language.Automata({"ja": " 日本語 ".encode(), "en": b" words "})
    cuts = []
    automata.phrases = lambda data, starts, ends: cuts.extend(bytes(data[a:b]) for a, b in zip(starts, ends, strict=True)) or np.ones((len(starts), 2), int)
    text = "x日本語" * 40
    language.predict(pa.array([text, None, "a b"]), automata)
    assert all(0 < len(c) <= 35 for c in cuts)
    assert set("".join(c.decode() for c in cuts)) == set("x日本語ab")


def test_quality_sample_is_bounded(spark):
    texts = [" ".join(DRAW.choices(["tree", "river", "stone", "cloud"], k=30)) for _ in range(900)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(50)
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)], "doc_id long, quality int")
    seen = []
    fit, quality.fit_trees = quality.fit_trees, lambda values, wanted, *_: seen.append(len(wanted))
    try:
        for limit in (100, 5000):
            quality.fit_quality(quality.document_stats(rows), labels, limit)
    finally:
        quality.fit_trees = fit
    assert seen == [100, 900]


def test_repeated_runs_are_found_across_small_batches(spark):
    rows = spark.range(0, 60_000, 1, 4).selectExpr("id div 3 as hash_a", "0 as hash_b", "id as text_key", "1 as place", "false as copied")
    single = spark.range(100_000, 130_000).selectExpr("id as hash_a", "0 as hash_b", "id as text_key", "1 as place", "false as copied")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = repeats.repeated_runs(rows.unionByName(single).select("hash_a", "hash_b", "text_key", F.col("place").cast("int"), "copied"))
        assert sorted(r.text_key for r in found.distinct().collect()) == list(range(60_000))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_disguised_words_are_restored_and_scored(spark):
    # Insults and their disguises are made up for this test.
    plain = ["".join(DRAW.choices(["ton", "mer", "lo", "si"], k=2)) for _ in range(60)]
    texts = [" ".join(DRAW.choices(plain, k=12)) + (" moron" if i % 4 == 0 else "") for i in range(400)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    cases = ["tonmer m0r0n", "you m o r o n", "MOROOOON!", "m-o-r-o-n", "tonmer losi", None, "", "tonmer 12 losi"]
    test = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(test, *toxicity.train(train, train, labels)).collect()}
    assert [scores[i] >= toxicity.THRESHOLD for i in range(len(cases))] == [True] * 4 + [False] * 4


def test_spacing_and_doubled_letters_are_restored():
    # Insults and their disguises are made up for this test.
    text = "the moron saw an idiot and a moron met the idiot on a road " * 50
    codes = toxicity.CLASSES[np.frombuffer(text.encode(), np.uint8)]
    counts = np.zeros((toxicity.N_CLASSES,) * 3)
    np.add.at(counts, (codes[:-2], codes[1:-1], codes[2:]), 1)
    channel = toxicity.Channel(counts)
    cases = ["m 0 r 0 n", "m-0-r-0-n", "(m·o·r·o·n)", "m  o  r  o  n", "m - o\tr_ o * n", "mooron", "a m o r o n", "a " * 90 + "m o r o n"]
    cases += ["i.d.1.o.t", "1 d ! 0 t", "iddiott"]
    found, rows = toxicity.restored_words(pa.array(cases), channel)
    for i, case in enumerate(cases):
        restored = {word for text, row in zip(found, rows, strict=True) if row == i for word in text.split()}
        assert ("moron" if i < 8 else "idiot") in restored, case
    assert not len(toxicity.restored_words(pa.array(["1 2 3 4 ", "a road", None, ""]), channel)[0])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert jaccard.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert quality.quality_rules(empty, labels).count() == 0
    assert toxicity.score_toxicity(empty, *toxicity.train(empty, empty, labels)).count() == 0


def test_word_windows_stay_within_their_text():
    found = words.split(pa.array(["a b c", None, "d", "e f"]))
    assert found.bounds.tolist() == [0, 3, 3, 4, 6]
    assert words.gram_starts(found.bounds, 2).tolist() == [0, 1, 4]


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 40, 300, 2500)] + [pool[:0], pool[:200], pool[5:200]]
    at = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    rows = [[v & (2**64 - 1) for v in r.values()] for r in jaccard.sketches(np.concatenate(sets), at).to_pylist()]
    for a, x in zip(sets, rows, strict=True):
        for b, y in zip(sets, rows, strict=True):
            apart = sum((v ^ w).bit_count() for v, w in zip(x, y, strict=True))
            assert apart <= len(np.setxor1d(a, b))
            assert a is not b or apart == 0
    assert sum((v ^ w).bit_count() for v, w in zip(rows[-1], rows[-2], strict=True)) > 0


def test_a_very_long_word_is_restored_in_linear_time():
    pick = random.Random(1)
    text = "".join(pick.choices("abcdefgh0134579+@", k=60_000))
    channel = toxicity.Channel(np.ones((toxicity.N_CLASSES,) * 3))
    start = time.monotonic()
    toxicity.text_features(pa.array([text]), channel)
    assert time.monotonic() - start < 20 and max(map(len, channel.known)) <= 2 * toxicity.RUN_SIZE


def test_long_pieces_are_not_kept():
    lookup = bpe.Lookup(len)
    assert [lookup[piece] for piece in ("ab", "字" * 2_000, "ab")] == [2, 2_000, 2] and list(lookup) == ["ab"]


def test_a_filter_keeps_all_texts_asked_for(spark, monkeypatch):
    texts = spark.range(5_000).selectExpr("xxhash64(id) AS text_key", "CAST(id AS string) AS text")
    asked = texts.where("CAST(text AS int) % 10 = 3").select("text_key")
    for bits, most in ((1 << 26, 900), (1 << 10, 5_000)):
        monkeypatch.setattr(jaccard, "FILTER_BITS", bits)
        found = {int(r.text) for r in jaccard.with_keys(texts, asked).collect()}
        assert set(range(3, 5_000, 10)) <= found and len(found) <= most


def test_large_batches_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} some words of a text " * 40 for i in range(8000)]})
    words._powers.clear()
    tracemalloc.start()
    for part in words.slices([batch]):
        jaccard.token_sets(part.column("text"), 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80 << 20
