"""Tokens, packing, URL rules, languages, neighbours, likelihoods and grades."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railcast.llm import language, language_model, neighbours, packing, quality, token_counts, url_rules
from tests.llm.cases import folded, frame, words

MIXED = {
    1: "The cat  sat\non the mat.", 2: "Ünïcode 日本語 😀 and   spaces ", 3: "don't <|endoftext|> stop </s> <0x0A>",
    4: " " * 500 + "x", 5: "a" * 3000, 6: "▁ literal mark", 7: "x=1;y!='2' it's THE end...",
}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    pick = random.Random(1)
    noise = {100 + i: "".join(pick.choice(" aehtino▁\n1!é日") for _ in range(pick.randrange(200))) for i in range(300)}
    docs = frame(spark, MIXED | noise)
    found = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), limit=50).collect()
    expected = [
        (r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 50) for r in docs.collect()
    ]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    docs = frame(spark, MIXED | {200 + i: " ".join(words(i, 5 + 7 * i)) for i in range(60)})
    found = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), limit=256).toPandas()
    pieces = Counter()
    for row in docs.collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 256):
            part = ids[at : at + 256]
            pieces[(row.doc_id, at // 256, at, len(part), zlib.crc32(part.tobytes()))] += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    rows = [tuple(None if isinstance(x, float) and math.isnan(x) else int(x) for x in r) for r in found[columns].itertuples(index=False)]
    assert Counter(rows) == pieces
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"].to_numpy() == np.cumsum(sequence["length"]) - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    assert found["sequence_id"].nunique() <= 1.02 * found["length"].sum() / 256 + 1


def test_packing_of_many_lengths_wastes_nothing():
    pick = random.Random(3)
    histogram = Counter(min(4096, int(pick.lognormvariate(6, 1.2)) + 1) for _ in range(6000))
    plan = packing.plan_sequences(histogram, 4096)
    assert sum(times for times, _ in plan) == -(-sum(length * count for length, count in histogram.items()) // 4096)


def test_packing_of_skewed_lengths_needs_the_fewest_sequences():
    histogram = {2560: 8000, 1400: 8000, 512: 24000}
    plan = packing.plan_sequences(histogram, 4096)
    placed = Counter()
    for times, combination in plan:
        assert sum(length * count for length, count in combination.items()) <= 4096
        placed.update({length: times * count for length, count in combination.items()})
    assert placed == histogram
    assert sum(times for times, _ in plan) <= 11_000 * 1.002 + 1  # 2560 + 1400 and 8 * 512


def test_url_rules_of_whole_hosts(spark):
    urls = ["http://localhost", "http://localhost/a", "http://a.localhost/", "http://localhosts/", "http://my.example.com?x", "http://example.community/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, {"localhost": "block", "example.com": "block"}).collect()}
    assert found == {0: "localhost", 1: "localhost", 2: "localhost", 3: None, 4: "example.com", 5: None}


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {
        "http://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://www.example.com/de/#top": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://net/x://y": ("net", "/x://y", "net/", "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)] + [(None, None, "x"), (0, next(iter(urls)), "x")],
                                  "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 2
    found = {r.page_id: tuple(r)[1:] for r in rows}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_language_of_unseen_texts(spark):
    syllables = {"aa": ["the", "ing", "th", "er"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["ción", "os", "la", "ñ"]}
    pick = random.Random(2)
    rows = [(lang, " ".join("".join(pick.choices(parts, k=3)) for _ in range(40))) for lang, parts in syllables.items() for _ in range(30)]
    known = spark.createDataFrame([*rows[::2], (None, "x y z"), ("aa", None)], "lang string, text string")
    profiles = language.learn_profiles(known)
    assert list(profiles) == ["aa", "bb", "cc"]
    tests = spark.createDataFrame([*rows[1::2], ("und", None), ("und", "12 !? 3"), ("und", "")], "lang string, text string")
    found = language.predict_language(tests.withColumn("score", F.lit("x")), profiles).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.predict_language(tests, {}).collect()} == {"und"}


def test_nearest_neighbours_match_all_products(spark):
    random_ = np.random.Generator(np.random.PCG64(1))
    vectors = random_.normal(size=(300, 8)).round(1)
    vectors[100:180] = vectors[5]  # many equal vectors: ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    stored = vectors.astype(np.float32).astype(np.float64)
    expected = []
    for query in range(0, 300, 20):
        score = (stored * stored[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != query][:20]
        expected += [(query, rank, i, score[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert [r.score for r in found] == pytest.approx([e[3] for e in expected])
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_likelihoods(spark):
    pick = random.Random(4)
    follow = {i: pick.sample(range(60), 3) for i in range(60)}  # each word has three likely successors
    texts = {}
    for i in range(300):
        word, text = pick.randrange(60), []
        for _ in range(40):
            text.append(f"Word{word}")
            word = pick.choice(follow[word])
        texts[i] = " ".join(text)
    docs = frame(spark, texts).select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))
    training = docs.filter("NOT held_out")
    found = language_model.score_texts(docs, training).collect()
    counts = Counter(w for r in training.collect() for w in [*folded(r.text), None])
    total = sum(counts.values())
    by_id = {r.doc_id: r.text for r in docs.collect()}
    for row in found:
        tokens = [*folded(by_id[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base)
    unseen = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)
    assert language_model.score_texts(docs.limit(0), training.limit(0)).count() == 0


def test_model_probabilities_add_up():
    pairs = np.random.Generator(np.random.PCG64(1)).poisson(3, (40, 40)).astype(np.float32)
    assert (10 ** language_model.fit(pairs).astype(float)).sum(axis=1) == pytest.approx(np.ones(40), abs=1e-3)


def test_grades_of_unseen_texts(spark):
    pick, marks = random.Random(6), {0: "awful", 1: "dull", 2: "fine"}
    rows = []
    for i in range(900):
        text = words(i + 500, 60)
        text[pick.randrange(60)] = text[pick.randrange(60)] = marks[i % 3]
        rows.append((i, " ".join(text), i % 3))
    rated = spark.createDataFrame(rows[:600] + [(None, None, 1), (1, "x", None)], "doc_id long, text string, grade int")
    texts, ratings = rated.select("doc_id", "text"), rated.select("doc_id", "grade")
    model = quality.learn_quality(texts, ratings)
    found = quality.grade_documents(spark.createDataFrame(rows[600:], "doc_id long, text string, kept int"), model).collect()
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in found]) > 0.95
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in found]) > 0.9
    assert quality.grade_documents(frame(spark, {}), model).count() == 8
    assert quality.learn_quality(texts, ratings.limit(0)) is None
    assert all(r.kept for r in quality.grade_documents(frame(spark, {}), None).collect())


def test_grades_follow_stems_with_changing_endings(spark):
    pick = random.Random(8)  # every bad text holds the stem with another ending, so no whole word repeats
    rows = []
    for i in range(800):
        text = words(i + 3000, 80)
        if i % 4 == 0:
            text[pick.randrange(80)] = f"Grumbl{pick.randrange(10**6):x}."
        rows.append((i, " ".join(text), int(i % 4 > 0)))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_quality(rated.filter("doc_id < 600"), rated)
    found = quality.grade_documents(rated.filter("doc_id >= 600"), model).collect()
    assert len(found) == 200 and all(r.kept == (r.doc_id % 4 > 0) for r in found)


def test_features_match_a_plain_count():
    texts = ["Idea ideas, ideal IDEA", None, "", "Straße " + "x " * 300]
    got = [slots[a:b] for slots, bounds in quality.features(pa.array(texts)) for a, b in zip(bounds[:-1], bounds[1:])]
    assert [len(row) for row in got[1:3]] == [0, 0]
    # idea, ideas, the comma, ideal and the stem "idea" of two of them, all frequent in so short a text
    assert len(got[0]) == 2 * 5
    # one word and its stems of 4 to 6 bytes, once in 301 words; the other word is frequent
    assert len(got[3]) == 1 + 3 + 2
