"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railcast.session import shared_dir
from tests.llm.cases import words

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_with_letters_stay_without_known_languages(spark, lang):
    texts = ["plain words here", "日本語", "12 !? 3", "", None]
    docs = spark.createDataFrame([(i, text, lang) for i, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_near_duplicates_with_repeated_and_shared_ids(spark):
    first, second, third = (" ".join(words(seed, 80)) for seed in (1, 2, 3))
    rows = [(1, first), (1, first), (2, second), (3, third), (3, first), (None, second), (4, ""), (5, None)]
    docs = spark.createDataFrame([(*row, "en") for row in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, first), (2, second), (3, third), (4, ""), (5, None)}
    assert kept.count() == 5


def test_all_stages_together(spark, tmp_path):
    """Made-up documents whose further columns have the names that the operators use."""
    passage, item = " ".join(words(50, 60)), " ".join(words(51, 80))
    texts = {i: " ".join(words(i, 150)) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4] + " more", 22: f"{texts[5][::-1]} {item}", 23: "12 34", 24: None, 30: passage}
    texts |= {31: f"{' '.join(words(31, 200))} {passage} {' '.join(words(32, 90))}"}
    taken = ("score", "lang_pred", "has_letter", "row_key", "n_words", "n_removed")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns({
        "lang": F.lit("en"), "n_chars": F.length("text"), **{name: F.concat(F.lit(name), "doc_id") for name in taken},
    })
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, rows, str(tmp_path)).write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
        assert rows.columns == docs.columns
        assert all(row[column] == f"{column}{row.doc_id}" for row in rows.collect() for column in taken)
    left = {row.doc_id: row.text for row in rows.collect()}
    assert set(left) == {*range(20), 30, 31}
    assert left[31] == f"{' '.join(words(31, 200))} {' '.join(words(32, 90))}"

    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert Counter(row.doc_id for row in packed.collect()) == Counter(list(left))
    stored = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before}
    assert stored == {"benchmark_leaks", "pieces"}  # all else was deleted on the way
