"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
in the shared folder, and returns those it keeps, with the same columns.  The
last stage returns every remaining document's place in the training sequences.

A stage's result must be written before the next stage starts, as ``run`` does:
what earlier stages stored on the way is deleted then.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm import decontamination, language, near_duplicates, packing, repeats
from railcast.llm.frames import read_table
from railcast.llm.jobs import tokenizer_file
from railcast.session import discard, stored, take_written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class _Leftovers(threading.local):
    """Folders that the stages of this thread's present run have stored."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_leftovers = _Leftovers()


def _clears_up(stage: Stage) -> Stage:
    """Before the stage, delete what earlier ones stored, but for what its documents are read from."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        read = docs.inputFiles() if _leftovers.paths else []
        needed = [path for path in _leftovers.paths if any(os.path.basename(path) in file for file in read)]
        discard(spark, [path for path in _leftovers.paths if path not in needed])
        take_written()
        result = stage(spark, docs, folder)
        _leftovers.paths = needed + take_written()
        return result

    return run_stage


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns whose names an operator uses itself, and how to name them back."""
    back = {_free_name(docs, f"{name}_"): name for name in docs.columns if name.lower() in names}
    return docs.withColumnsRenamed({name: new for new, name in back.items()}), back


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose id is in ``rejected``; a document without an id stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents whose language cannot be told: those without text or without any letter.

    All others stay, also where no document has a language label to learn from.
    """
    _leftovers.paths = []  # a new run: the files of an earlier one may still be read
    take_written()
    rows, back = _set_aside(docs, "lang_pred", "score")
    flag = _free_name(rows, "has_letter")
    found = language.predict_language(rows, language.learn_profiles(docs), letter_column=flag)
    return found.filter(F.col(flag)).drop("lang_pred", "score").withColumnsRenamed(back).select(docs.columns)


@_clears_up
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near-duplicates.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    key = _free_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")  # writing fixes the keys
    groups = near_duplicates.near_duplicates(keyed, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select(f"first.{key}"), key, "left_semi").select(docs.columns)


@_clears_up
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier; documents with no words left go."""
    rows, back = _set_aside(docs, "n_words", "n_removed")
    left = repeats.remove_repeats(rows).filter("n_removed < n_words").drop("n_words", "n_removed").withColumnsRenamed(back)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


@_clears_up
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")))


@_clears_up
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        _leftovers.paths += take_written()
    return STAGES[-1][1](spark, docs, folder)
