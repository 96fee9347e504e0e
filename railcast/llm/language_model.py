"""A log-bilinear language model: log-probabilities of whole texts.

The model predicts each word from the one before it: the score of a pair is the
product of two learned vectors plus a bias.  It knows the most frequent words
one by one and all others by classes of equal endings; within a class, words go
by their counts.  Spark counts words and pairs over all training texts; the
vectors are then fitted in numpy by noise-contrastive estimation, with the
expectation over the noise taken exactly, and normalised over the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.lookup import HashLookup
from railcast.llm.words import WordBatch, word_batches
from railcast.session import stored

VOCABULARY = 1400
CLASSES = 128
KNOWN_WORDS = 400_000
END = 1  # stands for the end of a text among the word hashes
VECTOR = 32
NOISE = 10
STEPS = 120


@dataclass
class Counts:
    """What the training texts hold: totals, and the words frequent enough to send to every task."""

    tokens: int
    distinct: int
    least_uses: int
    words: np.ndarray
    uses: np.ndarray
    classes: np.ndarray
    vocabulary: np.ndarray  # the words that the model knows one by one, END first
    class_tokens: np.ndarray
    class_distinct: np.ndarray


def _with_ends(batch: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows with an end after each row, their classes by word ending, and the row bounds."""
    ends = batch.bounds[1:]
    last = batch.data[batch.ends - 1].astype(np.int64) | 0x20
    before = np.where(batch.ends - batch.starts > 1, batch.data[np.maximum(batch.ends - 2, 0)], 0).astype(np.int64) | 0x20
    classes = (last * 37 + before * 11) % CLASSES
    tokens = np.insert(batch.hashes, ends, np.uint64(END))
    return tokens, np.insert(classes, ends, 0), batch.bounds + np.arange(len(batch.bounds))


def count_words(training: DataFrame) -> tuple[DataFrame, Counts]:
    """Uses of every word of the training texts (column ``text``): the full table, and what tasks need of it."""

    def run(batches):
        for batch in batches:
            parts = [_with_ends(words)[:2] for words in word_batches(batch.column("text"), fold_case=True)]
            tokens, classes = (np.concatenate(x) for x in zip(*parts))
            words, at, uses = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(classes[at].astype(np.int32)), pa.array(uses)],
                ["word", "class", "uses"],
            )

    counted = training.select("text").mapInArrow(run, "word long, class int, uses long")
    table = stored(counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("uses").alias("uses")), "words")

    # the lowest number of uses that keeps the table for all tasks within its bound
    size = F.floor(F.log2("uses") * 8).cast("int")
    sizes = sorted(table.groupBy(size.alias("size")).agg(F.count("*"), F.min("uses")).collect(), reverse=True)
    kept, least = 0, np.iinfo(np.int64).max
    for _, words, uses in sizes:
        kept += words
        if kept > KNOWN_WORDS:
            break
        least = uses
    frequent = table.filter(F.col("uses") >= least).toArrow()
    words, classes, uses = (frequent[name].to_numpy() for name in ("word", "class", "uses"))
    ranked = np.lexsort((words, -uses))
    ranked = ranked[words[ranked] != END][:VOCABULARY]
    vocabulary = np.r_[np.uint64(END), words[ranked].view(np.uint64)]

    class_tokens, class_distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in table.groupBy("class").agg(F.sum("uses"), F.count("*")).collect():
        class_tokens[row[0]], class_distinct[row[0]] = row[1], row[2]
    tokens, distinct = int(class_tokens.sum()), int(class_distinct.sum())
    alone = np.isin(words.view(np.uint64), vocabulary)
    np.subtract.at(class_tokens, classes[alone], uses[alone])
    np.subtract.at(class_distinct, classes[alone], 1)
    return table, Counts(
        tokens, distinct, int(least), words.view(np.uint64), uses, classes, vocabulary, class_tokens, class_distinct
    )


def _symbols(lookup: HashLookup, tokens: np.ndarray, classes: np.ndarray, known: int) -> np.ndarray:
    """Number of each token among the model's words, or after them that of its class."""
    found = lookup.find(tokens)
    return np.where(found >= 0, found, known + classes)


def count_pairs(training: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one, the end of a text coming before its first word."""
    known, size = len(vocabulary), len(vocabulary) + CLASSES

    def run(batches):
        lookup, total = HashLookup(vocabulary), np.zeros(size * size, np.int64)
        for batch in batches:
            for words in word_batches(batch.column("text"), fold_case=True):
                tokens, classes, _ = _with_ends(words)
                symbols = _symbols(lookup, tokens, classes, known)
                total += np.bincount(np.r_[0, symbols[:-1]] * size + symbols, minlength=size * size)
        pairs = np.flatnonzero(total)
        for at in range(0, len(pairs), 100_000):
            some = pairs[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["pair", "uses"])

    rows = training.select("text").mapInArrow(run, "pair int, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))
    table = rows.toArrow()
    matrix = np.zeros(size * size, np.float32)
    matrix[table["pair"].to_numpy()] = table["uses"].to_numpy()
    return matrix.reshape(size, size)


def fit(pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of every symbol after every other, from their pair counts."""
    size = len(pairs)
    random = np.random.Generator(np.random.PCG64(3))
    noise = (pairs.sum(axis=0) + 1) / (pairs.sum() + size)
    contexts = pairs.sum(axis=1, keepdims=True)
    scale = 1 / np.sqrt(contexts + 1)  # frequent contexts do not drown the others
    data, noise_weight = pairs * scale, NOISE * (contexts + 1e-3) * scale * noise
    shift = np.log(NOISE * noise).astype(np.float32)
    values = [random.normal(0, 0.1, (size, VECTOR)).astype(np.float32) for _ in range(2)] + [np.log(noise).astype(np.float32)]
    slope, power = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        context, word, bias = values
        is_data = 1 / (1 + np.exp(np.clip(shift - bias - context @ word.T, -30, 30)))
        gradient = data - (data + noise_weight) * is_data
        for i, g in enumerate((gradient @ word, gradient.T @ context, gradient.sum(axis=0))):
            slope[i] = 0.9 * slope[i] + 0.1 * g
            power[i] = 0.98 * power[i] + 0.02 * g * g
            move = slope[i] / (1 - 0.9**step) / (np.sqrt(power[i] / (1 - 0.98**step)) + 1e-8)
            values[i] = (values[i] + 0.1 * (1 - step / (STEPS + 1)) * move).astype(np.float32)
    context, word, bias = values
    scores = context @ word.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return (scores / np.log(10)).astype(np.float32)


def score_texts(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text, learned from ``training`` (column ``text``).

    ``rows`` has ``text`` and any columns to keep.  Added are ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (from word counts alone, one added to each) and ``score``
    (from the model).  A null text is empty: its end alone is scored.  Without
    training texts all words are new ones of equal chance.
    """
    table, counts = count_words(training)
    model = fit(count_pairs(training, counts.vocabulary))
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((counts, model))
    kept = [field for field in rows.schema.fields if field.name != "text"]

    def run(batches):
        counts, model = shared.value
        known = len(counts.vocabulary)
        one_by_one = HashLookup(counts.vocabulary)
        frequent = HashLookup(counts.words)
        log_uses = np.r_[np.log10(counts.uses + 1.0), 0.0]
        in_class = np.log10(counts.class_tokens + counts.class_distinct + 1.0)
        for batch in batches:
            parts = []
            for words in word_batches(batch.column("text"), fold_case=True):
                tokens, classes, bounds = _with_ends(words)
                symbols = _symbols(one_by_one, tokens, classes, known)
                place = frequent.find(tokens)
                logs = log_uses[place]
                before = np.r_[0, symbols[:-1]]
                by_class = symbols >= known
                score = model[before, symbols] + np.where(by_class, logs - in_class[classes], 0.0)
                starts = bounds[:-1]
                rare = tokens[place < 0].view(np.int64)
                rare_bounds = np.r_[0, np.cumsum(place < 0)][bounds]
                parts.append((np.diff(bounds), np.add.reduceat(place >= 0, starts, dtype=np.int64),
                              np.add.reduceat(logs, starts), np.add.reduceat(score, starts), np.diff(rare_bounds), rare))
            size, seen, logs, score, rare_size, rare = (np.concatenate(x) for x in zip(*parts))
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare_size)].astype(np.int32)), pa.array(rare))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), *map(pa.array, (size, seen, logs, score)), rare],
                [*(field.name for field in kept), "n_tokens", "n_known", "logs", "score", "rare"],
            )

    fields = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in kept)
    schema = f"{fields}n_tokens long, n_known long, logs double, score double, rare array<long>"
    # a number for each row, fixed by writing it
    scored = stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    seldom = table.filter(F.col("uses") < counts.least_uses).select("word", "uses")
    late = (
        scored.select("row", F.explode("rare").alias("word")).join(seldom, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("uses") + 1)).alias("more_logs"))
    )
    more, more_logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    whole = float(np.log10(counts.tokens + counts.distinct + 1))
    return scored.join(late, "row", "left").select(
        *(field.name for field in kept), "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + more_logs).alias("score"),
    )
