"""Graded text quality by ordinal regression.

A cumulative-link model: the words of a text, hashed to a fixed number of
slots, give one score, and ordered thresholds cut the score into grades.  All
grades share the weights.  The model gives every text its expected grade and the
probability of reaching a grade.

Many languages build new words from a stem and changing endings, so the first
letters of a word count as evidence like the word itself.  So does the fact that
a text uses a word or stem often: a long text holds many words by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.frames import texts
from railcast.llm.words import WordBatch, mix, row_of, word_batches
from railcast.session import stored

BITS = 20
STEMS = (4, 5, 6, 7)  # bytes
OFTEN = 200  # a word is frequent in a text if it makes up one of so many words or more
SAMPLE_ROWS = 20_000
CHANCE = 2 * BITS * np.log(2)  # the largest squared deviation to expect among so many slots without any relation

_SLOT = np.uint64((1 << BITS) - 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class OrdinalModel:
    """Weights of the slots that tell grades apart, and the thresholds between grades."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray  # increasing; the score must pass threshold k for a grade above k

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each text to be above grade 0, 1, ..."""
        return above_thresholds(scores, self.thresholds)


def above_thresholds(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -40, 40)))


def _words_and_stems(batch: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of the stems of each size, with the rows they are in."""
    rows, sizes = row_of(batch.bounds), batch.ends - batch.starts
    yield batch.hashes, rows
    stem = np.zeros(len(rows), np.uint64)
    for size in range(1, max(STEMS) + 1):
        longer = sizes > size
        rows, sizes, stem, starts = rows[longer], sizes[longer], stem[longer], (starts if size > 1 else batch.starts)[longer]
        stem |= _LOWER[batch.data[starts + size - 1]].astype(np.uint64) << np.uint64(8 * (size - 1))
        if size in STEMS:
            yield mix(stem | np.uint64(size << 56)), rows


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct slots of consecutive texts, with the bounds of each text's share."""
    for batch in word_batches(column, fold_case=True, cut_symbols=True):
        words, found = np.diff(batch.bounds), [np.zeros(0, np.uint64)]
        for hashes, rows in _words_and_stems(batch):
            keys = rows.astype(np.uint64) << np.uint64(BITS) | hashes >> np.uint64(64 - BITS)
            keys, times = np.unique(keys, return_counts=True)
            often = keys[times * OFTEN >= words[(keys >> np.uint64(BITS)).astype(np.int64)]]
            found += [keys, often & ~_SLOT | mix(often & _SLOT | np.uint64(1 << BITS)) & _SLOT]
        keys = np.unique(np.concatenate(found))
        yield (keys & _SLOT).astype(np.int32), np.searchsorted(keys >> np.uint64(BITS), np.arange(len(words) + 1, dtype=np.uint64))


def fit_ordinal(
    owner: np.ndarray, slots: np.ndarray, grades: np.ndarray, strength: np.ndarray, steps: int = 200, penalty: float = 5e-5,
    mislabelled: float = 0.05, rate: float = 0.2,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by penalised maximum likelihood, in full-batch gradient steps (Adam).

    Text ``owner[i]`` has slot ``slots[i]``, a number below ``len(strength)``.
    Slots enter in proportion to their ``strength``, and a share of the grades is
    taken to be wrong, so that single texts are not learned by heart.
    """
    levels, size, total = int(grades.max(initial=0)), len(strength), len(grades)
    passed = (grades[:, None] > np.arange(levels)).mean(axis=0).clip(1e-3)
    first = np.log((1 - passed).clip(1e-3) / passed)
    values = np.r_[np.zeros(size), first[:1], np.log(np.diff(first).clip(1e-2))]
    slope, power = np.zeros_like(values), np.zeros_like(values)

    def thresholds(values: np.ndarray) -> np.ndarray:  # gaps are exponentials, so the order always holds
        tail = values[size:]
        return np.cumsum(np.r_[tail[:1], np.exp(tail[1:])])

    for step in range(1, steps + 1):
        scores = np.bincount(owner, (strength * values[:size])[slots], total)
        tails = np.c_[np.ones(total), above_thresholds(scores, thresholds(values)), np.zeros(total)]
        upper, lower = (np.take_along_axis(tails, grades[:, None] + i, 1)[:, 0] for i in (0, 1))
        chance = (upper - lower + mislabelled).clip(1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (d_upper - d_lower) / total
        by_threshold = np.bincount(grades, d_lower, levels + 1)[:levels] - np.bincount(grades, d_upper, levels + 1)[1:]
        tail = np.cumsum(by_threshold[::-1])[::-1] / total
        tail[1:] *= np.exp(values[size + 1 :])
        gradient = np.r_[strength * np.bincount(slots, by_score[owner], size) - penalty * values[:size], tail]
        slope = 0.9 * slope + 0.1 * gradient
        power = 0.99 * power + 0.01 * gradient**2
        values = values + rate * (slope / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-7)
    return strength * values[:size], thresholds(values)


def telling_slots(rated: DataFrame) -> DataFrame:
    """Slots whose presence goes with passing a grade: ``slot`` and ``strength`` (0 to 1).

    The strength is the share of the relation that chance among so many slots
    can't explain; slots without such a share are left out.
    """
    grades = {row["grade"]: row["count"] for row in rated.groupBy("grade").count().collect()}
    total = sum(grades.values())

    def count(batches):
        for batch in batches:
            for grade in np.unique(batch.column("grade").to_numpy()).tolist():
                rows = batch.filter(pc.equal(batch.column("grade"), grade)).column("slots")
                slots, times = np.unique(np.frombuffer(b"".join(rows.to_pylist()), np.int32), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array(np.full(len(slots), grade, np.int32)), pa.array(times)], ["slot", "grade", "times"]
                )

    counted = rated.mapInArrow(count, "slot int, grade int, times long")
    steps = sorted(grades)[:-1]
    above = [
        F.sum(F.when(F.col("grade") > grade, F.col("times")).otherwise(0)).cast("double").alias(f"above_{i}")
        for i, grade in enumerate(steps)
    ]
    sums = counted.groupBy("slot").agg(F.sum("times").cast("double").alias("texts"), *above)
    deviations = []
    for i, grade in enumerate(steps):
        passed = float(sum(count for other, count in grades.items() if other > grade))
        spread = F.col("texts") * (total - F.col("texts")) * passed * (total - passed)
        gap = total * F.col(f"above_{i}") - F.col("texts") * passed
        deviations.append(F.when(spread > 0, total * gap * gap / spread).otherwise(0.0))
    strength = 1 - F.try_divide(F.lit(float(CHANCE)), F.array_max(F.array(*deviations)))
    return sums.select("slot", strength.alias("strength")).filter("strength > 0")


def learn_quality(
    docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id", text_column: str = "text"
) -> OrdinalModel | None:
    """Fit on the texts of ``docs`` that ``ratings`` gives a whole-number ``grade`` by ``doc_id`` (0 is worst).

    At most ``sample_rows`` ratings are used, picked by the hash of their ids;
    they go to the texts, which are never moved.  Ratings without id, grade or
    text are left out.  Without two grades there is nothing to learn: None.
    """
    picked = ratings.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade")).dropna()
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)
    rated = texts(docs, id_column, text_column).filter("text is not null").join(F.broadcast(picked), "doc_id")

    def run(batches):
        for batch in batches:
            rows = [
                slots[begin:end].tobytes()
                for slots, bounds in features(batch.column("text"))
                for begin, end in zip(bounds[:-1], bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("grade")], ["slots", "grade"])

    rated = stored(rated.select("text", "grade").mapInArrow(run, "slots binary, grade int"), "rated-texts")
    if len(rated.select("grade").distinct().take(2)) < 2:
        return None
    telling = telling_slots(rated).orderBy("slot").toArrow()
    chosen, strength = telling["slot"].to_numpy(), telling["strength"].to_numpy()

    def choose(batches):
        for batch in batches:
            rows = [np.flatnonzero(np.isin(chosen, np.frombuffer(row, np.int32))) for row in batch.column("slots").to_pylist()]
            rows = pa.array([row.astype(np.int32).tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([rows, batch.column("grade")], ["slots", "grade"])

    # repeated ids could bring more rows than ratings were picked
    table = rated.mapInArrow(choose, "slots binary, grade int").orderBy(F.xxhash64("slots"), "grade").limit(sample_rows).toArrow()
    rows = [np.frombuffer(row, np.int32) for row in table["slots"].to_pylist()]
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    weights, thresholds = fit_ordinal(owner, np.concatenate(rows), table["grade"].to_numpy().astype(np.int64), strength)
    return OrdinalModel(chosen, weights, thresholds)


def grade_documents(
    docs: DataFrame, model: OrdinalModel | None, least_grade: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Expected grade of every text and its probability of reaching ``least_grade``.

    One row per input row: ``doc_id``, ``expected_grade``, ``tail_probability``
    and ``kept`` (probability of one half or more).  A text without words, or
    null, gets what the thresholds alone give; without a model every text is
    kept, with null figures.
    """
    rows = texts(docs, id_column, text_column)
    if model is None:
        nothing = F.lit(None).cast("double")
        return rows.select("doc_id", nothing.alias("expected_grade"), nothing.alias("tail_probability"), F.lit(True).alias("kept"))

    def run(batches):
        weights = np.zeros(1 << BITS)
        weights[model.slots] = model.weights
        for batch in batches:
            scores = [np.bincount(row_of(bounds), weights[slots], len(bounds) - 1) for slots, bounds in features(batch.column("text"))]
            tails = model.tails(np.concatenate([np.zeros(0), *scores]))
            reach = tails[:, least_grade - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(reach), pa.array(reach >= 0.5)],
                ["doc_id", "expected_grade", "tail_probability", "kept"],
            )

    return rows.mapInArrow(run, "doc_id long, expected_grade double, tail_probability double, kept boolean")
