"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
by multiplying their vectors, each rotated by its place, and a text is the sum
of its three-letter vectors.  A language is the sum over its known texts; a new
text gets the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.words import text_chunks

SYMBOLS = 40
GRAMS = SYMBOLS**3
DIMENSIONS = 512
UNKNOWN = "und"

# a-z regardless of case, shared symbols for the bytes of other letters, and 0 for everything else
_SYMBOL_OF = np.zeros(256, np.int32)
for _i in range(26):
    _SYMBOL_OF[[65 + _i, 97 + _i]] = 1 + _i
_SYMBOL_OF[128:] = 27 + np.arange(128) % 13


def gram_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    """The bound vector of every three symbols, as an array of +1 and -1."""
    random = np.random.Generator(np.random.PCG64(7))
    letters = random.integers(0, 2, (SYMBOLS, dimensions), dtype=np.int8) * np.int8(2) - np.int8(1)
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(GRAMS, dimensions)


def gram_counts(column: pa.Array):
    """For each row, the three-symbol groups with a letter in the middle and how often they occur."""
    for _, data, offsets in text_chunks(column):
        symbols = _SYMBOL_OF[data]
        grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:] if len(data) > 2 else symbols[:0]
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            counts = np.bincount(grams[begin : max(begin, end - 2)], minlength=GRAMS)
            found = np.flatnonzero(counts)
            found = found[found // SYMBOLS % SYMBOLS > 0]
            yield found, counts[found]


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each row has a letter of any script."""
    found = np.zeros(len(column), bool)
    for first, data, offsets in text_chunks(column):
        latin = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
        seen = np.r_[0, np.cumsum(latin)]
        here = seen[offsets[1:]] > seen[offsets[:-1]]
        for i in np.flatnonzero(~here):
            here[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8")))
        found[first : first + len(here)] = here
    return found


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Sum the vectors of all texts of each language; ``labelled`` has ``text`` and ``lang``.

    Counts are summed over all rows by Spark; what reaches the driver is one
    count per language and group of three symbols.
    """

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, (grams, counts) in zip(batch.column("lang").to_pylist(), gram_counts(batch.column("text"))):
                np.add.at(totals.setdefault(lang, np.zeros(GRAMS, np.int64)), grams, counts)
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(total[grams])],
                ["lang", "gram", "uses"],
            )

    known = labelled.select("text", "lang").filter("text is not null and lang is not null")
    rows = known.mapInArrow(run, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    table = rows.toPandas()
    vectors = gram_vectors()
    profiles = {}
    for lang, part in table.groupby("lang"):
        profile = part["uses"].to_numpy(np.float64) @ vectors[part["gram"].to_numpy()].astype(np.float64)
        profiles[str(lang)] = profile / max(np.linalg.norm(profile), 1e-9)
    return dict(sorted(profiles.items()))


def predict_language(
    rows: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text", letter_column: str | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to every row.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when no language was learned; ``letter_column`` names a further column that
    tells the two apart: whether the text has a letter.  Columns of these names
    are replaced.
    """
    flag = [letter_column] if letter_column else []
    rows = rows.drop("lang_pred", "score", *flag)
    names = [*profiles, UNKNOWN]
    matrix = np.array(list(profiles.values())).reshape(-1, DIMENSIONS).astype(np.float32)

    def run(batches):
        vectors = gram_vectors()
        for batch in batches:
            column = batch.column(text_column)
            pick = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            lettered = has_letter(column)
            for row, (grams, counts) in enumerate(gram_counts(column)):
                if lettered[row] and len(matrix):
                    vector = counts.astype(np.float32) @ vectors[grams].astype(np.float32)
                    cosine = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    pick[row] = int(np.argmax(cosine))
                    score[row] = min(1.0, max(0.0, float(cosine[pick[row]])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names).take(pa.array(pick)), pa.array(score), *[pa.array(lettered)] * len(flag)],
                [*batch.schema.names, "lang_pred", "score", *flag],
            )

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double" + "".join(f", `{name}` boolean" for name in flag))
