"""Fill-in-the-middle training texts: the middle of a text is moved behind its end.

Cuts fall between characters, but texts are cut as UTF-8 bytes.  The positions
where characters begin are held in a compressed set of blocks, each stored the
smallest way: as a sorted array, a bitmap or runs.  Finding the n-th character
is a search for its block by cumulative counts, then one inside the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.llm.words import text_chunks

MARKS = ("<P>", "<S>", "<M>")
CHUNK_BYTES = 1 << 22
BLOCK = 1 << 16  # positions of a block


class _Array:
    """Few positions: sorted 16-bit numbers."""

    def __init__(self, members: np.ndarray):
        self.positions = np.flatnonzero(members).astype(np.uint16)

    def select(self, nth: np.ndarray) -> np.ndarray:
        return self.positions[nth].astype(np.int64)

    def rank(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.positions, position)


class _Bitmap:
    """Scattered positions: one bit each, with the count of bits before every byte."""

    def __init__(self, members: np.ndarray):
        self.bits = np.packbits(members, bitorder="little")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]

    def _byte(self, at: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[at][:, None], axis=1, bitorder="little")

    def select(self, nth: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, nth, "right") - 1
        within = np.cumsum(self._byte(at), axis=1) == (nth - self.before[at] + 1)[:, None]
        return at * 8 + within.argmax(axis=1)

    def rank(self, position: np.ndarray) -> np.ndarray:
        at = np.minimum(position >> 3, len(self.bits) - 1)
        earlier = np.arange(8) < (position - at * 8)[:, None]
        return self.before[at] + (self._byte(at) & earlier).sum(axis=1)


class _Runs:
    """Long stretches of positions: their starts and the count of positions before each."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts
        self.before = np.r_[0, np.cumsum(ends - starts)]

    def select(self, nth: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, nth, "right") - 1
        return self.starts[at] + nth - self.before[at]

    def rank(self, position: np.ndarray) -> np.ndarray:
        at = np.maximum(np.searchsorted(self.starts, position, "right") - 1, 0)
        return np.clip(self.before[at] + position - self.starts[at], self.before[at], self.before[at + 1])


def _stored(members: np.ndarray) -> _Array | _Bitmap | _Runs:
    """A block in its smallest form."""
    edges = np.flatnonzero(np.diff(members.astype(np.int8), prepend=0, append=0))
    as_runs, as_array, as_bits = 2 * len(edges), 2 * int(np.count_nonzero(members)), len(members) // 8
    if 0 < as_runs <= min(as_array, as_bits):
        return _Runs(edges[::2], edges[1::2])
    return _Array(members) if as_array <= as_bits else _Bitmap(members)


class PositionSet:
    """A set of positions that answers which is the n-th, and how many lie before a place."""

    def __init__(self, members: np.ndarray):
        """``members`` tells for every position whether it is in the set."""
        self.blocks = [_stored(members[at : at + BLOCK]) for at in range(0, len(members), BLOCK)]
        counts = [np.count_nonzero(members[at : at + BLOCK]) for at in range(0, len(members), BLOCK)]
        self.before = np.r_[0, np.cumsum(counts, dtype=np.int64)]
        self.end = len(members)

    def _each(self, block: np.ndarray, answer) -> np.ndarray:
        """``answer(block number, which)`` for the queries of every block."""
        out = np.zeros(len(block), np.int64)
        order = np.argsort(block, kind="stable")
        for which in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            if len(which):
                out[which] = answer(int(block[which[0]]), which)
        return out

    def select(self, nth: np.ndarray) -> np.ndarray:
        """The positions with these numbers, counted from 0; one past the last gives the end."""
        out = np.full(len(nth), self.end)
        inside = np.flatnonzero(nth < self.before[-1])
        nth = nth[inside]
        block = np.searchsorted(self.before, nth, "right") - 1
        out[inside] = self._each(block, lambda b, which: b * BLOCK + self.blocks[b].select(nth[which] - self.before[b]))
        return out

    def rank(self, position: np.ndarray) -> np.ndarray:
        """How many positions of the set lie before each of these."""
        out = np.full(len(position), self.before[-1])
        inside = np.flatnonzero(position < self.end)
        position = position[inside]
        block = position // BLOCK
        out[inside] = self._each(block, lambda b, which: self.before[b] + self.blocks[b].rank(position[which] - b * BLOCK))
        return out


def draws(id_column: str | Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2^32 for every row, the same in each run: parts of the SHA-256 of ``seed:id``."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Texts can be put together again only if no mark can begin inside another."""
    for a in marks:
        for b in marks:
            if not a or any(b.startswith(a[i:]) for i in range(1, len(a))) or (a is not b and a in b):
                raise ValueError(f"marks {a!r} and {b!r} overlap")


def move_middles(
    docs: DataFrame,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    marks: tuple[str, str, str] = MARKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rewrite texts so that a model learns to fill in their middle.

    A text is cut at two places into prefix, middle and suffix, each of which may
    be empty.  The result has ``doc_id``, ``n`` (characters), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.  Forms: ``psm`` (prefix,
    suffix, middle, each behind its mark), ``spm`` (suffix, prefix, middle) for
    ``suffix_first_percent`` of the cut texts, and ``plain``, which is the text
    itself and has no cuts: ``plain_percent`` of the texts, empty ones and those
    that hold a mark.

    Cuts and forms depend on ``seed`` and the row's id alone, so repeated ids get
    the same draws.  One row per input row: a null text counts as empty; a null id
    is kept; other columns are ignored; very long texts are cut whole, and an
    empty table gives an empty result.
    """
    _check_marks(marks)
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    has_mark = F.lit(False)
    for mark in marks:
        has_mark = has_mark | F.contains(text, F.lit(mark))
    first, second, kept, order = draws(docs[id_column], seed)
    form = F.when((text == "") | has_mark | (kept % 100 >= 100 - plain_percent), "plain")
    form = form.when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(
        docs[id_column].cast("long").alias("doc_id"), text.alias("text"), form.alias("form"), first.alias("first"), second.alias("second")
    )
    before, behind, middle_mark = (mark.encode() for mark in marks)

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                begins = PositionSet((data & 0xC0) != 0x80)
                start = begins.rank(offsets)
                size = np.diff(start)
                draw = np.stack([part.column(name).to_numpy() % (size + 1) for name in ("first", "second")])
                prefix, until = draw.min(axis=0), draw.max(axis=0)
                one, two = begins.select(start[:-1] + prefix), begins.select(start[:-1] + until)
                forms, raw, out = part.column("form").to_pylist(), data.tobytes(), []
                for form, a, b, c, d in zip(forms, offsets[:-1].tolist(), one.tolist(), two.tolist(), offsets[1:].tolist()):
                    if form == "plain":
                        out.append(raw[a:d])
                    elif form == "psm":
                        out.append(b"".join((before, raw[a:b], behind, raw[c:d], middle_mark, raw[b:c])))
                    else:
                        out.append(b"".join((behind, raw[c:d], before, raw[a:b], middle_mark, raw[b:c])))
                uncut = np.array([form == "plain" for form in forms], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(size), part.column("form"), pa.array(prefix, mask=uncut),
                        pa.array(until - prefix, mask=uncut), pa.array(out, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(run, schema)


def restored_text(output: str | Column, form: str | Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, put together again from a rewritten one and its form."""
    output, form = (F.col(column) if isinstance(column, str) else column for column in (output, form))
    parts = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in marks), 4)  # nothing stands before the first mark
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(first, middle, second))
        .otherwise(F.concat(second, middle, first))
    )
