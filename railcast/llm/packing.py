"""Packing of tokenised texts into as few fixed-size sequences as possible.

Which lengths share a sequence is decided on the histogram of lengths, whose
size is bounded by the sequence length and not by the data.  The configuration
linear program over it (how often to use each combination of lengths) is solved
by column generation: a knapsack dynamic program over all lengths, weighted by
the program's dual values, finds combinations that save sequences until none
can save a noticeable share.  The solution is rounded down, and only what this
leaves over is packed greedily.  Texts are then dealt to the planned places by
their rank among texts of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.llm.frames import texts
from railcast.llm.lookup import HashLookup
from railcast.llm.words import word_batches
from railcast.session import stored

COLUMNS = 50
ROUNDS = 1000  # an end for the case that rounding errors keep the program from converging
SMOOTHING = 0.8
TOLERANCE = 0.002  # the linear program is solved to within this share of its optimum
RANKED_AT_ONCE = 200_000
KNOWN_WORDS = 1_000_000


class WordEncoder:
    """Token ids of texts, word by word.

    It serves tokenizers that lower-case the text, drop white space and never
    join letters or digits with other characters (contractions excepted), so
    that the ids of a text are those of its parts.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark = next((i for i, token in added.items() if token.special), None)
        self.whole = tuple(token.content for token in added.values())
        self.forget()

    def forget(self) -> None:
        self.known = HashLookup()
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and their number for each; words are encoded as one text with marks between."""
        if self.mark is not None:
            text = f" {self.tokenizer.id_to_token(self.mark)} ".join(words)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark)
            if len(cuts) == len(words) - 1:
                return ids[ids != self.mark], np.diff(np.r_[-1, cuts, len(ids)]) - 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array(sum(each, []), np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, sizes = zip(*(self._encode(words[at : at + 500]) for at in range(0, len(words), 500)))
        sizes = np.concatenate(sizes)
        self.known.add(keys, np.arange(len(self.sizes), len(self.sizes) + len(keys)))
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
        self.sizes = np.r_[self.sizes, sizes]
        self.ids = np.concatenate([self.ids, *ids])

    def rows(self, column: pa.Array):
        """Yield the token ids of each row in order; null reads as empty."""
        for batch in word_batches(column, fold_case=True, cut_symbols=True, whole=self.whole):
            found = self.known.find(batch.hashes)
            if (found < 0).any():
                if len(self.sizes) > KNOWN_WORDS:
                    self.forget()
                    found[:] = -1
                missing = np.flatnonzero(found < 0)
                new, at = np.unique(batch.hashes[missing], return_index=True)
                self._learn(new, [batch.word(i) for i in missing[at]])
                found[missing] = self.known.find(batch.hashes[missing])
            sizes = self.sizes[found]
            ends = np.r_[0, np.cumsum(sizes)]
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[found] - ends[:-1], sizes)]
            bounds = ends[batch.bounds]
            for i in range(len(bounds) - 1):
                yield ids[bounds[i] : bounds[i + 1]]


def encode_pieces(docs: DataFrame, tokenizer_file: str, limit: int, end_id: int) -> DataFrame:
    """Token pieces of every text: only texts longer than ``limit`` are cut, each piece but the last being full."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches):
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            owner, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(encoder.rows(batch.column("text"))):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                for at in range(0, len(data), 4 * limit):
                    part = data[at : at + 4 * limit]
                    owner.append(row)
                    piece.append(at // (4 * limit))
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fullest(lengths: list[int], left: np.ndarray, room: int) -> Counter:
    """The combination of texts left that fills ``room`` best, of long texts where possible; ``lengths`` descend.

    A knapsack dynamic program over sets of reachable sums, each kept as the bits of one number.
    """
    steps, reached, within = [], 1, (1 << room + 1) - 1
    for length in lengths:
        count, times = int(left[length]), 1
        while count > 0 and length * times <= room:  # counts in powers of two
            take = min(times, count)
            steps.append((length, take, reached))
            reached |= reached << length * take & within
            count -= take
            times *= 2
        if reached >> room:
            break
    chosen, total = Counter(), reached.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def _pack_rest(histogram: dict[int, int], limit: int) -> list[tuple[int, dict[int, int]]]:
    """Pack greedily: the longest text left, with those that fill its sequence best."""
    left = np.zeros(limit + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = []
    while left.any():
        lengths = np.flatnonzero(left)[::-1]
        longest = int(lengths[0])
        left[longest] -= 1
        room = limit - longest
        combination = _fullest(lengths[lengths <= room].tolist(), left, room)
        left[longest] += 1
        combination[longest] += 1
        times = min(int(left[length]) // count for length, count in combination.items())
        for length, count in combination.items():
            left[length] -= times * count
        plan.append((times, dict(combination)))
    return plan


def _first_basis(lengths: np.ndarray, demand: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """As many combinations as lengths, and their uses: filled from the longest length left, each one uses up a length."""
    basis, uses = np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths))
    left, open_ = demand.astype(float), list(range(len(lengths)))
    sizes = lengths.tolist()
    for column in range(len(lengths)):
        room, at = limit, len(open_)
        while at and room >= sizes[open_[0]]:
            at = bisect_right(open_, room, 0, at, key=sizes.__getitem__) - 1
            basis[open_[at], column], room = divmod(room, sizes[open_[at]])
        used = np.flatnonzero(basis[:, column])
        times = left[used] / basis[used, column]
        uses[column] = times.min()
        left[used] = np.maximum(left[used] - uses[column] * basis[used, column], 0)
        open_.remove(used[times.argmin()])
    return basis, uses


def _most_valuable(lengths: np.ndarray, values: np.ndarray, limit: int) -> tuple[float, np.ndarray]:
    """Knapsack dynamic program over all lengths: the largest value that fits into a sequence, and combinations.

    These are the best ones that hold a certain length, for the ``COLUMNS`` lengths where they are worth most.
    """
    worth = np.full(limit + 1, -np.inf)
    worth[lengths] = values
    best, last = np.zeros(limit + 1), np.zeros(limit + 1, np.int64)
    for room in range(1, limit + 1):
        sums = worth[1 : room + 1] + best[room - 1 :: -1] if room > 1 else worth[1:2]
        pick = int(sums.argmax())
        best[room] = best[room - 1]
        if sums[pick] > best[room]:
            best[room], last[room] = sums[pick], pick + 1
    held = lengths[np.argsort(-(values + best[limit - lengths]), kind="stable")[:COLUMNS]]
    found = np.zeros((len(held), limit + 1))
    for counts, length in zip(found, held.tolist()):
        counts[length], room = 1, limit - length
        while room:
            counts[last[room]] += 1
            room -= max(int(last[room]), 1)
    return float(best[limit]), np.unique(found[:, lengths], axis=0)


def solve_configurations(lengths: np.ndarray, demand: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The configuration linear program: combinations (columns of counts by length) and how often to use each.

    ``lengths`` are distinct and ascending.  The number of sequences is within
    ``TOLERANCE`` of the least possible for fractional use.
    """
    basis, times = _first_basis(lengths, demand, limit)
    center = lengths / limit  # dual values with the best bound so far: no plan needs fewer sequences
    bound = center @ demand
    if times.sum() <= (1 + TOLERANCE) * bound:
        return basis, times
    inverse = np.linalg.inv(basis)
    for _ in range(ROUNDS):
        if times.sum() <= (1 + TOLERANCE) * bound:
            break
        values = inverse.sum(axis=0)
        smooth = SMOOTHING * center + (1 - SMOOTHING) * values  # keeps the values from swinging
        most, found = _most_valuable(lengths, smooth, limit)
        if smooth @ demand / most > bound:
            center, bound = smooth / most, smooth @ demand / most
        for counts in found[np.argsort(-(found @ values), kind="stable")]:
            value = counts @ values
            if value <= 1 + 1e-9:  # saves nothing any more
                continue
            change = inverse @ counts
            steps = np.where(change > 1e-9, times / np.maximum(change, 1e-9), np.inf)
            out = int(steps.argmin())
            times = np.maximum(times - steps[out] * change, 0)
            times[out] = steps[out]
            basis[:, out] = counts
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            values = values - (value - 1) * row
    return basis, times


def plan_sequences(histogram: dict[int, int], limit: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which combination of lengths: ``(sequences, {length: texts per sequence})``.

    Every text of the histogram gets exactly one place.
    """
    if not histogram:
        return []
    lengths, demand = np.array(sorted(histogram.items()), np.int64).T
    basis, times = solve_configurations(lengths, demand, limit)
    plan, left = [], demand.copy()
    for column in np.flatnonzero(times > 1 - 1e-6):
        used = np.flatnonzero(basis[:, column])
        counts = basis[used, column].astype(np.int64)
        whole = min(int(times[column] + 1e-6), int((left[used] // counts).min()))
        if whole:
            left[used] -= whole * counts
            plan.append((whole, dict(zip(lengths[used].tolist(), counts.tolist()))))
    plan += _pack_rest(dict(zip(lengths.tolist(), left.tolist())), limit)
    # with many rare lengths, rounding down can cost more than the program saves
    return min(plan, _pack_rest(histogram, limit), key=lambda some: sum(times for times, _ in some))


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """Ranges of ranks per length with the sequences and offsets they go to, sorted by length and rank."""
    rows, first_sequence, used = [], 0, Counter()
    for times, combination in plan:
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            rows.append((length, used[length], first_sequence, count, offset))
            used[length] += times * count
            offset += length * count
        first_sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "per_sequence", "offset"), table.T))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Give every text a place in a sequence of at most ``limit`` tokens.

    A text is its token ids followed by ``end_id``; a null text is empty, so it
    is the end mark alone.  One row per piece: ``doc_id``, ``piece``, ``start``
    (tokens of the text before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place;
    sequences have no gaps).  Rows with null or repeated ids are packed like any
    other; an empty table gives an empty result.
    """
    pieces = stored(encode_pieces(texts(docs, id_column, text_column), tokenizer_file, limit, end_id), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(histogram, limit))
    starts = places["length"] << 44 | places["rank"] if histogram else np.zeros(0, np.int64)

    # ranks among equal lengths, counted in slices so that a frequent length is spread over tasks
    slices = 1 + sum(histogram.values()) // RANKED_AT_ONCE
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sliced.groupBy("length", "slice").count().select(
        "length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = sliced.withColumn("nth", F.row_number().over(order) - 1).join(bases, ["length", "slice"])
    ranked = ranked.withColumn("rank", F.col("base") + F.col("nth"))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            at = np.searchsorted(starts, length << 44 | rank, "right") - 1
            nth = rank - places["rank"][at]
            sequence = places["sequence"][at] + nth // places["per_sequence"][at]
            offset = places["offset"][at] + nth % places["per_sequence"][at] * length
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(5)] + [pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*columns, "rank").mapInArrow(place, schema)
