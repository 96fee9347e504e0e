"""Finding benchmark items inside documents by greedy string tiling.

Runs of a few words that a document shares with an item are the seeds.  For each
document and item with enough seeds, the longest common run of unmarked words is
marked in both, again and again, until none of the least length is left; runs
grow from the seeds' rolling hashes.  The share of the item's words that is
marked does not depend on the order of its passages, so reordered items are
found as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.frames import texts
from railcast.llm.lookup import HashLookup
from railcast.llm.words import mix, rolling_hashes, run_hashes, word_batches

ITEM_BYTES_AT_ONCE = 16 << 20


class ItemIndex:
    """Seeds of a set of benchmark items: where each run of ``seed`` words occurs."""

    def __init__(self, ids: list, column: pa.Array, seed: int):
        self.seed, self.ids, self.sizes = seed, ids, np.zeros(len(ids), np.int64)
        hashes, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in word_batches(column, fold_case=True):
            for i in range(len(batch.bounds) - 1):
                words = batch.hashes[batch.bounds[i] : batch.bounds[i + 1]]
                self.sizes[batch.first + i] = len(words)
                runs = run_hashes(words, seed)
                hashes.append(runs)
                items.append(np.full(len(runs), batch.first + i))
                places.append(np.arange(len(runs)))
        distinct, self.numbers, self.counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(self.numbers, kind="stable")
        self.items, self.places = np.concatenate(items)[order], np.concatenate(places)[order]
        self.starts = np.cumsum(self.counts) - self.counts
        self.ends_of_items = np.cumsum(np.maximum(self.sizes - seed + 1, 0))  # in ``numbers``, the seeds in reading order
        self.lookup = HashLookup(distinct)

    def leaks(self, found: np.ndarray, share: float) -> list[tuple]:
        """Items of which at least ``share`` is tiled; ``found`` has the seed number of each run of the text, or -1."""
        seeds = np.unique(found[found >= 0])  # each once, however often the text repeats it
        times = self.counts[seeds]
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.starts[seeds], times)
        leaks = []
        order = np.argsort(self.items[entry], kind="stable")
        items, places = self.items[entry][order], self.places[entry][order]
        cuts = np.flatnonzero(np.r_[True, np.diff(items) != 0, True]) if len(items) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            item, size = int(items[a]), int(self.sizes[items[a]])
            touched = np.zeros(size + 1, np.int64)  # no tiling can cover more than the seeds touch
            touched[places[a:b]] += 1
            touched[places[a:b] + self.seed] -= 1
            if (np.cumsum(touched[:-1]) > 0).sum() >= share * size:
                end = int(self.ends_of_items[item])
                matched = tile(found, self.numbers[end - (size - self.seed + 1) : end], self.seed)
                if matched >= share * size:
                    leaks.append((self.ids[item], matched, size))
        return leaks


def _free_runs(seeds: np.ndarray, places: np.ndarray, marked: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all runs of ``length`` words that are seeds throughout and hold no marked word."""
    count = length - seed + 1
    if len(seeds) < count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = places[: len(places) - count + 1]
    sums = np.r_[0, np.cumsum(marked)]
    free = (places[count - 1 :] - at == count - 1) & (sums[at + length] == sums[at])
    return rolling_hashes(seeds, count)[free], at[free]


def tile(in_text: np.ndarray, in_item: np.ndarray, seed: int) -> int:
    """Words of the item covered by greedy tiling, given the seed numbers of both in reading order.

    Karp-Rabin hashes of runs find the greatest length at which both still share
    an unmarked run; all such runs are marked, from the left, before shorter ones
    are looked for.  Memory grows with the sum of both lengths, also where one
    word is repeated throughout.
    """
    places = np.flatnonzero(np.isin(in_text, in_item))
    text, item = mix(in_text[places].astype(np.uint64)), mix(in_item.astype(np.uint64))
    item_places = np.arange(len(item))
    marked_text, marked_item = np.zeros(len(in_text) + seed - 1, bool), np.zeros(len(item) + seed - 1, bool)

    def shared(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        wanted, at = _free_runs(item, item_places, marked_item, length, seed)
        there, places_there = _free_runs(text, places, marked_text, length, seed)
        both = np.isin(there, wanted)
        return wanted, at, there[both], places_there[both]

    most = len(marked_item)
    while most >= seed:
        least, above = seed - 1, most + 1  # a shared run of some length holds shorter ones
        while above - least > 1:
            middle = (least + above) // 2
            if len(shared(middle)[2]):
                least = middle
            else:
                above = middle
        if least < seed:
            break
        wanted, at, there, places_there = shared(least)
        order = np.argsort(there, kind="stable")
        there, places_there = there[order], places_there[order]
        begin, end = np.searchsorted(there, wanted), np.searchsorted(there, wanted, "right")
        following = {}  # where to go on among the text's runs of equal hash
        for place, first, last in zip(at.tolist(), begin.tolist(), end.tolist()):
            if first == last or marked_item[place] or marked_item[place + least - 1]:
                continue
            nth = following.get(first, first)
            while nth < last and (marked_text[places_there[nth]] or marked_text[places_there[nth] + least - 1]):
                nth += 1
            if nth < last:
                marked_text[places_there[nth] : places_there[nth] + least] = True
                marked_item[place : place + least] = True
            following[first] = nth
        most = least - 1
    return int(marked_item.sum())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    share: float = 0.6,
    seed: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that contain at least ``share`` of a benchmark item's words in common runs of ``seed`` or more.

    One row per document and item: ``doc_id``, ``item_id``, ``matched_words``,
    ``item_words`` and ``coverage``.  A-Z equal a-z.  The items are read in
    portions of bounded size, each searched in all documents, so a benchmark of
    any size works.  Null and empty texts match nothing, nor do items of fewer
    than ``seed`` words, which could not be told from chance.  A document or item
    that occurs twice is reported twice.
    """
    items = benchmark.select(
        benchmark[item_column].cast("long").alias("item_id"), benchmark[item_text_column].cast("string").alias("text")
    ).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + total // ITEM_BYTES_AT_ONCE
    schema = "doc_id long, item_id long, matched_words long, item_words long, coverage double"
    rows, found = texts(docs, id_column, text_column), None
    for portion in range(portions):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).toArrow()
        leaks = rows.mapInArrow(_search(part["item_id"].to_pylist(), part["text"].combine_chunks(), share, seed), schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def _search(ids: list, column: pa.Array, share: float, seed: int):
    def run(batches):
        index = ItemIndex(ids, column, seed)
        for batch in batches:
            leaks = []
            for words in word_batches(batch.column("text"), fold_case=True):
                found = index.lookup.find(run_hashes(words.hashes, seed))
                hits = np.r_[0, np.cumsum(found >= 0)]
                for i in range(len(words.bounds) - 1):
                    a, b = int(words.bounds[i]), int(words.bounds[i + 1])
                    last = b - seed + 1
                    if last > a and hits[last] > hits[a]:
                        doc_id = batch.column("doc_id")[words.first + i].as_py()
                        leaks += [(doc_id, *leak) for leak in index.leaks(found[a:last], share)]
            if leaks:
                doc, item, matched, size = zip(*leaks)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, pa.int64()) for x in (doc, item, matched, size)),
                     pa.array(np.array(matched) / np.array(size))],
                    ["doc_id", "item_id", "matched_words", "item_words", "coverage"],
                )

    return run
