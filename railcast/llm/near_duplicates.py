"""Near-duplicate documents by min-max hashing.

A document is the set of its runs of five words.  Each random permutation of all
runs gives two signature values, the smallest and the largest run of the set;
both agree for two documents as often as their sets overlap, so half as many
permutations are hashed for a signature.  Groups of signature values (bands)
name buckets; documents that share a bucket are candidates, and a link is
confirmed on the full sets.

Large buckets are never expanded into pairs.  First every member is compared
with one member of its bucket, another one in each bucket.  What this leaves
unconnected is compared by signature inside tasks, in tiles of bounded size.
Pairs that can still reach the threshold are confirmed there, and only links that
connect something new leave the task: fewer than the tile has documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.components import components
from railcast.llm.frames import texts
from railcast.llm.words import mix, run_hashes, word_batches
from railcast.session import stored

PERMUTATIONS = 128
BAND_VALUES = 5
BANDS = 26
TILE = 512
DEVIATIONS = 3.5


def shingle_sets(column: pa.Array, words: int):
    """For each row the sorted distinct hashes of its runs of words; a shorter text is one run."""
    for batch in word_batches(column, fold_case=True):
        bounds = batch.bounds.tolist()
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(run_hashes(batch.hashes[begin:end], max(1, min(words, end - begin))))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest and largest value of each non-empty set under every permutation."""
    random = np.random.Generator(np.random.PCG64(11))
    factors = random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for at in range(0, len(sets), 128):
        part = sets[at : at + 128]
        values = np.concatenate(part)
        starts = np.r_[0, np.cumsum([len(x) for x in part])[:-1]]
        for i, factor in enumerate(factors):
            moved = values * factor
            out[at : at + len(part), 2 * i] = np.minimum.reduceat(moved, starts)
            out[at : at + len(part), 2 * i + 1] = np.maximum.reduceat(moved, starts)
    return out


def _sketch(words: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column("text"), words))
                full = [i for i, runs in enumerate(sets) if len(runs)]
                bands, values = [None] * len(sets), [None] * len(sets)
                print_a, print_b = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
                if full:
                    signature = signatures([sets[i] for i in full])
                    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(full), 1), np.uint64)
                    for k in range(BAND_VALUES):
                        keys = mix(keys + signature[:, k : BANDS * BAND_VALUES : BAND_VALUES])
                    low = (mix(signature) & np.uint64(255)).astype(np.uint8)
                    for j, i in enumerate(full):
                        bands[i], values[i] = keys[j].view(np.int64), low[j].tobytes()
                        print_a[i] = mix(sets[i]).sum(dtype=np.uint64).astype(np.int64)
                        print_b[i] = np.bitwise_xor.reduce(mix(sets[i] + np.uint64(1))).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(print_a),
                     pa.array(print_b), pa.array(bands, pa.list_(pa.int64())), pa.array(values, pa.binary())],
                    ["doc_id", "n_shingles", "print_a", "print_b", "bands", "signature"],
                )

    return run


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "runs"])

    return run


def _overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets, as sorted arrays, overlap by at least ``percent`` of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full sets overlap by at least ``percent`` of their union."""

    def run(batches):
        for batch in batches:
            sides = zip(batch.column("runs_a"), batch.column("runs_b"))
            keep = [_overlap(*(np.frombuffer(side.as_buffer(), np.uint64) for side in both), percent) for both in sides]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a")), "a")
    with_b = with_a.join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b")), "b")
    return with_b.select("a", "b", "runs_a", "runs_b").mapInArrow(run, "a long, b long")


class _Joined(dict):
    """The component that each component has become part of."""

    def __missing__(self, component: int) -> int:
        return component

    def top(self, component: int) -> int:
        while self[component] != component:
            self[component] = component = self[self[component]]
        return component


def _missing_links(percent: int, least: float):
    """Links between the components of each tile; input is sorted by bucket and tile.

    Signatures tell which pairs to confirm on the full sets, the likeliest first.
    A pair that shares several buckets is looked at in the first one only.
    """

    def compare(rows: pa.Table):
        ids, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        values = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, : rows["band"][0].as_py()]
        sets = [np.frombuffer(runs.as_buffer(), np.uint64) for runs in rows["runs"]]
        left = np.flatnonzero(rows["tile"].to_numpy() == rows["first"][0].as_py())
        right = np.flatnonzero(rows["tile"].to_numpy() == rows["second"][0].as_py())
        joined = _Joined()
        for at in range(0, len(left), 32):
            some = left[at : at + 32]
            same = ((values[some][:, None] == values[right]).mean(axis=2) - 1 / 256) / (1 - 1 / 256)
            x, y = np.nonzero((same >= least) & (component[some][:, None] != component[right]))
            likely = np.argsort(-same[x, y], kind="stable")
            x, y = some[x[likely]], right[y[likely]]
            first = ~(bands[x] == bands[y]).any(axis=1)
            for i, j in zip(x[first].tolist(), y[first].tolist()):
                a, b = joined.top(int(component[i])), joined.top(int(component[j]))
                if a != b and _overlap(sets[i], sets[j], percent):
                    joined[a] = b
                    yield int(ids[i]), int(ids[j])

    def stream(batches):
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            held, ready = _split_last(held)
            yield from emit(ready)
        if held is not None:
            yield from emit([held])

    def emit(groups):
        found = [pair for group in groups if len(group) > 1 for pair in compare(group)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return stream


def _split_last(table: pa.Table) -> tuple[pa.Table, list[pa.Table]]:
    """The last group, which may go on in the next batch, and all groups before it."""
    keys = np.stack([table[name].to_numpy() for name in ("key", "first", "second")])
    cuts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(table)]
    groups = [table.slice(a, b - a) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    return groups[-1], groups[:-1]


def near_duplicates(
    docs: DataFrame, percent: int = 80, words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of word runs overlap by ``percent`` or more of their union.

    One row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id it is linked to, directly or through
    others, or its own) and ``kept`` (whether it is that document).  A-Z equal
    a-z.  A text of fewer words is one run; a text without words, or null, is
    linked with nothing.  A row without an id is linked with nothing, has no
    component and is kept; rows with the same id count as one document.
    """
    rows = texts(docs, id_column, text_column)
    sketches = stored(
        rows.mapInArrow(_sketch(words), "doc_id long, n_shingles long, print_a long, print_b long, "
                                        "bands array<long>, signature binary"),
        "sketches",
    )
    linkable = sketches.filter("n_shingles > 0 and doc_id is not null")
    prints = ["print_a", "print_b", "n_shingles"]
    copies = linkable.groupBy(*prints).agg(F.min("doc_id").alias("original"))
    originals = linkable.join(copies, prints).select("doc_id", "original", "bands")
    banded = originals.filter("doc_id = original").select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("key").agg(F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("pivot"), F.count("*").alias("members"))
    members = stored(banded.join(buckets.filter("members > 1"), "key"), "buckets")

    wanted = members.select("doc_id").distinct()
    # the ids grow with the corpus, so they are never broadcast: the plan is the same at every size
    sets = stored(rows.join(wanted.hint("merge"), "doc_id").mapInArrow(_full_sets(words), "doc_id long, runs binary"), "sets")
    stars = members.filter("doc_id != pivot").select(F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")).distinct()
    links = stored(_confirm(stars, sets, percent), "links")
    found = components(links)

    placed = members.join(found, members.doc_id == found.node, "left").select(
        "key", "band", "doc_id", "members", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    tiled = (
        placed.join(split.filter("low != high").select("key"), "key")
        .withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
        .select("key", "band", "doc_id", "component", "tile", other)
        .withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")})
    )
    signed = tiled.join(linkable.select("doc_id", "signature", "bands"), "doc_id").join(sets, "doc_id").select(
        "key", "band", "first", "second", "tile", "doc_id", "component", "signature", "bands", "runs"
    )
    share = percent / 100
    least = share - DEVIATIONS * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5
    missing = signed.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second").mapInArrow(
        _missing_links(percent, least), "a long, b long"
    )
    final = components(links.union(missing))

    everyone = originals.select("doc_id", "original").distinct()
    grouped = everyone.join(final, everyone.original == final.node, "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "original")).alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles").join(grouped, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
