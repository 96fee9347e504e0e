"""Removal of passages that already occur earlier in the corpus.

A passage of ``span`` words is a repeat if the same words start earlier, in a
document with a smaller id or further up in the same document.  Every word
covered by a repeat is removed; repeats are judged on the input texts.

Documents are stored in blocks of a few megabytes.  Each block sends one 64-bit
hash for every distinct passage to the task that owns this part of the hash
range, with the id of the first document that has it.  The answer is one bit
per passage: whether another block has it earlier.  So texts are shuffled once,
and a passage that very many documents share counts once per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame


from railcast.llm.words import WordBatch, row_of, run_hashes, text_chunks, word_batches
from railcast.session import stored

BLOCK_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max


def _write(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _read(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all().combine_chunks()


def to_blocks(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Consecutive rows as one compressed Arrow message each, in the order of their ids."""

    def run(batches):
        count = 0
        for batch in batches:
            for first, _, offsets in text_chunks(batch.column(text_column), BLOCK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                order = np.argsort(_ids(part.column(id_column)), kind="stable")
                part = part.take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId() << 32 | count]), pa.array([_write(part)], pa.binary())],
                    ["block", "payload"],
                )
                count += 1

    return docs.mapInArrow(run, "block long, payload binary")


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)


@dataclass
class Passages:
    """Words of a block, and its passages sorted by hash."""

    parts: list[WordBatch]
    owner: np.ndarray  # row of each word
    starts: np.ndarray  # first word of each passage
    hashes: np.ndarray
    first: np.ndarray  # whether it is the first of its kind in the block


def _passages(column: pa.Array, span: int) -> Passages:
    parts = list(word_batches(column))
    hashes = run_hashes(np.concatenate([part.hashes for part in parts]), span)
    owner = np.concatenate([part.first + row_of(part.bounds) for part in parts])
    starts = np.flatnonzero(owner[: len(hashes)] == owner[span - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    hashes = hashes[starts]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    return Passages(parts, owner, starts[order], hashes, np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])


def _planes(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: all first bytes, then all second ones; similar values then compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Bounds of each shard's part of the sorted hashes."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.r_[0, np.searchsorted(hashes, edges), len(hashes)]


def _kept_text(words: WordBatch, removed: np.ndarray) -> pa.Array:
    """The words that stay, joined by one space, for every row."""
    size = len(words.data)
    kept = np.flatnonzero(~removed)
    owner = row_of(words.bounds)[kept]
    more = np.r_[owner[1:] == owner[:-1], False][: len(kept)]
    edges = np.zeros(size + 2, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept] + more] -= 1
    inside = np.cumsum(edges[:size], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.ends[kept][more]] = 0x20
    lengths = np.r_[0, np.cumsum(inside)][words.offsets]
    return pa.LargeStringArray.from_buffers(
        len(lengths) - 1, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[inside])
    ).cast(pa.string())


def remove_repeats(
    docs: DataFrame, span: int = 20, rejoin: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop every word covered by a ``span``-word passage that starts earlier in the corpus.

    All rows and columns are returned; ``text`` holds the words that stay,
    joined by one space, and ``n_words`` and ``n_removed`` are added (columns of
    these names are replaced).  Texts that lose nothing keep their white space
    unless ``rejoin`` is set.  A null text has no words and stays null; a null
    id counts as the largest; rows with equal ids are separate documents.
    """
    docs = docs.drop("n_words", "n_removed")
    schema = docs.schema
    blocks = stored(to_blocks(docs, id_column, text_column), "blocks")
    shards = max(8, blocks.count() // 2)

    def send(batches):
        for batch in batches:
            for block, payload in zip(batch.column("block").to_pylist(), batch.column("payload")):
                table = _read(payload.as_buffer())
                column = table[text_column].combine_chunks()
                if not column.null_count == len(column):
                    found = _passages(column, span)
                    hashes = found.hashes[found.first]
                    ids = _ids(table[id_column].combine_chunks())[found.owner[found.starts[found.first]]]
                    cuts = _cuts(hashes, shards)
                    full = np.flatnonzero(np.diff(cuts))
                    for at in range(0, len(full), 64):
                        some = full[at : at + 64].tolist()
                        parts = [(hashes[cuts[i] : cuts[i + 1]], ids[cuts[i] : cuts[i + 1]]) for i in some]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(some, pa.int32()), pa.array([block] * len(some), pa.int64()),
                             pa.array([_planes(np.diff(h, prepend=np.uint64(0))) for h, _ in parts]), pa.array([_planes(i) for _, i in parts])],
                            ["shard", "block", "hashes", "ids"],
                        )

    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        hashes = [np.cumsum(_from_planes(x.as_buffer(), np.uint64), dtype=np.uint64) for x in table["hashes"]]
        bounds = np.r_[0, np.cumsum([len(x) for x in hashes])]
        ids = np.concatenate([_from_planes(x.as_buffer(), np.int64) for x in table["ids"]])
        hashes = np.concatenate(hashes)
        by_id = np.argsort(ids, kind="stable")
        order = by_id[np.argsort(hashes[by_id], kind="stable")]
        hashes = hashes[order]
        later = np.zeros(len(order), bool)
        later[order[1:]] = hashes[1:] == hashes[:-1]
        bits = [np.packbits(later[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"block": table["block"], "shard": table["shard"], "later": pa.array(bits, pa.binary())})

    def clean(held: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(held):
            return None
        table = _read(held["payload"][0].as_buffer())
        column = table[text_column].combine_chunks()
        found = _passages(column, span)
        cuts = _cuts(found.hashes[found.first], shards)
        later = np.zeros(cuts[-1], bool)
        for shard, bits in zip(answers["shard"].to_pylist(), answers["later"]):
            a, b = cuts[shard], cuts[shard + 1]
            later[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=b - a)
        repeats = ~found.first
        repeats[found.first] = later
        edges = np.zeros(len(found.owner) + 1, np.int32)
        edges[found.starts[repeats]] += 1
        edges[found.starts[repeats] + span] -= 1
        removed = np.cumsum(edges[:-1]) > 0
        rows = len(column)
        n_words, n_removed = (np.bincount(x, minlength=rows).astype(np.int64) for x in (found.owner, found.owner[removed]))
        each = np.split(removed, np.cumsum([len(part.hashes) for part in found.parts])[:-1])
        text = pa.concat_arrays([_kept_text(part, gone) for part, gone in zip(found.parts, each)])
        untouched = column.is_null() if rejoin else pc.or_(column.is_null(), pa.array(n_removed == 0))
        text = pc.if_else(untouched, column, text)
        columns = {name: text if name == text_column else table[name] for name in table.column_names}
        return pa.table(columns | {"n_words": n_words, "n_removed": n_removed})

    sent = blocks.mapInArrow(send, "shard int, block long, hashes binary, ids binary")
    answers = sent.groupBy("shard").applyInArrow(judge, "block long, shard int, later binary")
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        clean, f"{fields}, n_words long, n_removed long"
    )
