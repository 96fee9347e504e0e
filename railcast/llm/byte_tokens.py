"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

A vocabulary of byte strings with ranks is written out as a sentencepiece
model: every byte becomes one character, every entry one piece, scored by its
negative rank, with nothing normalised.  Joining the best-scored pair first is
then the same as joining the lowest-ranked one.  Texts are cut into pre-tokens
by a split pattern, and each pre-token is encoded by itself.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railcast.llm.frames import texts
from railcast.llm.words import text_chunks

# the split pattern of the public byte-level vocabularies: contractions, letters, digits, other symbols, white space
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_BYTES = 1 << 22
KNOWN_PIECES = 500_000
DECODED_AT_ONCE = 500  # rows
_SHORT = 64  # characters of the longest pre-token worth keeping at hand
_LISTED = 1 << 20  # characters of the longest text whose pre-tokens are listed at once
_FIRST_CHARACTER = 0x100  # stands for byte 0; the next 255 characters stand for the others
_TO_CHARACTERS = {byte: _FIRST_CHARACTER + byte for byte in range(256)}


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of a base64 string and a number."""
    lines = map(bytes.split, filter(bytes.strip, vocabulary.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def to_bytes(characters: str) -> bytes:
    return bytes(ord(character) - _FIRST_CHARACTER for character in characters)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model that joins bytes in the order of ``ranks``; pieces are in that order too."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the vocabulary lacks single bytes")
    normal, unknown, pair_merging = 1, 2, 2
    pieces = [
        _field(1, to_characters(token).encode()) + _field(2, float(-rank)) + _field(3, normal)
        for token, rank in sorted(ranks.items(), key=itemgetter(1))
    ]
    pieces.append(_field(1, b"<unk>") + _field(3, unknown))  # the format demands one; no byte is unknown
    trainer = _field(3, pair_merging) + _field(4, len(pieces)) + _field(40, len(pieces) - 1)
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, spaces kept and not renamed
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, as_it_is)


@lru_cache(maxsize=1)
def differing_characters() -> tuple[str, str]:
    """Characters that ``regex`` and the vocabularies' own library class differently, and a stand-in for each.

    Their Unicode tables are of different age, so a newer letter is a letter to one of them only.
    """
    import regex
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([byte]): byte for byte in range(256)}
    theirs, ours = [], []
    for kind in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
        theirs.append(set(bytes(library.encode_ordinary(every)).decode()))
        ours.append(set(regex.findall(kind, every)))
    letter, digit, other = "\u00aa", "\u00b2", "\ue000"
    differing = "".join(sorted((theirs[0] ^ ours[0]) | (theirs[1] ^ ours[1])))
    return differing, "".join(letter if c in theirs[0] else digit if c in theirs[1] else other for c in differing)


def _finder(characters: str) -> re.Pattern | None:
    """Finds any of these characters, which are in ascending order."""
    if not characters:
        return None
    codes = np.array(list(map(ord, characters)))
    gaps = np.flatnonzero(np.diff(codes) > 1)
    first, last = codes[np.r_[0, gaps + 1]], codes[np.r_[gaps, len(codes) - 1]]
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last)) + "]")


class PieceEncoder(dict):
    """The ids of pre-tokens as little-endian unsigned 32-bit numbers; those of recent short ones are kept."""

    def __init__(self, vocabulary: bytes, pattern: str, differing: tuple[str, str]):
        import regex
        import sentencepiece

        super().__init__()
        self.ranks = read_ranks(vocabulary)
        self.numbers = np.array(sorted(self.ranks.values()), "<u4")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=piece_model(self.ranks))
        self.pattern = regex.compile(pattern)
        self.stand_ins, self.rare = str.maketrans(*differing), _finder(differing[0])

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self.ranks:  # a whole pre-token is never taken apart, even where no merge leads to it
            ids = self.ranks[data].to_bytes(4, "little")
        else:
            ids = self.numbers[self.library.encode(to_characters(data))].tobytes()
        if len(piece) <= _SHORT:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text.isascii() and self.rare and self.rare.search(text):
            cuts = self.pattern.finditer(text.translate(self.stand_ins))
            pieces = (text[cut.start() : cut.end()] for cut in cuts)
        elif len(text) > _LISTED or self.pattern.groups:
            pieces = map(itemgetter(0), self.pattern.finditer(text))
        else:
            pieces = self.pattern.findall(text)
        return b"".join(map(self.__getitem__, pieces))

    def pieces(self) -> dict[int, bytes]:
        """The bytes of every id, from the characters of its piece."""
        return {number: to_bytes(self.library.id_to_piece(i)) for i, number in enumerate(self.numbers.tolist())}


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str, differing: tuple[str, str]) -> PieceEncoder:
    """One encoder serves all tasks of a Python worker."""
    return PieceEncoder(vocabulary, pattern, differing)


def encode_texts(
    docs: DataFrame,
    vocabulary_file: str,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit numbers, as training shards
    hold them (``numpy.frombuffer(ids, "<u4")``).  Strings of special tokens
    inside a text are ordinary text.  One row per input row: a null text counts
    as empty and has no ids; null and repeated ids of rows are kept as they are;
    other columns are ignored; very long texts are encoded whole, and an empty
    table gives an empty result.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    differing = differing_characters()

    def run(batches):
        encoder = _encoder(vocabulary, pattern, differing)
        for batch in batches:
            column = batch.column("text")
            for first, _, offsets in text_chunks(column, CHUNK_BYTES):
                rows = len(offsets) - 1
                ids = [encoder.encode(text or "") for text in column.slice(first, rows).to_pylist()]
                count = pa.array([len(some) // 4 for some in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), count, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"]
                )

    return texts(docs, id_column, text_column).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary_file: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for.

    The result is binary, as any sequence of ids is allowed and need not end
    with a whole character.  Null ids give null; an id that the vocabulary lacks
    fails the job.  A column named ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()

    def run(batches):
        pieces = _encoder(vocabulary, SPLIT_PATTERN, ("", "")).pieces()
        for batch in batches:
            for row in range(0, batch.num_rows, DECODED_AT_ONCE):
                part = batch.slice(row, DECODED_AT_ONCE)
                data = [
                    None if ids is None else b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                    for ids in part.column(ids_column).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
