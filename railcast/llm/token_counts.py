"""Token counts of whole texts under a byte-pair vocabulary with byte fallback.

Texts are cut before each run of spaces; no vocabulary entry reaches over such
a cut, so the pieces (pre-tokens) are independent.  The distinct pre-tokens of
a batch are merged together: their symbols lie in one ragged array, and every
step joins the best-ranked pair of each pre-token at the same time.  What is
left when no pair joins is its token count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railcast.llm.frames import texts
from railcast.llm.lookup import HashLookup
from railcast.llm.words import WordBatch, mix, row_of, word_batches

SPACE = "▁"
KNOWN_WORDS = 2_000_000
_NO_RANK = np.iinfo(np.int32).max


class PieceMerger:
    """Counts the tokens of pre-tokens by merging symbol arrays in rank order."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [
            i for i in range(library.get_piece_size())
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))
        ]
        pieces = {library.id_to_piece(i): library.get_score(i) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("vocabulary has entries that reach over a space")
        symbols = {piece: i for i, piece in enumerate(pieces)}
        for piece in pieces:
            for char in piece:
                symbols.setdefault(char, len(symbols))
        self.size = len(symbols) + 1
        order = {score: i for i, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        rank = np.full(self.size, _NO_RANK, np.int32)
        for piece, score in pieces.items():
            rank[symbols[piece]] = order[score]
        pairs, products = [], []
        joins_early = np.zeros(len(order), bool)
        for piece in pieces:
            made = symbols[piece]
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                for part in (left, right):
                    if part is not None and rank[made] <= rank[part] != _NO_RANK:
                        joins_early[rank[part]] = True
                if left is not None and right is not None:
                    pairs.append(left * self.size + right)
                    products.append(made)
        self.pairs = HashLookup(mix(np.array(pairs, np.uint64) + np.uint64(1)))
        self.products = np.array([*products, -1], np.int32)
        self.rank = np.append(rank, np.int32(_NO_RANK))
        self.joins_early = joins_early
        self.symbol_of = np.full(0x110000, self.size - 1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = i
        self.is_piece = np.zeros(self.size, bool)
        self.is_piece[[symbols[piece] for piece in pieces]] = True
        self.gap = 0
        gaps = {len(piece): score for piece, score in pieces.items() if len(piece) > 1 and not piece.strip(SPACE)}
        if gaps and len(set(gaps.values())) == 1:
            longest = max(gaps)
            counts = self.counts([" " * n for n in range(2 * longest, 4 * longest)])
            self.gap = longest if (counts[longest:] == counts[:-longest] + 1).all() else 0

    def _pair(self, symbols: np.ndarray, owner: np.ndarray, made: np.ndarray, at: np.ndarray) -> None:
        """Look up what the symbols at these places make with the ones after them."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at].astype(np.uint64) * np.uint64(self.size) + symbols[after].astype(np.uint64)
        made[at] = np.where((owner[at] == owner[after]) & (after > at), self.products[self.pairs.find(mix(keys + np.uint64(1)))], -1)

    def counts(self, pre_tokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token (non-empty strings whose spaces come first)."""
        extra = np.zeros(len(pre_tokens), np.int64)
        if self.gap:  # equally ranked runs of spaces fill up from the left, so full ones can be counted at once
            for i, token in enumerate(pre_tokens):
                if token.startswith(" " * 4 * self.gap):
                    extra[i] = (len(token) - len(token.lstrip(" "))) // self.gap - 2
                    pre_tokens[i] = token[extra[i] * self.gap :]
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        codes = np.frombuffer("".join(pre_tokens).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols = self.symbol_of[codes]
        size = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        tokens = np.bincount(owner, np.where(self.is_piece[symbols], 1, size), len(pre_tokens)).astype(np.int64)
        weight = np.where(self.is_piece[symbols], 1, size)
        made = np.full(len(symbols), -1, np.int32)  # what each symbol and the next one join to
        self._pair(symbols, owner, made, np.arange(len(symbols) - 1))
        while len(symbols):
            ranks = self.rank[made]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(ranks, starts)
            if best.min() == _NO_RANK:
                break
            span = np.diff(np.append(starts, len(symbols)))
            best_here = np.repeat(best, span)
            joins = np.flatnonzero((ranks == best_here) & (ranks != _NO_RANK))
            # of overlapping joins take every other one from the left
            run_start = np.r_[True, joins[1:] != joins[:-1] + 1]
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(joins)), 0))
            joins = joins[(np.arange(len(joins)) - first) % 2 == 0]
            # a product that joins on before its own rank may take a symbol from the join beside it
            beside = np.r_[False, (joins[1:] == joins[:-1] + 2) & (owner[joins[1:]] == owner[joins[:-1]])]
            joins = joins[~(beside & self.joins_early[best_here[joins]])]
            tokens -= np.bincount(owner[joins], weight[joins] + weight[joins + 1] - 1, len(tokens)).astype(np.int64)
            symbols[joins], weight[joins] = made[joins], 1
            live = np.ones(len(symbols), bool) if len(best) == 1 else np.repeat(best != _NO_RANK, span)
            live[joins + 1] = False
            changed = np.cumsum(live)[joins] - 1
            symbols, owner, weight, made = symbols[live], owner[live], weight[live], made[live]
            self._pair(symbols, owner, made, np.r_[changed, changed[changed > 0] - 1])
        return tokens + extra


class TokenCounter:
    """Token counts of texts, with the counts of recent pre-tokens kept at hand."""

    def __init__(self, model: bytes):
        self.merger = PieceMerger(model)
        self.known = HashLookup()

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each row; null reads as empty."""
        if pc.any(pc.match_substring(column, SPACE)).as_py():
            column = pc.replace_substring(column, SPACE, " ")
        total = np.zeros(len(column), np.int64)
        for batch in word_batches(column, spaces_only=True):
            rows = len(batch.bounds) - 1
            owner = row_of(batch.bounds)
            # spaces before each word; the vocabulary expects one more before the first word of a text
            spaces = batch.starts - np.r_[0, batch.ends[:-1]][: len(batch.ends)]
            head = batch.bounds[:-1][np.diff(batch.bounds) > 0]
            spaces[head] = batch.starts[head] - batch.offsets[owner[head]] + 1
            counts = self._look_up(batch, spaces)
            total[batch.first : batch.first + rows] = np.bincount(owner, counts, rows)
            last = np.r_[batch.offsets[0], batch.ends][np.where(np.diff(batch.bounds) > 0, batch.bounds[1:], 0)]
            empty = np.diff(batch.bounds) == 0
            rest = batch.offsets[1:] - np.where(empty, batch.offsets[:-1], last)
            for row in np.flatnonzero(rest):  # texts that end in spaces
                total[batch.first + row] += self.merger.counts([" " * int(rest[row] + empty[row])])[0]
        return total

    def _look_up(self, batch: WordBatch, spaces: np.ndarray) -> np.ndarray:
        keys = np.where(spaces == 1, batch.hashes, mix(batch.hashes + spaces.astype(np.uint64)))
        found = self.known.find(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, at = np.unique(keys[missing], return_index=True)
            at = missing[at]
            counts = self.merger.counts([" " * int(spaces[i]) + batch.word(i) for i in at])
            if self.known.count + len(new) > KNOWN_WORDS:
                self.known.clear()
                found[:], at_all = -1, np.unique(keys, return_index=True)[1]
                new, at = keys[at_all], at_all
                counts = self.merger.counts([" " * int(spaces[i]) + batch.word(i) for i in at])
            self.known.add(new, counts)
            left = np.flatnonzero(found < 0)
            found[left] = self.known.find(keys[left])
        return found


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.
    A null text counts as empty (no bytes, no tokens); null and repeated ids are
    kept as they are; other columns are ignored.  The counts are those of the
    vocabulary's own library without begin or end marks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches):
        counter = TokenCounter(model)
        for batch in batches:
            column = batch.column("text")
            tokens = counter.count(column)
            size = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return texts(docs, id_column, text_column).mapInArrow(run, schema)
