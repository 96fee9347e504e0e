"""How a chain of document filters works together, for every order of the filters.

Each document fails some of the filters.  The documents of a part are counted by
that combination, and the counts form a decision diagram: one level per filter,
one branch for passing and one for failing it, equal sub-diagrams shared.
Swapping two neighbouring levels gives the diagram of another order, so all
orders are reached one swap at a time.  Following the passing branches from the
top then tells what each step of the chain keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


class FailureDiagram:
    """Counts of documents by the filters they fail; the first level of the diagram asks for the first filter."""

    def __init__(self, filters: str, counts: dict[int, np.ndarray], width: int):
        """``counts`` maps masks, with the first filter as their highest bit, to ``width`` sums."""
        self.order = list(filters)
        self.branches: dict[int, tuple[int, int]] = {}
        self.sums: list[np.ndarray] = []
        leaves: dict[tuple, int] = {}
        row = []
        for mask in range(1 << len(filters)):
            value = counts.get(mask, np.zeros(width, np.int64))
            row.append(leaves.setdefault(tuple(value.tolist()), len(self.sums)))
            if row[-1] == len(self.sums):
                self.sums.append(value)
        self.levels: list[dict[tuple[int, int], int]] = []
        while len(row) > 1:
            level: dict[tuple[int, int], int] = {}
            row = [self._node(level, passed, failed) for passed, failed in zip(row[::2], row[1::2])]
            self.levels.insert(0, level)
        self.top = row[0]

    def _node(self, level: dict[tuple[int, int], int], passed: int, failed: int) -> int:
        """The node with these branches; there is only one on a level."""
        if (passed, failed) not in level:
            level[passed, failed] = len(self.sums)
            self.branches[len(self.sums)] = passed, failed
            self.sums.append(self.sums[passed] + self.sums[failed])
        return level[passed, failed]

    def swap(self, at: int) -> None:
        """Exchange a level with the next one; nodes further up and down stay as they are."""
        upper, lower = {}, {}
        for node in self.levels[at].values():
            (a, b), (c, d) = (self.branches[child] for child in self.branches[node])
            self.branches[node] = self._node(lower, a, c), self._node(lower, b, d)
            upper[self.branches[node]] = node
        self.levels[at : at + 2] = upper, lower
        self.order[at : at + 2] = self.order[at + 1], self.order[at]

    def steps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sums kept and removed at each step of the present order."""
        node, found = self.top, []
        while node in self.branches:
            node, failed = self.branches[node]
            found.append((self.sums[node], self.sums[failed]))
        return found


def neighbour_swaps(count: int) -> Iterator[int]:
    """Places to swap with the next one, in turn, to pass through every order of ``count`` things once."""
    if count < 2:
        return
    to_front = True
    for inner in [*neighbour_swaps(count - 1), None]:
        yield from range(count - 2, -1, -1) if to_front else range(count - 1)
        if inner is not None:
            yield inner + to_front
        to_front = not to_front


def _all_orders(filters: str, counts: dict[int, np.ndarray], width: int) -> dict[str, list]:
    """One row for every order and step."""
    diagram = FailureDiagram(filters, counts, width)
    orders = {"".join(diagram.order): diagram.steps()}
    for at in neighbour_swaps(len(filters)):
        diagram.swap(at)
        orders["".join(diagram.order)] = diagram.steps()
    fails, alone, share = {}, {}, dict.fromkeys(filters, 0)
    for order, steps in orders.items():
        fails[order[0]] = steps[0][1][0]
        alone[order[-1]] = steps[-1][1][0]
        for name, (_, removed) in zip(order, steps):
            share[name] += removed[0]
    rows = [
        (order, i + 1, kept[0], removed[0], fails[name] - removed[0], alone[name], share[name], *removed[1:])
        for order, steps in sorted(orders.items())
        for i, (name, (kept, removed)) in enumerate(zip(order, steps))
    ]
    return list(zip(*rows))


def audit_filters(failures: DataFrame, filters: str, part: str = "part", documents: str = "documents", marks: tuple[str, ...] = ()) -> DataFrame:
    """What every step of every order of the filters keeps and removes, for each part.

    ``failures`` has a boolean column for each letter of ``filters`` (true: fails;
    null counts as passing), the number of such documents in ``documents``, and
    in ``marks`` how many of them have a property worth watching.  Counted by the
    combination of failed filters, a part has at most 2^filters rows, however
    many documents it holds.

    One row per part, order and step: ``part`` (null becomes an empty string),
    ``filter_order``, ``step`` (from 1), ``kept`` after it, ``removed`` by it,
    ``redundant`` (fail this filter, removed earlier), ``unique_fails`` (fail this
    filter only), ``shapley`` (removed by this filter, summed over all orders) and
    for each mark ``<mark>_lost`` (those removed by the step).  An empty table
    gives an empty result.
    """
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(reversed(filters))), F.lit(0))
    sums = [documents, *marks]
    counted = (
        failures.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"))
        .agg(*(F.sum(F.col(name).cast("long")).alias(f"sum{i}") for i, name in enumerate(sums)))
    )
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley", *(f"{mark}_lost" for mark in marks)]
    types = [pa.string(), pa.int32(), *[pa.int64()] * (5 + len(marks))]

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values = np.stack([table.column(f"sum{i}").to_numpy() for i in range(len(sums))], axis=1)
        found = _all_orders(filters, dict(zip(table.column("mask").to_pylist(), values)), len(sums))
        columns = [pa.array(column, kind) for column, kind in zip(found, types)]
        return pa.Table.from_arrays([pa.array([key[0].as_py()] * len(columns[0]), pa.string()), *columns], ["part", *names])

    schema = "part string, filter_order string, step int" + "".join(f", `{name}` long" for name in names[2:])
    return counted.groupBy("part").applyInArrow(run, schema)


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source, by the text filters they fail and by their labels.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  A text fails

    - A with fewer than 200 words,
    - B if less than half of its words are distinct,
    - C if over 2 % of its characters are capitals A-Z,
    - D if it holds one of ``#$%&*|``,
    - E if a document with a smaller id has the same text.

    Null texts are empty; a null id counts as the smallest.  ``good`` counts
    documents of quality 1 and ``bad`` toxic ones; a document that has several
    labels has the properties of all of them.  Copies of a text are counted by
    source before they meet, so a text copied many times is no burden.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    source = F.coalesce(docs["source"].cast("string"), F.lit(""))
    whole = docs.select(docs["doc_id"].cast("long").alias("doc_id"), source.alias("part"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    split = F.split(trimmed, r"[\x20\x09-\x0D]+")
    words = F.when(trimmed == "", 0).otherwise(F.size(split))
    marked = whole.select(
        "doc_id",
        "part",
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("print"),
        (words < 200).alias("A"),
        (100 * F.when(trimmed == "", 0).otherwise(F.size(F.array_distinct(split))) < 50 * words).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("C"),
        F.rlike("text", F.lit("[#$%&*|]")).alias("D"),
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("bad")
    )
    kind = ["part", "A", "B", "C", "D", "good", "bad"]
    by_id = marked.join(known, "doc_id", "left").fillna(False, ["good", "bad"]).groupBy("print", *kind, "doc_id").count()
    smallest = F.coalesce("doc_id", F.lit(-(2**63)))
    copies = by_id.groupBy("print", *kind).agg(
        F.sum("count").alias("all"), F.min(smallest).alias("first"), F.min_by("count", smallest).alias("at_first")
    )
    original = F.when(F.col("first") == F.min("first").over(Window.partitionBy("print")), F.col("at_first")).otherwise(0)
    split_up = copies.withColumn("original", original).select(
        *kind,
        F.inline(F.array(
            F.struct(F.lit(False).alias("E"), F.col("original").alias("documents")),
            F.struct(F.lit(True).alias("E"), (F.col("all") - F.col("original")).alias("documents")),
        )),
    )
    counted = split_up.groupBy(*kind, "E").agg(F.sum("documents").alias("documents")).filter("documents > 0")
    return counted.withColumns({mark: F.when(F.col(mark), F.col("documents")).otherwise(0) for mark in ("good", "bad")})
