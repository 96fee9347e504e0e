"""Near duplicates, repeated passages and benchmark leaks against brute-force versions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from railcast.llm import decontamination, near_duplicates, repeats
from railcast.llm.components import components
from tests.llm.cases import WORD, folded, frame, words


@pytest.fixture(scope="module")
def copies() -> dict[int, str]:
    """Texts with exact copies and copies with more and more changed words."""
    texts, pick = {}, random.Random(5)
    for group in range(8):
        base = words(group + 10, 120)
        for copy in range(7):
            edited = list(base)
            for _ in range(copy // 2 * (1 + group % 3)):
                edited[pick.randrange(len(edited))] = f"x{pick.randrange(999)}"
            texts[group * 10 + copy] = " ".join(edited).replace("w1", "W1" if copy == 1 else "w1")
    return texts


def test_near_duplicates_match_all_pairs(spark, copies):
    docs = frame(spark, copies)
    found = near_duplicates.near_duplicates(docs, percent=80).collect()
    assert len(found) == docs.count()
    texts = {row.doc_id: row.text for row in docs.collect() if row.doc_id is not None}
    sets = {}
    for i, text in texts.items():
        w = folded(text)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    rows = components(spark.createDataFrame(chain, "x long, y long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages_match_a_scan(spark):
    shared, own = words(3, 35, 9999), {i: words(50 + i, 60, 9999) for i in range(6)}
    texts = {i: " ".join(own[i][:20] + shared[i : i + 25] + own[i][20:]) for i in range(6)}
    texts[6] = " ".join(["again"] * 45)
    texts[7] = "tab\tand\nline " + texts[0]
    docs = frame(spark, texts)
    found = repeats.remove_repeats(docs, span=20, rejoin=True).collect()
    assert len(found) == docs.count() and found[0].asDict().keys() == {*docs.columns, "n_removed"}
    seen, expected = set(), []
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        w = WORD.findall(row.text or "")
        gone = [False] * len(w)
        for j in range(len(w) - 19):
            if tuple(w[j : j + 20]) in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(tuple(w[j : j + 20]))
        kept = None if row.text is None else " ".join(x for x, g in zip(w, gone) if not g)
        expected.append((row.doc_id, kept, len(w), sum(gone)))
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in found), key=order) == sorted(expected, key=order)


def test_reordered_and_partial_benchmark_items(spark):
    item, other = words(70, 40, 9999), words(71, 30, 9999)
    filler = words(72, 300, 9999)
    texts = {
        1: " ".join(filler[:50] + item + filler[50:90]),
        2: " ".join(filler[:30] + item[20:] + filler[30:60] + item[:20]).upper(),  # passages in another order
        3: " ".join(filler[:80] + item[:15]),  # too little of the item
        4: " ".join(filler),
        5: " ".join(other + item),
    }
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark, share=0.6).collect()
    assert {(r.doc_id, r.item_id): (r.matched_words, r.item_words) for r in found} == {
        (1, 1): (40, 40), (2, 1): (40, 40), (5, 1): (40, 40), (5, 2): (30, 30)
    }


def tiled_by_hand(text: list, item: list, seed: int) -> int:
    """Greedy tiling that compares the words at all places, for each length from the longest on."""
    text_marks, item_marks = set(), set()
    for length in range(len(item), seed - 1, -1):
        for b, a in itertools.product(range(len(item) - length + 1), range(len(text) - length + 1)):
            spans = set(range(a, a + length)), set(range(b, b + length))
            if text[a : a + length] == item[b : b + length] and not (spans[0] & text_marks or spans[1] & item_marks):
                text_marks |= spans[0]
                item_marks |= spans[1]
    return len(item_marks)


def test_tiling_matches_plain_comparison():
    pick, seed = random.Random(12), 2
    for _ in range(300):
        letters = pick.choice(["a", "ab", "abcd"])
        text, item = ([pick.choice(letters) for _ in range(pick.randrange(2, 25))] for _ in range(2))
        numbers = {}
        seeds = [np.array([numbers.setdefault(run, len(numbers)) for run in zip(x, x[1:])]) for x in (text, item)]
        assert decontamination.tile(*seeds, seed) == tiled_by_hand(text, item, seed), (text, item)


def test_one_word_repeated_throughout(spark):
    # made up for the test: all 200 million pairs of places match
    docs = spark.createDataFrame([(1, "la " * 200_000), (2, "la " * 500)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, "la " * 1000)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.matched_words) for r in found] == [(1, 7, 1000)]


def test_empty_tables(spark):
    docs = frame(spark, {}, odd=False)
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert decontamination.find_leaks(docs, docs, item_column="doc_id").count() == 0
