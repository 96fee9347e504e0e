"""Byte-level token ids, fill-in-the-middle texts and filter audits, against plain re-implementations."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from railcast.llm import byte_tokens, filter_audit, infill
from tests.llm.cases import WORD, frame, words

ODD = {
    1: "The cat  sat\non the mat. ", 2: "Ünïcode 日本語 😀 and   spaces　", 3: "don't <|endoftext|> stop </s> I'LL",
    4: " " * 500 + "x", 5: "a" * 3000, 6: "newer letters ೜႔0 x\U00010940y", 7: "\x1c\x85\r\n\t a  ", 8: "12３٤½ 3.14",
    9: "has <P> in it", 10: "<M>", 11: "<S", 12: "é", 13: "\U0001f600" * 9000,
}


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_the_library_and_decode_to_the_text(spark, name):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        ranks = byte_tokens.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    noise = {100 + i: "".join(pick.choice(" aehtino\n\t1!é日'sl \U00010940") for _ in range(pick.randrange(200))) for i in range(300)}
    docs = frame(spark, ODD | noise).withColumnRenamed("score", "decoded")
    found = byte_tokens.decode_ids(byte_tokens.encode_texts(docs, path), path).collect()
    expected = Counter()
    for row in docs.collect():
        ids = np.array(library.encode_ordinary(row.text or ""), "<u4")
        expected[row.doc_id, len(ids), ids.tobytes(), (row.text or "").encode()] += 1
    assert Counter((r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in found) == expected


def test_a_piece_of_the_vocabulary_is_never_taken_apart(tmp_path):
    single = {bytes([i]): i for i in range(256)}
    encoder = byte_tokens.PieceEncoder.__new__(byte_tokens.PieceEncoder)
    lines = [f"{byte_tokens.base64.b64encode(token).decode()} {rank}" for token, rank in (single | {b"abc": 300}).items()]
    encoder.__init__("\n".join(lines).encode(), byte_tokens.SPLIT_PATTERN, ("", ""))
    assert np.frombuffer(encoder.encode("abc abc"), "<u4").tolist() == [300, 32, 97, 98, 99]


def test_null_ids_decode_to_null_and_empty_tables_stay_empty(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = spark.createDataFrame([(None,), (b"",)], "ids binary")
    assert {r.decoded for r in byte_tokens.decode_ids(ids, path).collect()} == {None, b""}
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.encode_texts(none, path).count() == 0
    assert infill.move_middles(none).count() == 0


def rewritten(doc_id: int | None, text: str, plain: int) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(mark in text for mark in infill.MARKS) or h[2] % 100 >= 100 - plain:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_move_to_the_end_and_back(spark):
    pick = random.Random(2)
    noise = {100 + i: "".join(pick.choice("aé日😀<PSM> ") for _ in range(pick.randrange(60))) for i in range(600)}
    docs = frame(spark, ODD | noise)
    found = infill.move_middles(docs).withColumn("restored", infill.restored_text("output", "form")).collect()
    expected = [(*rewritten(row.doc_id, row.text or "", 10), row.text or "") for row in docs.collect()]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_overlapping_marks_are_refused(spark):
    with pytest.raises(ValueError, match="overlap"):
        infill.move_middles(frame(spark, {1: "a"}), marks=("aba", "c", "d"))


@pytest.mark.parametrize("share", [0.0, 0.001, 0.3, 0.5, 0.999, 1.0])
def test_position_set(share):
    members = np.random.default_rng(3).random(200_000) < share
    members[70_000:90_000] = share > 0.4
    found = infill.PositionSet(members)
    places = np.flatnonzero(members)
    assert (found.select(np.arange(len(places) + 1)) == np.r_[places, len(members)]).all()
    before = np.r_[0, np.cumsum(members)]
    assert (found.rank(np.arange(len(members) + 1)) == before).all()


def failed(text: str) -> str:
    found = WORD.findall(text)
    return "".join(name for name, fails in {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }.items() if fails)


def test_filter_audit_matches_filtering_in_every_order(spark):
    pick = random.Random(4)
    texts = [" ".join(words(i, pick.choice([5, 199, 200, 300, 700]), pick.choice([90, 5000]))) for i in range(40)]
    texts += [text.replace("w1", pick.choice(["W1", "#1", " \t1"])) for text in texts] + [None, "", " \n ", "A B", "日本 | é"]
    rows = [(i // 2 if i % 9 == 0 else i, pick.choice(texts), pick.choice(["a", "b", None, ""]), "x") for i in range(300)]
    rows += [(None, texts[0], "a", "x"), (None, texts[1], "c", "x"), rows[5]]
    labels = [(i, i % 3 == 0, None if i % 5 == 0 else i % 4 == 0) for i in range(0, 300, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality boolean, toxic boolean").select(
        "doc_id", *(F.col(name).cast("int").alias(name) for name in ("quality", "toxic"))
    )
    found = filter_audit.audit_filters(filter_audit.text_failures(docs, marks), "ABCDE", marks=("good", "bad")).collect()

    good, bad = {i for i, yes, _ in labels if yes}, {i for i, _, yes in labels if yes}
    first: dict[str, float] = {}
    for doc_id, text, *_ in rows:
        key = float("-inf") if doc_id is None else doc_id
        first[text or ""] = min(first.get(text or "", key), key)
    parts: dict[str, list] = {}
    for doc_id, text, source, _ in rows:
        copy = "E" * ((float("-inf") if doc_id is None else doc_id) > first[text or ""])
        parts.setdefault(source or "", []).append((failed(text or "") + copy, doc_id in good, doc_id in bad))
    expected, shares = {}, Counter()
    for part, docs_left in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs_left
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                fails = sum(name in d[0] for d in docs_left)
                shares[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), fails - len(gone), sum(d[0] == name for d in docs_left), sum(d[1] for d in gone), sum(d[2] for d in gone)
                )
    assert len(found) == len(expected) == 120 * 5 * len(parts)
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.bad_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_no_documents_give_no_audit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.text_failures(docs, labels), "ABCDE").count() == 0
