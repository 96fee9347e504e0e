"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, n_words string, component int"


def words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def odd_rows() -> list[tuple]:
    """Null, empty and blank texts, a null id, a repeated row and a very long text; other columns have clashing names."""
    long_text = " ".join(words(1, 60_000, 20_000))
    texts = {900: None, 901: "", 902: " \n\t ", 903: "one", 904: "one", None: "two words", 905: long_text}
    rows = [(i, text, None, "x", None, 7) for i, text in texts.items()]
    return [*rows, rows[3]]


def frame(spark, texts: dict, odd: bool = True):
    rows = [(i, text, "en", "x", None, 7) for i, text in texts.items()]
    return spark.createDataFrame(rows + (odd_rows() if odd else []), SCHEMA).repartition(3)


def folded(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
