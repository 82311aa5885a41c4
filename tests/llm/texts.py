"""Small collections of invented texts for the tests of the text operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Texts that operators meet rarely: missing, empty, blank, very short, and not ASCII only.
ODD_TEXTS = [None, "", " \n\t ", "a", "É È\u2003ß 漢字 🙂 x\x00y", "same same", "same same"]


def prose(words: int, seed: int) -> str:
    """Sentences of random words, a few of them common."""
    pick = random.Random(seed)
    made = [pick.choice(["the", "of", "and", "".join(pick.choices("abcdeiorst", k=pick.randint(3, 8)))]) for _ in range(words)]
    return re.sub(r"((?:\S+ ){9}\S+) ", r"\1.\n", " ".join(made))


def edited(text: str, every: int, seed: int) -> str:
    """The text with about one word in ``every`` replaced."""
    pick = random.Random(seed)
    return re.sub(r"\w+", lambda m: m[0] if pick.randrange(every) else f"new{pick.randrange(999)}", text)


def documents(spark, texts, sources=None):
    """A documents table of the texts, with ids from 0."""
    sources = sources or ["site"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    """Words of ASCII digits, letters (A-Z in lower case) and other characters beyond ASCII."""
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
