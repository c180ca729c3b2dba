"""Small documents that the tests build, with odd rows among them."""

from __future__ import annotations

import random

import pytest


def words_of(text: str | None, keep) -> list[str]:
    """Brute-force words: A-Z lower-cased, then runs of the characters that ``keep`` accepts."""
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if keep(c) else " " for c in low).split(" ")


def plain_words(text: str | None) -> list[str]:
    return [w for w in words_of(text, lambda c: c.isdigit() and c.isascii() or "a" <= c <= "z" or ord(c) > 127) if w]


def spaced_words(text: str | None) -> list[str]:
    return [w for w in words_of(text, lambda c: c not in " \t\n\v\f\r") if w]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up prose with copies, near copies, repeated rows, nulls, empty and long texts, and extra columns."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) + rng.choice([".", "\n", ""]) for _ in range(60)]
    near = texts[0].split() * 2
    texts += [texts[3], texts[3].upper(), " ".join(near), " ".join(near[:-1] + ["new"]), None, "", " \n ", "a b  c\n\na b c"]
    texts += ["word " * 3000, "it's <|endoftext|> a's\x1cb ΑΣ İ é 12½ x² 中文😀 don't", "Under the MIT License; CC-BY_NC"]
    rows = [(i, t, ["a", "b", None][i % 3], i, f"w{i}") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id here", "a", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, word string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
