"""Small corpora made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "river salmon dam trap tag array season fish tide gravel spawn ladder count adult jack wild".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Rows of doc_id, text, lang and source: copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(11)
    texts = [sentence(rng, rng.randrange(5, 160)) for _ in range(40)]
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, 20)}\n{passage} {sentence(rng, 15)}" for _ in range(5)]
    base = sentence(rng, 150).split(" ")
    for k in range(6):  # a group of near copies
        copy = list(base)
        copy[20 * k] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3], texts[41].upper(), None, "", " \t\n", "one", "one", "two  words", "été ▁ \U0001F41F\x00 <|endoftext|>",
              "a" * 5000, sentence(rng, 4000)]
    rows = [(i * 3 + 1, t, "en", "abc"[i % 3] if i % 7 else None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[2], None, "a"), (-4, texts[45], None, None)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with further columns, some named like the operators' own."""
    frame = spark.createDataFrame(corpus, "doc_id long, text string, lang string, source string")
    return frame.selectExpr("*", "1 as size", "'x' as class", "2 as rank", "3 as n_words", "4 as component", "5 as runs_0").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
