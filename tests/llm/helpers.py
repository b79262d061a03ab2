"""Small tables and brute-force answers for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens int, component string"


def invented_texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, odd characters, empty texts and NULL."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(["ta", "re", "on", "mi", "ß", "É", "x", "lo"], k=draw.randint(1, 4))) for _ in range(300)]
    passage = " ".join(draw.choices(words, k=20))
    texts: list[str | None] = [None, "", " \t\n", "one", "a b c d", "A B C D", "Σας İ ﬁ 123 it's!!", "x<|endoftext|>y", "z" * 3000]
    while len(texts) < n:
        text = " ".join(draw.choices(words, k=draw.randint(1, 150)))
        kind = draw.random()
        if kind < 0.2:
            text = f"{text}\n{passage}, {text[:30]}"
        elif kind < 0.5 and len(texts) > 12:
            other = (draw.choice(texts[9:]) or "").split(" ")
            other[draw.randrange(len(other))] = draw.choice(words)
            text = " ".join(other) if kind < 0.4 else draw.choice(texts) or ""
        texts.append(text)
    return texts


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table whose other columns carry names that the operators use themselves."""
    rows = [(i * 3, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i, "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(frame: DataFrame) -> dict:
    """Rows by their first column, without it."""
    rows = frame.collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found
