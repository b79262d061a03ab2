"""Token counts of whole texts, without producing any token.

A word starts as one symbol per byte; each merge of two neighbours makes it
one shorter.  So its count is its first symbols minus the merges, and no
token id is ever looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, texts_of
from salesmart.llm.word_bpe import WordVocabulary, chunks_of, merge_pairs, vocabulary, vocabulary_text

#: Chunks and words whose counts a Python process keeps; beyond that it starts afresh.
KEPT_COUNTS = 1_000_000


class TokenCounter:
    """Counts tokens; remembers the counts of chunks and words it has seen."""

    def __init__(self, words: WordVocabulary, kept: int = KEPT_COUNTS):
        self._vocabulary, self._kept = words, kept
        self._chunks: dict[str, int] = {}
        self._words: dict[str, int] = {}

    def count(self, text: str) -> int:
        known = self._chunks.get
        total = 0
        for chunk in chunks_of(text):
            n = known(chunk)
            total += self._count_chunk(chunk) if n is None else n
        return total

    def _count_chunk(self, chunk: str) -> int:
        total = 0
        for word in self._vocabulary.words(chunk):
            n = self._words.get(word)
            if n is None:
                if len(self._words) >= self._kept:
                    self._words.clear()
                n = self._words[word] = self._count_word(word)
            total += n
        if len(self._chunks) >= self._kept:
            self._chunks.clear()
        self._chunks[chunk] = total
        return total

    def _count_word(self, word: str) -> int:
        if word in self._vocabulary.special:
            return 1
        symbols = self._vocabulary.symbols(word)
        return len(symbols) - merge_pairs(symbols, self._vocabulary.ranks)


_counters: dict[str, TokenCounter] = {}


def _counter(content: str) -> TokenCounter:
    if content not in _counters:
        _counters.clear()
        _counters[content] = TokenCounter(vocabulary(content))
    return _counters[content]


def count_tokens(documents: DataFrame, limit: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A NULL or empty text has 0 bytes and 0 tokens.  Texts are never cut, equal
    rows each get their own row, an empty table gives an empty result, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    content = documents.sparkSession.sparkContext.broadcast(vocabulary_text(tokenizer_path))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(content.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return (texts_of(documents)
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, flagging those longer than a context of 2048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
