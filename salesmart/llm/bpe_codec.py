"""Encode texts to token ids with a word lexicon, and decode ids to text.

The most frequent words of all documents are merged once, on the driver, and
compiled with their ids into a shared-suffix automaton.  Tasks memory-map it
and look up their words there; words outside it are merged exactly.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.lexicon import Lexicon, compile_lexicon
from salesmart.llm.tables import read_table, texts_of
from salesmart.llm.word_bpe import WordVocabulary, chunks_of, merge_pairs, merge_short, vocabulary, vocabulary_text

#: A word is frequent if it makes up at least one in so many of all words, so there are no more
#: frequent words than that.  Any other word is merged: this bounds memory and not what is encoded.
FREQUENT_ONE_IN = 50_000

#: A Python process keeps the ids of the latest chunks and words: at least so many of each, at most twice as many.
KEPT_CHUNKS, KEPT_WORDS = 200_000, 350_000

#: Words of up to this many symbols are merged by the method for short ones.
SHORT = 40

#: So many texts are looked up together and returned in one Arrow batch.
TEXTS_TOGETHER = 256


def merged_ids(words: WordVocabulary, word: str) -> list[int]:
    """The ids of one word, by merging its symbols."""
    if word in words.special:
        return [words.special[word]]
    symbols = words.symbols(word)
    if len(symbols) <= SHORT:
        return [words.ids[symbol] for symbol in merge_short(symbols, words.ranks)]
    merge_pairs(symbols, words.ranks)
    return [words.ids[symbol] for symbol in symbols if symbol is not None]


class BpeCodec:
    """Encodes whole texts to ids and decodes ids to text."""

    def __init__(self, words: WordVocabulary, compiled: bytes):
        self._vocabulary, self._lexicon = words, Lexicon(compiled)
        self._chunks: dict[str, bytes] = {}
        self._older_chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}
        pieces = {number: piece for piece, number in [*words.ids.items(), *words.special.items()]}
        self.pieces = np.array([pieces.get(i, "") for i in range(max(pieces) + 1)], object)
        self.decimals = np.array([str(i) for i in range(len(self.pieces))], object)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [chunks_of(text) for text in texts]
        if len(self._chunks) >= KEPT_CHUNKS:
            self._chunks, self._older_chunks = {}, self._chunks
        if new := set().union(*split).difference(self._chunks):
            self._learn_chunks(new)
        return [np.frombuffer(b"".join(map(self._chunks.__getitem__, chunks)), "<u4") for chunks in split]

    def _learn_chunks(self, new: Iterable[str]) -> None:
        unseen = {}
        for chunk in new:
            if (ids := self._older_chunks.get(chunk)) is None:
                unseen[chunk] = self._vocabulary.words(chunk)
            else:
                self._chunks[chunk] = ids
        if len(self._words) >= KEPT_WORDS:
            self._words, self._older_words = {}, self._words
        self._learn_words(list(set().union(*unseen.values()).difference(self._words)))
        for chunk, words in unseen.items():
            self._chunks[chunk] = b"".join(map(self._words.__getitem__, words))

    def _learn_words(self, new: list[str]) -> None:
        for word, number in zip(new, self._lexicon.numbers([word.encode() for word in new]).tolist()):
            if number >= 0:
                ids = self._lexicon.output(number).tobytes()
            elif (ids := self._older_words.get(word)) is None:
                ids = np.array(merged_ids(self._vocabulary, word), "<u4").tobytes()
            self._words[word] = ids

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's pieces joined by blanks, special tokens included."""
        return " ".join(self.pieces[ids])


def frequent_words(documents: DataFrame, content: str, one_in: int = FREQUENT_ONE_IN) -> list[str]:
    """The words that make up at least one in ``one_in`` of all words in all texts; never more than ``one_in``."""
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            chunks = Counter()
            for text in batch["text"]:
                chunks.update(chunks_of(text.as_py()))
            found: dict[str, int] = {}
            while chunks:
                chunk, times = chunks.popitem()
                for word in words.words(chunk):
                    found[word] = found.get(word, 0) + times
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "times"])

    counted = (texts_of(documents).select("text").mapInArrow(count, "word string, times long")
               .groupBy("word").agg(F.sum("times").alias("times")))
    total = counted.agg(F.sum("times")).scalar()  # reads the same shuffle
    return sorted(row["word"] for row in counted.filter(F.col("times") * one_in >= total).select("word").collect())


_codecs: dict[bytes, BpeCodec] = {}


def codec_for(documents: DataFrame, tokenizer_path: str | None = None) -> Callable[[], BpeCodec]:
    """Compile the lexicon of ``documents``; the result gives tasks their process's codec."""
    content = vocabulary_text(tokenizer_path)
    words = vocabulary(content)
    entries = {word.encode(): merged_ids(words, word) for word in frequent_words(documents, content)}
    shared = documents.sparkSession.sparkContext.broadcast((content, compile_lexicon(entries)))

    def codec() -> BpeCodec:
        text, compiled = shared.value
        key = hashlib.sha256(compiled).digest()
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = BpeCodec(vocabulary(text), compiled)
        return _codecs[key]

    return codec


def _encoded(documents: DataFrame, tokenizer_path: str | None, columns: str,
             arrays_of: Callable[[BpeCodec, list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """``doc_id`` and ``columns``, which ``arrays_of`` makes from the ids of some texts at a time."""
    codec = codec_for(documents, tokenizer_path)
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(at, TEXTS_TOGETHER)
                ids = codec().encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays_of(codec(), ids)], names=names)

    texts = texts_of(documents)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {columns}")


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every document.

    A NULL or empty text has no ids, equal rows each get their own row, an
    empty table gives an empty result, and columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    def arrays(codec: BpeCodec, ids: list[np.ndarray]) -> list[pa.Array]:
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate(ids).view(np.int32))]

    return _encoded(documents, tokenizer_path, "token_ids array<int>", arrays)


def round_trip_digests(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    blanks) and ``decoded_sha256`` (of the decoded text).  Odd input is treated
    as in ``encode_documents``; the digests of an empty text are those of "".
    """
    def arrays(codec: BpeCodec, ids: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array(map(len, ids), pa.int64()),
                pa.array([hashlib.sha256(" ".join(codec.decimals[of]).encode()).hexdigest() for of in ids], pa.string()),
                pa.array([hashlib.sha256(codec.decode(of).encode()).hexdigest() for of in ids], pa.string())]

    return _encoded(documents, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", arrays)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, encoded and decoded, as digests."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"))
