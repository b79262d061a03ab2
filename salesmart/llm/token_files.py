"""Store the token ids of documents compactly, and read them back.

A stored table holds one row per segment: a run of whole documents in order of
``doc_id``, one frequency table, and blocks of range-coded ids that can each be
decoded alone.  Segments are written and read by Spark like any Parquet
rows, so a lost task is just run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.functions.ordering import running_totals
from salesmart.llm.range_coding import (LANES, STEPS, Block, FrequencyTable, decode_block, encode_block, slots_of)
from salesmart.llm.tables import read_table, texts_of
from salesmart.llm.word_bpe import chunks_of, vocabulary, vocabulary_text
from salesmart.plans.storage import new_work_dir

#: Ids after which a segment ends, at the next end of a document.
SEGMENT_IDS = 1 << 22

#: Chunks and words whose ids a Python process keeps; beyond that it starts afresh.
KEPT_CHUNKS, KEPT_WORDS = 500_000, 900_000

SEGMENT = ("segment long, n_ids long, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary, "
           "blocks array<struct<length: long, checksum: long, lanes: int, checkpoints: binary, words: binary>>")
_SEGMENT_ARROW = pa.schema([
    ("segment", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([("length", pa.int64()), ("checksum", pa.int64()), ("lanes", pa.int32()),
                                   ("checkpoints", pa.binary()), ("words", pa.binary())])))])


class ChunkTokenizer:
    """The tokenizer library's byte-pair model, called once per new word; remembers the ids of words and chunks."""

    def __init__(self, content: str):
        self._model = Tokenizer.from_str(content).model
        self._vocabulary = vocabulary(content)
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        known = self._chunks.get
        return b"".join([self._learn(chunk) if (ids := known(chunk)) is None else ids for chunk in chunks_of(text)])

    def _learn(self, chunk: str) -> bytes:
        if len(self._chunks) >= KEPT_CHUNKS:
            self._chunks.clear()
        if len(self._words) >= KEPT_WORDS:
            self._words.clear()
        ids = self._chunks[chunk] = b"".join(map(self._word_ids, self._vocabulary.words(chunk)))
        return ids

    def _word_ids(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if word in self._vocabulary.special:
                numbers = [self._vocabulary.special[word]]
            else:
                numbers = [token.id for token in self._model.tokenize(self._vocabulary.byte_text(word))]
            ids = self._words[word] = np.array(numbers, "<u4").tobytes()
        return ids


_tokenizers: dict[str, ChunkTokenizer] = {}


def _tokenizer(content: str) -> ChunkTokenizer:
    if content not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[content] = ChunkTokenizer(content)
    return _tokenizers[content]


def _segment(number: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    table = FrequencyTable.of(ids)
    size = LANES * STEPS
    blocks = [encode_block(ids[at:at + size], table) for at in range(0, len(ids), size)]
    return pa.RecordBatch.from_pylist([{
        "segment": number, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": [len(text) // 4 for text in texts],
        "symbols": table.symbols.tobytes(), "frequencies": table.frequencies.tobytes(),
        "blocks": [{"length": b.length, "checksum": b.checksum, "lanes": b.checkpoints.shape[1] - 1,
                    "checkpoints": b.checkpoints.tobytes(), "words": b.words.tobytes()} for b in blocks],
    }], schema=_SEGMENT_ARROW)


def encode_segments(documents: DataFrame, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """Segments of token ids in ascending order of ``doc_id``, to be written as Parquet.

    ``end_id`` closes every document, so one with a NULL or empty text has that id
    alone.  Equal rows are documents of their own, an empty table gives no
    segment, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    content = documents.sparkSession.sparkContext.broadcast(vocabulary_text(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content.value)
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(tokenizer.encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(number, doc_ids, texts)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield _segment(number, doc_ids, texts)

    ordered = texts_of(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, SEGMENT)


def segment_documents(segment: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and token ids of one stored segment."""
    table = FrequencyTable(np.frombuffer(segment["symbols"], np.uint32), np.frombuffer(segment["frequencies"], np.uint32))
    slots = slots_of(table)
    blocks = [Block(b["length"], b["checksum"], np.frombuffer(b["checkpoints"], np.uint64).reshape(-1, b["lanes"] + 1),
                    np.frombuffer(b["words"], np.uint32)) for b in segment["blocks"]]
    ids = np.concatenate([decode_block(block, table, slots) for block in blocks])
    at = 0
    for doc_id, length in zip(segment["doc_ids"], segment["lengths"]):
        yield doc_id, ids[at:at + length]
        at += length


def stored_documents(segments: DataFrame) -> DataFrame:
    """Decode stored segments: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                segment = batch.slice(i, 1).to_pylist()[0]
                rows = [(doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, ids in
                        segment_documents(segment)]
                lengths = np.array([row[1] for row in rows])
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment["segment"]] * len(rows), pa.int64()), pa.array([row[0] for row in rows], pa.int64()),
                    pa.array(np.cumsum(lengths) - lengths), pa.array(lengths), pa.array([row[2] for row in rows], pa.int64())],
                    names=["segment", "doc_id", "offset", "n_tokens", "ids_crc32"])

    rows = segments.mapInArrow(decode, "segment long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    sizes = running_totals(segments.select("segment", "n_ids"), [F.asc("segment")], ["n_ids"])
    starts = sizes.select("segment", (F.col("_run_n_ids") - F.col("n_ids")).alias("before"))
    return (rows.join(starts, "segment")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ``output_dir`` and list what reading them back gives."""
    output_dir = output_dir or new_work_dir(spark, "token_files")
    encode_segments(read_table(spark, tables_dir, "documents")).write.option("compression", "none").parquet(output_dir)
    return stored_documents(spark.read.parquet(output_dir))
