"""Token counts, the BPE codec and token files against the tokenizer library."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from helpers import by_id, documents, invented_texts
from tokenizers import Tokenizer

from salesmart.llm.bpe_codec import encode_documents, round_trip_digests
from salesmart.llm.lexicon import Lexicon, compile_lexicon
from salesmart.llm.range_coding import FrequencyTable, decode_block, decode_steps, encode_block, slots_of
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.token_files import encode_segments, stored_documents
from salesmart.llm.word_bpe import chunks_of, merge_pairs, merge_short, vocabulary, vocabulary_text

TEXTS = invented_texts()


@pytest.fixture(scope="module")
def expected() -> tuple[Tokenizer, dict[int, list[int]]]:
    library = Tokenizer.from_str(vocabulary_text())
    return library, {i * 3: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_counts_equal_the_library(spark, expected):
    got = by_id(count_tokens(documents(spark, TEXTS), limit=100))
    assert got == {i: (len((TEXTS[i // 3] or "").encode()), len(ids), len(ids) > 100) for i, ids in expected[1].items()}


def test_codec_equals_the_library(spark, expected):
    library, ids = expected
    table = documents(spark, TEXTS)
    assert {i: list(row[0]) for i, row in by_id(encode_documents(table)).items()} == ids
    assert by_id(round_trip_digests(table)) == {
        i: (len(of), sha256(" ".join(map(str, of))), sha256(library.decode(of, skip_special_tokens=False)))
        for i, of in ids.items()}


def test_files_give_back_what_was_written(spark, expected, out_dir):
    encode_segments(documents(spark, TEXTS)).write.parquet(out_dir)
    start, want = 0, {}
    for i, ids in sorted(expected[1].items()):
        closed = np.array([*ids, 1], "<u4")
        want[i] = (start, len(closed), zlib.crc32(closed.tobytes()))
        start += len(closed)
    assert by_id(stored_documents(spark.read.parquet(out_dir))) == want


def test_empty_table(spark, out_dir):
    none = documents(spark, TEXTS).limit(0)
    assert count_tokens(none).collect() == []
    assert round_trip_digests(none).collect() == []
    encode_segments(none).write.parquet(out_dir)
    assert stored_documents(spark.read.parquet(out_dir)).collect() == []


@pytest.mark.parametrize("n", [1, 5, 1023, 1025, 70_000, 262_144])
def test_blocks_round_trip_and_start_at_checkpoints(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(1, 49_000).astype(np.uint32)
    table = FrequencyTable.of(ids)
    block, slots = encode_block(ids, table), slots_of(table)
    assert (decode_block(block, table, slots) == ids).all()
    last = decode_steps(block, table, slots, len(block.checkpoints) - 1)
    at = (len(block.checkpoints) - 1) * 64 * min(1024, n)
    assert (last[:n - at] == ids[at:]).all()
    block.words[-1:] ^= 0xFFFFFFFF  # the word that is read first
    if len(block.words):
        with pytest.raises(ValueError):
            decode_block(block, table, slots)


def test_lexicon_finds_its_words_only():
    entries = {word.encode(): [i, i + 1][:1 + i % 2] for i, word in enumerate(["a", "an", "ant", "band", "bandit", "é", "sand", "land"])}
    lexicon = Lexicon(compile_lexicon(entries))
    words = [*entries, b"", b"b", b"ban", b"ants", b"zzz"]
    numbers = lexicon.numbers(words)
    assert [list(lexicon.output(n)) if n >= 0 else None for n in numbers] == [entries.get(word) for word in words]
    assert list(Lexicon(compile_lexicon({})).numbers([b"a", b""])) == [-1, -1]


def test_every_character_is_split_as_the_library_does():
    """All planes that hold letters or signs, assigned or not."""
    content = vocabulary_text()
    words, library = vocabulary(content), Tokenizer.from_str(content)
    characters = [chr(i) for i in (*range(0x33500), *range(0xE0000, 0xE0200)) if not 0xD800 <= i < 0xE000]
    texts = [f"a{char}b{char} {char}" for char in characters]
    for text, encoding in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = []
        for word in (word for chunk in chunks_of(text) for word in words.words(chunk)):
            symbols = words.symbols(word)
            merge_pairs(symbols, words.ranks)
            ids += [words.ids[symbol] for symbol in symbols if symbol]
        assert ids == encoding.ids, hex(ord(text[1]))


def test_short_and_long_words_merge_alike():
    words = vocabulary(vocabulary_text())
    for word in {word for text in TEXTS for chunk in chunks_of(text or "") for word in words.words(chunk)} - set(words.special):
        symbols = words.symbols(word)
        merge_pairs(symbols, words.ranks)
        assert merge_short(words.symbols(word), words.ranks) == [symbol for symbol in symbols if symbol]
