"""Byte-pair merging of words, as a tokenizer file with word-end symbols defines it.

The file is read for its vocabulary, merge ranks, split pattern and special
strings.  Nothing here crosses white space: a text is cut at spaces and line
feeds into chunks, and every chunk has the same tokens wherever it stands.
That is what lets the operators keep the result of a chunk for later texts.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import regex
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"

#: Below this are the Latin letters, whose classes are the same in every version of Unicode.
SETTLED = "\u0250"


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def chunks_of(text: str) -> list[str]:
    """Cut ``text`` at spaces and line feeds; chunks can be empty."""
    return text.replace("\n", " ").split(" ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordVocabulary:
    """Vocabulary, merge ranks and splitting rules of one tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern.replace("\\s", "\\p{White_Space}"))
        self._bytes = byte_symbols()
        # The file's own rules without its vocabulary, to split the letters that Unicode versions disagree on.
        split = {"type": "Sequence", "pretokenizers": [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]}
        self._rules = Tokenizer.from_str(json.dumps({
            **spec, "pre_tokenizer": split, "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))

    def words(self, chunk: str) -> list[str]:
        """The lower-cased words of a chunk in order; a special string stands for itself."""
        if "<|" not in chunk:
            return self._plain_words(chunk)
        out: list[str] = []
        for part in self._special.split(chunk):
            out += [part] if part in self.special else self._plain_words(part)
        return out

    def _plain_words(self, part: str) -> list[str]:
        if part.isascii():
            return self._words.findall(part.lower())
        if max(part) < SETTLED:
            return self._words.findall(unicodedata.normalize("NFC", part).lower())
        return [word for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(self._rules.normalizer.normalize_str(part))]

    def byte_text(self, word: str) -> str:
        """A word with one printable character for each of its bytes."""
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self._bytes.__getitem__, word.encode()))

    def symbols(self, word: str) -> list[str]:
        """A word's first symbols: one for each byte, the last one with the word end."""
        symbols = list(self.byte_text(word))
        symbols[-1] += self.word_end
        return symbols


@lru_cache(maxsize=2)
def vocabulary(content: str) -> WordVocabulary:
    """One parsed vocabulary per Python process."""
    return WordVocabulary(content)


def merge_pairs(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Merge ``symbols`` in place and return how many merges were made.

    A heap yields the adjacent pair of lowest rank, leftmost first; a linked
    list joins the neighbours of what was merged.  A merged pair stays at its
    left position and leaves None at the right one.  The time is n log n, so
    one very long word is no hazard.
    """
    n = len(symbols)
    rank = ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        r, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or rank((symbols[i], symbols[j])) != r:
            continue  # one of the two was merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return merges


def merge_short(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The symbols that stay after merging, like ``merge_pairs``; takes the time of n squared, but is faster for short words."""
    rank, never = ranks.get, len(ranks)
    pairs = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
    while pairs and (lowest := min(pairs)) < never:
        i = pairs.index(lowest)
        symbols[i] += symbols.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = rank((symbols[i - 1], symbols[i]), never)
        if i < len(pairs):
            pairs[i] = rank((symbols[i], symbols[i + 1]), never)
    return symbols
