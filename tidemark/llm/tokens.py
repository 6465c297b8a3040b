"""Token ids of many texts, where words that repeat are encoded once.

A tokenizer that never joins what lies on both sides of a cut gives each part
of a text the same ids wherever it stands.  Parts are therefore numbered in a
lexicon, and whatever is computed for a part is looked up when it comes again.
A lexicon lives as long as its Python worker and is emptied when it is full.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from tidemark.llm.textbatch import text_blocks

#: Parts in a lexicon, and their characters, before it is emptied; with what is kept for each, about 100 MB.
MAX_PARTS = 1 << 18
MAX_CHARACTERS = 1 << 24

#: Parts that are learned at once; what a tokenizer returns for a part is far larger than the ids.
LEARN_PARTS = 1 << 14


def tokenizer_file(path: str | None, name: str) -> bytes:
    """The content of a vocabulary file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def string_blocks(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int, list[str | None]]]:
    """(first row, end row, texts) for runs of rows of about ``max_bytes`` at most; a longer text is a run of its own."""
    for low, high, _, _ in text_blocks(texts, max_bytes):
        yield low, high, texts.slice(low, high - low).to_pylist()


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Lists:
    """Many lists of numbers, one after the other in a flat array."""

    def __init__(self, dtype):
        self.flat, self.bounds = np.zeros(0, dtype), np.zeros(1, np.int64)

    def extend(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths, dtype=np.int64)])
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at ``rows``, flat, and their lengths."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return self.flat[spread(self.bounds[rows], lengths)], lengths


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printed, else the next free one from U+0100."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        return number


class Lexicon:
    """Numbers for distinct parts of texts; ``learn`` gets the new parts, in the order of their numbers."""

    def __init__(self, reset: Callable[[], None], learn: Callable[[list[str]], None], max_parts: int | None = None):
        self.reset, self.learn, self.max_parts = reset, learn, max_parts or MAX_PARTS
        self.clear()

    def clear(self) -> None:
        self.known, self.characters = _Numbers(), 0
        self.reset()

    def numbers(self, parts: list[str]) -> np.ndarray:
        if len(self.known) > self.max_parts or self.characters > MAX_CHARACTERS:
            self.clear()
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        new = list(islice(self.known, before, None))
        for low in range(0, len(new), LEARN_PARTS):
            self.learn(new[low : low + LEARN_PARTS])
        self.characters += sum(map(len, new))
        return numbers


def _stem(word: str) -> tuple[str, str]:
    """A word of letters in lower case, and the comma or full stop behind it; any other word as it is."""
    letters, mark = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
    small = letters.lower()
    # Some other capitals become a letter and an accent, which may join the mark.
    return (small, mark) if letters.isalpha() and (letters.isascii() or letters == small) else (word, "")


class WordEncoder:
    """Ids by a tokenizer that drops white space and case and parts letters from marks.

    Every word then has its own ids, and shares those of its stem with other
    forms of it, so that few words are really encoded.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.stems = Lexicon(self._reset_stems, self._learn_stems, 2 * MAX_PARTS)
        self.words = Lexicon(self._reset_words, self._learn_words)

    def _reset_stems(self) -> None:
        self.stem_ids = Lists(np.uint32)

    def _reset_words(self) -> None:
        self.word_ids = Lists(np.uint32)

    def _learn_stems(self, stems: list[str]) -> None:
        # Small letters pass the tokenizer's first steps unchanged but for their byte-level spelling, so its model can take them at once.
        plain = [s.isalpha() and s == s.lower() and is_normalized("NFC", s) for s in stems]
        others = iter(self.tokenizer.encode_batch_fast([s for s, p in zip(stems, plain) if not p], add_special_tokens=False))
        found = [[token.id for token in self.model.tokenize(s if s.isascii() else s.encode().decode("latin-1").translate(self.letters))] if p else next(others).ids for s, p in zip(stems, plain)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.stem_ids.extend(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths)

    def _learn_words(self, words: list[str]) -> None:
        numbers = self.stems.numbers(list(chain.from_iterable(map(_stem, words))))
        ids, lengths = self.stem_ids.take(numbers)
        self.word_ids.extend(ids, lengths[0::2] + lengths[1::2])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and the number of ids of each."""
        words = [(text or "").split(" ") for text in texts]
        numbers = self.words.numbers(list(chain.from_iterable(words)))
        ids, lengths = self.word_ids.take(numbers)
        return ids, np.diff(bounds(lengths)[bounds(np.fromiter(map(len, words), np.int64, len(words)))])
