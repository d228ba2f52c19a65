"""Token ids of whole texts by a public tokenizer file, in Python workers.

The tokenizer drops white space and never joins across it, so a text's ids are the ids of its words in a row. Each
worker remembers the ids of frequent words and asks the tokenizer about the rest, many at once.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

REMEMBERED_WORDS = 250_000
WORDS_AT_ONCE = 1000
BETWEEN_TEXTS = b"\xff"  # no byte of UTF-8
LETTER, MARK, WHITE = 1, 2, 3
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[b for b in range(128) if chr(b).isalnum()]] = LETTER
_KIND[list(b".,;:!?")] = MARK
_KIND[list(b" \t\n\r\f\v" + BETWEEN_TEXTS)] = WHITE


def worker_memory(name: str) -> dict:
    """A dict that lives as long as this Python process, over all tasks of a reused worker."""
    holder = sys.modules.setdefault("_corpus_worker_memory", types.ModuleType("_corpus_worker_memory"))
    return holder.__dict__.setdefault(name, {})


def word_bpe_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Remembered:
    """Values of keys, computed once while they stay in memory.

    About ``size`` keys are held twice over: when the recent ones reach that number they become the older ones, and the older ones
    that were not asked for in the meantime are forgotten. So frequent keys stay, whenever they were first met.
    """

    def __init__(self, compute: Callable[[list], Iterable], size: int):
        self._compute, self._size = compute, size
        self._recent: dict = {}
        self._older: dict = {}

    def get(self, key):
        """The value of a key that is held, else None."""
        value = self._recent.get(key)
        return self._older.get(key) if value is None else value

    def recall(self, keys: list) -> list:
        found = list(map(self._recent.get, keys))
        if None not in found:
            return found
        missing = {k for k, v in zip(keys, found) if v is None}
        self._recent.update((k, self._older[k]) for k in missing & self._older.keys())
        new = list(missing - self._older.keys())
        self._recent.update(zip(new, self._compute(new)))
        found = [self._recent[k] if v is None else v for k, v in zip(keys, found)]
        if len(self._recent) >= self._size:
            self._older, self._recent = self._recent, {}
        return found


def part_end_marks(texts: Sequence[bytes]) -> list[bytes]:
    """Put a space before a punctuation mark that ends a word, if it follows an ASCII letter or digit."""
    data = np.frombuffer(BETWEEN_TEXTS.join([*texts, b""]), dtype=np.uint8)
    kind = _KIND[data]
    marks = np.flatnonzero((kind[:-2] == LETTER) & (kind[1:-1] == MARK) & (kind[2:] == WHITE)) + 1
    return np.insert(data, marks, 0x20).tobytes().split(BETWEEN_TEXTS)[: len(texts)]


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit numbers, from a tokenizer that lower-cases and splits at white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer

        memory = worker_memory(path)
        if "tokenizer" not in memory:
            memory |= {"tokenizer": Tokenizer.from_file(path), "words": Remembered(self._encode, REMEMBERED_WORDS)}
        self._tokenizer, self._words = memory["tokenizer"], memory["words"]

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of words that are encoded as one text; a token belongs to the word in which it starts."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            run = [w.decode() for w in words[at : at + WORDS_AT_ONCE]]
            found = self._tokenizer.encode(" ".join(run), add_special_tokens=False)
            starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            ends = np.cumsum([len(w) + 1 for w in run])
            cuts = (4 * np.r_[0, np.searchsorted(starts, ends)]).tolist()
            ids = np.array(found.ids, dtype="<u4").tobytes()
            yield from [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        # Special tokens are found before letters are lower-cased, so a text that may hold one keeps its case.
        texts = [text if b"<|" in text else text.lower() for text in texts]
        split = [text.split() for text in part_end_marks(texts)]  # the tokenizer cuts before those marks too
        ids = self._words.recall([word for words in split for word in words])
        at = 0
        for words in split:
            yield b"".join(ids[at : at + len(words)])
            at += len(words)
