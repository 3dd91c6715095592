"""Tokenizer use at corpus speed: every distinct word is encoded once per Python worker.

The tokenizer splits text at white space before it merges characters, so a text's ids are
those of its words, one after the other. A mark such as a comma after a plain letter or
digit is split off as well, which makes far fewer distinct words.
"""

from __future__ import annotations

import os
from array import array
from itertools import chain

import numpy as np

from . import textarrays as ta

# Words whose ids a worker remembers. Beyond that it starts afresh.
MAX_WORDS = 600_000

_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?")] = True
_PLAIN = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def _words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts: the joined texts, where each word starts and ends, its hash, and the
    first word of each text."""
    # Special tokens are written with <| and keep their case.
    data, offsets = ta.joined([t if b"<|" in t else t.lower() for t in texts])
    starts, ends = ta.word_spans(data)
    marked = np.flatnonzero(_MARK[data[ends - 1]] & _PLAIN[data[ends - 2]] & (ends - starts > 1))
    marks = ends[marked] - 1
    starts, ends = np.insert(starts, marked + 1, marks), np.insert(ends, marked, marks)
    hashes = ta.RollingHash(data).spans(starts, ends)
    return data.tobytes(), starts, ends, hashes, np.searchsorted(starts, offsets)


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space and lower-cases letters.

    Words already encoded are found by their 64-bit hashes, kept in order.
    """

    def __init__(self, tokenizer_file: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._starts = array("I"), array("q", [0])

    def _learn(self, words: list[bytes]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(
            [w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
        ends = self._starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self._starts.frombytes(ends.tobytes())
        self._ids.extend(chain.from_iterable(found))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text's ids."""
        text, word_starts, word_ends, hashes, bounds = _words(texts)
        if len(self._hashes) > self._max_words:
            self._forget()
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = np.ones(len(order), dtype=bool)
        first[1:] = ordered[1:] != ordered[:-1]
        distinct, own = ordered[first], order[first]
        at = np.searchsorted(self._hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != distinct[inside]
        if new.any():
            self._learn([text[a:b] for a, b in zip(word_starts[own[new]].tolist(),
                                                   word_ends[own[new]].tolist())])
            numbers = len(self._number) + np.arange(np.count_nonzero(new))
            self._number = np.insert(self._number, at[new], numbers)
            self._hashes = np.insert(self._hashes, at[new], distinct[new])
            at = np.searchsorted(self._hashes, distinct)
        number = np.empty(len(order), dtype=np.int64)
        number[order] = self._number[at][np.cumsum(first) - 1]
        starts = np.frombuffer(self._starts, dtype=np.int64)
        ids = np.frombuffer(self._ids, dtype=np.uint32) if self._ids else np.zeros(0, np.uint32)
        begins = starts[number]
        sizes = starts[number + 1] - begins
        after = np.concatenate(([0], np.cumsum(sizes)))
        places = np.repeat(begins - after[:-1], sizes) + np.arange(after[-1])
        return ids[places], after[bounds]


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file. It keeps to one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
