"""Token ids of whole texts, with every distinct word encoded once per worker.

A word-level tokenizer drops white space and never merges across it, so a
text's ids are the ids of its white-space-separated words in a row.  Invented
or rare words fill most of a corpus's vocabulary but few of its places; the
``tokenizers`` library encodes each distinct word once and numpy copies its
ids to every place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa

from snapreg.llm.worker import keep_one

WORD_TOKENIZER = "word_bpe_49k.json"
# str.split() also splits at these four, which Unicode does not count as white space.
INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS_PER_CALL = 20_000
MOST_WORDS = 700_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, read once by the driver; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _words(text: str) -> list[str]:
    if INFORMATION_SEPARATORS.search(text):
        return re.split("[ \t\n\r]+", text)
    return text.split()


class WordEncoder(dict):
    """Maps a word to its number; the ids of word ``i`` are ``pool[starts[i]:][:lengths[i]]``.

    At most ``most_words`` words are remembered beyond those of the current
    texts; then only the most used half of them is kept, so memory stays
    bounded and common words are encoded once.
    """

    def __init__(self, tokenizer_json: bytes, most_words: int = MOST_WORDS):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        (self.zero,) = self._ids(["0"])[0]
        self.most_words = most_words
        self.new: list[str] = []
        self.pool = np.zeros(0, np.uint32)
        self.starts = self.lengths = self.uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the most used words only, half of ``most_words``; their uses count half from then on."""
        kept = np.zeros(len(self), bool)
        kept[np.argsort(-self.uses, kind="stable")[:self.most_words // 2]] = True
        words = list(compress(self, kept))
        self.clear()
        self.update(zip(words, range(len(words)), strict=True))
        self.pool = self._ids_of(np.flatnonzero(kept))
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _ids_of(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, in a row."""
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        return self.pool[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(lengths.sum())]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the new words: many in one call with the word "0" between them, those holding a 0 alone."""
        new, self.new = self.new, []
        if not new:
            return
        starts, lengths = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        pools, size = [self.pool], len(self.pool)
        alone = [i for i, w in enumerate(new) if "0" in w]
        joined = [i for i, w in enumerate(new) if "0" not in w]
        for k in range(0, len(joined), WORDS_PER_CALL):
            part = joined[k:k + WORDS_PER_CALL]
            ids = np.array(self._ids([" 0 ".join([new[i] for i in part]) + " 0"])[0], np.uint32)
            ends = np.flatnonzero(ids == self.zero)
            begins = np.concatenate([[0], ends[:-1] + 1])
            starts[part], lengths[part] = begins + size, ends - begins
            pools.append(ids)
            size += len(ids)
        for i, ids in zip(alone, self._ids([new[i] for i in alone]), strict=True):
            starts[i], lengths[i] = size, len(ids)
            pools.append(np.array(ids, np.uint32))
            size += len(ids)
        self.pool = np.concatenate(pools)
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end; a null text counts as empty."""
        if len(self) > self.most_words:
            self._forget_rare()
        words: list[str] = []
        ends = []
        for text in texts:
            words += _words(text or "")
            ends.append(len(words))
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self._learn()
        self.uses += np.bincount(at, minlength=len(self))
        total = np.concatenate([[0], np.cumsum(self.lengths[at])])
        return self._ids_of(at), total[ends]


def worker_encoder(tokenizer_json: bytes, most_words: int = MOST_WORDS) -> WordEncoder:
    """This Python worker's encoder, kept from task to task."""
    return keep_one(("words", hash(tokenizer_json), most_words), lambda: WordEncoder(tokenizer_json, most_words))


def slices(texts: Sequence[str | None], most_chars: int = 4_000_000):
    """(begin, end) of runs of texts of about ``most_chars`` characters together."""
    begin = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= most_chars:
            yield begin, i + 1
            begin, chars = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def few_texts(batch: pa.RecordBatch, rows: int = 500, most_chars: int = 1_000_000) -> Iterator[tuple[list, list[str | None]]]:
    """Keys and texts, a batch's first two columns, in runs of a few rows; only one run at a time leaves Arrow's memory."""
    for at in range(0, len(batch), rows):
        keys, texts = (batch.column(i).slice(at, rows).to_pylist() for i in (0, 1))
        for begin, end in slices(texts, most_chars):
            yield keys[begin:end], texts[begin:end]
