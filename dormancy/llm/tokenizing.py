"""Token ids and words of whole batches of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``.json`` file, running in the calling thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of whole texts, for lower-casing tokenizers that never join text across a space.

    Such a tokenizer gives a text the ids of its space-separated parts, one after
    the other.  So each distinct part of a batch is looked up once, and each
    distinct word is tokenized once and remembered: closing punctuation is a word
    of its own, and words of letters are held in lower case.
    """

    def __init__(self, path: str, remember: int = 600_000):
        self._tokenizer = load_tokenizer(path)
        self._remember = remember
        self._words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers, without added special tokens."""
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = parts.flatten().dictionary_encode()
        ids, starts = self._distinct(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        for first, last in zip(bounds, bounds[1:]):
            own = codes[first:last]
            begin, size = starts[own], starts[own + 1] - starts[own]
            ends = np.cumsum(size)
            yield ids[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]

    def _distinct(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after the other, and where each part's begin."""
        words, tails = [], []
        for part in parts:
            word = part.rstrip(".,;:!?")
            # In lower case a word may end in a mark, which tokenizers join with what follows.
            if not word[-1:].lower()[-1:].isalnum():
                word = part
            tails.append(part[len(word) :])
            # A capital sigma has two small forms, which libraries choose differently.
            words.append(word.lower() if word.isalpha() and "Σ" not in word else word)
        if len(self._words) > self._remember:
            self._words = {}
        self._learn([x for x in {*words, *tails} if x not in self._words])
        known = self._words
        found = [known[word] + known[tail] for word, tail in zip(words, tails)]
        starts = np.zeros(len(found) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=starts[1:])
        return np.frombuffer(b"".join(found), "<u4"), starts

    def _learn(self, new: list[str]) -> None:
        """Tokenize new words; those of letters only are sent many at a time, as one text."""
        plain = [word for word in new if word.isalpha()]
        rest = [word for word in new if not word.isalpha()]
        runs = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        for run, found in zip(runs, self._tokenizer.encode_batch(list(map(" ".join, runs)), add_special_tokens=False)):
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=1)) * 4
            if len(ends) != len(run):
                rest += run
                continue
            ids, ends = np.array(found.ids, "<u4").tobytes(), ends.tolist()
            self._words.update(zip(run, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        for word, found in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._words[word] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; what it remembers serves later tasks too."""
    return WordEncoder(path)


def numbered_words(texts: pa.Array, plain: Callable[[str], str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the words of all texts by number, and where each text's begin.

    Words are separated by white space; ``plain`` gives the form in which they
    are compared and is called once per distinct spelling.
    """
    parts = pc.utf8_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    number: dict[str, int] = {}
    spelled = coded.dictionary.to_pylist()
    codes = np.fromiter((number.setdefault(plain(x), len(number)) for x in spelled), np.int64, len(spelled))
    bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return list(number), codes[coded.indices.to_numpy()] if len(codes) else codes, bounds


def slabs(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes in a text column, or one longer text; at most 32,768 rows."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
        last = min(max(last, first + 1), first + (1 << 15))
        yield batch.slice(first, last - first)
        first = last
