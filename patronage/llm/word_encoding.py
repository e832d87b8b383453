"""Encode texts word by word, looking up words that were seen before.

Tokenizers cut a text at word starts before anything else, so the ids of a
text are those of its words put together.  Words repeat so often that looking
them up is several times faster than encoding running text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pooled(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists put together, and their lengths."""
    arrays = [np.array(ids, np.uint32) for ids in lists]
    return np.concatenate([np.empty(0, np.uint32), *arrays]), np.fromiter(map(len, arrays), np.int64, len(arrays))


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` with these starts and lengths, one after the other."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return flat[shift + np.arange(len(shift))]


def pieces(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``max_bytes``, or one row where a text is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end


class WordEncoder:
    """Encodes texts with ``encode`` (texts to lists of ids), remembering about ``max_words`` words.

    ``irregular`` is a pattern of texts in which some space doesn't start a
    word; those are encoded whole.  A line break has to have an id of its own,
    whatever words stand around it: new words are encoded as lines of few long
    texts.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], irregular: str, max_words: int = 1_200_000):
        self.encode, self.irregular, self.max_words = encode, irregular, max_words
        self.line_end = encode(["a\n"])[0][-1]
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words seen."""
        self.known: dict[str, int] = {}
        self.flat, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, _ = pooled(self.encode(["".join(f"{w}\n" for w in words[i : i + 500]) for i in range(0, len(words), 500)]))
        breaks = np.flatnonzero(flat == self.line_end)
        if len(breaks) != len(words):
            raise ValueError("the tokenizer joins line breaks with words")
        return np.delete(flat, breaks), np.diff(breaks, prepend=-1) - 1

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start in ``self.flat``, and how many there are."""
        if len(self.known) > self.max_words:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        plain = [w.split() == [w.lstrip(" ")] for w in new]  # no white space but the leading one
        for part, encode in (([w for w, p in zip(new, plain, strict=True) if p], self._encode_lines), ([w for w, p in zip(new, plain, strict=True) if not p], lambda ws: pooled(self.encode(ws)))):
            if part:
                flat, lengths = encode(part)
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
                self.flat, self.ends = np.concatenate([self.flat, flat]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.ends[at], self.ends[at + 1] - self.ends[at]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        odd = pc.match_substring_regex(texts, self.irregular)
        words = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        n_words = np.diff(words.offsets.to_numpy())
        first, words = np.cumsum(n_words) - n_words, words.flatten()
        coded, heads = words.dictionary_encode(), words.take(pa.array(first)).dictionary_encode()  # the first word has no space before it
        n, whole = len(coded.dictionary), texts.filter(odd)
        starts, lengths = self.look_up([f" {w}" for w in coded.dictionary.to_pylist()] + heads.dictionary.to_pylist())
        whole_ids, whole_lengths = pooled(self.encode(whole.to_pylist()))
        codes = coded.indices.to_numpy().astype(np.int64)
        codes[first] = n + heads.indices.to_numpy()
        codes[first[odd.to_numpy(zero_copy_only=False)]] = len(starts) + np.arange(len(whole))
        starts = np.concatenate([starts, len(self.flat) + np.cumsum(whole_lengths) - whole_lengths])[codes]
        lengths = np.concatenate([lengths, whole_lengths])[codes]
        return gathered(np.concatenate([self.flat, whole_ids]), starts, lengths), np.add.reduceat(lengths, first)
