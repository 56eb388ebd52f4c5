"""Token ids of many texts at once, for use inside tasks."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.words import Words

# How many words a worker remembers the ids of. More are only encoded again, never dropped.
REMEMBERED_WORDS = 2_000_000

# New words are encoded this many at a time, as one text with a rare word between them.
_JOINED_WORDS = 256
_SEPARATOR = b"\0"


class Encoder:
    """Encodes as the tokenizer does, without special tokens, padding or truncation.

    A tokenizer that drops white space encodes a word the same wherever it stands. Each distinct
    word is then encoded once, which is several times faster than encoding the texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        words = [
            word.encode() for word in ("One", "2.", "they're", "é!", "(six)", "x", "y")
        ]
        sentence = b"".join(
            map(
                bytes.__add__, words, [b" ", b"\t", b"\n", b"\v", b"\f", b"\r\n", b"  "]
            )
        )
        self.by_word = np.array_equal(
            self._encode([sentence])[0], self._encode(words)[0]
        )
        self.separator = self._encode([_SEPARATOR])[0]

        # Entry `e` is `words[e]`, with the ids from `bounds[e]` to `bounds[e + 1]`. It is found through
        # the rising `hashes` and their `entries`. Entry 0 is the empty word, which matches no other.
        self.words = pa.array([b""], pa.large_binary())
        self.ids = np.zeros(
            0, np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        )
        self.bounds = np.zeros(2, np.int64)
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.entries = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. Null counts as empty."""
        if not self.by_word:
            return self._encode(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
        words = Words.of(texts)
        coded = words.to_arrow().dictionary_encode()
        entries = self._entries(coded.dictionary)
        ids = (
            pa.LargeListArray.from_arrays(self.bounds, self.ids)
            .take(entries)
            .take(coded.indices)
        )
        return ids.values.to_numpy().astype(np.uint32), np.diff(
            ids.offsets.to_numpy()[words.bounds]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """The entry of each of the distinct words, after adding those that are new."""
        if len(self.words) > REMEMBERED_WORDS:
            # Frequent words turn up early, so the oldest entries are the ones to keep.
            self._keep_first(REMEMBERED_WORDS * 3 // 4 + 1)
        hashes = Words.of(words).hashes()
        rising = np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[rising])
        entries = np.empty(len(words), np.int32)
        entries[rising] = self.entries[places]
        # The hash only suggests an entry; the bytes decide.
        is_new = pc.not_equal(self.words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[rising]
        new = rising[is_new]
        entries[new] = len(self.words) + np.arange(len(new))
        self.hashes = np.insert(self.hashes, places[is_new], hashes[new])
        self.entries = np.insert(self.entries, places[is_new], entries[new])
        self._add(words.take(new))
        return entries

    def _keep_first(self, count: int) -> None:
        kept = self.entries < count
        self.hashes, self.entries = self.hashes[kept], self.entries[kept]
        self.words, self.bounds = self.words[:count], self.bounds[: count + 1]
        self.ids = self.ids[: self.bounds[-1]]

    def _add(self, words: pa.Array) -> None:
        plain = words.to_pylist()
        parts = [
            self._encode_words(plain[at : at + _JOINED_WORDS])
            for at in range(0, len(plain), _JOINED_WORDS)
        ]
        if parts:
            ids, lengths = (np.concatenate(column) for column in zip(*parts))
            self.words = pa.concat_arrays([self.words, words])
            self.ids = np.append(self.ids, ids.astype(self.ids.dtype))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(lengths))

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """`_encode` in one call, unless a word gives the separator's id and so would blur the bounds."""
        if len(self.separator) == 1:
            ids, _ = self._encode([(b" " + _SEPARATOR + b" ").join(words)])
            between = np.flatnonzero(ids == self.separator[0])
            if len(between) == len(words) - 1:
                return (
                    np.delete(ids, between),
                    np.diff(between, prepend=-1, append=len(ids)) - 1,
                )
        return self._encode(words)

    def _encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts]
        ids = [
            found.ids
            for found in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )
