"""Encode text to token IDs on the executors using a ``tokenizers`` file."""

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from riskframe.llm import arrays

_WORDS_PER_CALL = 64
_CACHE_BYTES = 48 << 20

# A tokenizer is considered whitespace-insensitive if this text gets the same IDs whole as word by word.
_PROBE_TEXT = " One  two,\n\n3 it's\t(four)\r\x0b\x0c"

# A plain word is Latin letters with optional trailing punctuation. The probes check if normalizing is safe.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"
_PLAIN_PROBES = ["The.", "SHOUTING!!", "Déjà,", "McDonald?!", "a;", "Zqxj:", "wait..."]


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before trailing punctuation in plain words, leaving others unchanged."""
    normalized = pc.replace_substring_regex(pc.ascii_lower(words), "[.,;:!?]+$", r" \0")
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)


class TextEncoder:
    """Encodes texts to lists of token IDs of type ``dtype``, without special tokens.

    If the tokenizer is whitespace-insensitive, each distinct word in a batch is encoded once, and a
    bounded cache reuses results from earlier batches. If it is also case-insensitive and splits on
    punctuation, those variants of a word share a cache entry. This produces the same IDs many times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary_size < 1 << 16 else "<u4")
        self._lists = pa.list_(pa.from_numpy_dtype(self.dtype))
        self._cache = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], self._lists)}
        )
        self._by_word = self._ids(_PROBE_TEXT) == [
            *chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        ]
        normalized_probes = _normalize_plain_words(pa.array(_PLAIN_PROBES)).to_pylist()
        self._simplifies = list(map(self._ids, _PLAIN_PROBES)) == list(
            map(self._ids, normalized_probes)
        )
        if self._by_word:
            # Words never contain a newline, so it can delimit them within a single tokenizer call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = (
            "\n".join(batch) + "\n"
            for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), self.dtype)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token IDs for an array of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._cache["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.record_batch(
            {"word": words.take(misses), "ids": self._encode_words(words.take(misses))}
        )
        token_ids = pa.concat_arrays(
            [self._cache["ids"].filter(positions.is_valid()), new_entries["ids"]]
        )
        if self._cache.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._cache = pa.concat_batches([self._cache, new_entries])
        return token_ids.take(np.argsort(np.concatenate([hits, misses])))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Encode non-null texts in chunks, yielding each row slice with its token IDs."""
        if not self._by_word:
            for row_slice in arrays.text_slices(texts):
                yield row_slice, pa.array(
                    map(self._ids, texts[row_slice].to_pylist()), self._lists
                )
            return
        words = arrays.split_words(texts.cast(pa.string()))
        parts = arrays.split_words(
            _normalize_plain_words(words.vocabulary)
            if self._simplifies
            else words.vocabulary
        )
        encoded_vocab = arrays.gather_lists(
            parts.ids, np.diff(parts.offsets), self._look_up(parts.vocabulary)
        )
        yield from arrays.gather_lists(
            words.ids,
            np.diff(words.offsets),
            pa.concat_arrays([ids for _, ids in encoded_vocab]),
        )
