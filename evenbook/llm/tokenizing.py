"""Task-local encoding of texts to token ids with a ``tokenizers`` vocabulary."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from evenbook.llm.arrays import to_list_array, lengths_to_offsets, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 2**26
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes whole texts with any tokenizer, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )


class WordEncoder(TextEncoder):
    """Encodes and caches each distinct word. Results are exact if the tokenizer drops whitespace.

    When the cache is full, the newer half is evicted, since it holds the rarer words.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

    def is_exact(self) -> bool:
        """Check that per-word and whole-text encoding agree on a sample with mixed whitespace."""
        sample = pa.array([" One two,  three\tfour's\n5 6\r\n\x0b\x0c. . seven "])
        return self.encode(sample).equals(super().encode(sample))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            half = len(self.words) // 2
            self.words, self.ids = self.words[:half], self.ids[:half]
        query_indices = pc.index_in(self.words, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        self.ids = pa.concat_arrays([self.ids, self._encode_words(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(lengths),
        )
