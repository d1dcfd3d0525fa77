"""Batch tokenization of texts, with a word-level cache of token ids."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm import ragged
from tillroll.llm.texts import Texts

MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_BYTES = 48

_WORDS_PER_CALL = 512
# In UTF-8, every combining accent begins with this byte or a higher one.
_FIRST_ACCENT_BYTE = 0xCC
# Brackets and pipes are excluded because they appear in special tokens.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&*,.:;?'))


class Encoder:
    """Encodes texts as a flat array of token ids and per-text offsets."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[bytes, bytes]) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cache = cache
        self._ignores_case = (
            tokenizer.normalizer and tokenizer.normalizer.normalize_str("A") == "a"
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]

    def by_text(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            np.array(encode(t.decode(), add_special_tokens=False).ids, "<u4")
            for t in texts
        ]
        return np.concatenate(ids), ragged.sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        texts = self._fold_case(texts) if self._ignores_case else texts
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self._cache) > MAX_CACHED_WORDS:
            # Evict the newest entries first, since words first seen late tend to be the rarest.
            while len(self._cache) > 0.75 * MAX_CACHED_WORDS:
                self._cache.popitem()
        ids = np.fromiter(map(self._cache.get, unique_words), object, len(unique_words))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for batch in np.array_split(
            cache_misses, len(cache_misses) // _WORDS_PER_CALL + 1
        ):
            ids[batch] = self._learn(unique_words[batch].tolist())
        packed = Texts.of(pa.array(ids, pa.binary()))
        codes = dict_encoded.indices.to_numpy()
        token_counts = (packed.sizes // 4)[codes]
        tokens = packed.data.view("<u4")[
            ragged.ranges((packed.bounds // 4)[codes], token_counts)
        ]
        return tokens, ragged.sizes_to_offsets(token_counts)[text_offsets]

    def _fold_case(self, texts: Texts) -> Texts:
        """Lowercase ASCII letters before tokenization, except where that could change the tokens.

        An uppercase letter may compose with a following accent, and special tokens are
        case-sensitive.
        """
        lowered = texts.ascii_lower().data
        if any(token in lowered.tobytes() for token in self._special):
            return texts
        before_accent = np.flatnonzero(texts.data[1:] >= _FIRST_ACCENT_BYTE)
        lowered[before_accent] = texts.data[before_accent]
        return Texts(lowered, texts.bounds)

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words in one call, update the cache and return each word's packed token ids."""
        encoding = self._tokenizer.encode(
            list(map(bytes.decode, words)),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        packed = np.array(encoding.ids, "<u4").tobytes()
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ids = [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]
        self._cache.update(
            (word, tokens)
            for word, tokens in zip(words, ids)
            if len(word) <= MAX_CACHED_WORD_BYTES
        )
        return ids


def _split_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return all words and per-text offsets. Punctuation after a letter starts a new word."""
    data, non_space = texts.data, ~texts.is_space()
    is_start = np.ones(len(data) + 1, bool)
    is_letter = texts.between("a", "z") | texts.between("A", "Z")
    is_start[1:-1] = ~non_space[:-1]
    after_letter = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & non_space[1:]) + 1
    is_start[after_letter] = _IS_PUNCTUATION[data[after_letter]]
    is_start[texts.bounds] = True
    starts = np.flatnonzero(is_start[:-1][non_space])
    words = Texts(data[non_space], np.append(starts, np.count_nonzero(non_space)))
    return words.to_arrow(), np.searchsorted(
        np.flatnonzero(is_start[:-1] & non_space), texts.bounds
    )
