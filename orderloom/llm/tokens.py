"""Token ids of batches of texts, from a tokenizer in the JSON format of the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.arrays import to_binary_array, to_list_array
from orderloom.llm.words import NON_SPACE, WordBatch

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 500_000

_TEXTS_PER_CALL = 500
_WORDS_PER_TEXT = 100
# A Latin letter, and a punctuation mark right after it.
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"


class Encoder:
    """Gives each text's ids, without special tokens, as a binary of :data:`ID_TYPE`. A null text has none.

    With ``by_word``, each distinct word is encoded once and remembered, which is many times faster. That gives the same
    ids if the tokenizer drops white space and splits both there and between letters and punctuation, and must not be
    used with any other.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        # A task has one core, so the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return _serialize_token_ids(*self._ids(texts.fill_null("").to_pylist()))
        words = WordBatch(
            pc.replace_substring_regex(texts, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            NON_SPACE,
        )
        spelled = words.strings().dictionary_encode()
        distinct = spelled.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, distinct)), pa.binary())
        for kind, encode_words in (
            (pc.utf8_is_alpha(spelled.dictionary), self._plain_words),
            (True, self._ids),
        ):
            is_new = pc.and_(ids.is_null(), kind)
            new_words = distinct[is_new.to_numpy(zero_copy_only=False)].tolist()
            new_ids = _serialize_token_ids(*encode_words(new_words))
            ids = pc.replace_with_mask(ids, is_new, new_ids)
            # Frequent words turn up early, so a full memory need not forget any.
            room = MAX_REMEMBERED_WORDS - len(self._known)
            self._known.update(
                zip(
                    new_words[:room],
                    new_ids[:room].to_numpy(zero_copy_only=False),
                    strict=True,
                )
            )
        return pc.binary_join(
            to_list_array(ids.take(spelled.indices), words.counts), b""
        )

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`_ids` at half the cost for words that are not split further: encoded together, then cut apart."""
        ids, _ = self._ids(
            [
                " ".join(words[at : at + _WORDS_PER_TEXT])
                for at in range(0, len(words), _WORDS_PER_TEXT)
            ]
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(ends, prepend=0))
            if len(ends) == len(words)
            else self._ids(words)
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        calls = (
            texts[at : at + _TEXTS_PER_CALL]
            for at in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            each.ids
            for call in calls
            for each in self._tokenizer.encode_batch_fast(
                call, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.fromiter(
            map(len, ids), np.int64, len(ids)
        )


def _serialize_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return to_binary_array(ids, counts * TOKEN_ID_DTYPE.itemsize, pa.binary())
