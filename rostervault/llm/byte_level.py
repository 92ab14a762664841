"""Batch-encode texts to token ids using a ``tokenizers`` file."""

import json
from itertools import pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rostervault.llm.word_memo import WordCache, to_list_array, concat_word_lists

_MEMO_BYTES = 64 << 20


class TextEncoder:
    """Encoder matching ``encode(text, add_special_tokens=False)``, without truncation or padding.

    If ``specials_as_text`` is set, special token strings in the input are encoded as plain text.
    """

    def __init__(self, tokenizer_file: bytes, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self.largest_id = max(self._tokenizer.get_vocab().values())
        can_split = _find_safe_split_points(json.loads(tokenizer_file))
        self._memo = WordCache(self._encode_words, can_split, _MEMO_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return concat_word_lists(*self._memo.apply(texts))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return to_list_array([encoding.ids for encoding in encodings])


def _find_safe_split_points(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs that the byte-level pre-tokenizer always splits.

    The mask is all False for any other tokenizer.
    """
    can_split = np.zeros((256, 256), bool)
    can_split[
        np.ix_(list((ascii_letters + digits).encode()), list(b" \t\r\n.,;:!?"))
    ] = True
    can_split[np.ix_([*punctuation.encode(), *range(0x80, 0xC0)], list(b" \t\r\n"))] = (
        True
    )

    def is_context_sensitive(token: dict) -> bool:
        has_split_point = any(
            can_split[pair] for pair in pairwise(token["content"].encode())
        )
        return has_split_point or token["single_word"] or token["rstrip"]

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return can_split & (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(map(is_context_sensitive, config.get("added_tokens", ())))
    )
