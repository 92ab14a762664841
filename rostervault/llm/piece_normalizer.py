"""SentencePiece text normalization, applied before tokenization.

The ``tokenizers`` library can also load a model's character map, but applies it per grapheme, which
drops accents on ligatures and leaves Hangul uncomposed. This module follows SentencePiece in
applying the longest matching rule at each position.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from rostervault.llm.piece_model import METASPACE, PieceType, PieceModel

_SPACES = re.compile(" {2,}")
# Bit flags of a 32-bit unit in the character map's double-array trie.
_ENDS_RULE = 1 << 8
_FAR_OFFSET = 1 << 9
_IS_VALUE = 1 << 31


class PieceNormalizer:
    """Applies a model's character map and whitespace rules, preserving user-defined symbols."""

    def __init__(self, model: PieceModel):
        self._prefix = " " * model.dummy_prefix
        self._squeezes = model.squeeze_spaces
        self._rules = {}
        if model.character_map:
            symbols = {
                p.text: p.text for p in model.pieces if p.kind == PieceType.USER_DEFINED
            }
            self._rules = dict(_parse_character_map(model.character_map)) | symbols
        self._singles = {
            ord(old): new for old, new in self._rules.items() if len(old) == 1
        }
        self._longest = max(map(len, self._rules), default=0)
        continuation_chars = re.escape(
            "".join({char for old in self._rules for char in old[1:]})
        )
        self._clusters = re.compile(
            f"(?s)(.[{continuation_chars}]+)" if continuation_chars else "(?!)"
        )

    def __call__(self, text: str) -> str:
        """Normalize ``text`` and add the dummy prefix, without escaping spaces as metaspaces."""
        if not text:
            return text
        mapped = self._mapped(text) if self._rules else text
        if self._squeezes:
            return (self._prefix + _SPACES.sub(" ", mapped).lstrip(" ")).rstrip(
                f" {METASPACE}"
            )
        return self._prefix + mapped

    def _mapped(self, text: str) -> str:
        """Apply the character map, searching only where a multi-character rule could match."""
        parts = self._clusters.split(text)
        parts[::2] = [part.translate(self._singles) for part in parts[::2]]
        parts[1::2] = ["".join(self._replacements(cluster)) for cluster in parts[1::2]]
        return "".join(parts)

    def _replacements(self, cluster: str) -> Iterator[str]:
        start = 0
        while start < len(cluster):
            prefix = cluster[start : start + self._longest]
            while len(prefix) > 1 and prefix not in self._rules:
                prefix = prefix[:-1]
            yield self._rules.get(prefix, prefix)
            start += len(prefix)


def _parse_character_map(character_map: bytes) -> Iterator[tuple[str, str]]:
    """Yield the (source, replacement) rules in a precompiled character map.

    The map consists of a size header, a byte-level trie and NUL-terminated replacements. A node's
    children are stored at its base XOR their byte, and its replacement offset at the base itself.
    """
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4).tolist()
    replacements = character_map[4 + trie_size :]
    children = defaultdict(list)
    for pos, unit in enumerate(units):
        if unit & 0xFF and not unit & _IS_VALUE:
            children[pos ^ unit & 0xFF].append(pos)

    stack = [(b"", 0)]
    while stack:
        prefix, pos = stack.pop()
        unit = units[pos]
        base = pos ^ (unit >> 10 << (8 if unit & _FAR_OFFSET else 0))
        if unit & _ENDS_RULE:
            start = units[base] & ~_IS_VALUE
            yield prefix.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [(prefix + bytes([child ^ base]), child) for child in children[base]]
