"""Locate public tokenizer vocabulary files and broadcast them to the executors."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

Built = TypeVar("Built")

# Caches the last object this Python worker built from a vocabulary, for reuse across tasks.
_cache: dict[tuple, object] = {}


def vocabulary_path(name: str, directory: str = "") -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file of a few megabytes, broadcast so that executors need no local copy."""

    digest: str
    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        content = Path(path).read_bytes()
        return cls(sha256(content).hexdigest(), spark.sparkContext.broadcast(content))

    def build(self, builder: Callable[..., Built], *settings: object) -> Built:
        """Return ``builder(content, *settings)``, caching only the latest result per process."""
        cache_key = (self.digest, builder, *settings)
        if cache_key not in _cache:
            _cache.clear()
            _cache[cache_key] = builder(self.content.value, *settings)
        return _cache[cache_key]
