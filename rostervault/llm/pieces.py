"""SentencePiece encoding and decoding, with the ``tokenizers`` library as the backend.

`piece_model` and `piece_normalizer` rebuild the model from its file. Each batch is normalized and
split at boundaries that no piece can cross; segments missing from the worker's cache are encoded on
multiple threads. Both steps are checked for parity with the ``sentencepiece`` library.
"""

import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct
from sentencepiece import SentencePieceProcessor

from rostervault.llm.piece_model import (
    METASPACE,
    WITHOUT_NORMALIZER,
    PieceType,
    PieceModel,
)
from rostervault.llm.piece_normalizer import PieceNormalizer
from rostervault.llm.rows import text_or_empty, with_struct_fields
from rostervault.llm.vocabularies import Vocabulary
from rostervault.llm.word_memo import WordCache, to_list_array, concat_word_lists
from rostervault.llm.workers import batch_udf

_ENCODED_SCHEMA = "struct<ids: array<int>, parity: boolean, round_trip: boolean>"
_MEMO_BYTES = 12 << 20
_TEXTS_PER_BATCH = 256
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Encode each text, adding its piece ``ids`` and two validation columns.

    ``parity`` is true if the ``sentencepiece`` library produces the same ids. ``round_trip`` is
    true if they decode to the original text, which normalization or a literal metaspace can
    prevent. Null and empty texts have no ids and pass both checks, and duplicate rows are each
    encoded. A Python worker keeps the number of ``threads`` that it started with.
    """
    encode = partial(_encode, model=_read_model(docs, model_path), threads=threads)
    return with_struct_fields(docs, batch_udf(encode, _ENCODED_SCHEMA)(text_or_empty()))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and each fallback byte that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    decode_udf = batch_udf(
        partial(_decode, model=_read_model(df, model_path)), "string"
    )
    ids = coalesce(col("ids"), array()).cast("array<long>")
    return with_struct_fields(df, struct(decode_udf(ids).alias("text")))


class PieceCodec:
    """Encodes and decodes Arrow batches with a SentencePiece model."""

    def __init__(self, model_file: bytes):
        model = PieceModel.parse(model_file)
        self._normalize = PieceNormalizer(model)
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_file)
        self._original_bare = SentencePieceProcessor(
            model_proto=model_file + WITHOUT_NORMALIZER
        )
        self._memo = WordCache(self._encode_words, model.safe_cuts(), _MEMO_BYTES)

        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        self._surfaces = pa.array(
            [*map(model.surface, model.pieces), model.unknown_surface]
        )
        self._silent = {
            i for i, piece in enumerate(model.pieces) if piece.kind == PieceType.CONTROL
        }
        if model.squeeze_spaces:
            self._silent |= {
                i for i, piece in enumerate(model.pieces) if piece.text == METASPACE
            }
        self._prefixed = {
            i
            for i, piece in enumerate(model.pieces)
            if strip_prefix and piece.text[0] == METASPACE
        }

    def encode(self, texts: pa.Array) -> pa.StructArray:
        raw_texts = texts.to_pylist()
        normalized = list(map(self._normalize, raw_texts))
        words, word_offsets = self._memo.apply(pa.array(normalized, pa.string()))
        ids = concat_word_lists(words.field("ids"), word_offsets)
        mismatch_indices = np.flatnonzero(
            words.field("differs").to_numpy(zero_copy_only=False)
        )
        parity = np.diff(np.searchsorted(mismatch_indices, word_offsets)) == 0
        parity &= np.fromiter(map(self._is_normal_form, raw_texts, normalized), bool)
        round_trip = [
            text == decoded for text, decoded in zip(raw_texts, self.decode(ids))
        ]
        checks = pa.array(parity), pa.array(round_trip, pa.bool_())
        return pa.StructArray.from_arrays(
            [ids, *checks], ["ids", "parity", "round_trip"]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        unk_id = len(self._surfaces) - 1
        ids = id_lists.values.fill_null(unk_id).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        ids = np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = []
        for content, start, stop in zip(joined.to_pylist(), offsets, offsets[1:]):
            texts.append(_decode_utf8(content[self._opening_spaces(ids[start:stop]) :]))
        return texts

    def _opening_spaces(self, ids: np.ndarray) -> int:
        """Count the leading metaspaces to strip from the decoded text."""
        count = 0
        for piece_id in ids:
            count += piece_id in self._prefixed
            if piece_id not in self._silent:
                break
        return count

    def _is_normal_form(self, text: str, normalized: str) -> bool:
        return self._original.normalize(text) == normalized.replace(" ", METASPACE)

    def _encode_words(self, words: list[str]) -> pa.StructArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(words, False, False)
        ]
        expected_ids = self._original_bare.encode(words, num_threads=1)
        differs = pa.array(
            [actual != expected for actual, expected in zip(ids, expected_ids)]
        )
        return pa.StructArray.from_arrays(
            [to_list_array(ids), differs], ["ids", "differs"]
        )


def _read_model(df: DataFrame, model_path: str) -> Vocabulary:
    model = Vocabulary.read(df.sparkSession, model_path)
    PieceModel.parse(model.content.value)
    return model


def _encode(texts: pa.Array, model: Vocabulary, threads: int) -> pa.Array:
    # The tokenizers library reads its thread pool size from the environment.
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    codec = model.build(PieceCodec)
    batch_starts = range(0, len(texts), _TEXTS_PER_BATCH)
    return pa.concat_arrays(
        [codec.encode(texts[i : i + _TEXTS_PER_BATCH]) for i in batch_starts]
    )


def _decode(ids: pa.Array, model: Vocabulary) -> pa.Array:
    return pa.array(model.build(PieceCodec).decode(ids), pa.string())


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", content.decode(errors="surrogateescape"))
