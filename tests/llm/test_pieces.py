import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rostervault.llm.corpus import PIECE_MODEL
from rostervault.llm.piece_model import PieceType, PieceModel
from rostervault.llm.piece_normalizer import PieceNormalizer
from rostervault.llm.pieces import PieceCodec, decode_pieces
from rostervault.llm.queries import sentencepiece_ids
from rostervault.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_random_texts,
    generate_prose,
    read_texts,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"abet19 \n\t.,é中😀 ▁𝔘",
    "  ",
    " " * 7,
    "the",
    "<s>",
    "<0x41>",
    "ing",
    "aaa",
]
# Character maps normalize ligatures, width variants, combining marks, Hangul jamo and Unicode spaces.
NORMALIZATION_FRAGMENTS = [
    *"aeE \t\nﬁ①Ｈ¨ｶﾞ▁😀\x01\u0301\u0323\u1112\u1161\u11ab\u200b\u3000\ufeff\ufffd",
    "ing",
]


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_synthetic_model(model_type, byte_fallback):
    """Build a small serialized model that has random scores and collapses whitespace."""
    rng = random.Random(0)
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    subwords = "▁ a b e t h < > 0 x ▁a ▁t ▁th ▁the he th the ab be bet ▁b é ée".split()
    pieces += [(text, PieceType.NORMAL) for text in subwords] + [
        ("ing", PieceType.USER_DEFINED)
    ]
    serialized_pieces = (
        field(1, text.encode())
        + struct.pack("<BfBB", 21, -1 - 9 * rng.random(), 24, piece_type)
        for text, piece_type in pieces
    )
    trainer_spec = bytes([24, model_type, 0x98, 2, byte_fallback])
    return (
        b"".join(field(1, piece) for piece in serialized_pieces)
        + field(2, trainer_spec)
        + field(3, b"")
    )


def with_character_map(model_proto, rule, collapse_whitespace=True):
    settings = {"add_dummy_prefix": True, "escape_whitespaces": True}
    normalizer = SentencePieceNormalizer(
        rule_name=rule, remove_extra_whitespaces=collapse_whitespace, **settings
    )
    return model_proto + normalizer.serialized_model_proto()


def assert_parity(model_proto, texts):
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    encoded = codec.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert encoded.field("ids").to_pylist() == expected
    assert all(encoded.field("parity").to_pylist())
    assert codec.decode(encoded.field("ids")) == [
        reference.decode(ids) for ids in expected
    ]


def test_parsed_model_matches_sentencepiece():
    whitespace_texts = [
        f"{edge}{' ' * length}{edge}" for length in range(70) for edge in ("", "x")
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *whitespace_texts,
        *generate_random_texts(0, TEXT_FRAGMENTS, 5_000),
        generate_prose(0, 100_000),
    ]
    assert_parity(Path(vocabulary_path(PIECE_MODEL)).read_bytes(), texts)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_unigram_and_bpe_models_match_sentencepiece(model_type, byte_fallback):
    texts = generate_random_texts(
        1, [fragment for fragment in TEXT_FRAGMENTS if fragment != "▁"], 2_000
    )
    assert_parity(build_synthetic_model(model_type, byte_fallback), texts)


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalization_matches_sentencepiece(rule, squeeze):
    model_proto = with_character_map(
        Path(vocabulary_path(PIECE_MODEL)).read_bytes(), rule, squeeze
    )
    all_characters = "".join(
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    )
    assert_parity(
        model_proto,
        [
            *EDGE_CASE_TEXTS[1:],
            *generate_random_texts(2, NORMALIZATION_FRAGMENTS, 5_000, 8),
            all_characters,
        ],
    )


def test_character_map_preserves_user_defined_symbols():
    assert_parity(
        with_character_map(build_synthetic_model(1, 1), "nmt_nfkc"),
        generate_random_texts(3, NORMALIZATION_FRAGMENTS, 2_000),
    )


def test_normalization_mismatch_fails_parity_check(monkeypatch):
    monkeypatch.setattr(PieceNormalizer, "_mapped", lambda self, text: text)
    codec = PieceCodec(with_character_map(build_synthetic_model(1, 1), "nmt_nfkc"))
    assert codec.encode(pa.array(["the", "ﬁ"])).field("parity").to_pylist() == [
        True,
        False,
    ]


def test_tokenization_mismatch_fails_parity_check(monkeypatch):
    monkeypatch.setattr(PieceModel, "_bpe", PieceModel._unigram)
    codec = PieceCodec(Path(vocabulary_path(PIECE_MODEL)).read_bytes())
    parity = codec.encode(pa.array(["a", generate_prose(0, 50), "", "a"])).field(
        "parity"
    )
    assert parity.to_pylist() == [True, False, True, True]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a model",
        build_synthetic_model(1, 0)[:-3],
        build_synthetic_model(3, 0),
    ],
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(content)


def test_document_encode_decode_round_trip(spark, small_data, tmp_path):
    texts = [*read_texts(small_data).values(), *EDGE_CASE_TEXTS]
    encoded_df = sentencepiece_ids(
        spark, write_corpus(tmp_path, documents=enumerate([*texts, "a▁b"]))
    )
    rows = collect_by_doc_id(decode_pieces(encoded_df, vocabulary_path(PIECE_MODEL)))
    reference = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = reference.encode(text)
        assert tuple(rows[doc_id]) == (doc_id, ids, len(ids), True, True, text)
    assert rows[len(texts)][3:] == (True, False, "a b")


def test_decodes_malformed_id_sequences(spark):
    reference = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    malformed_ids = [1, 272, 3 + 0xE4, 3 + 0xB8, 272, 0, 2]
    ids_df = spark.createDataFrame(
        [(malformed_ids,), (None,), ([None, -1, 10**10],)], "ids array<long>"
    )
    decoded = [
        row.text
        for row in decode_pieces(ids_df, vocabulary_path(PIECE_MODEL)).collect()
    ]
    assert decoded == [reference.decode(malformed_ids), "", reference.decode([0, 0, 0])]
