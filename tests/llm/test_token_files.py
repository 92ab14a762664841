import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rostervault.llm.bit_packing import (
    IDS_PER_BLOCK,
    ShardReader,
    ShardWriter,
    pack,
    unpack,
)
from rostervault.llm.byte_level import TextEncoder
from rostervault.llm.corpus import BYTE_LEVEL_TOKENIZER
from rostervault.llm.queries import packed_token_index
from rostervault.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from rostervault.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_texts,
    generate_prose,
    read_texts,
    write_corpus,
)
from tests.support import to_multiset, make_df

TEXT_FRAGMENTS = [
    *"ab1 \n\t.,'s!é×中😀",
    "  ",
    "'ll",
    "\r\n",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
]


def reference_token_ids(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_at_exact_bit_width(bits):
    for count in (0, 1, 7, 8, 1_001):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count)
        packed_int = sum(
            int(value) << bits * position for position, value in enumerate(ids)
        )
        assert pack(ids, bits) == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([1 << bits]), bits)


def test_shard_reader_reads_arbitrary_ranges_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(
        0, 1 << 17, 3 * IDS_PER_BLOCK + 5, dtype=np.int32
    )
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 17)
    writer.add(pa.array([7, None]), np.array([5, 3 * IDS_PER_BLOCK]), ids)
    assert writer.finish() == (2, len(ids))
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [7, None]
    for start, stop in (
        (0, 1),
        (IDS_PER_BLOCK - 1, IDS_PER_BLOCK + 1),
        (70_000, 10**9),
        (9, 9),
    ):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("rostervault.llm.byte_level._MEMO_BYTES", 5_120)
    encoder = TextEncoder(Path(vocabulary_path(name)).read_bytes())
    for seed in range(4):
        texts = EDGE_CASE_TEXTS + generate_random_texts(
            seed, [*TEXT_FRAGMENTS, "<|endoftext|>"], 1_500
        )
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            texts, name
        )
    assert encoder.encode(pa.array(["", None])).to_pylist() == [[], []]


def test_index_covers_all_documents_in_id_order(spark, small_data, tmp_path):
    texts = [
        *read_texts(small_data).values(),
        *EDGE_CASE_TEXTS,
        generate_prose(0, 300_000),
    ]
    rows = [(100 - 3 * i, text) for i, text in enumerate(texts)]
    expected, start = [], 0
    for (doc_id, _), ids in reversed(list(zip(rows, reference_token_ids(texts)))):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert to_multiset(
        packed_token_index(spark, write_corpus(tmp_path, documents=rows))
    ) == to_multiset(expected)


def test_edge_case_rows_round_trip_and_ranges_span_shards(spark, tmp_path):
    rows = [
        (1, None),
        (2, generate_prose(1, 50)),
        (2, generate_prose(1, 50)),
        (5, generate_prose(2, 90)),
        (None, "last"),
    ]
    docs_df = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCUMENTS_SCHEMA}, ids string, file string",
    )
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = vocabulary_path(BYTE_LEVEL_TOKENIZER)
    write_token_files(docs_df, output_dir, tokenizer_path, end_id=70_000, shards=4)
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "tokens" / "shard-00000000-lost.tokens").write_bytes(b"half a file")

    expected = [[*ids, 70_000] for ids in reference_token_ids(text for _, text in rows)]
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(r.doc_id, r.ids) for r in stored_rows] == [
        (r[0], ids) for r, ids in zip(rows, expected)
    ]
    stream = [token for ids in expected for token in ids]
    requested_ranges = [
        (0, 10**6),
        (150, 400),
        (-2, 5),
        (len(stream), 3),
        (None, 4),
        (3, None),
    ]
    ranges_df = make_df(spark, requested_ranges, "start bigint, length bigint")
    for row in read_token_ranges(ranges_df, output_dir).collect():
        is_null = None in (row.start, row.length)
        assert row.ids == (
            [] if is_null else stream[max(row.start, 0) : row.start + row.length]
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path, end_id=2)


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert packed_token_index(spark, write_corpus(tmp_path)).collect() == []
