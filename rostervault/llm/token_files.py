"""Parallel reads and writes of a tokenized corpus stored as bit-packed files.

A corpus is a directory of shards in the `bit_packing` format, plus a Parquet ``manifest`` with one
row per shard. Each task attempt writes to a unique file name. The manifest is written last and
lists only successful attempts, so readers never see partial output from a lost executor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, struct, xxhash64

from rostervault.llm.bit_packing import ShardReader, ShardWriter
from rostervault.llm.byte_level import TextEncoder
from rostervault.llm.rows import text_or_empty, with_struct_fields
from rostervault.llm.vocabularies import Vocabulary
from rostervault.llm.workers import batch_udf, prepare_workers
from rostervault.session import parallelism
from rostervault.sources.filesystem import Location

_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, start long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    shards: int = 0,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Token ids use the minimum bit width for the vocabulary. Null or empty text produces only
    ``end_id``. Null document ids sort last, ties are broken by a hash of the text, and duplicate
    rows are preserved. Other columns are ignored, and empty input produces an empty manifest.
    ``corpus_dir`` must not already contain a corpus. Defaults to one shard per shuffle partition.
    """
    spark = docs.sparkSession
    root = Location(spark, corpus_dir)
    if (root / "manifest").exists():
        raise FileExistsError(f"{corpus_dir} already holds token files")
    root.make_folder()
    prepare_workers(spark)
    make_encoder = partial(
        Vocabulary.read(spark, tokenizer_path).build, TextEncoder, specials_as_text
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    shard_stats = (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(shards or parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_shard,
                uri=root.arrow_uri(),
                make_encoder=make_encoder,
                end_id=end_id,
            ),
            "file string, n_docs long, n_tokens long",
        )
        .toArrow()
        .sort_by("file")
    )
    sizes = shard_stats["n_tokens"].to_numpy()
    manifest = shard_stats.append_column(
        "start", pa.array(sizes.cumsum() - sizes, pa.int64())
    )
    spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        (root / "manifest").uri
    )


def read_token_files(
    spark: SparkSession, corpus_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or binary little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    prepare_workers(spark)
    manifest = _read_manifest(spark, corpus_dir)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(
            _read_shards, uri=Location(spark, corpus_dir).arrow_uri(), as_bytes=as_bytes
        ),
        f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}",
    )


def read_token_ranges(ranges: DataFrame, corpus_dir: str) -> DataFrame:
    """Add token ``ids`` for each row's ``start`` and ``length``, reading only the blocks needed.

    Ranges may cross document and shard boundaries, as training sequences do. Out-of-bounds
    positions are skipped, and a null start or length yields no ids.
    """
    spark = ranges.sparkSession
    shards = _read_manifest(spark, corpus_dir).toArrow().sort_by("start")
    read_ids = partial(
        _read_ranges, uri=Location(spark, corpus_dir).arrow_uri(), shards=shards
    )
    start = col("start").cast("long")
    stop = col("start").cast("long") + col("length")
    return with_struct_fields(
        ranges, struct(batch_udf(read_ids, "array<int>")(start, stop).alias("ids"))
    )


def _read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, make_encoder: partial, end_id: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder, (fs, root) = make_encoder(), FileSystem.from_uri(uri)
    filename = f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex[:12]}.tokens"
    with fs.open_output_stream(f"{root}/{filename}") as stream:
        writer = ShardWriter(stream, max(encoder.largest_id, end_id, 1).bit_length())
        for batch in chain([first_batch], batches):
            encoded = encoder.encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), lengths.cumsum(), end_id)
            writer.add(batch["doc_id"], lengths + 1, ids)
        n_docs, n_tokens = writer.finish()
    yield pa.record_batch(
        {"file": [filename], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{shard['file']}") as file:
            reader = ShardReader(file)
            _, batch_starts = np.unique(
                reader.bounds[:-1] // _IDS_PER_BATCH, return_index=True
            )
            for start_doc, stop_doc in pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.bounds[start_doc : stop_doc + 1]
                ids_by_doc = np.split(
                    reader.read(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start_doc:stop_doc],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            ids.tobytes() if as_bytes else ids.view("<i4")
                            for ids in ids_by_doc
                        ],
                    }
                )


def _read_ranges(
    starts: pa.Array, stops: pa.Array, uri: str, shards: pa.Table
) -> pa.Array:
    fs, root = FileSystem.from_uri(uri)
    starts, stops = starts.fill_null(0).to_numpy(), stops.fill_null(0).to_numpy()
    shard_offsets = shards["start"].to_numpy()
    start_shards = np.maximum(np.searchsorted(shard_offsets, starts, "right") - 1, 0)
    rows_by_shard: dict[int, list[int]] = {}
    for row, (start_shard, stop_shard) in enumerate(
        zip(start_shards, np.searchsorted(shard_offsets, stops))
    ):
        for shard in range(start_shard, stop_shard):
            rows_by_shard.setdefault(shard, []).append(row)

    chunks_by_row = [[np.empty(0, "<u4")] for _ in starts]
    for shard, rows in sorted(rows_by_shard.items()):
        with fs.open_input_file(f"{root}/{shards['file'][shard]}") as file:
            reader, offset = ShardReader(file), shard_offsets[shard]
            for row in rows:
                chunks_by_row[row].append(
                    reader.read(starts[row] - offset, stops[row] - offset)
                )
    return pa.array(
        [np.concatenate(chunks).view("<i4") for chunks in chunks_by_row],
        pa.list_(pa.int32()),
    )
