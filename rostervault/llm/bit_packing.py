"""File format for fixed-width, bit-packed token ids.

All numbers are little-endian. The file layout is::

    blocks          65,536 ids each (the last may be shorter), packed least significant bit first
    block offsets   int64 per block, plus one for the end of the last block
    document ends   int64 per document: the cumulative token count
    document ids    int64 per document
    null mask       one byte per document, 1 if its id is null
    trailer         id count, document count (int64), ids per block, bits per id (int32), "TOKPACK1"

The index follows the data so that a file can be written in a single pass. Any range of ids can be
read with one request for the blocks that contain it.
"""

import struct

import numpy as np
import pyarrow as pa

IDS_PER_BLOCK = 1 << 16

_MAGIC = b"TOKPACK1"
_TRAILER = struct.Struct("<qqii8s")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each. Raise ValueError if any id does not fit."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit into {bits} bits")
    bit_planes = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_planes[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids.

    Groups of eight ids are byte-aligned, so every eighth id has the same bit shift.
    """
    num_groups = -(-count // 8)
    padded = packed + bytes(2 * bits + 8)
    ids = np.empty((num_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray((num_groups,), "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = words >> shift & (1 << bits) - 1
    return ids.ravel()[:count]


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting = np.empty(0, np.int32)
        self._offsets = [0]
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        # Copy the document ids so that their source batch can be freed.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= IDS_PER_BLOCK:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush the buffer, write the index and trailer, and return the document and id counts."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        for section in (self._offsets, lengths.cumsum(), doc_ids.fill_null(0)):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(np.asarray(doc_ids.is_null()).tobytes())
        id_count = int(lengths.sum())
        self._stream.write(
            _TRAILER.pack(id_count, len(doc_ids), IDS_PER_BLOCK, self._bits, _MAGIC)
        )
        return len(doc_ids), id_count

    def _write_block(self) -> None:
        block = pack(self._waiting[:IDS_PER_BLOCK], self._bits)
        self._waiting = self._waiting[IDS_PER_BLOCK:]
        self._stream.write(block)
        self._offsets.append(self._offsets[-1] + len(block))


class ShardReader:
    """Random-access reader for one shard. Document n spans ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        self.id_count, doc_count, self._block_ids, self.bits, _ = _TRAILER.unpack(
            trailer
        )

        offset_count = -(-self.id_count // self._block_ids) + 1
        value_count = offset_count + 2 * doc_count
        index_size = 8 * value_count + doc_count
        index = file.read_at(index_size, trailer_offset - index_size)
        values = np.frombuffer(index, "<i8", value_count)
        self._offsets, ends, doc_ids = np.split(
            values, [offset_count, offset_count + doc_count]
        )
        self.bounds = np.concatenate([[0], ends])
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * value_count)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, clamped to the file's bounds."""
        start = max(start, 0)
        stop = min(stop, self.id_count)
        if start >= stop:
            return np.empty(0, "<u4")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        begin = int(self._offsets[start_block])
        end = int(self._offsets[stop_block])
        skipped_ids = start_block * self._block_ids
        ids = unpack(
            self._file.read_at(end - begin, begin), self.bits, stop - skipped_ids
        )
        return ids[start - skipped_ids :]
