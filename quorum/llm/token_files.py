"""Token files: the ids of a corpus in document order, Huffman-coded.

A file starts with the code lengths and then holds segments. Each segment has
its own document table, checkpoints and bits, so it is decoded on its own, and
any stretch within it from the checkpoint before. All numbers are
little-endian; the bits are in big-endian 64-bit words.

    file     b"QTOK", u32 size of code lengths, code lengths (u8 per id, zlib), segments
    segment  u32 documents, u64 ids, u64 bytes of bits,
             i64 doc ids, u8 whether each doc id is set, u32 ids per document,
             u32 bit offset of every 256th id, bits

The corpus is tokenized once. The ids are kept in the shared checkpoint folder
while their global counts are summed and become the code.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.llm import huffman
from quorum.llm.shared_files import create, open_to_read
from quorum.llm.token_ids import load_tokenizer
from quorum.sources.storage import shared_root

END_ID = 2
SEGMENT_IDS = 1 << 19
_MAGIC, _SEGMENT = b"QTOK", "<IQQ"


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Rows of about ``SEGMENT_IDS`` ids of whole documents."""
    encode, end, press = load_tokenizer(tokenizer).encode, end_id.to_bytes(4, "little"), zstandard.ZstdCompressor(1)
    doc_ids, ids, size = [], [], 0

    def segment() -> pa.RecordBatch:
        packed = np.frombuffer(b"".join(ids), np.uint32)
        packed = packed.astype(np.uint16) if packed.max() < 1 << 16 else packed
        return pa.RecordBatch.from_pylist(
            [{"doc_ids": doc_ids, "sizes": [len(i) // 4 for i in ids], "ids": press.compress(packed), "width": packed.itemsize}],
            pa.schema({"doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "ids": pa.binary(), "width": pa.int32()}),
        )

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            doc_ids.append(doc_id)
            ids.append(encode(text.as_py()) + end)
            size += len(ids[-1]) // 4
            if size >= SEGMENT_IDS:
                yield segment()
                doc_ids, ids, size = [], [], 0
    if ids:
        yield segment()


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(row["ids"]), f"<u{row['width']}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.bincount(_ids(row), minlength=len(total))
            counts[: len(total)] += total
            total = counts
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One file per task, under a name no other attempt uses."""
    codes, part, total = huffman.canonical_codes(lengths), TaskContext.get().partitionId(), 0
    path, file = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.bin", None
    for batch in batches:
        for row in batch.to_pylist():
            if file is None:
                file, table = create(path), zlib.compress(lengths.tobytes())
                file.write(_MAGIC + struct.pack("<I", len(table)) + table)
            ids = _ids(row)
            bits, checkpoints = huffman.encode(ids, lengths, codes)
            file.write(struct.pack(_SEGMENT, len(row["sizes"]), len(ids), len(bits)))
            file.write(np.array([d or 0 for d in row["doc_ids"]], "<i8").tobytes())
            file.write(np.array([d is not None for d in row["doc_ids"]], np.uint8).tobytes())
            file.write(np.array(row["sizes"], "<u4").tobytes())
            file.write(checkpoints.astype("<u4").tobytes())
            file.write(bits)
            total += len(ids)
    if file is not None:
        file.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_ids": total}])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all ``documents(doc_id long, text)`` in ascending
    ``doc_id`` order and return the files: ``part``, ``path`` and ``n_ids``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Documents without an id come first. Only the returned files count: a lost
    task can leave another behind. An empty table writes none.
    """
    shared_root(documents.sparkSession)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = ordered.mapInArrow(
        lambda batches: _tokenize(batches, tokenizer, end_id),
        "doc_ids array<long>, sizes array<long>, ids binary, width int",
    ).checkpoint(eager=True)
    # One row for each id of the vocabulary that occurs.
    counts = segments.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    table[counts["id"].to_numpy(np.int64)] = counts["n"]
    lengths = huffman.code_lengths(table)
    return segments.mapInArrow(
        lambda batches: _write(batches, folder, lengths), "part long, path string, n_ids long"
    ).checkpoint(eager=True)


def read_segments(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per segment of a token file: doc ids, whether each is set, ids per
    document, and the ids."""
    with open_to_read(path) as file:
        magic, size = struct.unpack("<4sI", file.read(8))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        table, bits = huffman.decoding_table(np.frombuffer(zlib.decompress(file.read(size)), np.uint8))
        while header := file.read(struct.calcsize(_SEGMENT)):
            documents, n, n_bytes = struct.unpack(_SEGMENT, header)
            doc_ids = np.frombuffer(file.read(8 * documents), "<i8")
            is_set = np.frombuffer(file.read(documents), bool)
            sizes = np.frombuffer(file.read(4 * documents), "<u4")
            checkpoints = np.frombuffer(file.read(4 * -(-n // huffman.CHECKPOINT_IDS)), "<u4")
            yield doc_ids, is_set, sizes, huffman.decode(file.read(n_bytes), checkpoints, n, table, bits)


def read_documents(files: DataFrame) -> DataFrame:
    """Per document in token ``files``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start = file["before"]
                for doc_ids, is_set, sizes, ids in read_segments(file["path"]):
                    ends = np.cumsum(sizes, dtype=np.int64)
                    whole = memoryview(ids.astype("<u4").tobytes())
                    bounds = [0, *(4 * ends).tolist()]
                    crc = [zlib.crc32(whole[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=~is_set), pa.array(start + ends - sizes), pa.array(sizes.astype(np.int64)),
                         pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    start += len(ids)

    # One row per file, so a single ordered window is small.
    before = F.expr("coalesce(sum(n_ids) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    spread = files.withColumn("before", before).repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
