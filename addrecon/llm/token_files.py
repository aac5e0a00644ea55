"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A dataset is a directory of shards, range-partitioned by ``doc_id``. The files have no headers, and
all values are little-endian:

``<shard>.tokens``
    The concatenated token ids of the shard's documents: uint16 if all ids fit, otherwise uint32.
``<shard>.offsets``
    uint64 token offsets into that file: the start of each document, then the end of the last one.
``<shard>.docs``
    One record per document: its int64 id and a flag byte that is 1 if the id is null.

The Parquet table ``manifest`` lists each shard with its ``base`` offset: the total number of tokens
in all preceding shards. Every task attempt writes to unique filenames and the manifest is written
last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.llm.arrays import TextArray, iter_chunk_ranges, to_list_array
from addrecon.llm.piece_cache import LOOKUP_BYTES
from addrecon.llm.prefix_sums import with_prefix_sums
from addrecon.llm.runtime import map_batches, configure_session, stage, to_valid_utf8
from addrecon.llm.word_tokenizer import WordTokenizer
from addrecon.sources.filesystem import FileSystem

#: Approximate number of tokens per read batch.
READ_BATCH_TOKENS = 1 << 20

#: Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
_SHARD_SCHEMA = (
    "position int, shard string, token_type string, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: WordTokenizer, end_id: int
) -> None:
    """Tokenise each ``text``, append ``end_id`` and write the files to ``path`` on shared storage.

    Null or empty text produces only ``end_id``. Null ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty
    manifest. Raises ``FileExistsError`` if ``path`` already contains a dataset.
    """
    spark = docs.sparkSession
    configure_session(spark)
    hadoop_fs = FileSystem(spark, path)
    if hadoop_fs.glob(f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    hadoop_fs.make_folder(path)
    (path,) = hadoop_fs.glob(path)
    token_dtype = "<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        shard = f"shard-{partition_id:06d}-{uuid4().hex}"
        arrow_fs, root = _locate(path)
        n_docs, n_tokens = 0, 0
        with (
            arrow_fs.open_output_stream(f"{root}/{shard}.tokens") as token_file,
            arrow_fs.open_output_stream(f"{root}/{shard}.offsets") as offset_file,
            arrow_fs.open_output_stream(f"{root}/{shard}.docs") as doc_file,
        ):
            offset_file.write(np.zeros(1, _OFFSET_DTYPE))
            for batch in chain([first_batch], batches):
                doc_file.write(_serialize_doc_ids(batch["doc_id"]))
                for texts in TextArray.from_arrow(batch["text"]).groups(LOOKUP_BYTES):
                    token_ids, offsets = tokenizer.encode(texts)
                    end_offsets = offsets[1:] + np.arange(1, len(offsets))
                    token_file.write(
                        np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
                    )
                    offset_file.write((n_tokens + end_offsets).astype(_OFFSET_DTYPE))
                    n_docs, n_tokens = n_docs + len(texts), n_tokens + int(
                        end_offsets[-1]
                    )
        manifest_row = [np.int32(partition_id), shard, token_dtype, n_docs, n_tokens]
        column_names = ["position", "shard", "token_type", "n_docs", "n_tokens"]
        yield pa.record_batch([[value] for value in manifest_row], column_names)

    sort_keys = [F.asc_nulls_last("doc_id"), "content"]
    df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("content"),
        to_valid_utf8().alias("text"),
    )
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = stage(sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA), "shards")
    with_prefix_sums(shards_df, ["position"], base="n_tokens").write.parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and ``token_ids``."""
    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{path}/manifest"
    )
    (path,) = FileSystem(spark, path).glob(path)

    def read_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for entry in batch.to_pylist():
            yield from _read_shard(
                path, entry["shard"], entry["token_type"], entry["base"]
            )

    partitioned_df = manifest_df.repartitionById(
        max(1, manifest_df.count()), "position"
    )
    return map_batches(
        partitioned_df, read_shards, "doc_id long, start long, token_ids array<int>"
    )


def _read_shard(
    path: str, shard: str, token_dtype: str, base: int
) -> Iterator[pa.RecordBatch]:
    arrow_fs, root = _locate(path)
    # Object stores cannot be memory-mapped, so fall back to range reads.
    open_file = (
        pa.memory_map
        if isinstance(arrow_fs, fs.LocalFileSystem)
        else arrow_fs.open_input_file
    )
    with (
        open_file(f"{root}/{shard}.tokens") as token_file,
        open_file(f"{root}/{shard}.offsets") as offset_file,
        open_file(f"{root}/{shard}.docs") as doc_file,
    ):
        all_offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET_DTYPE).view(
            "<i8"
        )
        all_docs = np.frombuffer(doc_file.read_buffer(), _DOCUMENT_DTYPE)
        for start, end in iter_chunk_ranges(all_offsets, READ_BATCH_TOKENS):
            docs, offsets = all_docs[start:end], all_offsets[start : end + 1]
            n_bytes = (offsets[-1] - offsets[0]) * np.dtype(token_dtype).itemsize
            token_ids = np.frombuffer(token_file.read_buffer(n_bytes), token_dtype)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(docs["id"].copy(), mask=docs["is_null"].copy()),
                    "start": base + offsets[:-1],
                    "token_ids": to_list_array(
                        token_ids.astype(np.int32), offsets - offsets[0]
                    ),
                }
            )


def _serialize_doc_ids(doc_ids: pa.Array) -> bytes:
    records = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    records["id"] = doc_ids.fill_null(0).to_numpy()
    records["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return records.tobytes()


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")
