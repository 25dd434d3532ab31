"""Store a corpus as files of bit-packed token ids, with a block index for random access.

``ids/*.bin`` files contain only concatenated blocks. A block holds the token ids of consecutive
documents, packed at the minimum bit width for the vocabulary. ``index`` is a Parquet table with one
row per block: its ``file``, byte ``offset``, ``bits`` per id, global token offset ``start``, token
count ``n_tokens``, and the ``doc_ids`` and ``lengths`` of its documents.

Each task attempt writes a uniquely named file, and the index is committed last. Readers only open
files listed in the index, so a lost executor or an aborted job cannot corrupt the output. Tasks
access the folder through PyArrow, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import os
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bit_packing import (
    GROUP_SIZE,
    required_bit_width,
    pack,
    packed_size_bytes,
    unpack,
)
from blotter.llm.encoding import Encoder
from blotter.llm.running_totals import with_running_total
from blotter.llm.text_batches import slices
from blotter.llm.training import broadcast_model, resolve_tokenizer_file
from blotter.runtime import filesystem
from blotter.runtime.session import register_pickle_by_value, shuffle_partitions
from blotter.runtime.workspace import checkpoint

register_pickle_by_value(__name__)

_IDS, _INDEX = "ids", "index"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI. Accepts Hadoop's ``s3a://`` scheme."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class BlockLocation(NamedTuple):
    """Storage location of a block of token ids."""

    file: str
    offset: int
    bits: int
    n_tokens: int

    def read(self, fs: FileSystem, root: str, start: int, stop: int) -> np.ndarray:
        """Return the block's token ids in ``[start, stop)``, reading only the byte range needed."""
        byte_offset = start // GROUP_SIZE * self.bits
        n_bytes = packed_size_bytes(stop, self.bits) - byte_offset
        with fs.open_input_file(f"{root}/{_IDS}/{self.file}") as source:
            data = source.read_at(n_bytes, self.offset + byte_offset)
        if len(data) < n_bytes:
            raise OSError(f"{self.file} is shorter than the index says")
        return unpack(data, self.bits)[start % GROUP_SIZE :][: stop - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str = "byte_bpe_50k.json",
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id`` and write in ascending document id order.

    Null texts are treated as empty and null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored. Empty input produces an empty index.
    Raises ``FileExistsError`` if the folder already has an index.
    """
    spark = docs.sparkSession
    index_path = filesystem.join(folder, _INDEX)
    if filesystem.exists(spark, index_path):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = Encoder(resolve_tokenizer_file(tokenizer))
    bit_width = required_bit_width(max(encoder.vocabulary_size, end_id + 1))
    encoder_broadcast = broadcast_model(spark, encoder)
    uri = filesystem.qualify_path(spark, folder)
    filesystem.make_folder(spark, filesystem.join(folder, _IDS))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default the tokenizer starts a thread per machine core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        partition_id = TaskContext.get().partitionId()
        file_name, (fs, root) = (
            f"{partition_id:06d}-{uuid4().hex}.bin",
            _resolve_filesystem(uri),
        )
        with fs.open_output_stream(f"{root}/{_IDS}/{file_name}") as sink:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in slices(batch["text"])
            ):
                token_ids, lengths = encoder_broadcast.value.encode(
                    chunk["text"], end_id
                )
                block = BlockLocation(file_name, sink.tell(), bit_width, len(token_ids))
                sink.write(pack(token_ids, bit_width))
                entry = {"part": partition_id, **block._asdict(), "lengths": lengths}
                doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["id"])
                yield pa.RecordBatch.from_pylist([entry]).append_column(
                    "doc_ids", doc_ids
                )

    texts = docs.select(id_column, text_column, F.xxhash64(text_column)).toDF(
        "id", "text", "tie"
    )
    block_schema = (
        "part long, file string, offset long, bits long, n_tokens long, lengths array<long>, "
        f"doc_ids array<{texts.schema['id'].dataType.simpleString()}>"
    )
    # The order of duplicate rows doesn't matter, so salt the range key with the input partition id.
    blocks = checkpoint(
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange("id", "tie", "origin")
        .sortWithinPartitions("id", "tie")
        .select("id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(write_partition, block_schema)
    )
    start = F.col("running_total") - F.col("n_tokens")
    staging_path = filesystem.make_temp_path(index_path)
    index = with_running_total(blocks, "bits", ["part", "offset"], "n_tokens")
    index.select(
        start.alias("start"), *BlockLocation._fields, "doc_ids", "lengths"
    ).write.parquet(staging_path)
    filesystem.publish(spark, staging_path, index_path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, including the end id.
    """
    index = spark.read.parquet(filesystem.join(folder, _INDEX))
    uri = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for entry in (row for batch in batches for row in batch.to_struct_array()):
            block = BlockLocation(
                *(entry[field].as_py() for field in BlockLocation._fields)
            )
            token_ids = block.read(fs, root, 0, block.n_tokens)
            doc_offsets = np.append(0, np.cumsum(entry["lengths"].values.to_numpy()))
            buffers = [
                None,
                pa.py_buffer(doc_offsets * token_ids.itemsize),
                pa.py_buffer(token_ids),
            ]
            doc_tokens = pa.Array.from_buffers(
                pa.large_binary(), len(doc_offsets) - 1, buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": entry["doc_ids"].values,
                    "start": entry["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": doc_tokens.cast(pa.binary()),
                }
            )

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    repartitioned_index = index.repartition(shuffle_partitions(spark), "start")
    return repartitioned_index.mapInArrow(
        read_partition, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


class TokenReader:
    """Random-access reader over all token ids as one sequence, for training loops without Spark."""

    def __init__(self, folder: str):
        """Open the token files at an absolute path or URI, loading only the block locations."""
        self._system, self._root = _resolve_filesystem(str(folder))
        columns = ["start", *BlockLocation._fields]
        index = pq.read_table(
            f"{self._root}/{_INDEX}", columns=columns, filesystem=self._system
        )
        self._blocks = index.sort_by("start").drop_columns("start")
        self._bounds = np.append(0, np.cumsum(self._blocks["n_tokens"].to_numpy()))

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids from offset ``start``, spanning documents, blocks and files."""
        stop = start + count
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"ids {start} to {stop} are not within the {len(self)} stored"
            )
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block_index = int(np.searchsorted(self._bounds, start, side="right")) - 1
            block = BlockLocation(**self._blocks.slice(block_index, 1).to_pylist()[0])
            block_start = int(self._bounds[block_index])
            chunk_end = min(int(self._bounds[block_index + 1]), stop)
            chunks.append(
                block.read(
                    self._system,
                    self._root,
                    start - block_start,
                    chunk_end - block_start,
                )
            )
            start = chunk_end
        return np.concatenate(chunks)
