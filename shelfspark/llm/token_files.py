"""Store a corpus as Huffman-coded token ids, and read it back.

The output directory holds three Parquet tables, so Spark can commit them on any file system:

``code``
    The code length of each token id in use, derived from corpus-wide frequencies.
``segments``
    Files sorted by ``doc_id``. Each row holds consecutive whole documents: their ``doc_ids`` and
    ``lengths``, the encoded ``payload`` and its ``checkpoints``, the ``file`` number, and the
    ``offset`` of the row's first token within that file.
``index``
    The global token offset at which each file starts. This table is written last.
"""

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfspark.llm.arrays import Ragged, lengths_to_offsets
from shelfspark.llm.corpus import deduplicate_by_id, stage_to_disk
from shelfspark.llm.huffman import HuffmanCode, code_lengths
from shelfspark.llm.texts import chunk_slices
from shelfspark.llm.tokenizing import PIECE_BYTES, Encoding, token_ids

IDS_PER_FILE = 1 << 24
IDS_PER_SEGMENT = 1 << 19

CODE_SCHEMA = "id long, bits long"
INDEX_SCHEMA = "file int, start long"
SEGMENTS_SCHEMA = (
    "file int, offset long, n_ids long, doc_ids array<long>, lengths array<long>,"
    " checkpoints array<long>, payload binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    max_code_bits: int = 18,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize the documents and write their token ids to a new directory, sorted by ``doc_id``.

    Null or empty text is encoded as just the end-of-text id, and long texts are never truncated.
    Rows are deduplicated by ``doc_id``, keeping the text that sorts last. Rows with a null id and
    all other columns are ignored. Empty input produces a directory that reads back as no rows.
    """
    spark = docs.sparkSession
    vocab_size = encoding.id_count()
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    with _limit_arrow_batch_size(spark):
        tokens = stage_to_disk(token_ids(docs, encoding, dtype), "token-ids")
        counts = _count_token_ids(tokens, dtype, vocab_size)
        bit_lengths = code_lengths(counts, max_code_bits)
        used_ids = np.flatnonzero(counts)
        code_table = pa.table(
            {"id": used_ids, "bits": bit_lengths[used_ids].astype(np.int64)}
        )
        spark.createDataFrame(code_table, CODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/code"
        )
        num_files = int(counts.sum()) // ids_per_file + 1
        _encode_segments(tokens, dtype, bit_lengths, num_files).write.parquet(
            f"{path}/segments"
        )
    (
        _read_parquet(spark, f"{path}/segments", SEGMENTS_SCHEMA)
        .groupBy("file")
        .agg(F.sum("n_ids").alias("n_ids"))
        .withColumn("start", F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids"))
        .write.parquet(f"{path}/index")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``."""

    def to_list_array(ids: Ragged) -> pa.Array:
        return pa.ListArray.from_arrays(
            ids.offsets.astype(np.int32), ids.values.view("<i4")
        )

    return _read_documents(spark, path, to_list_array, "ids", "array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_token_files`, but return ``ids_crc32``, the CRC-32 of little-endian int32 ids."""

    def compute_checksums(ids: Ragged) -> pa.Array:
        return pa.array([zlib.crc32(ids[row]) for row in range(len(ids))], pa.int64())

    return _read_documents(spark, path, compute_checksums, "ids_crc32", "long")


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size to leave Python worker memory for the word cache."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, str(PIECE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _encode_segments(
    tokens: DataFrame, dtype: str, bit_lengths: np.ndarray, num_files: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, offset = HuffmanCode(bit_lengths), 0
        for batch in batches:
            for chunk in chunk_slices(batch["n_tokens"].to_numpy(), IDS_PER_SEGMENT):
                ids = Ragged.from_binary(batch["ids"][chunk], dtype)
                payload, checkpoints = codec.encode(ids.values)
                yield pa.record_batch(
                    {
                        "file": batch["file"][:1],
                        "offset": [offset],
                        "n_ids": [len(ids.values)],
                        "doc_ids": [batch["doc_id"][chunk].to_numpy()],
                        "lengths": [ids.lengths],
                        "checkpoints": [checkpoints],
                        "payload": [payload],
                    }
                )
                offset += len(ids.values)

    return (
        tokens.repartitionByRange(num_files, "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("file", spark_partition_id())
        .mapInArrow(encode_partition, SEGMENTS_SCHEMA)
    )


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _count_token_ids(tokens: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = Ragged.from_binary(batch["ids"], dtype).values
            for start in range(0, len(ids), IDS_PER_SEGMENT):
                counts += np.bincount(
                    ids[start : start + IDS_PER_SEGMENT], minlength=vocab_size
                )
        yield pa.record_batch({"id": np.arange(vocab_size), "count": counts}).filter(
            counts > 0
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    return _collect_by_id(partial_counts.groupBy("id").sum("count"))


def _collect_by_id(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into a dense array. The vocabulary size bounds the row count."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=-1) + 1, np.int64)
    dense[ids] = values
    return dense


def _read_documents(
    spark: SparkSession,
    path: str,
    convert: Callable[[Ragged], pa.Array],
    col_name: str,
    col_type: str,
) -> DataFrame:
    bit_lengths = _collect_by_id(_read_parquet(spark, f"{path}/code", CODE_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(bit_lengths)
        for batch in batches:
            for row in range(len(batch)):
                (segment,) = batch.slice(row, 1).to_pylist()
                values = codec.decode(
                    segment["payload"], segment["checkpoints"], segment["n_ids"]
                )
                ids = Ragged(values, lengths_to_offsets(segment["lengths"]))
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"],
                        "start": segment["start"]
                        + segment["offset"]
                        + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        col_name: convert(ids),
                    }
                )

    return (
        _read_parquet(spark, f"{path}/segments", SEGMENTS_SCHEMA)
        .join(_read_parquet(spark, f"{path}/index", INDEX_SCHEMA), "file")
        .mapInArrow(
            decode_partition,
            f"doc_id long, start long, n_tokens long, {col_name} {col_type}",
        )
    )
