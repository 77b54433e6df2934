"""Read and write a tokenized corpus as compressed files that any number of tasks can decode in parallel.

The folder holds three Parquet tables, so Spark's writers can commit them on any storage:

- ``frequencies``: the global token frequency table, computed over the whole corpus;
- ``blocks``: one file per ``doc_id`` range. Each row is an independent :mod:`tillsight.llm.rans`
  block of complete documents, along with their ids and lengths;
- ``parts``: the global token offset of each file. It is written last and serves as the completion marker.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.documents import KEY_COLUMNS, document_key, sanitize_text
from tillsight.llm.rans import RansCodec, normalize_frequencies
from tillsight.llm.staging import staged_briefly
from tillsight.llm.tasks import (
    batched_udf,
    to_binary_array,
    lengths_to_offsets,
    broadcast_worker_singleton,
    split_batches_by_text_size,
)
from tillsight.llm.tokenizing import END_ID, SLICE_BYTES, Encoder, broadcast_encoder
from tillsight.operators.joins import broadcast_if_small
from tillsight.schemas import to_ddl
from tillsight.session import create_small_dataframe
from tillsight.sources.tables import MissingInputError, get_completion_time, read_table

_FREQUENCY_SCHEMA = {"token_id": "int", "frequency": "bigint"}
_BLOCK_SCHEMA = {
    "part": "int",
    "offset": "bigint",
    "n_tokens": "bigint",
    "min_doc_id": "bigint",
    "max_doc_id": "bigint",
    "doc_ids": "array<bigint>",
    "lengths": "array<bigint>",
    "block": "binary",
}
_PART_SCHEMA = {"part": "int", "part_start": "bigint"}
_DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids": "binary",
}

# Blocks are already compressed. Small row groups let several tasks read one file.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = END_ID
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Duplicate rows are kept, null ids sort last, other
    columns are dropped, and an empty input produces files with no documents. Nothing is overwritten.
    """
    spark = docs.sparkSession
    with staged_briefly(
        _build_uncompressed_blocks(
            docs, broadcast_encoder(spark, vocabulary_path, end_id)
        )
    ) as raw_blocks:
        tokens_per_part = dict(
            sorted(raw_blocks.groupBy("part").sum("n_tokens").collect())
        )
        frequencies = normalize_frequencies(_count_tokens(raw_blocks))
        create_small_dataframe(
            spark, enumerate(frequencies.tolist()), _FREQUENCY_SCHEMA
        ).write.parquet(f"{folder}/frequencies")
        get_codec = broadcast_worker_singleton(spark, RansCodec, frequencies)
        encode_udf = batched_udf(
            lambda block, count: get_codec().encode(_unpack_token_ids(block, count)),
            "binary",
        )
        blocks = raw_blocks.withColumn("block", encode_udf("block", "n_tokens"))
        blocks = blocks.repartitionById(max(tokens_per_part, default=0) + 1, "part")
        blocks.sortWithinPartitions("offset").write.options(
            **_BLOCK_FILE_OPTIONS
        ).parquet(f"{folder}/blocks")
    create_small_dataframe(
        spark,
        zip(tokens_per_part, accumulate(tokens_per_part.values(), initial=0)),
        _PART_SCHEMA,
    ).write.parquet(f"{folder}/parts")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: range | None = None
) -> DataFrame:
    """Decode one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` (a contiguous range) is given, only
    the blocks and segments containing those documents are decoded. A corrupt block fails the job.
    """
    if get_completion_time(spark, f"{folder}/parts") is None:
        raise MissingInputError(f"There are no finished token files at {folder}")
    frequency_table = (
        read_table(spark, f"{folder}/frequencies", _FREQUENCY_SCHEMA)
        .toArrow()
        .sort_by("token_id")
    )
    get_codec = broadcast_worker_singleton(
        spark, RansCodec, frequency_table["frequency"].to_numpy()
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield _decode_documents(block, get_codec(), doc_ids)

    blocks = read_table(spark, f"{folder}/blocks", _BLOCK_SCHEMA)
    if doc_ids is not None:
        blocks = blocks.filter(
            (F.col("max_doc_id") >= doc_ids.start)
            & (F.col("min_doc_id") < doc_ids.stop)
        )
    parts = broadcast_if_small(read_table(spark, f"{folder}/parts", _PART_SCHEMA))
    return blocks.join(parts, "part").mapInArrow(decode, to_ddl(_DOCUMENT_SCHEMA))


def _build_uncompressed_blocks(
    docs: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Build the uncompressed ``blocks`` rows, storing token ids in the smallest integer type that fits."""
    bound_columns = {
        "min_doc_id": F.array_min("doc_ids"),
        "max_doc_id": F.array_max("doc_ids"),
    }
    schema = {
        name: sql_type
        for name, sql_type in _BLOCK_SCHEMA.items()
        if name not in bound_columns
    }

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offset = 0
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            doc_ids = pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64()))
            block = token_ids.astype(
                np.min_scalar_type(get_encoder().id_count - 1)
            ).tobytes()
            columns = (
                batch["part"][:1],
                [block_offset],
                [len(token_ids)],
                doc_ids,
                [np.diff(offsets)],
                [block],
            )
            yield pa.record_batch(dict(zip(schema, columns)))
            block_offset += len(token_ids)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), *document_key(), sanitize_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange(*KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )
    blocks = sorted_texts.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(tokenize, to_ddl(schema))
    return blocks.withColumns(bound_columns).select(*_BLOCK_SCHEMA)


def _unpack_token_ids(block: bytes, count: int) -> np.ndarray:
    return np.frombuffer(block, f"u{len(block) // count}")


def _count_tokens(raw_blocks: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, num_tokens in zip(batch["block"], batch["n_tokens"]):
                counts = np.bincount(
                    _unpack_token_ids(block.as_py(), num_tokens.as_py())
                )
                yield pa.record_batch(
                    {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
                )

    partial_counts = raw_blocks.select("block", "n_tokens").mapInArrow(
        count_per_block, "token_id bigint, n bigint"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["token_id"].to_numpy(), totals["n"].to_numpy(), minlength=1
    )


def _decode_documents(
    block: pa.StructScalar, codec: RansCodec, doc_id_range: range | None
) -> pa.RecordBatch:
    doc_ids = block["doc_ids"].values
    start, end = 0, len(doc_ids)
    if doc_id_range is not None:
        start, end = np.searchsorted(
            doc_ids.drop_null().to_numpy(),
            [doc_id_range.start, max(doc_id_range.start, doc_id_range.stop)],
        )
    offsets = lengths_to_offsets(block["lengths"].values.to_numpy())[start : end + 1]
    token_ids = codec.decode(block["block"].as_py(), offsets[0], offsets[-1])
    global_offsets = (
        block["part_start"].as_py() + block["offset"].as_py() + offsets[:-1]
    )
    columns = (
        doc_ids[start:end],
        global_offsets,
        np.diff(offsets),
        to_binary_array(token_ids, offsets - offsets[0]),
    )
    return pa.record_batch(dict(zip(_DOCUMENT_SCHEMA, columns)))
