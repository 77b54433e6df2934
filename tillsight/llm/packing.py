"""Pack tokenized documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared
chunk lengths). Chunks are processed in descending order of length, and each is assigned to the
best-scoring sequence that satisfies all three limits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import sanitize_text
from tillsight.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_text_size,
)
from tillsight.llm.tokenizing import END_ID, SLICE_BYTES, broadcast_encoder

SHARD_BYTES = 16 * 2**20
MIN_ROW_BYTES = 256

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ROWS_PER_BATCH = 1000


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic used to assign chunks to sequences.

    ``max_attention`` defaults to the cost of one full-length chunk. ``weights`` apply to tokens, documents
    and attention cost, each normalized by its capacity. ``norm`` minimizes the weighted squared residual
    capacity after adding the chunk; ``dot`` maximizes the weighted dot product of the sequence's usage
    and the chunk's demand. Ties go to the oldest sequence.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    choice: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if (
            self.capacities.min() < 1
            or min(self.weights) < 0
            or self.choice not in ("norm", "dot")
        ):
            raise ValueError(
                "Capacities must be positive, weights not negative, and choice 'norm' or 'dot'"
            )

    @property
    def capacities(self) -> np.ndarray:
        """Per-sequence limits on tokens, documents and attention cost, in that order."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    @property
    def piece_tokens(self) -> int:
        """Maximum chunk length, in tokens, that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacities[2]))


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    config: PackingConfig = PackingConfig(),
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its sequence assignment.

    ``end_id`` is appended to each document, so null or empty text yields one token. A document is split
    only if it cannot fit in an empty sequence, and only its first chunk may be shorter than full length.
    The output columns are ``doc_id``, ``piece`` (chunk index), ``start`` (position in the document),
    ``length``, ``ids`` (little-endian uint32 token IDs), ``sequence_id`` and ``offset`` (position in
    the sequence). All rows are packed, including duplicates; other input columns are dropped.

    Chunks are repartitioned round-robin into shards of about ``shard_bytes`` of text and packed
    independently, which avoids skew from long documents or large sources. Sequence assignments
    therefore depend on the input partitioning. Each row counts as at least ``MIN_ROW_BYTES``, which
    also bounds shard size for null, empty or very short texts.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, SLICE_BYTES):
            yield _split_into_chunks(
                batch, *get_encoder().encode(batch["text"]), config.piece_tokens
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            shard = pa.Table.from_batches(non_empty_batches)
            local_ids, offsets = pack_best_fit(shard["length"].to_numpy(), config)
            sequence_ids = shard["shard"].to_numpy().astype(np.int64) << 32 | local_ids
            packed = shard.drop_columns("shard").append_column(
                "sequence_id", [sequence_ids]
            )
            yield from packed.append_column("offset", [offsets]).to_batches(
                _ROWS_PER_BATCH
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    estimated_bytes = (
        docs.agg(
            F.sum(F.greatest(F.octet_length("text"), F.lit(MIN_ROW_BYTES)))
        ).first()[0]
        or 1
    )
    chunks = texts.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA).repartition(
        math.ceil(estimated_bytes / shard_bytes)
    )
    sorted_chunks = chunks.sortWithinPartitions(
        F.desc("length"), "doc_id", "piece", "ids"
    )
    sharded_chunks = sorted_chunks.withColumn("shard", F.spark_partition_id())
    return sharded_chunks.mapInArrow(
        pack_partition, f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return the sequence ID and offset of each."""
    capacities = config.capacities[:, None]
    weights = np.array(config.weights) / np.square(config.capacities.astype(float))
    usage = np.zeros((3, len(lengths)), np.int64)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_idx, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]])
        candidates = np.flatnonzero(
            (usage[:, :num_sequences] <= capacities - demand).all(axis=0)
        )
        if not len(candidates):
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        elif config.choice == "norm":
            sequence_id = candidates[
                (
                    weights
                    @ np.square(
                        (capacities - demand - usage[:, candidates]).astype(float)
                    )
                ).argmin()
            ]
        else:
            sequence_id = candidates[
                ((weights * demand[:, 0]) @ usage[:, candidates]).argmax()
            ]
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, usage[0, sequence_id]
        usage[:, sequence_id] += demand[:, 0]
    return sequence_ids, offsets


def _split_into_chunks(
    docs: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray, chunk_size: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    chunk_counts = -(-doc_lengths // chunk_size)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * chunk_size
    )
    starts = np.maximum(ends - chunk_size, 0)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), lengths_to_offsets(ends - starts)
            ),
        }
    )
