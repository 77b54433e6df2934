"""Map-side stream deduplication to reduce skew from hot keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_COPY_CHUNK_ROWS = 1_000


def deduplicate_within_arrow_batches(
    stream: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch by ``key`` (all columns by default) without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to one task. Running this
    first reduces a hot key to one row per Arrow batch instead of thousands.
    """
    key_cols = list(key or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indexes = (
                indexed_keys.group_by(key_cols, use_threads=False)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )
            for start in range(0, len(first_indexes), _COPY_CHUNK_ROWS):
                yield batch.take(first_indexes[start : start + _COPY_CHUNK_ROWS])

    return stream.mapInArrow(deduplicate_batches, stream.schema)
