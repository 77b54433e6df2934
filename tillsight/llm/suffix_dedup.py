"""Remove passages that occur earlier in the corpus, using a depth-limited radix sort of all suffixes.

Suffixes only need to be sorted up to the match length; the groups still tied at that depth are exactly
the duplicate windows. The first radix step is a Spark shuffle. It is keyed on a suffix's anchor rather
than its leading bytes, which distributes evenly and lets about forty adjacent suffixes share one copy of
their bytes. The remaining steps compare the bytes directly, so hash collisions cannot cause false matches.

The shuffle data is two to four times the size of the text. To limit disk usage, buckets are sorted in
several passes over the corpus, and each pass's shuffle files are released before the next begins.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import (
    KEY_COLUMNS,
    document_key,
    total_text_bytes,
    unwrap_rows,
    wrap_rows,
)
from tillsight.llm.staging import staged, staged_briefly
from tillsight.llm.suffix_runs import (
    DIGIT_BYTES,
    AnchorPredicate,
    split_into_runs,
    deduplicate_runs,
    find_duplicate_spans,
)
from tillsight.llm.tasks import batched_udf, with_arrow_memory_release, group_start_mask
from tillsight.models.passes import uniform_draws
from tillsight.session import get_parallelism

WINDOW_BYTES = 100
BUCKET_BYTES = 8 * 2**20
NUM_PASSES = 3

_MAX_WINDOW_BYTES = 2**15
_MAX_HOT_ANCHORS = 100_000
_MAX_FAN_OUT = 4096
_SAMPLES_PER_BUCKET = 200
_POOLED_BYTES = 24 * 2**20
_SHUFFLE_SCHEMA = "bucket int, parcel binary"
_SPAN_SCHEMA = "order_id bigint, digest bigint, span bigint"
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    sweeps: int = NUM_PASSES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a preceding document or at a lower offset in the same one. Matches
    may overlap, never cross documents, and are computed on the original input. Adds ``removed_spans``,
    the maximal removed byte ranges as ``start`` and exclusive ``end``, and ``kept_bytes``, the remaining
    bytes. ``text`` is replaced by those bytes, with U+FFFD where a character was split. Texts shorter
    than the window are unchanged, and null texts stay null with empty ``kept_bytes``.

    Each task sorts the suffixes of about ``bucket_bytes`` of text. ``sweeps`` is the number of passes:
    more passes use less disk but cost one scan each. Neither setting affects the result.
    """
    if not DIGIT_BYTES <= window <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"window must be from {DIGIT_BYTES} to {_MAX_WINDOW_BYTES} bytes"
        )
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    rows = wrap_rows(docs).join(
        _find_spans_by_document(docs, window, bucket_bytes, sweeps), KEY_COLUMNS, "left"
    )
    content = F.col("row.text").cast("binary")
    remove_spans_udf = batched_udf(_remove_spans, f"kept binary, spans {_SPANS_TYPE}")
    rows = rows.withColumn(
        "cut", remove_spans_udf(F.when(F.col("spans").isNotNull(), content), "spans")
    )
    output_columns = {
        "text": F.coalesce(
            F.make_valid_utf8(F.col("cut.kept").cast("string")), "row.text"
        ),
        "kept_bytes": F.coalesce("cut.kept", content, F.lit(b"")),
        "removed_spans": F.col("cut.spans"),
    }
    return unwrap_rows(rows, output_columns)


def _find_spans_by_document(
    docs: DataFrame, window: int, bucket_bytes: int, sweeps: int
) -> DataFrame:
    content = F.col("text").cast("binary").alias("bytes")
    texts = docs.filter(F.octet_length("text") >= window).select(
        *document_key(), F.lit(0).alias("start"), content
    )
    total_bytes = total_text_bytes(docs)
    buckets = max(
        get_parallelism(docs.sparkSession),
        math.ceil(total_bytes / bucket_bytes / sweeps),
    )
    hot_anchors = _crowded_anchors(
        texts, window, max(window, total_bytes // (buckets * sweeps))
    )
    pass_filters = [
        partial(_in_pass, sweep=pass_index, sweeps=sweeps, buckets=buckets)
        for pass_index in range(sweeps)
    ]
    with ExitStack() as stack:
        pass_results = (
            _run_pass(texts, window, pass_filter, hot_anchors, buckets)
            for pass_filter in pass_filters
        )
        spans = reduce(
            DataFrame.union,
            [stack.enter_context(staged_briefly(result)) for result in pass_results],
        )
        return staged(
            spans.groupBy(*KEY_COLUMNS).agg(F.collect_set("span").alias("spans"))
        )


def _in_pass(anchors: np.ndarray, sweep: int, sweeps: int, buckets: int) -> np.ndarray:
    """Return a mask of the anchors in this pass. An anchor's lowest digit is its bucket, and the next its pass."""
    return anchors // buckets % sweeps == sweep


def _run_pass(
    texts: DataFrame,
    window: int,
    share: AnchorPredicate,
    crowded: np.ndarray,
    buckets: int,
) -> DataFrame:
    """Return the spans of all duplicate windows whose anchor satisfies the ``share`` predicate."""
    first_width, *remaining_widths = _plan_bucket_widths(buckets)
    partition_fn = with_arrow_memory_release(
        _partition_runs,
        window=window,
        share=share,
        crowded=crowded,
        buckets=buckets,
        reach=first_width,
    )
    payloads = texts.mapInArrow(partition_fn, _SHUFFLE_SCHEMA)
    for width in remaining_widths:
        repartition_fn = with_arrow_memory_release(
            _repartition_payloads, buckets=buckets, reach=width
        )
        payloads = payloads.repartitionById(buckets, "bucket").mapInArrow(
            repartition_fn, _SHUFFLE_SCHEMA
        )
    return payloads.repartitionById(buckets, "bucket").mapInArrow(
        with_arrow_memory_release(_find_bucket_duplicates, window=window), _SPAN_SCHEMA
    )


def _plan_bucket_widths(buckets: int) -> list[int]:
    """Return the number of adjacent buckets per payload for each shuffle stage, ending with 1.

    Partitioning directly into millions of buckets would leave one run per payload, which compresses poorly.
    A very large corpus is therefore partitioned by the leading digits of the bucket number first.
    """
    num_stages = next(count for count in range(1, 64) if _MAX_FAN_OUT**count >= buckets)
    fan_out = math.ceil(buckets ** (1 / num_stages))
    return [fan_out**remaining for remaining in reversed(range(num_stages))]


def _extract_anchored_runs(
    texts: Iterable[pa.RecordBatch], window: int, share: AnchorPredicate | None = None
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs. Quarter-window anchors are long enough to be mostly unique but still give long runs."""
    for batch in texts:
        if batch.num_rows:
            yield from split_into_runs(
                batch, window, max(1, window // 4 // DIGIT_BYTES) * DIGIT_BYTES, share
            )


def _crowded_anchors(texts: DataFrame, window: int, bucket_windows: int) -> np.ndarray:
    """Find hot anchors, which would fill at least half a bucket, by sampling windows across the corpus.

    This only mitigates skew. An undetected hot anchor is still sorted correctly, in a single bucket.
    """

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _coalesce_batches(_extract_anchored_runs(batches, window)):
            order_ids, digests, starts = (
                runs[name].to_numpy() for name in (*KEY_COLUMNS, "start")
            )
            window_counts = pc.binary_length(runs["bytes"]).to_numpy() - window + 1
            draws = uniform_draws(digests + (order_ids << 32) + starts, 0)
            sample_counts = (
                window_counts * _SAMPLES_PER_BUCKET / bucket_windows + draws
            ).astype(np.int64)
            yield pa.record_batch(
                {"anchor": runs["anchor"], "probes": sample_counts}
            ).filter(sample_counts > 0)

    samples = texts.mapInArrow(
        with_arrow_memory_release(sample_anchors), "anchor bigint, probes bigint"
    )
    anchor_counts = samples.groupBy("anchor").agg(F.sum("probes").alias("n"))
    hot_anchors = (
        anchor_counts.filter(F.col("n") >= _SAMPLES_PER_BUCKET / 2)
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy()


def _partition_runs(
    texts: Iterator[pa.RecordBatch],
    window: int,
    share: AnchorPredicate,
    crowded: np.ndarray,
    buckets: int,
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate runs and partition them by anchor. Windows with a hot anchor are rekeyed by their full hash."""
    for runs in _coalesce_batches(_extract_anchored_runs(texts, window, share)):
        runs, spans = deduplicate_runs(runs)
        is_hot = np.isin(runs["anchor"].to_numpy(), crowded)
        rekeyed_runs = (
            split_into_runs(runs.filter(is_hot), window, window) if is_hot.any() else []
        )
        for rows in chain(
            [spans], _coalesce_batches(chain([runs.filter(~is_hot)], rekeyed_runs))
        ):
            yield from _serialize_payloads(rows, buckets, reach)


def _repartition_payloads(
    parcels: Iterator[pa.RecordBatch], buckets: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Repartition payloads into narrower bucket ranges."""
    for batch in _coalesce_batches(parcels):
        deserialized = list(_deserialize_payloads([batch]))
        for is_span in (True, False):
            for rows in _coalesce_batches(
                rows for rows in deserialized if _is_span_batch(rows) == is_span
            ):
                yield from _serialize_payloads(rows, buckets, reach)


def _find_bucket_duplicates(
    parcels: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a bucket. Runs are deduplicated incrementally to limit memory usage."""
    buffer = []
    buffered_bytes = 0
    max_bytes = 2 * _POOLED_BYTES
    for rows in _deserialize_payloads(parcels):
        if _is_span_batch(rows):
            yield rows
            continue
        buffer.append(rows)
        buffered_bytes += rows.nbytes
        if buffered_bytes > max_bytes:
            runs, spans = deduplicate_runs(pa.concat_batches(buffer))
            buffer = [runs]
            buffered_bytes = runs.nbytes
            max_bytes = max(max_bytes, 2 * runs.nbytes)
            yield spans
    if buffer:
        runs = pa.concat_batches(buffer)
        buffer.clear()
        runs, spans = deduplicate_runs(runs)
        yield spans
        yield from find_duplicate_spans(runs, window)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``_POOLED_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _POOLED_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_payloads(
    rows: pa.RecordBatch, buckets: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Serialize one compressed Arrow stream per range of ``reach`` buckets, routed to any bucket in that range.

    This halves the shuffle size compared with plain rows. Spans are final, so they can go to any bucket.
    """
    if not rows.num_rows:
        return
    keys = (
        rows["span"].to_numpy() + rows["digest"].to_numpy()
        if _is_span_batch(rows)
        else rows["anchor"].to_numpy()
    )
    if reach == 1 and not _is_span_batch(rows):
        # 32-bit anchors are enough within a bucket, because the radix sort resolves collisions.
        rows = rows.drop_columns("anchor").append_column(
            "anchor", pa.array((keys // buckets).astype(np.uint32))
        )
    range_starts = (keys % buckets // reach * reach).astype(np.int32)
    order = np.argsort(range_starts, kind="stable")
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    target_buckets, payloads = [], []
    for row_indices in np.split(
        order, np.flatnonzero(group_start_mask(range_starts[order]))[1:]
    ):
        sink = pa.BufferOutputStream()
        first_bucket = int(range_starts[row_indices[0]])
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows.take(row_indices))
        payloads.append(sink.getvalue().to_pybytes())
        target_buckets.append(
            first_bucket
            + int(keys[row_indices[0]]) // buckets % min(reach, buckets - first_bucket)
        )
    yield pa.record_batch(
        {"bucket": pa.array(target_buckets, pa.int32()), "parcel": payloads}
    )


def _deserialize_payloads(
    parcels: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        for batch in parcels
        for payload in batch["parcel"]
    )


def _is_span_batch(rows: pa.RecordBatch) -> bool:
    return "span" in rows.schema.names


def _remove_spans(
    content: bytes | None, spans: list[int] | None
) -> tuple[bytes | None, list[tuple[int, int]]]:
    """Remove the packed spans from a text and return the remaining bytes and the merged removed ranges."""
    if not spans:
        return None, []
    starts, lengths = np.divmod(np.sort(spans), 2**32)
    ends = np.maximum.accumulate(starts + lengths)
    is_span_start = np.append(True, starts[1:] > ends[:-1])
    starts, ends = (
        starts[is_span_start].tolist(),
        ends[np.roll(is_span_start, -1)].tolist(),
    )
    kept_bytes = b"".join(
        content[start:end] for start, end in zip([0, *ends], [*starts, len(content)])
    )
    return kept_bytes, list(zip(starts, ends))
