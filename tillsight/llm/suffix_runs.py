"""Task-local steps of suffix deduplication: splitting texts into runs and radix-sorting them.

A *window* is a suffix truncated to the match length. Its *anchor* is its minimizer (the substring with the
smallest hash), so equal windows have the same anchor at the same offset. Adjacent windows usually share an
anchor and are stored together as a *run*: ``KEY_COLUMNS`` and ``start`` locate its ``bytes`` in the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.documents import KEY_COLUMNS
from tillsight.llm.tasks import (
    chunk_ranges_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
    group_start_mask,
)

DIGIT_BYTES = 8

# Windows are processed in chunks that fit in the CPU cache.
_CHUNK_WINDOWS = 2**16
_POSITION_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

AnchorPredicate = Callable[[np.ndarray], np.ndarray]


def split_into_runs(
    texts: pa.RecordBatch,
    window: int,
    anchor_bytes: int,
    anchor_filter: AnchorPredicate | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split texts, given in the run layout, into runs with an ``anchor`` and its offset, ``anchor_at``.

    If ``anchor_filter`` is given, only the runs whose anchor satisfies it are materialized.
    """
    data, offsets = to_bytes_and_offsets(texts["bytes"])
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + _CHUNK_WINDOWS + window - 1]
        anchors = _compute_anchors(chunk, window, anchor_bytes)
        is_run_start = group_start_mask(anchors)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_offsets = np.append(np.flatnonzero(is_run_start), len(anchors))
        rows = np.searchsorted(offsets, chunk_start + run_offsets[:-1], "right") - 1
        keep_mask = chunk_start + run_offsets[:-1] + window <= offsets[rows + 1]
        if anchor_filter:
            keep_mask &= anchor_filter(anchors[run_offsets[:-1]] >> _POSITION_BITS)
        rows, starts, ends = (
            rows[keep_mask],
            run_offsets[:-1][keep_mask],
            run_offsets[1:][keep_mask] + window - 1,
        )
        content = chunk.tobytes()
        yield pa.record_batch(
            {
                **{name: texts[name].take(rows) for name in KEY_COLUMNS},
                "start": (
                    texts["start"].to_numpy()[rows]
                    + chunk_start
                    + starts
                    - offsets[rows]
                ).astype(np.int32),
                "anchor": (anchors[starts] >> _POSITION_BITS).astype(np.int64),
                "anchor_at": (
                    (anchors[starts] % 2**_POSITION_BITS).astype(np.int64) - starts
                ).astype(np.uint16),
                "bytes": pa.array(
                    [
                        content[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
            }
        )


def deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest occurrence of each distinct run, and the full spans of its later duplicates."""
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    keep_mask = np.bincount(content_ids)[content_ids] == 1
    rows = np.flatnonzero(~keep_mask)
    positions = _corpus_positions(runs.select([*KEY_COLUMNS, "start"]).take(rows))
    order = np.lexsort((positions, content_ids[rows]))
    rows, is_group_start = rows[order], group_start_mask(content_ids[rows][order])
    keep_mask[rows[is_group_start]] = True
    duplicate_rows = rows[_is_later_occurrence(positions[order], is_group_start)]
    return runs.filter(keep_mask), _to_document_spans(
        runs,
        duplicate_rows,
        0,
        pc.binary_length(runs["bytes"]).to_numpy()[duplicate_rows],
    )


def find_duplicate_spans(runs: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that duplicate an earlier one. ``runs`` must include all runs for each anchor.

    The anchor is the leading digit of the sort, so runs with a unique anchor are dropped up front.
    """
    anchors = runs["anchor"].to_numpy()
    order = np.argsort(anchors)
    order, is_group_start = _drop_singletons(order, group_start_mask(anchors[order]))
    window_offsets = lengths_to_offsets(
        pc.binary_length(runs["bytes"]).to_numpy()[order] - window + 1
    )
    group_offsets = np.append(np.flatnonzero(is_group_start), len(order))
    for start, end in chunk_ranges_by_size(
        window_offsets[group_offsets], _CHUNK_WINDOWS
    ):
        yield _find_duplicates_in_runs(
            runs.take(order[group_offsets[start] : group_offsets[end]]), window
        )


def radix_sort_suffixes(
    data: np.ndarray, starts: np.ndarray, leading_digits: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes at ``starts`` by ``leading_digits`` and then by their first ``depth`` bytes.

    Each step sorts the groups that are still tied by their next eight bytes, most significant first,
    and drops suffixes that become unique. Returns the sorted start offsets that remain tied at full
    depth, and a mask of group starts. These groups are exactly the duplicate windows.
    """
    order = np.argsort(leading_digits)
    starts, is_group_start = _drop_singletons(
        starts[order], group_start_mask(leading_digits[order])
    )
    for offset in _digit_offsets(depth):
        digits = _digit_view(data[offset:])[starts]
        is_mismatch = group_start_mask(digits) & ~is_group_start
        if is_mismatch.any():
            group_ids = np.cumsum(is_group_start)
            needs_split = np.zeros(group_ids[-1] + 1, bool)
            needs_split[group_ids[is_mismatch]] = True
            split_indices = np.flatnonzero(needs_split[group_ids])
            sorted_indices = split_indices[
                np.lexsort((digits[split_indices].byteswap(), group_ids[split_indices]))
            ]
            starts[split_indices] = starts[sorted_indices]
            is_group_start[split_indices] |= group_start_mask(digits[sorted_indices])
            starts, is_group_start = _drop_singletons(starts, is_group_start)
    return starts, is_group_start


def _find_duplicates_in_runs(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = to_bytes_and_offsets(runs["bytes"])
    run_lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(run_lengths)), run_lengths - window + 1)
    starts = np.arange(len(rows)) + rows * (window - 1)
    anchor_keys = (
        runs["anchor"].to_numpy().astype(np.int64) * window
        + runs["anchor_at"].to_numpy()
        + offsets[:-1]
    )
    tied_starts, is_group_start = radix_sort_suffixes(
        data, starts, anchor_keys[rows] - starts, window
    )
    byte_to_row = np.repeat(np.arange(len(run_lengths), dtype=np.int32), run_lengths)
    duplicate_starts = np.sort(
        tied_starts[
            _is_later_occurrence(
                (_corpus_positions(runs) - offsets[:-1])[byte_to_row[tied_starts]]
                + tied_starts,
                is_group_start,
            )
        ]
    )
    # Merge windows with consecutive start offsets into a single span.
    is_span_start = group_start_mask(
        duplicate_starts - np.arange(len(duplicate_starts))
    )
    first_starts = duplicate_starts[is_span_start]
    last_starts = duplicate_starts[np.roll(is_span_start, -1)]
    rows = byte_to_row[first_starts]
    return _to_document_spans(
        runs, rows, first_starts - offsets[rows], last_starts + window - offsets[rows]
    )


def _digit_offsets(length: int) -> list[int]:
    """Return the byte offset of each radix digit in a string. The last digit may overlap the previous one."""
    return [*range(0, length - DIGIT_BYTES, DIGIT_BYTES), length - DIGIT_BYTES]


def _digit_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, "<u8", data, strides=(1,))


def _compute_anchors(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's minimum substring hash, with its leftmost position packed into the low bits."""
    digits = _digit_view(data).copy()
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in _digit_offsets(anchor_bytes):
        hashes ^= hashes >> 29
        hashes += digits[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_covered = 1
    num_candidates = window - anchor_bytes + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered = num_covered + step
    return minimizers


def _corpus_positions(runs: pa.RecordBatch) -> np.ndarray:
    """Return sort keys that put runs in corpus order and increase by one per byte within a document."""
    order_ids, digests = (runs[name].to_numpy() for name in KEY_COLUMNS)
    order = np.lexsort((digests, order_ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        group_start_mask(order_ids[order]) | group_start_mask(digests[order])
    )
    return ranks << 32 | runs["start"].to_numpy()


def _is_later_occurrence(
    positions: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions that come after the earliest one in their group."""
    return (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _drop_singletons(
    values: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return values[keep_mask], is_group_start[keep_mask]


def _to_document_spans(
    runs: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert run-relative byte ranges to document-relative spans. Each ``span`` packs a start and a length."""
    run_starts = runs["start"].to_numpy()[rows].astype(np.int64)
    return (
        runs.select(KEY_COLUMNS)
        .take(rows)
        .append_column("span", pa.array((run_starts + starts) << 32 | ends - starts))
    )
