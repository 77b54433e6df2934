"""Exact and fuzzy line-level deduplication across the corpus.

Two lines within k edits become equal after deleting at most k characters from each (Bocek et al.,
2007). These deletion variants are hashed into join keys, and lines that share a key are verified by
edit distance. Two lossless steps reduce the number of variants: exact duplicates are collapsed first,
and lines that share none of their k + 1 segments with another line are pruned, as they cannot match.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    let,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tillsight.llm.staging import staged, staged_briefly
from tillsight.llm.tasks import (
    batched_udf,
    to_code_points,
    group_start_mask,
    split_batches_by_text_size,
)
from tillsight.operators.joins import broadcast_if_small

MAX_EDITS = 1
MIN_FUZZY_CHARS = 10

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_HASH_BASE, -1, 2**64)
_SLICE_BYTES = 2**18


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original count) and ``n_lines_removed``.

    Lines are split on ``\\n``. A line is removed if it is within Levenshtein distance ``max_edits`` of
    an earlier line in the same or an earlier document, even if that line is also removed. Lines shorter
    than ``min_fuzzy_chars`` require an exact match, since one edit can produce a different word. Blank
    lines are preserved, null text stays null and counts as zero lines, and a document whose lines are
    all removed is kept with empty text.

    A line of n characters has about n ** max_edits variants, so more than two edits is only practical for short lines.
    """
    if not 0 <= 2 * max_edits < min_fuzzy_chars:
        raise ValueError(
            "max_edits must be at least 0 and under half of min_fuzzy_chars"
        )
    lines = docs.select(*document_key(), _lines(sanitize_text()).alias("lines"))
    lines = lines.select(
        *KEY_COLUMNS, F.posexplode_outer("lines").alias("line_no", "text")
    ).filter(F.col("text").rlike(WORD_PATTERN))
    distinct_lines = lines.groupBy("text").agg(
        F.min(F.struct(*KEY_COLUMNS, "line_no")).alias("place")
    )
    with staged_briefly(distinct_lines) as first_occurrences:
        candidates = first_occurrences.filter(
            (F.length("text") >= min_fuzzy_chars) & F.lit(max_edits > 0)
        )
        near_duplicates = broadcast_if_small(
            staged(_find_near_duplicates(candidates, max_edits))
        )
        retained_lines = first_occurrences.select("place.*").join(
            near_duplicates, [*KEY_COLUMNS, "line_no"], "left_anti"
        )
        retained_lines = staged(
            retained_lines.groupBy(*KEY_COLUMNS).agg(
                F.collect_list("line_no").alias("kept")
            )
        )
    wrapped = wrap_rows(docs).join(retained_lines, KEY_COLUMNS, "left")
    wrapped = wrapped.select(
        "row", F.inline(F.array(let(_lines(F.col("row.text")), _rebuild_text)))
    )
    return unwrap_rows(
        wrapped, {name: F.col(name) for name in ("text", "n_lines", "n_lines_removed")}
    )


def hash_deletion_variants(codes: np.ndarray, max_deletions: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of all variants with up to ``max_deletions`` characters deleted."""
    if max_deletions > 1:
        variants = (
            np.delete(codes, i) for i in np.flatnonzero(group_start_mask(codes))
        )
        hashes = np.concatenate(
            [
                hash_deletion_variants(codes, 0),
                *(
                    hash_deletion_variants(variant, max_deletions - 1)
                    for variant in variants
                ),
            ]
        )
    else:
        powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
        prefix_hashes = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + 1) * powers, out=prefix_hashes[1:])
        # Deleting a character leaves the prefix terms unchanged and lowers each suffix term by one power.
        deletion_hashes = prefix_hashes[:-1] + (
            prefix_hashes[-1:] - prefix_hashes[1:]
        ) * np.uint64(_INVERSE_BASE)
        hashes = np.concatenate(
            [prefix_hashes[-1:], deletion_hashes[: max_deletions * len(codes)]]
        )
    hashes.sort()
    return hashes[group_start_mask(hashes)]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``, in time linear in the string length."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the document key and line number of each distinct line within ``max_edits`` of an earlier one.

    Lines that share a variant differ only in their deleted characters, so bucket size is bounded by
    line length and alphabet size, regardless of corpus size.
    """
    lines = lines.withColumn("line_id", F.xxhash64("text"))
    candidate_ids = broadcast_if_small(
        staged(_find_candidate_lines(lines, max_edits)), max_rows=500_000
    )
    lines = staged(lines.join(candidate_ids, "line_id", "left_semi"))

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(
            batches, _SLICE_BYTES >> 8 * max(0, max_edits - 1) or 1
        ):
            hashes = [
                hash_deletion_variants(to_code_points(text), max_edits)
                for text in batch["text"].to_pylist()
            ]
            line_ids = np.repeat(
                batch["line_id"].to_numpy(),
                [len(line_hashes) for line_hashes in hashes],
            )
            yield pa.record_batch(
                {"variant": np.concatenate(hashes).view(np.int64), "line_id": line_ids}
            )

    variants = lines.select("line_id", "text").mapInArrow(
        emit_variants, "variant bigint, line_id bigint"
    )
    shared_variants = variants.withColumn(
        "lines", F.count("*").over(Window.partitionBy("variant"))
    ).filter("lines > 1")
    members = F.sort_array(F.collect_set(F.struct("place", "text"))).alias("members")
    buckets = shared_variants.join(lines, "line_id").groupBy("variant").agg(members)
    return_type = f"array<{lines.schema['place'].dataType.simpleString()}>"
    verify_udf = batched_udf(
        partial(_find_bucket_duplicates, max_edits=max_edits), return_type
    )
    return buckets.select(F.inline(verify_udf("members"))).distinct()


def _find_bucket_duplicates(members: list[dict], max_edits: int) -> list[dict]:
    return [
        line["place"]
        for i, line in enumerate(members)
        if any(
            is_within_edit_distance(members[j]["text"], line["text"], max_edits)
            for j in range(i)
        )
    ]


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line_id`` of each line that shares a segment with another line.

    A line qualifies if its segment count exceeds the number of segments unique to it. Comparing
    counts avoids a join on the segment hash, which can be heavily skewed.
    """
    segments = staged(
        lines.select("line_id", _segment_hashes(max_edits).alias("pieces"))
    )
    by_segment = segments.select("line_id", F.explode("pieces").alias("piece")).groupBy(
        "piece"
    )
    unique_segments = by_segment.agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("lines")
    ).filter("lines = 1")
    count_deltas = segments.select("line_id", F.size("pieces").alias("shared")).union(
        unique_segments.select("line_id", F.lit(-1))
    )
    return (
        count_deltas.groupBy("line_id")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared > 0")
        .select("line_id")
    )


def _segment_hashes(max_edits: int) -> Column:
    """Hash the line's segments and the substrings that could match a shorter line's segments (Li et al., 2011)."""
    num_segments, hashes = max_edits + 1, []
    for length_diff in range(num_segments):
        length = F.length("text").cast("bigint") - length_diff
        for i in range(num_segments):
            start, end = (
                F.floor(length * boundary / num_segments).cast("int")
                for boundary in (i, i + 1)
            )
            segments_after = max_edits - i
            for shift in range(
                max(-i, length_diff - segments_after),
                min(i, length_diff + segments_after) + 1,
            ):
                hashes.append(
                    F.xxhash64(
                        length,
                        F.lit(i),
                        F.substr("text", start + shift + 1, end - start),
                    )
                )
    return F.array_distinct(F.array(*hashes))


def _rebuild_text(lines: Column) -> Column:
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
    )
    retained_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("kept", F.array()))
    )
    return F.struct(
        F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n").alias(
            "text"
        ),
        F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(
            F.array_size(lines) - F.array_size(retained_indices), F.lit(0)
        ).alias("n_lines_removed"),
    )
