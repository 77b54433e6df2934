"""Detect full and partial benchmark contamination in documents using approximate string matching.

The search patterns are each full item and its passages, which are sliding windows of ``PASSAGE_WORDS`` words.
A pattern with an error budget of k edits is split into k + 1 segments, so any match contains at least one
segment exactly. An Aho-Corasick automaton finds exact segment matches, and Myers' bit-parallel edit distance
verifies the surrounding text. Hierarchical verification doubles the window at each step (Navarro and
Baeza-Yates, 1999), so rejecting a false positive costs about as much as verifying two segments.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.documents import KEY_COLUMNS, unwrap_rows, sanitize_text, wrap_rows
from tillsight.llm.staging import staged
from tillsight.llm.tasks import batched_udf, broadcast_worker_singleton
from tillsight.operators.joins import broadcast_if_small

ERROR_PERCENT = 10
PASSAGE_WORDS = 13
BLOCK_CHARS = 4_000_000

BenchmarkItem = tuple[int | None, str]

_LEAKS_TYPE = "array<struct<item_id:bigint,distance:int>>"


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and minimum edit ``distance`` of each benchmark item found.

    Case and whitespace are normalized. An item leaks if the text matches the full item, or any
    ``PASSAGE_WORDS`` consecutive words of it, within ``error_percent`` of that length in character edits,
    rounded down. ``distance`` always refers to the full item, so it exceeds the item's error budget for
    partial leaks. Null and blank items never match, duplicate items are reported once, and null or
    empty text has no leaks.

    The benchmark is broadcast in blocks of about ``block_chars`` pattern characters, and each block
    requires one scan of ``docs``.
    """
    return unwrap_rows(
        _scan_for_leaks(docs, benchmark, error_percent, block_chars),
        {"leaks": F.col("leaks")},
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the documents in which :func:`with_leaks` finds a leak, leaving other rows unchanged."""
    return unwrap_rows(
        _scan_for_leaks(docs, benchmark, error_percent, block_chars).filter(
            F.size("leaks") == 0
        ),
        {},
    )


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text`` (Myers, 1999).

    ``v_pos`` and ``v_neg`` encode vertical deltas: bit i is set if row i of the current edit matrix column
    is one more or one less than the row above. Python's arbitrary-precision integers allow any pattern length.
    """
    char_masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        if h_pos & last_row_mask:
            distance += 1
        elif h_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos & full_mask
    return min_distance


class _BenchmarkMatcher:
    """Approximate matcher that indexes the pattern segments of one block of normalized benchmark items."""

    def __init__(self, items: Sequence[BenchmarkItem], error_percent: int):
        self.items = items
        items_by_pattern = defaultdict(list)
        for idx, (_, text) in enumerate(items):
            for pattern in _extract_patterns(text):
                items_by_pattern[pattern].append(idx)
        self.patterns = list(items_by_pattern)
        self.sources = list(items_by_pattern.values())
        self.cuts, self.halves = [], []
        postings_by_segment = defaultdict(list)
        for idx, text in enumerate(self.patterns):
            num_halves = 2 * (len(text) * error_percent // 100 + 1)
            bounds = [len(text) * i // num_halves for i in range(num_halves + 1)]
            self.cuts.append(bounds[::2])
            self.halves.append([text[start:end] for start, end in pairwise(bounds)])
            for segment_idx, (start, end) in enumerate(pairwise(self.cuts[-1])):
                sibling_halves = self.halves[-1][
                    2 * (segment_idx ^ 1) : 2 * (segment_idx ^ 1) + 2
                ] or ["", ""]
                postings_by_segment[text[start:end]].append(
                    (idx, segment_idx, end, *sibling_halves)
                )
        self.automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            self.automaton.add_word(segment, (len(segment), postings))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> list[tuple[int | None, int]]:
        """Return the ID and minimum full-item edit distance of each item with a match in the normalized text."""
        matches = self._occurrences(text)
        distances = {self.patterns[idx]: distance for idx, distance in matches.items()}
        leaked = {
            self.items[item_idx] for idx in matches for item_idx in self.sources[idx]
        }
        return [
            (
                item_id,
                (
                    distances[item]
                    if item in distances
                    else min_substring_distance(item, text)
                ),
            )
            for item_id, item in leaked
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (pattern index, segment index, estimated pattern start) for each candidate segment match.

        Segments are first verified in pairs with one edit allowed, so half of the sibling must match exactly nearby.
        """
        for match_end, (length, postings) in self.automaton.iter(text):
            window = text[max(0, match_end - 2 * length - 1) : match_end + length + 3]
            for pattern_idx, segment_idx, end, first_half, second_half in postings:
                if first_half in window or second_half in window:
                    yield pattern_idx, segment_idx, match_end + 1 - end

    def _occurrences(self, text: str) -> dict[int, int]:
        """Map the index of each pattern that matches within its error budget to its minimum edit distance.

        If a group of g segments has fewer than g errors, one of its halves also has fewer errors than
        segments, recursively down to an exact match. Bottom-up verification therefore has no false negatives.
        An edit affects at most one half-segment, so counting missing halves filters out most false positives.
        """
        candidates = set(self._hits(text))
        min_distances: dict[int, int] = {}
        width = 1
        while candidates:
            width *= 2
            parents, candidates = {
                (idx, group // 2, offset) for idx, group, offset in candidates
            }, set()
            for idx, group, offset in parents:
                pattern = self.patterns[idx]
                bounds = self.cuts[idx][group * width : (group + 1) * width + 1]
                start = bounds[0]
                end = bounds[-1]
                max_edits = len(bounds) - 2
                subpattern, window = (
                    pattern[start:end],
                    text[max(0, offset + start - max_edits) : offset + end + max_edits],
                )
                halves = self.halves[idx][2 * group * width : 2 * (group + 1) * width]
                if len([half for half in halves if half not in window]) > max_edits:
                    continue
                distance = (
                    0
                    if subpattern in window
                    else min_substring_distance(subpattern, window)
                )
                if distance > max_edits:
                    continue
                if len(subpattern) == len(pattern):
                    min_distances[idx] = min(
                        distance, min_distances.get(idx, max_edits)
                    )
                else:
                    candidates.add((idx, group, offset))
        return min_distances


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _extract_patterns(item: str) -> set[str]:
    words = item.split()
    starts = range(len(words) - PASSAGE_WORDS + 1)
    return {item, *(" ".join(words[start : start + PASSAGE_WORDS]) for start in starts)}


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, block_chars: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    wrapped, empty_leaks = wrap_rows(docs), F.array().cast(_LEAKS_TYPE)
    leak_cols = (
        _build_leaks_column(docs.sparkSession, block, error_percent)
        for block in _blocks(benchmark, block_chars)
    )
    leaks = next(leak_cols, empty_leaks)
    if extra_dfs := [
        staged(wrapped.select(*KEY_COLUMNS, F.explode(col).alias("leak")))
        for col in leak_cols
    ]:
        leaks_by_doc = (
            reduce(DataFrame.union, extra_dfs)
            .groupBy(*KEY_COLUMNS)
            .agg(F.collect_set("leak").alias("further"))
        )
        wrapped = wrapped.join(broadcast_if_small(leaks_by_doc), KEY_COLUMNS, "left")
        leaks = F.concat(leaks, F.coalesce("further", empty_leaks))
    return wrapped.withColumn("leaks", F.sort_array(F.array_distinct(leaks)))


def _build_leaks_column(
    spark: SparkSession, items: Sequence[BenchmarkItem], error_percent: int
) -> Column:
    get_matcher = broadcast_worker_singleton(
        spark, _BenchmarkMatcher, items, error_percent
    )
    return batched_udf(
        lambda text: get_matcher().leaks(_normalize_text(text)), _LEAKS_TYPE
    )(sanitize_text("row.text"))


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[BenchmarkItem]]:
    block, num_chars = [], 0
    for item_id, text in (
        benchmark.select(F.col("item_id").cast("bigint"), sanitize_text())
        .distinct()
        .toLocalIterator()
    ):
        if text := _normalize_text(text):
            block.append((item_id, text))
            num_chars += sum(map(len, _extract_patterns(text)))
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block
