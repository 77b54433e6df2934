import hashlib
import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    place,
    prose,
    read_stored_texts,
)
from tillsight.llm import suffix_dedup
from tillsight.llm.queries import repeated_passages
from tillsight.llm.suffix_dedup import remove_repeats
from tillsight.llm.suffix_runs import split_into_runs, radix_sort_suffixes


def reference_suffix_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Deduplicate using a set of all seen windows. Return each row's ID, kept bytes and removed spans."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=place):
        content = (row[1] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[row] = (
            row[0],
            kept_bytes,
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
        )
    return [results[row] for row in rows]


def run_suffix_dedup(
    spark, rows: list[tuple], window: int, **options: int
) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), window, **options).collect()
    return [
        (row.doc_id, row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in result
    ]


@given(
    st.lists(
        st.sampled_from([b"a" * 7, b"ab", b"\xff", b"\0"]), min_size=30, max_size=60
    ),
    st.integers(8, 25),
)
def test_radix_sort_orders_and_groups_repeated_windows(parts, depth):
    content = b"".join(parts)
    windows = [
        content[start : start + depth] for start in range(len(content) - depth + 1)
    ]
    data = np.frombuffer(content, np.uint8)
    starts, is_first = radix_sort_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    assert [windows[start] for start in starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert [windows[start] for start in starts[is_first]] == sorted(
        {windows[start] for start in starts}
    )


def test_remove_repeats_matches_hand_computed_result(spark):
    rows = [
        (1, "0123456789"),
        (2, "abcd"),
        (3, "efgh-1234567-23456789!"),
        (4, "abcdefgh"),
        (5, "z" * 9),
        (6, None),
    ]
    texts = {
        row.doc_id: row.text
        for row in remove_repeats(documents(spark, rows), 8).collect()
    }
    assert texts == {
        1: "0123456789",
        2: "abcd",
        3: "efgh-1234567-!",
        4: "abcdefgh",
        5: "z",
        6: None,
    }


@pytest.mark.parametrize("window", [8, 21, 100])
def test_overlapping_periodic_and_edge_case_texts_match_reference(spark, window):
    rng = random.Random(window)
    passage = prose(50, 200, "east")
    rows = [
        (i, prose(200 + i, 9) + passage[rng.randrange(500) :][: i * 3])
        for i in range(60)
    ]
    rows += [(70, "ab " * 400), (71, "é" * 70_000), (72, "ba " * 90 + "ab " * 50)]
    rows += [*EDGE_CASE_DOCS, (2**41, EDGE_CASE_DOCS[-1][1][5:])]
    assert sort_rows(run_suffix_dedup(spark, rows, window)) == sort_rows(
        reference_suffix_dedup(rows, window)
    )


@pytest.mark.parametrize("sweeps", [1, 4])
def test_result_is_independent_of_pass_count(spark, sweeps):
    passage = prose(60, 300)
    rows = [(i, prose(300 + i, 20) + passage[i * 37 :][:600]) for i in range(30)]
    assert sort_rows(run_suffix_dedup(spark, rows, 100, sweeps=sweeps)) == sort_rows(
        reference_suffix_dedup(rows, 100)
    )


def test_each_run_belongs_to_one_pass_and_buckets_are_balanced():
    batch = pa.record_batch(
        {
            "order_id": [1],
            "digest": [0],
            "start": [0],
            "bytes": [prose(61, 60_000).encode()],
        }
    )

    def collect_runs(run_filter=None) -> pa.RecordBatch:
        return pa.concat_batches(list(split_into_runs(batch, 100, 24, run_filter)))

    runs_by_pass = [
        collect_runs(partial(suffix_dedup._in_pass, sweep=i, sweeps=3, buckets=6))
        for i in range(3)
    ]
    assert pa.concat_batches(runs_by_pass).sort_by("start").equals(collect_runs())
    bucket_sizes = np.array(
        [
            np.bincount(runs["anchor"].to_numpy() % 6, minlength=6)
            for runs in runs_by_pass
        ]
    )
    assert bucket_sizes.max() < 1.3 * bucket_sizes.min()


def test_splitting_skewed_anchors_does_not_change_result(spark, monkeypatch):
    skewed_anchors = []
    original_crowded_anchors = suffix_dedup._crowded_anchors

    def crowded_anchors_spy(*args):
        skewed_anchors.append(original_crowded_anchors(*args))
        return skewed_anchors[-1]

    monkeypatch.setattr(suffix_dedup, "_crowded_anchors", crowded_anchors_spy)
    phrase = prose(0, 40)[:88]
    rows = [(i, f"{i % 150:012}{phrase}{i % 7:012}"[::-1]) for i in range(600)]
    assert sort_rows(run_suffix_dedup(spark, rows, 100)) == sort_rows(
        reference_suffix_dedup(rows, 100)
    )
    assert len(skewed_anchors[0])


@pytest.mark.parametrize("fan_out", [3, 4096])
def test_stored_documents_match_reference(spark, tiny_data, monkeypatch, fan_out):
    # Low limits force tasks to flush their buffered runs repeatedly and repartition them in two shuffles.
    monkeypatch.setattr(suffix_dedup, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_dedup, "_POOLED_BYTES", 40_000)
    expected = [
        (
            doc_id,
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in reference_suffix_dedup(
            read_stored_texts(tiny_data), 100
        )
        for num_removed in [sum(end - start for start, end in spans)]
    ]
    assert sort_rows(repeated_passages(spark, tiny_data).collect()) == sort_rows(
        expected
    )
