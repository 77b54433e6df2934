import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_by_key, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    edit_distance,
    apply_random_edits,
    sort_rows,
    prose,
    stored,
    table,
)
from tillsight.llm.decontamination import (
    decontaminate,
    min_substring_distance,
    with_leaks,
)
from tillsight.llm.queries import benchmark_leaks


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize(("error_percent", "block_chars"), [(10, 10**6), (25, 120)])
def test_detected_leaks_match_brute_force(spark, error_percent, block_chars):
    rng = random.Random(error_percent)
    items = ["".join(rng.choices("abc", k=size)) for size in (7, 20, 33, 48, 71)]
    texts = [
        "".join(rng.choices("abc", k=n_edits % 2 * 15))
        + apply_random_edits(item, n_edits, rng, "abc")
        + "ab" * (n_edits % 3)
        for item in items[1:]
        for n_edits in range(16)
    ]
    benchmark_df = table(spark, "benchmark", enumerate(items))
    result_df = with_leaks(
        documents(spark, enumerate(texts)), benchmark_df, error_percent, block_chars
    )
    for row in result_df.collect():
        distances = [
            (item_id, edit_distance(item, row.text, anywhere=True))
            for item_id, item in enumerate(items)
        ]
        expected = [
            (item_id, n_edits)
            for item_id, n_edits in distances
            if 100 * n_edits <= len(items[item_id]) * error_percent
        ]
        assert list(map(tuple, row.leaks)) == expected


def test_any_13_word_overlap_is_flagged_with_full_item_distance(spark):
    item = prose(78, 45)
    words = item.split()
    passages = [" ".join(words[start : start + 13]) for start in range(33)]
    docs = documents(spark, enumerate([*passages, " ".join(words[5:13])]))
    for row in with_leaks(docs, table(spark, "benchmark", [(1, item)])).collect():
        assert list(map(tuple, row.leaks)) == (
            [(1, len(item) - len(row.text))] if row.text in passages else []
        )


@pytest.mark.parametrize("block_chars", [10**6, 120])
def test_fuzzy_passage_leaks_match_brute_force(spark, block_chars):
    rng = random.Random(0)
    words = prose(79, 24).split()
    items = [words[:18], words[4:]]
    texts = [
        apply_random_edits(" ".join(words[n_edits % 12 :][:13]), n_edits, rng)
        for n_edits in range(20)
    ]
    benchmark_df = table(spark, "benchmark", enumerate(map(" ".join, items)))
    rows = with_leaks(
        documents(spark, enumerate(texts)), benchmark_df, block_chars=block_chars
    ).collect()
    for row in rows:
        expected = []
        for item_id, item in enumerate(items):
            passages = (
                " ".join(item[start : start + 13]) for start in range(len(item) - 12)
            )
            if any(
                10 * edit_distance(passage, row.text, anywhere=True) <= len(passage)
                for passage in passages
            ):
                expected.append(
                    (item_id, edit_distance(" ".join(item), row.text, anywhere=True))
                )
        assert list(map(tuple, row.leaks)) == expected
    assert {len(row.leaks) for row in rows} == {0, 1, 2}


def test_ignores_case_and_whitespace_and_preserves_edge_case_rows(spark):
    item = prose(77, 20) + " Straße"
    benchmark_df = table(
        spark, "benchmark", [(1, item), (1, item), (None, item), (2, None), (3, " \n")]
    )
    contaminated_row = (7, EDGE_CASE_DOCS[-1][1] + item.upper().replace(" ", "\n  "))
    docs = documents(
        spark, [*EDGE_CASE_DOCS, contaminated_row, (8, item[: len(item) // 2])]
    )
    flagged_rows = [
        row for row in with_leaks(docs, benchmark_df).collect() if row.leaks
    ]
    assert [(row.doc_id, list(map(tuple, row.leaks))) for row in flagged_rows] == [
        (7, [(None, 0), (1, 0)])
    ]
    clean_rows = [*EDGE_CASE_DOCS, (8, item[: len(item) // 2])]
    assert sort_rows(decontaminate(docs, benchmark_df).collect()) == sort_rows(
        clean_rows
    )
    assert decontaminate(docs, benchmark_df.limit(0)).count() == len(EDGE_CASE_DOCS) + 2


def test_stored_documents_are_flagged_without_a_shuffle(spark, data):
    result_df = benchmark_leaks(spark, data)
    rows_by_id = collect_by_key(result_df, "doc_id")
    items = stored(data, "benchmark")
    exact_match_ids = {
        doc["doc_id"]
        for doc in stored(data)
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert "Exchange" not in get_executed_plan(result_df)
