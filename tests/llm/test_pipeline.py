from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCS, prose, table
from tillsight.llm.__main__ import main
from tillsight.llm.staging import staged

BENCHMARK_ITEM = prose(900, 25)
LONG_LINE = prose(901, 2_500)
TEXTS = {
    1: f"{prose(11, 40)}\nAll rights kept, 2023",
    2: f"{prose(12, 40)}\nAll rights kept, 2024",
    3: f"{prose(11, 40)}\nAll rights kept, 2023",
    4: "1234 5678",
    5: f"{LONG_LINE} first ending",
    6: f"{LONG_LINE} other close",
    7: f"{prose(13, 30)} {BENCHMARK_ITEM[:40]}x{BENCHMARK_ITEM[41:]} {prose(14, 30)}",
    8: prose(15, 60, "south"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "south" if doc_id == 8 else "north", "web", len(text))
        for doc_id, text in TEXTS.items()
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in EDGE_CASE_DOCS
        if doc_id != 9006
    ]
    table(spark, "documents", rows).write.parquet(str(path / "documents.parquet"))
    table(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("row", "score", "n_lines_removed", "leaks", "stays")
        }
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = staged(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids.append(
            sorted((row.doc_id for row in dropped_df.collect()), key=str)
        )
    assert dropped_ids == [[4, 9001, 9002, 9003, None], [3, None], [6, 9004], [7]]
    assert docs.filter("doc_id = 2").first()[1:] == (
        prose(12, 40),
        "north",
        "web",
        len(prose(12, 40)),
        *["mine"] * 5,
    )


def test_pipeline_packs_retained_documents(spark, folder, token_ids):
    tokens_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert set(tokens_by_doc) == {1, 2, 5, 8, -5, 9004, 9005, 2**40, None}
    assert (tokens_by_doc[2], tokens_by_doc[5]) == (
        token_ids(prose(12, 40)),
        token_ids(TEXTS[5]),
    )


def test_drops_benchmark_leak_after_line_dedup_removes_its_middle_line(spark, tmp_path):
    item = "\n".join(prose(910 + line, 15) for line in range(3))
    texts = [f"{prose(20 + i, 40)} {item} {prose(30 + i, 40)}" for i in range(2)] + [
        prose(40, 60)
    ]
    docs = table(
        spark,
        "documents",
        [
            (doc_id, text, "north", "web", len(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "benchmark", [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {2}


def test_all_stages_handle_empty_input(spark, folder):
    docs = table(spark, "documents", [])
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, folder))
    assert docs.collect() == [] and "sequence_id" in docs.columns


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["benchmark_leaks", "--input", folder, "--output", str(tmp_path)])
    (leak,) = (
        spark.read.parquet(str(tmp_path / "benchmark_leaks"))
        .filter("contaminated")
        .collect()
    )
    assert leak == (7, True, 1, [1], 1)
