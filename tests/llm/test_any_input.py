"""Check that every operator handles empty input and column names that collide with its internal columns."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, prose, table
from tillsight.llm import quality
from tillsight.llm.decontamination import with_leaks
from tillsight.llm.language_id import learn_profiles, with_language
from tillsight.llm.line_dedup import dedup_lines
from tillsight.llm.packing import pack_documents
from tillsight.llm.pii import replace_pii
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.suffix_dedup import remove_repeats
from tillsight.llm.token_files import read_token_files, write_token_files
from tillsight.llm.tokenizing import get_vocabulary_path
from tillsight.llm.toxicity import train_toxicity, with_toxicity
from tillsight.session import new_scratch_path

CONFLICTING_COLUMNS = "row order_id digest label start spans cut new lines kept verdict fingerprint ids part score a.b".split()


def labels(docs):
    return table(docs.sparkSession, "labels", [(1, 0, 1), (2, 1, 0)])


def judge_quality(docs):
    stats_df = quality.with_statistics(docs)
    return quality.with_quality_decision(
        stats_df, quality.learn_quality_rules(stats_df, labels(docs))
    )


def store_and_read(docs):
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, get_vocabulary_path())
    return read_token_files(docs.sparkSession, output_dir)


# Each operator and the conflicting columns it overwrites, or None if it does not pass input columns through.
OPERATORS = {
    "decontamination": (
        lambda docs: with_leaks(
            docs, table(docs.sparkSession, "benchmark", [(1, "absent")])
        ),
        [],
    ),
    "simhash": (near_duplicate_groups, None),
    "pii": (lambda docs: replace_pii(docs, b"made up for the test"), []),
    "lines": (dedup_lines, []),
    "language": (lambda docs: with_language(docs, learn_profiles(docs)), ["score"]),
    "suffixes": (remove_repeats, []),
    "toxicity": (
        lambda docs: with_toxicity(docs, train_toxicity(docs, labels(docs))),
        ["score"],
    ),
    "quality": (judge_quality, ["kept"]),
    "packing": (lambda docs: pack_documents(docs, get_vocabulary_path()), None),
    "tokens": (store_and_read, None),
}


@pytest.mark.parametrize(("operator", "replaced"), OPERATORS.values(), ids=OPERATORS)
def test_handles_conflicting_columns_invalid_utf8_and_empty_input(
    spark, operator, replaced
):
    # The third document deliberately contains invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 3L, CAST(X'6162FF20C3' AS string)")
    docs = documents(spark, [(1, prose(1, 30)), (2, prose(1, 30))]).union(
        invalid_utf8_df
    )
    docs = docs.withColumns(
        {"lang": F.lit("north"), "tags": F.create_map("doc_id", F.lit(1))}
    )
    docs = docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    result_df = operator(docs)
    assert sorted(row.doc_id for row in result_df.drop("text").collect()) == [1, 2, 3]
    if replaced is not None:
        assert result_df.columns[: len(docs.columns)] == docs.columns
        passthrough_df = result_df.select(
            *[f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced]
        )
        assert (
            sort_rows(passthrough_df.collect())
            == [("mine",) * len(passthrough_df.columns)] * 3
        )
    empty_df = operator(docs.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
