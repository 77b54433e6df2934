import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from tillsight.operators import joins


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("rows", "width", "is_small"), [(10, 5, 1), (2, 300, 1), (11, 5, 0), (10, 300, 0)]
)
def test_broadcast_respects_row_and_byte_limits(
    spark, monkeypatch, rows, width, is_small
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 1_000)
    lookup_df = spark.range(rows).withColumn("note", F.repeat(F.lit("x"), width))
    joined_df = spark.range(20).join(
        joins.broadcast_if_small(lookup_df, max_rows=10), "id"
    )
    assert (
        "Broadcast" in get_executed_plan(joined_df)
    ) == is_small and joined_df.count() == rows


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_is_spread_across_partitions_when_table_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 3)
    skewed_df = spark.range(1_000).withColumn(
        "key", F.when(F.col("id") < 10, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), (F.col("id") + 100).alias("value")
    )
    joined_rows = (
        joins.skew_safe_join(skewed_df, lookup_df, ["key"], ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.value for row in sorted(joined_rows, key=lambda row: row.id)] == [
        *range(100, 105),
        *[None] * 5,
        *[100] * 990,
    ]
    assert len({row.task for row in joined_rows if row.key == 0}) >= 4


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("words", "most_passed"), [(2**19, 52), (1, 1_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", words)
    df = spark.range(1_000).withColumn("key", F.nullif("id", F.lit(0)))
    keys_df = df.filter("id < 50").select(F.col("key").cast("int"))
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()]
        for split_df in joins.split_by_bloom_filter(df, keys_df)
    )
    assert set(range(50)) <= set(candidate_ids) and len(candidate_ids) <= most_passed
    assert sorted(candidate_ids + rejected_ids) == list(range(1_000))
