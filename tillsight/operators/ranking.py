"""Exact ranks, running totals and lag values without shuffling a whole group to one task.

A standard window sorts each group in a single task. These operators instead range-partition the rows,
compute within each partition, and propagate one summary row per partition to the later ones.
Spark picks range bounds by sampling, so the partitions are checkpointed before they are read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import broadcast_if_small, null_safe_join
from tillsight.session import checkpoint, get_parallelism

SortOrder = Sequence[Column | str]


def with_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``position``, the 1-based global row number, and ``total``, the row count. ``order_by`` must have no ties."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, total = {}, 0
    for partition_id, min_row_id, row_count in sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets[partition_id] = total + 1 - min_row_id
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = F.col("_serial") + F.get(F.expr(f"array({offsets_sql})"), "_range")
    return partitioned.select(
        *df.columns,
        position.alias("position"),
        F.lit(total).cast("bigint").alias("total"),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each named amount.

    Both are grouped by ``group_cols``. ``order_by`` must have no ties within a group.
    """
    partitioned = _range_partition(df, group_cols, order_by)
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *group_cols,
            "_range",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"total_{name}") for name in amounts],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {
            f"_within_{name}": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
    )
    return null_safe_join(
        local_sums, broadcast_if_small(offsets), [*group_cols, "_range"]
    ).select(
        *df.columns,
        *[
            (F.col(f"_before_{name}") + F.col(f"_within_{name}")).alias(
                f"running_{name}"
            )
            for name in amounts
        ],
        *[f"total_{name}" for name in amounts],
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add ``previous``: the lag of the non-null column ``value_col`` within each group, null for the first row."""
    partitioned = _range_partition(df, group_cols, [order_by])
    boundary_values = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.max_by(value_col, order_by).alias("_last"))
        .select(
            *group_cols,
            "_range",
            F.lag("_last")
            .over(Window.partitionBy(*group_cols).orderBy("_range"))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_lags = partitioned.withColumn(
        "_within",
        F.lag(value_col).over(
            Window.partitionBy(*group_cols, "_range").orderBy(order_by)
        ),
    )
    joined = null_safe_join(
        local_lags, broadcast_if_small(boundary_values), [*group_cols, "_range"], "left"
    )
    return joined.select(
        *df.columns, F.coalesce("_within", "_carried").alias("previous")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with the row number in ``place``.

    Spark pushes the group limit below the shuffle only for small limits. For larger ones, the
    groups are salted and the limit is applied to each salt bucket first.
    """
    spark = df.sparkSession

    def select_top_n(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn("place", row_number).filter(F.col("place") <= top_n)

    if top_n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = select_top_n(
            df,
            *group_cols,
            F.pmod(F.xxhash64(*df.columns), F.lit(get_parallelism(spark))),
        )
    return select_top_n(df, *group_cols)


def deduplicate_by_precedence(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values per key, nulls lowest. Pre-aggregates before the shuffle."""
    other_cols = [column for column in df.columns if column not in (*key, *precedence)]
    deduplicated = df.groupBy(*key).agg(
        F.max(F.struct(*precedence, *other_cols)).alias("_winner")
    )
    return deduplicated.select(*key, "_winner.*").select(*df.columns)


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
