"""Train/test splitting, stratified folds, and oversampling of the minority churn class.

Every random choice is a hash of the seed and the row key, so results do not depend on row
order, partitioning or task retries.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_FEATURES, SEED
from tillsight.models.neighbours import nearest_neighbours
from tillsight.models.passes import choose_num_partitions
from tillsight.operators.ranking import with_position

TRAIN_FRACTION = 0.8
NUM_FOLDS = 5
NUM_NEIGHBOURS = 5


def with_split(
    customers: DataFrame,
    train_share: float = TRAIN_FRACTION,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``row_no`` and ``split``, labelling the first ``train_share`` of customers (rounded down) as 'train'.

    Customers are sorted by ``order_by`` and then by ``customer_id`` as a string. Order by
    ``first_purchase`` for a time-based split.
    """
    numbered = with_position(customers, [*order_by, "customer_id"])
    is_training = F.col("position") <= F.col("total") * Decimal(str(train_share))
    split = F.when(is_training, "train").otherwise("test")
    return numbered.select(
        *customers.columns, F.col("position").alias("row_no"), split.alias("split")
    )


def training_rows(customers: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_split` labels 'train'."""
    return customers.filter(F.col("split") == "train")


def held_out_rows(customers: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_split` labels 'test'."""
    return customers.filter(F.col("split") == "test")


def with_folds(
    df: DataFrame,
    key: Sequence[str] = ("customer_id",),
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``fold`` by shuffled round-robin. Fold sizes differ by at most 1, overall and per class."""
    shuffled = with_position(df, ["churn", F.xxhash64(F.lit(seed), *key), *key])
    return shuffled.select(
        *df.columns, ((F.col("position") - 1) % num_folds).cast("int").alias("fold")
    )


def count_by_class(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for churn 0 and churn 1."""
    return tuple(
        df.agg(*[F.count_if(F.col("churn") == label) for label in (0, 1)]).first()
    )


def class_balance(customers: DataFrame) -> DataFrame:
    """Count each class's training rows, test rows, rows added by :func:`oversample`, and rows after balancing."""

    def count_rows(label: int, split: str) -> Column:
        return F.count_if((F.col("churn") == label) & (F.col("split") == split))

    def summarize_class(label: int) -> Column:
        class_count = count_rows(label, "train")
        other_count = count_rows(1 - label, "train")
        added_count = F.when(
            (class_count > 0) & (other_count > class_count), other_count - class_count
        ).otherwise(0)
        return F.struct(
            F.lit(label).alias("churn"),
            class_count.alias("train_rows"),
            count_rows(label, "test").alias("test_rows"),
            added_count.alias("added_rows"),
            (class_count + added_count).alias("balanced_rows"),
        )

    return customers.agg(
        F.array(summarize_class(0), summarize_class(1)).alias("classes")
    ).select(F.inline_outer("classes"))


def minority_neighbours(
    train_df: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Find the exact nearest neighbours within the minority class (class 1 on a tie)."""
    return nearest_neighbours(
        _filter_minority_class(train_df, count_by_class(train_df)),
        features,
        num_neighbours,
    )


def oversample(
    train_df: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    num_neighbours: int = NUM_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Oversample the minority class to the size of the majority class with SMOTE (Chawla et al., 2002).

    Original rows have ``copy_no`` 0. A synthetic row is interpolated by the fraction ``mix`` from its customer to
    ``neighbour_id``, one of their nearest same-class neighbours. Customers are sampled round-robin in shuffled order.
    """
    originals = train_df.select(
        "customer_id",
        F.lit(0).alias("copy_no"),
        F.lit(None).cast("string").alias("neighbour_id"),
        F.lit(None).cast("double").alias("mix"),
        *features,
        "churn",
    )
    class_counts = count_by_class(train_df)
    num_minority = min(class_counts)
    num_synthetic = max(class_counts) - min(class_counts)
    if not num_minority or not num_synthetic:
        return originals

    def seeded_hash(salt: str, *key_columns: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(salt), *key_columns), 11
        )

    spark = train_df.sparkSession
    minority = _filter_minority_class(train_df, class_counts).select(
        "customer_id", *features, "churn"
    )
    if num_minority > 1:
        neighbours = nearest_neighbours(minority, features, num_neighbours)
    else:
        neighbours = minority.select(
            "customer_id",
            F.lit(1).alias("place"),
            F.col("customer_id").alias("neighbour_id"),
        )
    sample_indices = spark.range(
        num_synthetic, numPartitions=choose_num_partitions(spark, num_synthetic)
    ).selectExpr(
        f"id % {num_minority} + 1 AS position",
        f"CAST(id DIV {num_minority} + 1 AS INT) AS copy_no",
    )
    random_columns = {
        "place": seeded_hash("place", "customer_id", "copy_no")
        % max(1, min(num_neighbours, num_minority - 1))
        + 1,
        "mix": seeded_hash("mix", "customer_id", "copy_no") / 2**53,
    }
    neighbour_features = minority.select(
        F.col("customer_id").alias("neighbour_id"), F.struct(*features).alias("target")
    )
    synthetic = (
        with_position(minority, [seeded_hash("turn", "customer_id"), "customer_id"])
        .join(sample_indices, "position")
        .withColumns(random_columns)
        .join(neighbours, ["customer_id", "place"])
        .join(neighbour_features, "neighbour_id")
        .withColumns(
            {
                name: F.expr(f"`{name}` + mix * (target.`{name}` - `{name}`)")
                for name in features
            }
        )
    )
    return originals.unionByName(synthetic.select(*originals.columns))


def _filter_minority_class(
    train_df: DataFrame, class_counts: tuple[int, int]
) -> DataFrame:
    return train_df.filter(F.col("churn") == int(class_counts[1] <= class_counts[0]))
