"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import get_parallelism

_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_BYTES = 32 * 2**20
_SCREEN_WORDS = 2**19


def broadcast_if_small(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limits; otherwise return it unchanged for a shuffle join.

    Spark estimates an aggregate's size from its input, so it would shuffle the large side of the
    join before discovering that the aggregate is small enough to broadcast.
    """
    broadcast_df = _small_copy(df, max_rows)
    return df if broadcast_df is None else broadcast_df


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left or inner join potentially skewed ``rows`` to a lookup table with one row per ``key``.

    A small lookup table is broadcast. Otherwise the join key is salted with a hash of ``salt_cols``,
    and each lookup row is replicated only for the salts that occur. In that case ``rows`` is read twice.
    """
    if (broadcast_df := _small_copy(lookup, _MAX_BROADCAST_ROWS)) is not None:
        return rows.join(broadcast_df, list(key), how)
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*salt_cols), F.lit(get_parallelism(rows.sparkSession))),
    )
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {column: f"_right_{column}" for column in key}
    condition = [
        F.col(left_col).eqNullSafe(F.col(right_col))
        for left_col, right_col in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys``, without shuffling ``rows``.

    The columns of ``keys`` are hashed into a broadcast bitmap of at most 2 ** 25 bits, regardless of key
    count. The false positive rate is about 3% per million keys, so possible matches still need an exact check.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    )
    word_index = key_hash.bitwiseAND(_SCREEN_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def _small_copy(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Return a broadcast copy of ``df``, or ``None`` if it is too large.

    Rows that exceed their share of the byte limit are collected as null to bound driver memory.
    Row sizes are summed only when such rows exist, to check whether the total is still within the limit.
    """
    row_struct = F.struct("*").cast(df.schema.toNullable())
    row_bytes = F.octet_length(F.to_json(row_struct))
    limited = df.limit(max_rows + 1)
    capped_rows = limited.select(
        F.when(row_bytes <= _MAX_BROADCAST_BYTES // max_rows, row_struct).alias("row")
    )
    arrow_table = capped_rows.toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    if arrow_table["row"].null_count:
        return (
            F.broadcast(df)
            if limited.agg(F.sum(row_bytes)).first()[0] <= _MAX_BROADCAST_BYTES
            else None
        )
    if not arrow_table.num_rows:
        return df.limit(0)
    return F.broadcast(
        df.sparkSession.createDataFrame(arrow_table, capped_rows.schema).select("row.*")
    )
