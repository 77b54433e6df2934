"""Exact nearest neighbours without comparing all pairs.

Feature space is partitioned into boxes with roughly equal row counts. Each point first searches its
own box, which gives an upper bound on the distance to its true neighbours. It is then sent only to the
other boxes within that radius. Duplicate points are spread over many boxes, but have local neighbours
at distance 0 and need no remote search. Boxes that receive many queries are salted across several tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.models import kdtree
from tillsight.models.passes import as_matrix
from tillsight.operators.ranking import top_per_group
from tillsight.session import checkpoint, get_parallelism

# At most 2 ** 15 boxes, built from at most 2 ** 20 sampled points, regardless of input size.
_MAX_DEPTH = 15
_SAMPLES_PER_BOX = 32
_MIN_BOX_ROWS = 256
_PARTY_ROWS = 200_000
_NEIGHBOURS_FIELD_DDL = "found array<struct<neighbour_id:string, squared:double>>"


def nearest_neighbours(
    points_df: DataFrame, features: Sequence[str], count: int = 5
) -> DataFrame:
    """Return each customer's ``count`` nearest neighbours: ``place``, ``neighbour_id`` and Euclidean ``distance``.

    ``points_df`` must have a unique ``customer_id`` and non-null double ``features``. It is read three times.
    """
    num_partitions = get_parallelism(points_df.sparkSession)
    keyed_df = points_df.select(
        "customer_id", F.xxhash64("customer_id").alias("key"), *features
    )
    splits = _choose_splits(keyed_df, features)
    # Search for one extra neighbour because each point also matches itself.
    k = count + 1

    @F.arrow_udf("int")
    def assign_box(key: pa.Array, *values: pa.Array) -> pa.Array:
        return pa.array(splits.box_of(np.column_stack(values), key.to_numpy()))

    def search_local_box(box: pa.Table) -> pa.Table:
        box = box.sort_by("customer_id")
        neighbours, radius_sq = _search_neighbours(
            box, box, features, np.full(box.num_rows, np.inf), k
        )
        return box.append_column("reach", pa.array(radius_sq)).append_column(
            "found", neighbours
        )

    def search_remote_box(queries: pa.Table, box: pa.Table) -> pa.Table:
        queries = queries.sort_by("customer_id")
        box = box.sort_by("customer_id")
        neighbours, _ = _search_neighbours(
            box, queries, features, queries["reach"].to_numpy(), k
        )
        return queries.select(["customer_id"]).append_column("found", neighbours)

    query_schema = (
        "customer_id string, box int, "
        + "".join(f"`{name}` double, " for name in features)
        + "reach double"
    )
    assigned_df = keyed_df.select(
        "customer_id", assign_box("key", *features).alias("box"), *features
    )
    local_df = checkpoint(
        assigned_df.repartition(num_partitions, "box")
        .groupBy("box")
        .applyInArrow(search_local_box, f"{query_schema}, {_NEIGHBOURS_FIELD_DDL}")
    )
    queries_df = checkpoint(
        local_df.drop("found").mapInArrow(
            _make_box_router(local_df, features, splits.boxes), query_schema
        )
    )
    grouped_queries, grouped_points = (
        df.repartition(num_partitions, "box", "party").groupBy("box", "party")
        for df in _salt_by_box(queries_df, local_df.drop("reach", "found"))
    )
    remote_df = grouped_queries.cogroup(grouped_points).applyInArrow(
        search_remote_box, f"customer_id string, {_NEIGHBOURS_FIELD_DDL}"
    )
    candidates_df = (
        local_df.select("customer_id", "found")
        .unionByName(remote_df)
        .select("customer_id", F.inline("found"))
    )
    non_self_df = candidates_df.filter(F.col("neighbour_id") != F.col("customer_id"))
    nearest_df = top_per_group(
        non_self_df, ["customer_id"], ["squared", "neighbour_id"], count
    )
    return nearest_df.select(
        "customer_id", "place", "neighbour_id", F.sqrt("squared").alias("distance")
    )


def _choose_splits(keyed_df: DataFrame, features: Sequence[str]) -> kdtree.Splits:
    """Choose box boundaries from a bounded sample. Like range partition bounds, they affect balance, not results."""
    num_rows = keyed_df.count()
    rows_per_box = max(_MIN_BOX_ROWS, 8 * math.isqrt(num_rows))
    depth = min(_MAX_DEPTH, int(math.log2(max(1, num_rows // rows_per_box))))
    if depth == 0:
        return kdtree.Splits.at_medians(
            np.zeros((1, len(features))), np.zeros(1, np.int64), 0
        )
    sample_size = _SAMPLES_PER_BOX << depth
    oversampled_df = keyed_df.filter(
        F.col("key") < (2 * sample_size / num_rows - 0.5) * 2.0**64
    )
    sample = (
        oversampled_df.drop("customer_id").orderBy("key").limit(sample_size).toArrow()
    )
    return kdtree.Splits.at_medians(
        as_matrix(sample, features), sample["key"].to_numpy(), depth
    )


def _make_box_router(
    points_df: DataFrame, features: Sequence[str], num_boxes: int
) -> Callable:
    """Return a ``mapInArrow`` function that replicates each point to every other box within its search radius."""
    bound_cols = [
        F.array(*[agg_fn(name) for name in features]) for agg_fn in (F.min, F.max)
    ]
    box_min = np.full((num_boxes, len(features)), np.inf)
    box_max = np.full((num_boxes, len(features)), -np.inf)
    for box, min_values, max_values in (
        points_df.groupBy("box").agg(*bound_cols).collect()
    ):
        box_min[box], box_max[box] = min_values, max_values

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_idx, box_idx = kdtree.find_boxes_within_radius(
                box_min, box_max, as_matrix(batch, features), batch["reach"].to_numpy()
            )
            is_remote = box_idx != batch["box"].to_numpy()[point_idx]
            yield batch.take(point_idx[is_remote]).set_column(
                batch.schema.get_field_index("box"), "box", pa.array(box_idx[is_remote])
            )

    return route


def _salt_by_box(
    queries_df: DataFrame, points_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each box's queries into groups of bounded size, and replicate its points for each salt (``party``)."""
    # Safe to broadcast: one row per box, so at most 2 ** _MAX_DEPTH rows.
    salt_counts_df = F.broadcast(
        queries_df.groupBy("box").agg(
            F.ceil(F.count("*") / _PARTY_ROWS).alias("parties")
        )
    )
    query_salt = F.pmod(F.xxhash64("customer_id", "box"), F.col("parties"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    return (
        queries_df.join(salt_counts_df, "box")
        .withColumn("party", query_salt)
        .drop("parties"),
        points_df.join(salt_counts_df, "box")
        .withColumn("party", all_salts)
        .drop("parties"),
    )


def _search_neighbours(
    points: pa.Table,
    queries: pa.Table,
    features: Sequence[str],
    reach: np.ndarray,
    count: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's list of nearest points and its updated squared search radius."""
    indices = np.empty((0, count), int)
    distances = np.empty((0, count))
    if queries.num_rows:
        indices, distances = kdtree.nearest(
            as_matrix(points, features), as_matrix(queries, features), reach, count
        )
    is_valid = indices >= 0
    ids = points["customer_id"].combine_chunks().take(indices[is_valid])
    entries = pa.StructArray.from_arrays(
        [ids, pa.array(distances[is_valid])], ["neighbour_id", "squared"]
    )
    offsets = np.concatenate([[0], is_valid.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries), distances[:, -1]
