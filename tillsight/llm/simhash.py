"""Near-duplicate detection with 64-bit SimHash, indexed by deletion variants (Zhang et al., 2013).

When two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs
in at most one bit. They therefore share one of that segment's variants, each of which ignores one bit.
Only fingerprints that share a variant are compared, and identical fingerprints are indexed once.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import find_component_roots
from tillsight.llm.documents import KEY_COLUMNS, document_key, unwrap_rows, wrap_rows
from tillsight.llm.staging import staged
from tillsight.llm.tasks import batched_udf
from tillsight.operators.joins import broadcast_if_small, skew_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 2048
HASH_SEED = 42

_FINGERPRINT_BITS = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and connected component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the id of the earliest document in the component, and ``component_size``
    is its row count. Null texts and texts without words have fingerprint 0 and are matched
    like any other. A component with only null ids has a null ``component_id``.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id",
        "fingerprint",
        F.col("earliest.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the earliest document's row, unchanged, from each of the :func:`near_duplicate_groups`.

    If that document has multiple rows, the one whose values sort first is kept.
    """
    groups = _assign_groups(docs, shingle_words, max_distance).filter(
        F.col("component_size") > 1
    )
    is_earliest = F.struct(*KEY_COLUMNS) == F.struct(
        *[f"earliest.{column}" for column in KEY_COLUMNS]
    )
    keep_flags = staged(
        groups.select(*KEY_COLUMNS, is_earliest.alias("stays")).distinct()
    )
    rows = wrap_rows(docs)
    unique_rows = rows.join(
        broadcast_if_small(keep_flags.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti"
    )
    canonical_rows = rows.join(
        broadcast_if_small(keep_flags.filter("stays").select(*KEY_COLUMNS)),
        KEY_COLUMNS,
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return unwrap_rows(
        unique_rows.union(
            canonical_rows.withColumn("listing", row_number)
            .filter("listing = 1")
            .drop("listing")
        ),
        {},
    )


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, with A-Z lowercased."""
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``max_distance``.

    A bucket of equal variants yields fewer edges than it has members. Buckets with more than
    ``max_bucket_size`` members are split by the variants of their remaining bits, without losing matches.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    n_segments = max_distance // 2 + 1
    open_masks = {2**_FINGERPRINT_BITS - 1}
    entries = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.lit(-1).cast("bigint").alias("open")
    )
    bucket_dfs = []
    while True:
        entries, open_masks = _expand_variants(entries, open_masks, n_segments)
        candidate_buckets = staged(
            entries.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        can_split = min(mask.bit_count() for mask in open_masks) >= 2 * n_segments
        oversized_buckets = candidate_buckets.filter(
            (F.col("count") > max_bucket_size) & F.lit(can_split)
        ).select("bucket")
        if oversized_buckets.isEmpty():
            bucket_dfs.append(_group_bucket_members(entries, candidate_buckets))
            break
        oversized_buckets = broadcast_if_small(oversized_buckets)
        bucket_dfs.append(
            _group_bucket_members(
                entries.join(oversized_buckets, "bucket", "left_anti"),
                candidate_buckets,
            )
        )
        entries = staged(entries.join(oversized_buckets, "bucket", "left_semi"))
    edges_udf = batched_udf(
        partial(_find_spanning_edges, max_distance=max_distance),
        "array<struct<node:bigint,root:bigint>>",
    )
    return (
        reduce(DataFrame.union, bucket_dfs)
        .distinct()
        .select(F.inline(edges_udf("members")))
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_col = batched_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )(F.col("text").cast("binary"))
    rows = staged(
        docs.select("doc_id", *document_key(), fingerprint_col.alias("fingerprint"))
    )
    earliest = F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("earliest")
    fingerprint_counts = staged(
        rows.groupBy("fingerprint").agg(earliest, F.count("*").alias("copies"))
    )
    edges = find_near_duplicate_edges(
        fingerprint_counts.select("fingerprint"), max_distance
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    members = staged(
        fingerprint_counts.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = members.groupBy("root").agg(
        F.min("earliest").alias("earliest"), F.sum("copies").alias("component_size")
    )
    groups = staged(groups.filter(F.col("component_size") > 1))
    assignments = staged(
        skew_safe_join(
            members.select("fingerprint", "root"),
            groups,
            ["root"],
            ["fingerprint"],
            "inner",
        )
    )
    return skew_safe_join(
        rows, assignments.drop("root"), ["fingerprint"], KEY_COLUMNS
    ).withColumns(
        {
            "earliest": F.coalesce("earliest", F.struct(*KEY_COLUMNS, "doc_id")),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def _expand_variants(
    entries: DataFrame, open_masks: Iterable[int], n_segments: int
) -> tuple[DataFrame, set[int]]:
    """Explode each entry into one sub-bucket per open (not yet indexed) bit; also return the remaining open masks."""
    map_entries, next_open_masks = [], set()
    for mask in sorted(open_masks):
        bits = [
            1 << position
            for position in range(_FINGERPRINT_BITS)
            if mask >> position & 1
        ]
        variant_structs = []
        for index in range(n_segments):
            segment = bits[
                len(bits) * index // n_segments : len(bits) * (index + 1) // n_segments
            ]
            remaining_mask = mask - sum(segment)
            next_open_masks.add(remaining_mask)
            variant_structs += [
                f"struct({_to_long_literal(sum(segment) - wildcard)}, {_to_long_literal(remaining_mask)})"
                for wildcard in segment
            ]
        map_entries.append(
            f"{_to_long_literal(mask)}, array({', '.join(variant_structs)})"
        )
    variants = F.inline(F.expr(f"map({', '.join(map_entries)})[open]")).alias(
        "compared", "rest"
    )
    bucket = F.xxhash64(
        "bucket", "compared", F.col("fingerprint").bitwiseAND(F.col("compared"))
    )
    expanded_entries = entries.select("*", variants).select(
        "fingerprint", bucket.alias("bucket"), F.col("rest").alias("open")
    )
    return expanded_entries, next_open_masks


def _to_long_literal(mask: int) -> str:
    """Format a bitmask as a signed SQL BIGINT literal."""
    return f"{int.from_bytes(mask.to_bytes(8), signed=True)}L"


def _group_bucket_members(
    entries: DataFrame, candidate_buckets: DataFrame
) -> DataFrame:
    candidates = entries.join(
        broadcast_if_small(candidate_buckets.select("bucket"), max_rows=500_000),
        "bucket",
        "left_semi",
    )
    return (
        candidates.groupBy("bucket")
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
        .drop("bucket")
    )


def _find_spanning_edges(
    members: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return an edge from each bucket member to the first member of its connected component, omitting self-loops.

    Members are adjacent when their Hamming distance is at most ``max_distance``.
    """
    fingerprints = np.array(members, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(members), dtype=np.int32)
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(members)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return [
        (member, members[label])
        for member, label in zip(members, labels.tolist())
        if member != members[label]
    ]
