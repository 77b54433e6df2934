"""Incrementally updated Parquet tables with exactly-once batch commits.

A batch writes only to new directories, then commits by creating one marker file. Readers see only
committed batches, so a partially written batch has no effect on any of its tables. Replayed batches
are detected by name. A store supports only one writer at a time.

    <root>/_applied/<batch id>-<batch name>
    <root>/<table>/<batch id>.changes/
    <root>/<table>/<batch id>.full/
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    split_by_bloom_filter,
)
from tillsight.operators.ranking import deduplicate_by_precedence
from tillsight.schemas import Schema, to_ddl
from tillsight.session import get_parallelism
from tillsight.sources.files import create_marker, list_names

_BATCH_NO = "_batch_no"
_KEY_HASH = "_key_hash"
# Lookups with more values than this push down a range predicate instead of an IN list.
_MAX_IN_LIST_VALUES = 1_000
# Above this many changed rows, it is cheaper to identify the duplicate keys before deduplicating.
_MAX_DUPLICATE_KEY_ROWS = 1_000_000
_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a :class:`BatchStore`.

    Without a ``key``, the table is append-only. With one, a batch's rows replace all stored rows with the same keys.

    If ``precedence`` is also set, each key has one row, which is replaced only by a row that is greater in
    those columns. Such a table can be upserted without reading it, and batches can be applied in any order.

    ``clustered_by`` names a non-null column to sort the files by, so that lookups can skip non-matching
    files, row groups and pages.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    clustered_by: str | None = None


class BatchStore:
    """A store of incrementally updated tables under ``root``.

    A batch writes only changed rows. After ``max_change_folders`` such writes, a keyed or clustered
    table is compacted into a full snapshot to keep reads cheap; use 0 for read-heavy tables. Older
    directories are then no longer read, and cleanup is left to the storage retention policy.
    Between compactions, only the changed keys are merged on read.
    """

    def __init__(self, spark: SparkSession, root: str, max_change_folders: int = 24):
        self.spark = spark
        self.root = root
        self.max_change_folders = max_change_folders

    def applied(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._markers().values())

    def read(self, table: StoredTable) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._current_rows(table, self._folders(table)).drop(_BATCH_NO)

    def lookup(self, table: StoredTable, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys_df`` on all its columns, which must be key columns.

        Small key sets are broadcast to avoid shuffling the table. ``keys_df`` is evaluated more than once.
        """
        stored_df = self.read(table)
        if not self._folders(table):
            return stored_df
        distinct_keys_df = broadcast_if_small(keys_df.distinct())
        if table.clustered_by in keys_df.columns:
            stored_df = stored_df.filter(
                _build_pushdown_filter(distinct_keys_df, table.clustered_by)
            )
        return null_safe_join(stored_df, distinct_keys_df, keys_df.columns, "left_semi")

    def candidates(self, table: StoredTable, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df`` on the table's clustering column, using only a scan."""
        stored_df = self.read(table)
        return (
            stored_df.filter(_build_pushdown_filter(keys_df, table.clustered_by))
            if self._folders(table)
            else stored_df
        )

    @contextmanager
    def batch(self, name: str) -> Iterator["Batch"]:
        """Open a batch that commits only if the ``with`` block exits without an error."""
        applied_batches = self.applied()
        if name in applied_batches:
            raise ValueError(
                f"The batch {name} has already been applied to {self.root}"
            )
        batch = Batch(self, len(applied_batches), name)
        yield batch
        create_marker(
            self.spark, f"{self.root}/_applied/{batch.id}-{quote(name, safe='')}"
        )

    def _markers(self) -> dict[str, str]:
        markers = (
            marker.partition("-")
            for marker in list_names(self.spark, f"{self.root}/_applied")
        )
        return {batch_id: unquote(name) for batch_id, _, name in markers}

    def _folders(self, table: StoredTable) -> list[str]:
        """List the table's committed directories, starting from its latest full snapshot."""
        committed = self._markers()
        names = [
            name
            for name in list_names(self.spark, f"{self.root}/{table.name}")
            if name.split(".")[0] in committed
        ]
        snapshot_index = max(
            (index for index, name in enumerate(names) if name.endswith(".full")),
            default=0,
        )
        return [f"{self.root}/{table.name}/{name}" for name in names[snapshot_index:]]

    def _scan(self, table: StoredTable, paths: list[str]) -> DataFrame:
        schema = {**table.schema, _BATCH_NO: "int"}
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in schema.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def _current_rows(self, table: StoredTable, paths: list[str]) -> DataFrame:
        if not table.key or len(paths) < 2:
            return self._scan(table, paths)
        base_df = self._scan(table, paths[:1])
        changes_df = self._scan(table, paths[1:])
        if table.precedence:
            rows = base_df.unionByName(changes_df)
            candidate_hashes_df = changes_df.select(_key_hash(table))
            if (change_count := changes_df.count()) > _MAX_DUPLICATE_KEY_ROWS:
                # Keys are unique within a directory, so this shuffle has no skew and needs no partial aggregation.
                num_partitions = max(
                    get_parallelism(self.spark),
                    math.ceil((base_df.count() + change_count) / _KEYS_PER_TASK),
                )
                candidate_hashes_df = _find_duplicate_hashes(
                    rows.select(_key_hash(table)).repartition(num_partitions, _KEY_HASH)
                )
            return _deduplicate_by_precedence(table, rows, candidate_hashes_df)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*table.key), table.key, "left_anti"
        )
        if len(paths) > 2:
            latest_batch_no = F.max(_BATCH_NO).over(Window.partitionBy(*table.key))
            changes_df = (
                changes_df.withColumn("_newest", latest_batch_no)
                .filter(F.col(_BATCH_NO) == F.col("_newest"))
                .drop("_newest")
            )
        return unchanged_df.unionByName(changes_df)


class Batch:
    """Writer for a single batch in a :class:`BatchStore`."""

    def __init__(self, store: BatchStore, number: int, name: str):
        self._store = store
        self.name = name
        self.number = number
        self.id = f"{number:08d}_{uuid.uuid4().hex[:8]}"

    def write(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Append or upsert ``rows`` and return them as stored. Call at most once per table in a batch.

        If the table has precedence columns, ``rows`` is evaluated more than once.
        """
        if table.precedence:
            rows = _deduplicate_by_precedence(
                table,
                rows.select(*table.schema),
                _find_duplicate_hashes(rows.select(_key_hash(table))),
            )
        changes_path = self._save(table, rows, "changes")
        can_compact = table.key or table.clustered_by
        if (
            can_compact
            and len(committed_paths := self._store._folders(table))
            > self._store.max_change_folders
        ):
            self.replace(
                table,
                self._store._current_rows(table, [*committed_paths, changes_path]),
            )
        return self._store._scan(table, [changes_path]).drop(_BATCH_NO)

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        self._save(
            table,
            (
                rows.repartitionByRange(*_get_sort_columns(table))
                if table.clustered_by
                else rows
            ),
            "full",
        )

    def _save(self, table: StoredTable, rows: DataFrame, kind: str) -> str:
        path = f"{self._store.root}/{table.name}/{self.id}.{kind}"
        cast_exprs = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in table.schema.items()
        ]
        rows = rows.selectExpr(*cast_exprs, f"{self.number} AS {_BATCH_NO}")
        (
            rows.sortWithinPartitions(*_get_sort_columns(table))
            if table.clustered_by
            else rows
        ).write.parquet(path)
        return path


def _key_hash(table: StoredTable) -> Column:
    return F.xxhash64(*table.key).alias(_KEY_HASH)


def _find_duplicate_hashes(hashes_df: DataFrame) -> DataFrame:
    return (
        hashes_df.groupBy(_KEY_HASH)
        .count()
        .filter(F.col("count") > 1)
        .select(_KEY_HASH)
    )


def _deduplicate_by_precedence(
    table: StoredTable, rows: DataFrame, candidate_hashes_df: DataFrame
) -> DataFrame:
    """Keep the highest-precedence row for each key.

    ``candidate_hashes_df`` must include the hashes of all duplicate keys. Most other rows bypass the shuffle.
    """
    candidates_df, unique_df = (
        df.drop(_KEY_HASH)
        for df in split_by_bloom_filter(
            rows.select("*", _key_hash(table)), candidate_hashes_df
        )
    )
    return unique_df.unionByName(
        deduplicate_by_precedence(candidates_df, table.key, table.precedence)
    )


def _get_sort_columns(table: StoredTable) -> list[str]:
    """Return the clustering column, then secondary sort columns that let a skewed value span several files."""
    return list(dict.fromkeys([table.clustered_by, *(table.key or table.schema)]))


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches all values of ``column`` in ``keys_df``."""
    hex_values = (
        keys_df.select(F.hex(F.col(column).cast("string")))
        .dropna()
        .distinct()
        .take(_MAX_IN_LIST_VALUES + 1)
    )
    if len(hex_values) > _MAX_IN_LIST_VALUES:
        return F.col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())
    # A single SQL expression avoids one JVM call per value, and hex literals need no escaping.
    sql_type = keys_df.schema[column].dataType.simpleString()
    in_list = ", ".join(
        f"CAST(string(X'{value}') AS {sql_type})" for (value,) in hex_values
    )
    return F.expr(f"`{column}` IN ({in_list or 'NULL'})")
