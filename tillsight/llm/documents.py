"""Corpus table schemas and shared helpers for document keys, ordering and labels."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.tables import read_table

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["order_id", "digest"]

_MAX_ORDER_ID = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from ``<data_dir>/<table_name>.parquet``."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def document_key() -> list[Column]:
    """Return the non-null ``KEY_COLUMNS`` expressions used to identify and sort documents."""
    order_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ORDER_ID))
    return [order_id.alias("order_id"), F.xxhash64("text").alias("digest")]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add ``KEY_COLUMNS`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def unwrap_rows(wrapped: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct from :func:`wrap_rows`, adding or replacing the given ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")


def labels_by_document(labels: DataFrame, condition: Column) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, true if any of its rows meets ``condition``. Nulls are dropped."""
    return (
        labels.select("doc_id", condition.alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once so that Spark does not recompute it per array element."""
    return F.transform(F.array(value), body)[0]
