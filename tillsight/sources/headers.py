"""Map manually entered column headers to the invoice line schema.

Workbook sheets and CSV exports are both read as *chunks*: a ``header`` array paired with an array
of records. Headers are mapped to fields once per chunk rather than once per record.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import parse_decimal, parse_int, parse_timestamp
from tillsight.schemas import LINE_SCHEMA

# Accepted aliases for the line fields, keyed by normalized header.
HEADER_ALIASES = {
    "invoiceno": "invoice",
    "stockcode": "stock_code",
    "invoicedate": "invoice_date",
    "unitprice": "price",
    "customerid": "customer_id",
}
_HEADER_TO_FIELD = {**{field: field for field in LINE_SCHEMA}, **HEADER_ALIASES}


def normalize_header(header: Column) -> Column:
    """Trim and lowercase a header, replacing inner spaces with underscores."""
    return F.translate(
        F.lower(F.regexp_replace(header, r"(?U)\A\s+|\s+\z", "")), " ", "_"
    )


def header_field(header: Column) -> Column:
    """Map a header to its line field name, or to null for a column that readers ignore."""
    field_map = F.map_from_arrays(
        F.lit(list(_HEADER_TO_FIELD)), F.lit(list(_HEADER_TO_FIELD.values()))
    )
    return F.try_element_at(field_map, normalize_header(header))


def find_field_positions(header: str) -> Column:
    """Return a struct with the index of each line field's first match in ``header``, or -1 if missing."""
    fields = F.transform(header, header_field)
    return F.struct(
        *[
            (F.array_position(fields, field) - 1).cast("int").alias(field)
            for field in LINE_SCHEMA
        ]
    )


def cast_line_fields(get_raw_column: Callable[[str], Column]) -> dict[str, Column]:
    """Cast the eight line fields from raw strings to their declared types."""
    return {
        **{field: get_raw_column(field) for field in LINE_SCHEMA},
        "quantity": parse_int(get_raw_column("quantity")),
        "invoice_date": parse_timestamp(get_raw_column("invoice_date")),
        "price": parse_decimal(get_raw_column("price"), LINE_SCHEMA["price"]),
    }


def conform_lines(df: DataFrame) -> DataFrame:
    """Rename and cast invoice line columns to match the declared schema.

    Missing fields and values that fail to cast become null. If several columns map to one field,
    the leftmost is kept. Extra columns are appended under their normalized names.
    """
    source_by_name: dict[str, str] = {}
    for index, header in enumerate(df.columns):
        name = header.strip().lower().replace(" ", "_")
        source_by_name.setdefault(_HEADER_TO_FIELD.get(name, name), f"_{index}")
    columns = {name: F.col(source) for name, source in source_by_name.items()}
    fields = {
        field: columns.pop(field, F.lit(None)).try_cast(sql_type)
        for field, sql_type in LINE_SCHEMA.items()
    }
    positional_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    return positional_df.select(
        *[column.alias(name) for name, column in {**fields, **columns}.items()]
    )


def summarize_header_usage(
    workbook_headers: DataFrame, csv_headers: DataFrame
) -> DataFrame:
    """Return each distinct header with its mapped field and usage counts, given one ``header`` array per file."""
    all_headers = workbook_headers.select(
        "header", F.lit(True).alias("in_workbook")
    ).unionByName(csv_headers.select("header", F.lit(False).alias("in_workbook")))
    return (
        all_headers.select(F.explode("header").alias("header"), "in_workbook")
        .filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(
            normalize_header(F.col("header")).alias("normalized"),
            header_field(F.col("header")).alias("field"),
            F.count_if("in_workbook").alias("workbook_uses"),
            F.count_if(~F.col("in_workbook")).alias("csv_uses"),
        )
    )
