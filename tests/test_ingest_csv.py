import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_readers
from tests.helpers import assert_same_rows, at, collect_dicts, frame
from tillsight.plans.ingest import ingest_csv_exports
from tillsight.queries import ingest as queries
from tillsight.schemas import CSV_FILE_SCHEMA
from tillsight.sources.csv_exports import (
    select_csv_lines,
    malformed_records,
    read_csv_exports,
)
from tillsight.sources.folders import read_folder

FIELD_TEXT = st.text(st.sampled_from('a,"\n\r é😀\\\N{LINE SEPARATOR}'), max_size=6)


def read(spark, *contents: str):
    rows = [
        (f"{index}.csv", at("2024-01-01"), content)
        for index, content in enumerate(contents)
    ]
    return read_csv_exports(frame(spark, CSV_FILE_SCHEMA, rows))


def test_ingest_matches_standard_csv_module(spark, data):
    expected = [
        line
        for line in plain_readers.read_csv_lines(data)
        if plain_readers.is_valid(line)
    ]
    assert_same_rows(collect_dicts(queries.ingest_csv_exports(spark, data)), expected)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(FIELD_TEXT, FIELD_TEXT), min_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_records_round_trip(spark, pairs, quoting):
    buffer = io.StringIO()
    records = [
        (description, quantity, country)
        for quantity, (description, country) in enumerate(pairs)
    ]
    csv.writer(buffer, quoting=quoting).writerows(
        [("Description", "Quantity", "Country"), *records]
    )
    lines = select_csv_lines(read(spark, buffer.getvalue())).select(
        "description", "quantity", "country"
    )
    expected = {
        (description or None, quantity, country or None)
        for description, quantity, country in records
    }
    assert set(map(tuple, lines.collect())) == expected


def test_malformed_records_do_not_affect_adjacent_records(spark):
    # The malformed records are synthetic test data.
    malformed = ["2", "3,c,extra", '4,5" plate', '5,"closed"early', '6,"never closed']
    records = read(spark, "\n".join(["Invoice,Country", "1,a", *malformed, "7,b"]))
    assert (
        sorted(row.record for row in malformed_records(records).collect()) == malformed
    )
    assert sorted(row.invoice for row in select_csv_lines(records).collect()) == [
        "1",
        "7",
    ]


def test_boms_blank_lines_and_empty_files_are_skipped(spark):
    bom = "\N{BYTE ORDER MARK}"
    records = read(
        spark,
        "",
        bom,
        "\n\n",
        "Invoice\n",
        f'{bom}"Invoice",Invoice\r\n\r\n 1 ,2\r\n\r\n,\r\n',
    )
    assert {(row.invoice, row.malformed) for row in records.collect()} == {
        (" 1 ", None),
        (None, None),
    }


def test_large_fields_and_files_are_read_in_full_across_multiple_tasks(spark):
    long_text = 'a""b,\n' * 50_000
    rows = "".join(f"{quantity},x\n" for quantity in range(1, 20_001))
    lines = select_csv_lines(
        read(spark, f'Quantity,Description\n0,"{long_text}"\n{rows}')
    )
    summary = lines.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"),
        F.count_distinct("quantity"),
        F.max(F.length("description")),
        F.count_distinct("task") > 1,
    )
    assert tuple(summary.first()) == (20_001, 20_001, 250_000, True)


def test_folder_ingest_quarantines_malformed_records_with_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    text = (
        "CustomerID,Quantity,UnitPrice,Country\n7,1,2.345,São Tomé\n7,0,1,UK\nshort\n"
    )
    (tmp_path / "in" / "desk 1.csv").write_text(text, encoding="utf-8-sig")
    (line,) = ingest_csv_exports(
        read_folder(spark, str(tmp_path / "in")), str(tmp_path)
    ).collect()
    assert (line.file_name, str(line.price), line.country) == (
        "desk 1.csv",
        "2.35",
        "São Tomé",
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine" / "malformed_records"))
    assert collect_dicts(quarantine) == [{"file_name": "desk 1.csv", "record": "short"}]
    report = spark.read.parquet(str(tmp_path / "reports" / "validation")).first()
    assert (
        report.raw_records,
        report.malformed_records,
        report.removed_lines,
        report.valid_lines,
    ) == (3, 1, 1, 1)
