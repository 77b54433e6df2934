import pytest

from tests.helpers import at, frame
from tillsight.sources.catalog import publish_table
from tillsight.sources.deliveries import deliveries
from tillsight.sources.tables import (
    MissingInputError,
    read_validated_table,
    read_table,
    write_json,
    write_table,
)


@pytest.mark.parametrize(
    "write",
    [
        write_table,
        write_json,
        lambda df, location: publish_table(df, "in_place", location),
    ],
)
def test_overwriting_source_table_is_rejected(spark, tmp_path, write):
    location = str(tmp_path / "praça 100%" / "table")
    source_df = write_table(spark.range(5), location)
    with pytest.raises(ValueError, match="both read and overwritten"):
        write(source_df.filter("id > 1"), f"{location}/")
    assert spark.read.parquet(location).count() == 5


def test_overwrite_is_allowed_when_target_name_is_prefix_of_source(spark, tmp_path):
    source_df = write_table(spark.range(2), str(tmp_path / "table_2"))
    write_table(spark.range(5), str(tmp_path / "table"))
    assert write_table(source_df, str(tmp_path / "table")).count() == 2


def test_missing_tables_and_columns_raise_descriptive_errors(spark, tmp_path):
    location = str(tmp_path / "table")
    with pytest.raises(MissingInputError, match="no table"):
        read_table(spark, location, {"id": "bigint"})
    write_table(spark.range(1), location)
    assert read_validated_table(spark, location, {"id": "string"}).first().id == "0"
    with pytest.raises(MissingInputError, match="lacks the columns other"):
        read_validated_table(spark, location, {"id": "bigint", "other": "int"})


@pytest.mark.parametrize("arrival", ["number", "moment"])
def test_deliveries_contain_each_row_once_in_arrival_order(spark, arrival):
    rows = [(i, at(f"2024-03-10 0{i}:30")) for i in range(7)]
    with deliveries(
        frame(spark, {"number": "bigint", "moment": "timestamp_ntz"}, rows), arrival
    ) as batches:
        assert [sorted(row.number for row in batch.collect()) for batch in batches] == [
            [0, 1],
            [2, 3],
            [4, 5, 6],
        ]
