import pytest
from pyspark.sql import functions as F

from tillsight.sources.deliveries import written_apart


@pytest.mark.parametrize("count", [3, 9])
def test_partitioned_write_does_not_sort_rows(spark, count):
    with written_apart(
        spark.range(90, numPartitions=2).withColumn("part", F.col("id") % count), "part"
    ) as partition_dirs:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        plan = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .last()
            .physicalPlanDescription()
        )
        assert "WriteFiles" in plan and "Sort" not in plan
        assert len(partition_dirs) == count
        assert sorted(
            row.id for row in spark.read.parquet(partition_dirs["1"]).collect()
        ) == list(range(1, 90, count))
