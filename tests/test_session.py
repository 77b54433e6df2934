from unittest.mock import Mock

import pytest

from tillsight.queries import ingest, updates
from tillsight.session import (
    CHECKPOINT_DIR_KEY,
    SHUFFLE_PARTITIONS_KEY,
    checkpoint_to_parquet,
    new_scratch_path,
    get_shared_dir,
    temporary_folder,
    with_settings,
)
from tillsight.sources.files import list_names, modified_at


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and spark.conf.get(CHECKPOINT_DIR_KEY) in first


def test_overridden_settings_are_restored_after_error(spark):
    with pytest.raises(ConnectionError), with_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: 2, "spark.sql.cbo.enabled": True}
    ):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"
        raise ConnectionError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
        and spark.conf.get("spark.sql.cbo.enabled", None) is None
    )


def test_temporary_folder_is_deleted_without_affecting_siblings(spark):
    checkpointed_df = checkpoint_to_parquet(spark.range(2))
    with temporary_folder(spark, "x") as folder:
        spark.range(1).write.parquet(folder)
    assert modified_at(spark, folder) is None and checkpointed_df.count() == 2


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_workbooks, ingest.ingest_csv_exports, updates.upsert_transactions],
)
def test_job_cleans_up_staging_data_and_result_stays_readable(spark, tiny_data, job):
    existing_entries = set(list_names(spark, get_shared_dir(spark)))
    result = job(spark, tiny_data)
    new_entries = set(list_names(spark, get_shared_dir(spark))) - existing_entries
    assert not [
        name for name in new_entries if name.startswith(("columns-", "deliveries-"))
    ]
    assert result.collect()


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session({}))
