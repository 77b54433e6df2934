"""File system helpers for any Hadoop-compatible storage."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark reports it, including the URI scheme."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def modified_at(spark: SparkSession, location: str) -> int | None:
    """Return a path's modification time in epoch milliseconds, or ``None`` if it does not exist."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``df`` is under ``folder``."""
    fs, path = get_filesystem_and_path(df.sparkSession, folder)
    folder_uri = fs.makeQualified(path).toUri()
    authority = folder_uri.getAuthority() or ""
    prefix = f"{folder_uri.getPath()}/"
    input_uris = map(urlsplit, df.inputFiles())
    return any(
        uri.netloc == authority and unquote(uri.path).startswith(prefix)
        for uri in input_uris
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. ``target`` must not already exist."""
    fs, source_path = get_filesystem_and_path(spark, source)
    _, target_path = get_filesystem_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, within or across file systems."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *get_filesystem_and_path(spark, source),
        *get_filesystem_and_path(spark, target),
        False,
        hadoop_conf,
    )
