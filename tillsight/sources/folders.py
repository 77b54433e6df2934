"""Read a landing folder as a DataFrame of files, including empty and hidden ones."""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import new_scratch_path, create_small_dataframe
from tillsight.sources.files import copy, get_filesystem_and_path, qualify_path


class _FileInfo(NamedTuple):
    name: str
    size: int
    modified_at: int


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return one row per file under ``folder``, with its relative ``file_name``, ``received_at`` and ``content``.

    Executors read the bytes only when ``content`` is used. Spark's reader skips empty files and
    any file or folder whose name starts with a dot or an underscore. To include them, the driver
    also lists the folder and copies hidden files to shared scratch storage under non-hidden names.
    """
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    files = _read_binary_files(spark, folder, pattern)
    path_offset = (
        len(get_filesystem_and_path(spark, prefix)[1].toUri().getPath().rstrip("/")) + 1
    )
    visible_names = {
        unquote(urlsplit(location).path)[path_offset:]
        for location in files.inputFiles()
    }
    name = F.substr("path", F.lit(len(prefix) + 1))
    received_at = F.col("modificationTime")
    files = files.select(
        name.alias("file_name"), received_at.alias("received_at"), "content"
    )

    skipped = [
        file
        for file in _list_files(spark, folder, pattern)
        if not file.size or file.name not in visible_names
    ]
    if not skipped:
        return files
    schema = {
        "number": "string",
        "file_name": "string",
        "size": "bigint",
        "modified_at": "bigint",
    }
    skipped_df = create_small_dataframe(
        spark, [(str(index), *file) for index, file in enumerate(skipped)], schema
    )
    content = F.lit(b"")
    if hidden_files := {index: file for index, file in enumerate(skipped) if file.size}:
        staging_dir = new_scratch_path(spark, "files")
        for index, file in hidden_files.items():
            copy(spark, prefix + file.name, f"{staging_dir}/{index}")
        staged_df = _read_binary_files(spark, staging_dir).select(
            F.substring_index("path", "/", -1).alias("number"), "content"
        )
        skipped_df = skipped_df.join(staged_df, "number", "left")
        content = F.coalesce("content", content)
    return files.union(
        skipped_df.select("file_name", F.timestamp_millis("modified_at"), content)
    )


def _read_binary_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> Iterator[_FileInfo]:
    fs, root = get_filesystem_and_path(spark, folder)
    pending_dirs = [("", root)]
    while pending_dirs:
        prefix, path = pending_dirs.pop()
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory():
                pending_dirs.append((f"{prefix}{name}/", status.getPath()))
            elif fnmatchcase(name, pattern):
                yield _FileInfo(
                    prefix + name, status.getLen(), status.getModificationTime()
                )
