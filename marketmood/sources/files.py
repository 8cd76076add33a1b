"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from marketmood.workspace import make_unique_path, stored


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_single_file(lines: DataFrame, path: str) -> None:
    """Write a string column to a single file in partition order, overwriting any existing file.

    Tasks write part files in parallel. HDFS then concatenates them without moving any data; on other storage
    they are copied through a small buffer. The file is renamed to ``path`` only once it is complete.
    """
    spark = lines.sparkSession
    fs, target = _get_filesystem_and_path(spark, path)
    if fs.isDirectory(target):
        raise IsADirectoryError(f"{path} is a folder, not a file.")
    with _temporary_folder(spark, f"{path}.{uuid.uuid4().hex}.parts") as folder:
        lines.write.option("maxRecordsPerFile", 0).text(
            f"{folder}/shares", compression="none"
        )
        part_names = sorted(
            list_names(spark, f"{folder}/shares"),
            key=lambda name: int(re.search(r"\d+", name)[0]),
        )
        merged_path = _concat_part_files(
            spark, [f"{folder}/shares/{name}" for name in part_names], f"{folder}/whole"
        )
        if not fs.rename(merged_path, target):
            hadoop = spark._jvm.org.apache.hadoop.fs
            overwrite = _to_java_array(
                spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
            )
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(merged_path, target, overwrite)


def _concat_part_files(
    spark: SparkSession, part_paths: list[str], fallback_path: str
) -> JavaObject:
    """Merge part files and return the result: the first non-empty part if HDFS concat is used, else ``fallback_path``."""
    hadoop = spark._jvm.org.apache.hadoop
    fs, merged_path = _get_filesystem_and_path(spark, fallback_path)
    non_empty_parts = [
        part
        for part in map(hadoop.fs.Path, part_paths)
        if fs.getFileStatus(part).getLen()
    ]
    if len(non_empty_parts) > 1 and fs.getUri().getScheme() == "hdfs":
        fs.concat(
            non_empty_parts[0],
            _to_java_array(spark, hadoop.fs.Path, non_empty_parts[1:]),
        )
        return non_empty_parts[0]
    with closing(fs.create(merged_path, False)) as output_stream:
        for part in non_empty_parts:
            with closing(fs.open(part)) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, fs.getConf(), False
                )
    return merged_path


def _to_java_array(
    spark: SparkSession, element_class: JavaClass, items: list[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(element_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder to a new path."""
    (source_fs, source_path), (target_fs, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        source_fs,
        source_path,
        target_fs,
        target_path,
        False,
        False,
        target_fs.getConf(),
    )


class Journal:
    """A commit log stored as small JSON files numbered from 1. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._file_system, self._folder = _get_filesystem_and_path(spark, folder)

    def latest(self) -> tuple[int, dict]:
        """Return the latest entry's number and content, or ``(0, {})`` if there is none, without listing the folder."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda candidate: not self._has(candidate),
        )
        if number == 0:
            return 0, {}
        with closing(self._file_system.open(self._note(number))) as stream:
            return number, json.loads(bytes(stream.readAllBytes()))

    def publish(self, number: int, content: dict) -> None:
        """Commit an entry atomically, failing if its number already exists.

        On storage where rename overwrites the target, concurrent writers can both succeed, so use a single writer.
        """
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        if self._has(number) or not self._file_system.rename(
            temp_path, self._note(number)
        ):
            raise FileExistsError(
                f"Could not publish {self._note(number)}; is another job writing there?"
            )

    def _note(self, number: int) -> JavaObject:
        return self._folder.suffix(f"/{number:010}.json")

    def _has(self, number: int) -> bool:
        return self._file_system.exists(self._note(number))


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path to write to, and publish it only if the ``with`` block succeeds."""
    journal = Journal(spark, f"{folder}/commits")
    version_id = uuid.uuid4().hex
    number, _ = journal.latest()
    yield f"{folder}/versions/{version_id}"
    journal.publish(number + 1, {"version": version_id})


def unpublish_version(spark: SparkSession, folder: str) -> None:
    """Unpublish the folder's current version without deleting any version's files."""
    journal = Journal(spark, f"{folder}/commits")
    number, entry = journal.latest()
    if entry:
        journal.publish(number + 1, {})


def get_published_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the current version published by :func:`new_version`, if any."""
    _, entry = Journal(spark, f"{folder}/commits").latest()
    return f"{folder}/versions/{entry['version']}" if entry else None


@contextmanager
def _temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder at ``path``, which must not already exist, and delete it on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Could not create {path}.")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a uniquely named temporary folder in the shared workspace."""
    return _temporary_folder(spark, make_unique_path(spark, purpose))


class CheckpointManager:
    """Creates checkpoints for an iterative computation and deletes them once they are superseded."""

    def __init__(self) -> None:
        self._made_here: dict[str, DataFrame] = {}

    def store(self, df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
        """Materialize ``df`` as a new checkpoint."""
        checkpoint = stored(df, keep_partitioning)
        self._made_here[
            checkpoint._jdf.logicalPlan().rdd().getCheckpointFile().get()
        ] = checkpoint
        return checkpoint

    def keep_only(self, *retained: DataFrame) -> None:
        """Delete this manager's checkpoints except ``retained``. Deleted checkpoints can no longer be read."""
        for folder, checkpoint in list(self._made_here.items()):
            if all(checkpoint is not df for df in retained):
                fs, hadoop_path = _get_filesystem_and_path(
                    checkpoint.sparkSession, folder
                )
                fs.delete(hadoop_path, True)
                del self._made_here[folder]
