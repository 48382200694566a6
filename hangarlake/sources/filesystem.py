"""File and folder utilities for any Hadoop-compatible file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves the same way on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if ``path`` does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`write_text`, but write a temporary file and rename it so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _locate(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def list_names_descending(
    spark: SparkSession, parent: str, pattern: str
) -> Iterator[str]:
    """Return the base names of the paths under ``parent`` that match a glob pattern, in descending order."""
    matches = _glob(spark, parent, pattern)
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def last_name(spark: SparkSession, parent: str, pattern: str) -> str | None:
    return next(list_names_descending(spark, parent, pattern), None)


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a file named ``marker``."""
    return [
        status.getPath().getParent().getName()
        for status in _glob(spark, parent, f"*/{marker}")
    ]


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder, such as a streaming checkpoint, without deleting the source."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_locate(spark, source),
        *_locate(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


class TemporaryFolder:
    """A uniquely named temporary folder in ``parent``, deleted on close or at application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, hadoop_path = _locate(
            spark, f"{parent}/hangarlake-{uuid.uuid4().hex}"
        )
        self._location = self._file_system.makeQualified(hadoop_path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path = self._location.toString()

    def close(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def get_folder_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, parent: str, pattern: str):
    file_system, hadoop_path = _locate(spark, f"{escape_glob(parent)}/{pattern}")
    return file_system.globStatus(hadoop_path) or ()
