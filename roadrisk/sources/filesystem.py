"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def list_empty_files(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of zero-byte files at or directly under ``path``, excluding hidden files."""
    fs, hadoop_path = _resolve(spark, path)
    empty_files = (
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if not status.getLen() and status.isFile()
    )
    return [
        file.toUri().toString()
        for file in empty_files
        if not file.getName().startswith(("_", "."))
    ]


def has_suffix(spark: SparkSession, path: str, suffixes: Sequence[str]) -> bool:
    """Return whether ``path``, or any file directly under it, has one of the given extensions."""
    if path.endswith(tuple(f".{suffix}" for suffix in suffixes)):
        return True
    return glob_exists(spark, path + "/*.{" + ",".join(suffixes) + "}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A folder created and owned by this process. Moves and deletes are restricted to such folders."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self._spark = spark
        self.path = path

    def move_out(self, name: str, destination: str) -> None:
        """Move an entry of this folder to ``destination``, which must not exist."""
        fs, source = _resolve(self._spark, f"{self.path}/{name}")
        _, target = _resolve(self._spark, destination)
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Could not move {self.path}/{name} to {destination}")

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the folder's Spark part files so their extension matches their actual format."""
        for name in list_names(self._spark, self.path, f"part-*{old_suffix}"):
            self.move_out(
                name, f"{self.path}/{name.removesuffix(old_suffix)}{new_suffix}"
            )

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
