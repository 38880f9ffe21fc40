"""Small-file operations on any Hadoop-compatible file system, and output path validation."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_FILES_PER_DIGEST_TASK = 100

Paths = str | PathLike | Sequence[str | PathLike]


def normalize_paths(paths: Paths) -> list[str]:
    """Convert one or more paths to a list of strings."""
    path_list = (
        [str(paths)]
        if isinstance(paths, (str, PathLike))
        else [str(path) for path in paths]
    )
    if not path_list:
        raise ValueError("at least one input path is needed")
    return path_list


def escape_glob(path: str | PathLike | Location) -> str:
    """Escape glob characters in a path. Spark's readers expand them, unlike its writers."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


class Location:
    """A path on a local disk, HDFS or an object store. Meant for markers and model files, not for data."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _storage(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._handle.getName()

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._handle)

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def holds(self, other: Location) -> bool:
        """Return whether ``other``, or any of its glob matches, is this path or a descendant of it."""
        prefix = f"{self.uri.rstrip('/')}/"
        matches = other._uris(other._storage.globStatus(other._handle))
        return any(f"{uri}/".startswith(prefix) for uri in [other.uri, *matches])

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._storage.listStatus(self._handle) if self.exists() else None
        return sorted(uri.rpartition("/")[2] for uri in self._uris(statuses))

    def _uris(self, statuses) -> list[str]:
        """Return the paths of a file listing, fetched as one string to avoid a JVM round trip per entry."""
        if not statuses:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def read_text(self) -> str:
        stream = self._storage.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "", replace: bool = False) -> None:
        """Write a small text file, creating parent folders as needed."""
        stream = self._storage.create(self._handle, replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str) -> None:
        """Rename a file within its folder. An existing file is never overwritten."""
        target = Location(self.spark, self._handle.getParent().toString()) / name
        if target.exists() or not self._storage.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self} to {name}")

    def read_json(self) -> dict | list | None:
        """Parse a small JSON file. Return None if it is missing or invalid, such as after an interrupted write."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_json(self, content: dict | list) -> None:
        self.write_text(json.dumps(content), replace=True)


class TemporaryFolder(Location):
    """A new, uniquely named folder that is removed when the JVM exits. Only this kind of location can be removed."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.uri.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        )
        self._storage.mkdirs(self._handle)
        self._storage.deleteOnExit(self._handle)

    def remove(self) -> None:
        """Remove the folder and its contents immediately."""
        self._storage.delete(self._handle, True)
        self._storage.cancelDeleteOnExit(self._handle)


def fingerprint_inputs(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the absolute input paths, then a digest of file paths, sizes and mtimes. No file content is read."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    if len(files_df._jdf.inputFiles()) <= _FILES_PER_DIGEST_TASK:
        files_df = files_df.coalesce(1)
    digest_expr = "count(*) || ' files, digest ' || hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return [
        *sorted(Location(spark, path).uri for path in paths),
        files_df.selectExpr(digest_expr).collect()[0][0],
    ]


def validate_output_path(
    spark: SparkSession,
    path: str | PathLike,
    overwrite: bool,
    protected_paths: Iterable[str | PathLike] = (),
) -> str:
    """Check, before any work is done, that a job may write to ``path``, and return the Spark save mode.

    An existing folder is rejected unless ``overwrite`` is set. A folder that contains one of the
    ``protected_paths``, such as the job's own input, is always rejected.
    """
    output = Location(spark, path)
    for protected_path in protected_paths:
        if output.holds(Location(spark, protected_path)):
            raise ValueError(f"output folder {output} must not hold {protected_path}")
    if not overwrite and output.exists():
        raise FileExistsError(
            f"{output} already exists; ask for overwrite to replace it"
        )
    return "overwrite" if overwrite else "errorifexists"
