"""Small-file I/O and directory listing on any file system Spark is configured for. These helpers never delete data."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Approximate input size limit per micro-batch; remaining files are deferred to the next one.
MAX_BATCH_BYTES = 8 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of its age.

    By default, Spark ignores files over a week older than the newest one it has seen, such as a backlog
    moved in with its original modification times. Raising ``maxFileAge`` makes it track every file name instead.
    """
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Hadoop treats the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop file system. All paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        root = self._new_path(str(path))
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(name))

    def make(self, name: str = "") -> None:
        """Create a directory and its parents, if missing."""
        self._system.mkdirs(self._at(name))

    def children(self, name: str = "", depth: int = 1) -> list[str]:
        """Return the sorted paths exactly ``depth`` levels below a directory, or an empty list if it is missing.

        Like Spark, this skips names that start with '_' or '.'.
        """
        statuses = self._system.globStatus(
            self._new_path(escape_glob(f"{self.path}/{name}") + "/*" * depth)
        )
        if statuses is None:
            return []
        # Fetch the whole listing at once; one JVM call per path is much slower.
        listing = self._as_sequence(
            self._hadoop.fs.FileUtil.stat2Paths(statuses)
        ).mkString("\n")
        paths = (path.split("/")[-depth:] for path in listing.split("\n") if path)
        return sorted(
            "/".join(parts)
            for parts in paths
            if not any(part[0] in "_." for part in parts)
        )

    def move(self, source: str, target: str) -> bool:
        """Move a path with a single rename. Return False without changing anything if the target exists."""
        return not self.exists(target) and self._system.rename(
            self._at(source), self._at(target)
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file, raising ``FileExistsError`` if it already exists."""
        parent, slash, _ = name.rpartition("/")
        temp_name = f"{parent}{slash}_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if not self.move(temp_name, name):
            raise FileExistsError(f"another job has written {self.path}/{name}")
