"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on any Hadoop file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def created_whole(self) -> Iterator[HadoopPath]:
        """Create this directory atomically: yield a hidden staging directory and rename it on success.

        Readers never see a partial write, and the staging directory is deleted on failure.
        """
        staging_dir = HadoopPath(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        )
        staging_dir._made_here = True
        try:
            yield staging_dir
            if self.exists() or not self._files.rename(staging_dir._path, self._path):
                raise FileExistsError(
                    f"Could not create {self.uri}; is another job writing there?"
                )
            self._made_here = True
        except BaseException:
            staging_dir.discard()
            raise

    def discard(self) -> None:
        """Delete this directory recursively. Raises ``PermissionError`` unless this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self.uri} was not created by this run.")
        self._files.delete(self._path, True)
