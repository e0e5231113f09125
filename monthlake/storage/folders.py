"""Directory listing and metadata file I/O using Spark's Hadoop file system and credentials."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores where uploads are atomic but renaming over an existing file is not.
ATOMIC_UPLOADS = ("s3", "s3a", "gs")

_MAX_CONCURRENT_MOVES = 32


class Folder:
    """A folder on any Hadoop-compatible file system. Does not read or write table rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._store.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._store.exists(self._entry(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or [] if the folder is missing."""
        if not self.exists():
            return []
        with _ignore_missing_folder():
            paths = self._hadoop("FileUtil").stat2Paths(
                self._store.listStatus(self._root)
            )
            # Fetch all paths as one string: a Py4J call per entry is slow on large folders.
            listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
            names = (path.rpartition("/")[2] for path in listing.splitlines())
            return sorted(name for name in names if name.startswith(prefix))
        return []

    def data_files(self, prefix: str = "") -> list[str]:
        """List Parquet file names, excluding the hidden files that Spark ignores."""
        visible_names = (
            name for name in self.names(prefix) if not name.startswith((".", "_"))
        )
        return [name for name in visible_names if name.endswith(".parquet")]

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.has(name):
            return None
        with _ignore_missing_folder():
            stream = self._store.open(self._entry(name))
            try:
                return self._java("org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            finally:
                stream.close()
        return None

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small text file."""
        scheme = self._store.getUri().getScheme()
        target = self._entry(name)
        if scheme in ATOMIC_UPLOADS:
            self._create(target, text)
            return
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}.tmp")
        self._create(temp_path, text)
        if scheme == "file" or not self._store.exists(target):
            self._rename(temp_path, target)
        else:
            self._rename_over(temp_path, target)

    def read_json(self, name: str) -> dict[str, Any]:
        """Read a JSON object written by ``write_json``, or return {} if the file is missing."""
        return json.loads(self.read_text(name) or "{}")

    def write_json(self, name: str, value: dict[str, Any]) -> None:
        """Write a JSON object to a single small file."""
        self.write_text(name, json.dumps(value))

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry to another folder on the same file system."""
        if not target.exists():
            self._store.mkdirs(target._root)
        self._rename(self._entry(name), target._entry(new_name))

    def move_data_files(self, target: Folder, prefix: str = "") -> None:
        """Move all data files to ``target``, prepending ``prefix`` to their names.

        Moves run concurrently because object stores implement them as copies.
        """
        names = self.data_files()
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            futures = [
                pool.submit(self.move, name, target, prefix + name) for name in names
            ]
        for future in futures:
            future.result()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a hidden staging subfolder, deleted on success and kept for recovery on failure."""
        staging_folder = self / f"_staging-{uuid.uuid4().hex}"
        yield staging_folder
        self._store.delete(staging_folder._root, True)

    def temporary(self, purpose: str) -> Folder:
        """Create an empty subfolder that is deleted when the Spark application exits."""
        temp_folder = self / f"{purpose}-{uuid.uuid4().hex}"
        self._store.mkdirs(temp_folder._root)
        self._store.deleteOnExit(temp_folder._root)
        return temp_folder

    @contextmanager
    def transient(self, purpose: str) -> Iterator[Folder]:
        """Yield an empty subfolder that is deleted when the context exits, even on error."""
        temp_folder = self.temporary(purpose)
        try:
            yield temp_folder
        finally:
            self._store.delete(temp_folder._root, True)
            self._store.cancelDeleteOnExit(temp_folder._root)

    @cached_property
    def _root(self):
        return self._hadoop("Path")(self.path)

    @cached_property
    def _store(self):
        fs = self._root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Bypass local checksum files: a file and its checksum cannot be replaced atomically.
        return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs

    def _hadoop(self, class_name: str):
        return self._java(f"org.apache.hadoop.fs.{class_name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _entry(self, name: str):
        return self._root.suffix(f"/{name}")

    def _create(self, path, text: str) -> None:
        stream = self._store.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _rename(self, source, target) -> None:
        if not self._store.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _rename_over(self, source, target) -> None:
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._store.getUri(), self._store.getConf()
        )
        file_context.rename(source, target, options)


@contextmanager
def _ignore_missing_folder() -> Iterator[None]:
    """Suppress FileNotFoundException, raised when another job replaces a folder during a read."""
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.io.FileNotFoundException":
            raise
