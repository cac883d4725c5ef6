"""File utilities for any Hadoop-compatible file system configured in Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Path operations and small-file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob `pattern`."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each path matching the glob `pattern`."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
        ]

    def read_json(self, path: str) -> Any:
        """Read a single-line JSON file written by `create_json`."""
        fs, hadoop_path = self._locate(path)
        return json.loads(self._line(fs.open(hadoop_path)))

    def create_json(self, path: str, document: Any) -> None:
        """Atomically create a JSON file at `path`, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        self._write(fs.create(temp_path, False), json.dumps(document))
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"Another writer has created {path}")

    def replace_json(self, path: str, document: Any) -> None:
        """Atomically write a JSON file to `path`, overwriting any existing file."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        self.create_json(temp_path, document)
        self.move_over(temp_path, path)

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to `path`, overwriting any existing file."""
        fs, hadoop_path = self._locate(path)
        self._write(fs.create(hadoop_path, True), text)

    def move_over(self, source: str, destination: str) -> None:
        """Rename `source` to `destination`, overwriting any existing file."""
        fs, hadoop_path = self._locate(destination)
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = self._java("org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(fs.getUri(), self._settings).rename(
            fs.makeQualified(self._path(source)), fs.makeQualified(hadoop_path), options
        )

    def discard(self, path: str) -> None:
        """Recursively delete `path`. Use only on uniquely named directories created by this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _write(self, stream: Any, text: str) -> None:
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _java(self, class_name: str) -> Any:
        return getattr(self._jvm, class_name)

    def _locate(self, path: Any) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _line(self, stream: Any) -> str | None:
        try:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()
