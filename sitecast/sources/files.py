"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._checksummed = get_java_class(self._hadoop.ChecksumFileSystem)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path: absolute and including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_same(self, path: str, other_path: str) -> bool:
        """Return whether two paths are equal once fully qualified."""
        qualified_paths = [
            fs.makeQualified(hadoop_path)
            for fs, hadoop_path in map(self._locate, (path, other_path))
        ]
        return qualified_paths[0].equals(qualified_paths[1])

    def names_in(self, directory: str) -> list[str]:
        """List the names of a directory's direct children, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def read_json(self, path: str) -> dict | None:
        """Read the JSON document at ``path``, or return None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, document: dict) -> None:
        """Write a JSON document atomically via :meth:`write_bytes`. Dates are serialised as strings."""
        self.write_bytes(path, json.dumps(document, indent=2, default=str).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a file atomically, so readers see either the previous version or the complete new one."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename_over(fs, temp_path, hadoop_path)

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a new staging directory under ``parent_dir``, deleted on success and kept for recovery on failure."""
        staging_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_dir)
        fs.mkdirs(hadoop_path)
        yield staging_dir
        fs.delete(hadoop_path, True)

    def _rename_over(
        self, fs: JavaObject, source: JavaObject, target: JavaObject
    ) -> None:
        """Rename over ``target``. Local renames overwrite atomically; other file systems need the OVERWRITE option."""
        if fs.getUri().getScheme() == "file" and fs.rename(source, target):
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(
            source, target, options
        )

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Use the raw file system, because a local file and its checksum sidecar cannot be replaced atomically.
        is_checksum_fs = self._checksummed.isInstance(fs)
        return fs.getRawFileSystem() if is_checksum_fs else fs, hadoop_path
