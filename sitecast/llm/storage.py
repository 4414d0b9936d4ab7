"""Binary file I/O on shared storage for Spark tasks.

Files are content-addressed and published by rename. A retried or speculative task therefore rewrites the same file or
writes a separate one, and never publishes a partial file. A Parquet index committed by Spark lists the valid files, so
orphan files from a lost executor are never read.
"""

import posixpath
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every node resolves it to the same location as Spark."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically by renaming a temporary file."""
    filesystem, target_path = _locate(path)
    folder = posixpath.dirname(target_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, file_path = _locate(path)
    return filesystem.open_input_file(file_path)


def commit_index(index_df: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes the files, then commit and return their index. Fails if the index already exists."""
    index_df.write.parquet(f"{folder}/index")
    return read_index(index_df.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
