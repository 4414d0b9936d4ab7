"""Fault injection helpers that simulate a crash at a given write or fail a job on an unexpected read."""

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from sitecast.sources.files import FileSystemClient


class SimulatedCrashError(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(writes_allowed: dict[str, float]) -> Iterator[dict[str, Iterator[int]]]:
    """Allow the given number of Parquet or JSON writes per folder, then fail the rest. Yield the write counters."""
    counters = {folder: itertools.count() for folder in writes_allowed}

    def with_write_limit(write: Callable) -> Callable:
        def limited_write(self, path, *args, **kwargs):
            for folder, max_writes in writes_allowed.items():
                if path.startswith(folder) and next(counters[folder]) >= max_writes:
                    raise SimulatedCrashError(path)
            return write(self, path, *args, **kwargs)

        return limited_write

    with (
        patch.object(
            DataFrameWriter, "parquet", with_write_limit(DataFrameWriter.parquet)
        ),
        patch.object(
            FileSystemClient,
            "write_json",
            with_write_limit(FileSystemClient.write_json),
        ),
    ):
        yield counters


@contextmanager
def unreadable(*paths: str) -> Iterator[None]:
    """Temporarily zero-fill Parquet files at or under ``paths`` so reads fail, preserving names, sizes and mtimes."""
    files = [
        file
        for path in map(Path, paths)
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    ]
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def rewrite_files(transform: Callable[[bytes], bytes]) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    rewrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        rewrite_files(lambda content: content)
