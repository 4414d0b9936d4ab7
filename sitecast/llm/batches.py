"""Utilities for running NumPy and Arrow code in Spark tasks on size-limited batch slices."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import sitecast
from sitecast.llm.expressions import normalize_text
from sitecast.llm.storage import qualify_path
from sitecast.session import scratch_folder
from sitecast.sources.files import FileSystemClient

# Intermediate arrays use tens of bytes per byte of text, so this limit keeps task memory usage low.
SLICE_BYTES = 2**20

# Each batch is held in several off-heap buffers, which use significant memory at Spark's default batch size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_sessions_with_package = weakref.WeakSet()
_package_upload_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Distribute sitecast to the executors so it need not be installed there, and limit the Arrow batch size.

    The batch size is a session-level setting and is not overridden if already set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
    sc = spark.sparkContext
    with _package_upload_lock:
        if sc in _sessions_with_package:
            return
        package_path = Path(sitecast.__file__).parent
        # If the package is not a directory, it came from an archive that spark-submit has already distributed.
        if package_path.is_dir():
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in sorted(package_path.rglob("*.py")):
                    zip_file.writestr(
                        module.relative_to(package_path.parent).as_posix(),
                        module.read_bytes(),
                    )
            archive_path = qualify_path(spark, f"{scratch_folder(spark)}.zip")
            FileSystemClient(spark).write_bytes(archive_path, archive.getvalue())
            sc.addPyFile(archive_path)
        _sessions_with_package.add(sc)


def select_id_and_text(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(
        col(id_column).cast("long").alias("doc_id"),
        normalize_text(text_column).alias("text"),
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF. Nulls are passed as empty strings."""

    def in_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            pa.record_batch([texts], ["text"]) for texts in arrays
        ):
            yield func(batch["text"])

    return arrow_udf(in_slices, result_type)(normalize_text(text))
