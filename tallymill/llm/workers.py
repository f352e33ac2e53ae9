"""Helpers for running NumPy code on executors, slicing Arrow batches to limit memory use."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallymill.storage.folders import write_temporary_file
from tallymill.storage.scratch import new_scratch_path

SLICE_BYTES = 2**22
# Smaller slices for operations that allocate many arrays as long as their input text.
SMALL_SLICE_BYTES = 2**20
# Lower than Spark's 64 MB default, since each task holds several copies of a batch in the JVM and Python.
BATCH_BYTES = 2**23

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_sessions: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless the session already configures it.

    The package archive is written to shared storage so that executors added later can fetch it
    too. A package supplied through ``--py-files`` is already available and is not shipped again.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    context = spark.sparkContext
    if context in _prepared_sessions or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
    context.addPyFile(
        write_temporary_file(
            spark,
            f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip",
            archive.getvalue(),
        )
    )
    _prepared_sessions.add(context)


def sanitize_text(column: str) -> Column:
    """Cast a column to string for the workers, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(
    lengths: pa.Array | np.ndarray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive, non-empty slices of items whose ``lengths`` sum to roughly ``size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(np.asarray(lengths))[:-1] // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    size: int = SMALL_SLICE_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies ``compute`` to one slice of texts at a time."""
    prepare_workers(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[text_slice])
                for text_slice in iter_slices(pc.binary_length(texts), size)
            ]
        )

    return arrow_udf(apply_in_slices, result_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate integer ranges, where range ``i`` has ``lengths[i]`` values beginning at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(
        0, offsets[-1] * step, step
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of :func:`flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
