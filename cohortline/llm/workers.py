"""Helpers for running this package's array code on the executors."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.arrays import batch_slices
from cohortline.sources.storage import create_scratch_folder

# Texts are processed in batches of this size to bound the size of a worker's temporary arrays.
BATCH_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package source to executors once per SparkContext, so they need not install it."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    # Use a unique name: Spark rejects duplicate file names, and two threads may race to add this.
    target = (
        create_scratch_folder(spark) / f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    target.create_bytes(buffer.getvalue())
    context.addPyFile(target.path)
    _contexts_with_package.add(context)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object defined in this package. Its size must be bounded by its parameters."""
    distribute_package(spark)
    return spark.sparkContext.broadcast(model)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a Spark setting. This also affects other threads using the session.

    None of the overridden settings changes query results. To isolate concurrent queries, pass the
    operator DataFrames created from ``spark.newSession()``.
    """
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the size of the Arrow batches sent to Python workers.

    The JVM and the worker each hold several off-heap copies of a batch, which adds up to hundreds
    of megabytes per executor at Spark's default batch size.
    """
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * BATCH_BYTES
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it finishes, within a block of materialised steps.

    Otherwise the files remain until garbage collection and can accumulate on disk across all steps.
    """
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def make_batched_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow columns to one value per row.

    ``func`` is called on batches in which the first column holds about ``batch_bytes`` bytes.
    """
    distribute_package(spark)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = batch_slices(columns[0], batch_bytes)
        return pa.concat_arrays(
            [func(*(c[batch] for c in columns)) for batch in slices]
        )

    return F.arrow_udf(apply_in_batches, result_type)
