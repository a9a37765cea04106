"""File operations missing from the DataFrame API, built on the session's Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_owned_folders: dict[str, "OwnFolder"] = {}
_current_stage: ContextVar[ExitStack | None] = ContextVar("open_stage", default=None)


class Location:
    """A file or folder on the cluster's storage, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def files(self) -> list[str]:
        """List all file paths recursively, including hidden and partially written files."""
        paths = []
        iterator = self._files.listFiles(self._path, True)
        while iterator.hasNext():
            paths.append(iterator.next().getPath().toString())
        return paths

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a metadata-only fingerprint that changes when the content is rewritten."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small binary file at this path."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def move_to(self, target: "Location") -> None:
        """Move this folder within the same file system. The target must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.path)
        _owned_folders.pop(self.path, None)

    def if_own(self) -> "OwnFolder | None":
        """Return a removable ``OwnFolder`` if this process created the folder, otherwise None."""
        return _owned_folders.get(self.path)

    def new_folder(self, name: str) -> "OwnFolder":
        """Create a subfolder, which must not already exist."""
        return OwnFolder(self.spark, f"{self.path}/{name}")


class OwnFolder(Location):
    """A folder created by this process. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        _owned_folders[self.path] = self

    def remove(self) -> None:
        """Remove the folder and its content."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        _owned_folders.pop(self.path, None)

    def remove_at_exit(self) -> None:
        """Remove the folder and its content when the application ends."""
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the working folder shared by all executors, configured by ``spark.checkpoint.dir``.

    If it is unset, only local mode falls back to the system temp directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create a scratch folder on shared storage that is deleted when the application exits."""
    folder = Location(spark, get_shared_folder(spark)).new_folder(
        f"cohortline-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def limit_output_files(rows: DataFrame, max_files: int | None) -> DataFrame:
    """Coalesce a table known to be small to avoid writing one file per shuffle partition."""
    return rows.coalesce(max_files) if max_files else rows


def store_in(folder: Location, rows: DataFrame, **parquet_options) -> DataFrame:
    """Write rows as Parquet to an empty folder and read them back."""
    rows.write.mode("append").options(**parquet_options).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialise(rows: DataFrame, **parquet_options) -> DataFrame:
    """Compute rows once into a scratch table, for a result that is read many times.

    This cuts the lineage, survives the loss of any executor, and lets later steps prune columns
    and plan joins by the table's real size.
    """
    folder = create_scratch_folder(rows.sparkSession)
    if stage := _current_stage.get():
        stage.callback(folder.remove)
    return store_in(folder, rows, **parquet_options)


@contextmanager
def scratch_stage() -> Iterator[None]:
    """On exit, delete the tables that ``materialise`` created within this context and thread."""
    with ExitStack() as stage:
        stage.callback(_current_stage.reset, _current_stage.set(stage))
        yield


@contextmanager
def materialised(
    rows: DataFrame, reader: SparkSession | None = None, **parquet_options
) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the table on exit so long-running jobs do not leak storage.

    Args:
        reader: the session used to read the table back. Defaults to the session of ``rows``.
    """
    folder = create_scratch_folder(reader or rows.sparkSession)
    try:
        yield store_in(folder, rows, **parquet_options)
    finally:
        folder.remove()


class ScratchScope(ExitStack):
    """A context manager that caps its scratch tables at ``max_files`` each and deletes them on exit."""

    def __init__(self, max_files: int | None = None, **parquet_options):
        super().__init__()
        self.max_files = max_files
        self._options = parquet_options

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise a DataFrame for the lifetime of this scope."""
        return self.enter_context(
            materialised(limit_output_files(rows, self.max_files), **self._options)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
