"""Sources, sinks and query execution for streaming jobs.

No job uses a watermark. Forms are entered up to years late, and one mistyped year such as 3018
would advance the watermark past every valid form.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortline.concurrency import run_for_each_key
from cohortline.operators.rows import create_empty_df, union_by_name
from cohortline.operators.sieve import should_use_bloom_filter
from cohortline.operators.sizes import estimate_input_bytes
from cohortline.registry import Registry
from cohortline.registry.forms import PATCHED_FORMS
from cohortline.registry.views import SnapshotMismatchError
from cohortline.sources.layouts import Parts
from cohortline.sources.schemas import AUDIT_COLUMNS, SCHEMAS
from cohortline.sources.snapshot import conform_to_schema, read_with_source_schema
from cohortline.sources.storage import ScratchScope, materialised
from cohortline.sources.tables import Store, VersionedTable

# Up to this size, a full scan of the patches table per batch is cheaper than a key lookup.
SMALL_PATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Feed:
    """Source and trigger settings for a streaming job.

    Attributes:
        inbox_dir: landing folder for Parquet files, with one subfolder per table. If unset, the
            snapshot's rows are replayed to backfill the job's tables.
        files_per_batch: maximum number of inbox files per table in a micro-batch.
        replay_batches: number of micro-batches to split a replayed table into.
        poll_seconds: trigger interval for polling for new files. If unset, the job processes the
            available data and stops, and the next run resumes from the checkpoint.
    """

    inbox_dir: str | None = None
    files_per_batch: int = 1_000
    replay_batches: int = 3
    poll_seconds: int | None = None


REPLAY_SOURCE = Feed()


class StreamJob:
    """One run of a streaming job. Checkpoints are stored with its tables in the output folder."""

    def __init__(
        self, spark: SparkSession, snapshot_dir: str, output_dir: str | None, feed: Feed
    ):
        self.spark, self.feed = spark, feed
        self.snapshot = Registry(spark, snapshot_dir)
        self.store = Store(spark, output_dir)

    def arriving(self, *tables: str) -> Registry:
        """Return a registry that streams these raw tables and reads the rest from the snapshot."""
        return self.snapshot.with_tables(
            run_for_each_key(self.spark, tables, self._stream)
        )

    def append(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append each stream exactly once to the Parquet table of that name, and read it back."""
        paths = {name: (self.store.folder / name).path for name in outputs}
        self._run(
            {
                name: df.writeStream.format("parquet").option("path", paths[name])
                for name, df in outputs.items()
            }
        )
        return {
            name: self.spark.read.schema(df.schema).parquet(paths[name])
            for name, df in outputs.items()
        }

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataFrame:
        """Call ``handler`` on each micro-batch to update the table ``name``, then read it back.

        A batch is replayed if the job stopped before committing it, so ``handler`` must be
        idempotent.
        """
        self._run(
            {name: stream_df.writeStream.outputMode("update").foreachBatch(handler)}
        )
        table = self.store.table(name)
        if not table.exists():
            # No data has arrived yet; create the table from an empty batch that precedes batch 0.
            handler(create_empty_df(self.spark, stream_df.schema), -1)
        return table.read()

    def each_arrival(
        self, name: str, tables: Sequence[str], handler: Callable[[Registry, int], None]
    ) -> DataFrame:
        """Like ``each_batch``, but pass ``handler`` a registry whose ``tables`` hold the batch.

        This keeps joins and state out of the streaming query, where a hot key would overload one
        task. All work runs in batch jobs, where adaptive query execution handles the skew. Each
        batch is materialised without the columns that curation never reads: audit timestamps, and
        the ids of tables that are never patched.
        """
        patched_tables = [form.table for form in PATCHED_FORMS if form.table in tables]
        patches = self._indexed_patches() if patched_tables else None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialised(
                batch_df, reader=self.spark
            ) as forms, ScratchScope() as scratch:
                raw_tables = {
                    t: forms.where(F.isnotnull(t)).select(f"{t}.*") for t in tables
                }
                if patches and not self._outweighs_patches(forms):
                    ids = union_by_name(
                        raw_tables[table].select("id") for table in patched_tables
                    )
                    raw_tables["patches"] = scratch.store(patches.lookup(ids))
                handler(self.snapshot.with_tables(raw_tables), batch_id)

        def read_as_struct(table: str) -> DataFrame:
            unused_columns = (
                AUDIT_COLUMNS if table in patched_tables else ("id", *AUDIT_COLUMNS)
            )
            return (
                self._stream(table)
                .drop(*unused_columns)
                .select(F.struct("*").alias(table))
            )

        return self.each_batch(
            name,
            union_by_name(
                run_for_each_key(self.spark, tables, read_as_struct).values()
            ),
            process_batch,
        )

    def start_from(
        self,
        table: VersionedTable,
        source: str,
        write: Callable[[DataFrame, dict], object],
    ) -> None:
        """Initialise ``table`` on the first run by passing ``write`` the raw source and properties.

        Raises:
            SnapshotMismatchError: if the table was initialised from a different snapshot.
        """
        lineage = {"inputs": self.snapshot.fingerprint(source)}
        if not table.exists():
            write(self.snapshot.raw(source), lineage)
        elif table.properties() != lineage:
            raise SnapshotMismatchError(
                f"{table.folder.path} was started from another {source}; use a new output folder"
            )

    def upsert(
        self, name: str, aggregate_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Maintain a streaming aggregate in a table by upserting each batch's updated rows."""
        table = self.store.table(name)
        return self.each_batch(
            name, aggregate_df, lambda updates, _: table.replace(updates, key)
        )

    def _indexed_patches(self) -> VersionedTable | None:
        """Partition a large patches table by form id, so each batch reads only what it needs."""
        size = self.snapshot.size("patches")
        if size <= SMALL_PATCH_BYTES:
            return None
        table = self.store.table("patches_by_id", Parts.hashed("id", size))
        lineage = {"inputs": self.snapshot.fingerprint("patches")}
        if table.properties() != lineage:
            table.write(self.snapshot.raw("patches"), properties=lineage)
        return table

    def _outweighs_patches(self, forms: DataFrame) -> bool:
        """Check if shuffling a batch's ids for a lookup costs more than scanning all patches."""
        return should_use_bloom_filter(forms) and estimate_input_bytes(
            forms
        ) > self.snapshot.size("patches")

    def _stream(self, table: str) -> DataFrame:
        if self.feed.inbox_dir:
            path = f"{self.feed.inbox_dir}/{table}"
            files_per_batch = self.feed.files_per_batch
            schema = self._inbox_schema(table)
        else:
            path, files_per_batch = self._replay(table)
            schema = self.snapshot.raw(table).schema
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return conform_to_schema(reader.parquet(path), table)

    def _inbox_schema(self, table: str) -> StructType:
        """Return the declared schema plus any extra columns in the snapshot's table."""
        declared = SCHEMAS[table]
        if table not in self.snapshot.table_names:
            return declared
        stored = read_with_source_schema(
            self.spark, self.snapshot.snapshot_dir, table
        ).schema
        return StructType(
            [*declared, *(f for f in stored if f.name.lower() not in declared.names)]
        )

    def _replay(self, table: str) -> tuple[str, int]:
        """Split a snapshot table into replay files once, so a restart sees the same files."""
        replay_table = self.store.table(f"replayed/{table}")
        num_batches = self.feed.replay_batches

        def write_replay_files(df: DataFrame, lineage: dict) -> None:
            max_partition_rows = (
                df.groupBy(F.spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
            rows_per_file = math.ceil((max_partition_rows or 0) / num_batches)
            replay_table.write(df, properties=lineage, maxRecordsPerFile=rows_per_file)

        self.start_from(replay_table, table, write_replay_files)
        files_per_batch = math.ceil(len(replay_table.read().inputFiles()) / num_batches)
        return f"{replay_table.folder.path}/{replay_table.version()}", files_per_batch

    def _run(self, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop them all."""
        seconds = self.feed.poll_seconds
        trigger = (
            {"processingTime": f"{seconds} seconds"}
            if seconds
            else {"availableNow": True}
        )
        queries = []
        try:
            for name, writer in writers.items():
                checkpoint_dir = f"{self.store.folder.path}/progress/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
