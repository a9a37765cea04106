"""Versioned output tables with atomic commits.

Each write goes to a new folder, ``v000001``, ``v000002`` and so on, and is committed only once its
``_version.json`` exists. An interrupted write therefore leaves the previous version readable, and a
rerun replaces the data without touching files that a reader may have open. Concurrent writers are
not supported. On a cluster with a transactional table format, this is the module to replace.
"""

import json
import logging
import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortline.operators.joins import (
    SPAN_COLUMNS,
    null_safe_join,
    semi_join,
    filter_within_spans,
)
from cohortline.operators.places import without_places
from cohortline.operators.rows import create_empty_df, union_by_name
from cohortline.sources import delimited
from cohortline.sources.buckets import bucket_count, read_buckets
from cohortline.sources.layouts import BucketSpec, Parts, write_files
from cohortline.sources.skipping import KEY_HASH, KEY_ORDER, Scan
from cohortline.sources.storage import Location, create_scratch_folder

logger = logging.getLogger(__name__)

MAX_DELTA_LAYERS = 12
# Compaction rewrites the whole table once the deltas reach this fraction of the base layer's size.
REWRITE_THRESHOLD = 0.25

_MANIFEST_FILE = "_version.json"
_VERSION_PATTERN = re.compile(r"v\d{6,}")
_LAYER = "_layer"
_TOP_LAYER = "_top_layer"
_CLEARED = "_cleared"
_INDEX_SCHEMA = StructType(
    [StructField(name, LongType()) for name in (KEY_HASH, KEY_ORDER)]
)


def _get_partition_spec(manifest: dict) -> Parts | None:
    return Parts(*manifest["parts"]) if manifest["parts"] else None


def _sum_metric(manifest: dict, metric: str) -> int:
    return sum(layer[metric] for layer in manifest["observed"].values())


def _layer_number(manifest: dict) -> Column:
    """Extract the version number from each row's source file path."""
    relative_path = F.substring_index(
        "_metadata.file_path", "/", -3 if manifest["parts"] else -2
    )
    return F.ltrim(F.substring_index(relative_path, "/", 1), F.lit("v")).cast("long")


class VersionedTable:
    """A stored table that supports overwrite, upsert and append.

    Args:
        layout: partitioning or bucketing to apply on overwrite. Rows with the same key must fall
            in the same partition. The number of hash partitions grows with the table. Bucketed
            tables only support overwrite.
    """

    def __init__(self, folder: Location, layout: Parts | BucketSpec | None = None):
        self.folder, self._layout = folder, layout
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest() is not None

    def version(self) -> str | None:
        """Return the folder name of the latest committed version."""
        manifest = self._manifest()
        return manifest["layers"][-1] if manifest else None

    def properties(self) -> dict:
        """Return the table properties committed with the current version."""
        manifest = self._manifest()
        return manifest["properties"] if manifest else {}

    def observed(self) -> dict[str, int]:
        """Return ``n_rows``, ``n_bytes`` and the other metrics collected during the last write."""
        manifest = self._required_manifest()
        return manifest["observed"][manifest["layers"][-1]]

    def current_folders(self) -> list[str]:
        """Return the folders that hold the current version's data files."""
        manifest = self._required_manifest()
        return [
            path
            for name in manifest["layers"]
            for path in self._paths(manifest, name, None)
        ]

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not change the returned DataFrame."""
        return self._content(self._required_manifest())

    def read_in_place(self) -> DataFrame:
        """Like ``read``, but include a bucketed table's row positions for ``bucketed_join``."""
        manifest = self._required_manifest()
        schema = StructType.fromJson(manifest["schema"])
        if not bucket_count(schema):
            return self._content(manifest)
        (layer,) = manifest["layers"]
        return read_buckets(
            self.folder.spark, (self.folder / layer).full_path(), schema
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys``.

        Uses partition pruning and Parquet page skipping to avoid reading other keys.
        ``keys`` must include the partitioning columns, with their stored types.
        """
        manifest, scans = self._required_manifest(), None
        if partition_spec := _get_partition_spec(manifest):
            scans = partition_spec.scans_for(keys, _sum_metric(manifest, "n_rows"))
        return semi_join(self._content(manifest, scans), keys)

    def lookup_spans(self, spans: DataFrame) -> DataFrame:
        """Like ``lookup``, but limited to rows whose sort value is between ``since`` and ``until``.

        Parquet skips pages outside the span unless the table has had upserts: a replacement row may
        lie outside the span, so all of the key's rows must then be read.
        """
        manifest = self._required_manifest()
        spans = spans.where("since <= until")
        partition_spec = _get_partition_spec(manifest)
        if not (partition_spec and partition_spec.order):
            raise ValueError(
                f"{self.folder.path} was written without an order within its keys"
            )
        range_columns = () if manifest.get("key") else SPAN_COLUMNS
        scans = partition_spec.scans_for(
            spans, _sum_metric(manifest, "n_rows"), range_columns
        )
        return filter_within_spans(
            self._content(manifest, scans), spans, F.expr(partition_spec.order)
        )

    def write(
        self,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        properties: Mapping | None = None,
        **options,
    ) -> DataFrame:
        """Overwrite the table and read it back. ``options`` are passed to ``write_files``.

        Args:
            properties: JSON-serialisable table properties to commit with the data.
        """
        if isinstance(self._layout, BucketSpec):
            df = self._layout.placed(df)
        manifest = {
            "schema": df.schema.jsonValue(),
            "format": file_format,
            "parts": self._layout if isinstance(self._layout, Parts) else None,
            "properties": dict(properties or {}),
        }
        return self._content(self._publish(df, manifest, [], **options))

    def replace_parts(
        self,
        df: DataFrame,
        partition_values: Collection[int],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        manifest = self._required_manifest()
        for layer, partitions in manifest["held"].items():
            manifest["held"][layer] = [
                value for value in partitions if value not in partition_values
            ]
        active_layers = [
            layer for layer in manifest["layers"] if manifest["held"][layer]
        ]
        self._publish(df, manifest, active_layers, sort_by=sort_by)

    def replace(
        self,
        df: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same key. This is idempotent.

        Only the new rows are written, as a delta layer that is merged on read with the older files
        of the same partitions. Delta layers are compacted as they accumulate.

        Args:
            key: key columns, the same in every call. Values may be null and need not be unique.
            cleared: additional keys whose stored rows are deleted even if absent from ``df``.
            properties: table properties to update in the same commit.
        """
        tombstones = (
            []
            if cleared is None
            else [cleared.select(*key, F.lit(True).alias(_CLEARED))]
        )
        self._amend(df, tombstones, list(key), dict(properties or {}))

    def append(self, df: DataFrame, properties: Mapping | None = None) -> DataFrame:
        """Append ``df`` and read back only the appended rows.

        ``properties`` are updated in the same commit, so they can record what was appended.
        """
        return self._amend(df, [], [], dict(properties or {}))

    def discard_superseded(self, *, of_application: bool = False) -> list[str]:
        """Delete superseded versions written by this instance or, optionally, this application.

        Returns:
            The superseded folders of earlier runs, which are left to the site's retention policy.
        """
        in_use = self._required_manifest()["layers"]
        for name in [name for name in self._versions() if name not in in_use]:
            owned_folder = (self.folder / name).if_own()
            if owned_folder and (of_application or name in self._written):
                owned_folder.remove()
        return [
            f"{self.folder.path}/{name}"
            for name in self._versions()
            if name not in in_use
        ]

    def _versions(self) -> list[str]:
        names = filter(_VERSION_PATTERN.fullmatch, self.folder.names())
        return sorted(names, key=lambda name: int(name[1:]))

    def _manifest(self) -> dict | None:
        for name in reversed(self._versions()):
            manifest_file = self.folder / f"{name}/{_MANIFEST_FILE}"
            if manifest_file.exists():
                return json.loads(manifest_file.read_text())
        return None

    def _required_manifest(self) -> dict:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(
                f"{self.folder.path} is missing or was never finished"
            )
        return manifest

    def _publish(
        self, df: DataFrame, manifest: dict, prior_layers: list[str], **options
    ) -> dict:
        """Write a new layer on top of ``prior_layers``, commit it and return the new manifest."""
        versions = self._versions()
        name = f"v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
        target = self.folder.new_folder(name)
        self._written.add(name)
        metrics = write_files(
            df, target, manifest["format"], _get_partition_spec(manifest), **options
        )
        metadata = {"observed": metrics | {"n_bytes": target.size()}}
        if manifest["parts"]:
            metadata["held"] = [
                int(entry.partition("=")[2]) for entry in target.names() if "=" in entry
            ]
        new_manifest = manifest | {"layers": [*prior_layers, name]}
        for field, value in metadata.items():
            new_manifest[field] = {
                layer: manifest[field][layer] for layer in prior_layers
            } | {name: value}
        (target / _MANIFEST_FILE).create_text(json.dumps(new_manifest))
        logger.info("published %s with %d row(s)", target.path, metrics["n_rows"])
        return new_manifest

    def _amend(
        self, df: DataFrame, marks: list, key: list[str], properties: dict
    ) -> DataFrame:
        manifest = self._manifest()
        if manifest is None:
            self.write(df, properties=properties)
            manifest = self._required_manifest()
        else:
            if manifest.setdefault("key", key) != key:
                raise ValueError(
                    f"{self.folder.path} is amended by {manifest['key']}, not {key}"
                )
            fields = manifest["schema"]["fields"]
            existing_names = {field["name"] for field in fields}
            fields += [
                field.jsonValue()
                for field in df.schema
                if field.name not in existing_names
            ]
            manifest["properties"] |= properties
            manifest = self._publish(
                union_by_name([df, *marks]), manifest, manifest["layers"]
            )
        self._fold_if_due(manifest)
        return self._load(manifest, manifest["layers"][-1:])

    def _fold_if_due(self, manifest: dict) -> None:
        """Compact delta layers if there are too many, and repartition if partitions are oversized.

        The whole table is rewritten only after it has grown by a fixed fraction, which bounds the
        amortised write amplification.
        """
        (base, *delta_layers), partition_spec = manifest["layers"], _get_partition_spec(
            manifest
        )
        stored_bytes = _sum_metric(manifest, "n_bytes")
        needs_repartition = partition_spec and partition_spec.are_overfull(stored_bytes)
        if len(delta_layers) <= MAX_DELTA_LAYERS and not needs_repartition:
            return
        # Delete what the last compaction superseded; keep this one's inputs for active readers.
        self.discard_superseded()
        base_bytes = manifest["observed"][base]["n_bytes"]
        if (
            stored_bytes - base_bytes < REWRITE_THRESHOLD * base_bytes
            and not needs_repartition
        ):
            self._publish(self._overlay(manifest, delta_layers), manifest, [base])
            return
        df = self._content(manifest)
        if partition_spec:
            largest = max(
                manifest["observed"].values(), key=lambda layer: layer["n_bytes"]
            )
            partition_spec = partition_spec.resized(
                df.count() * largest["n_bytes"] / max(largest["n_rows"], 1)
            )
        self._publish(df, manifest | {"parts": partition_spec}, [])

    def _paths(
        self, manifest: dict, layer: str, partitions: set[int] | None
    ) -> list[str]:
        path = f"{self.folder.path}/{layer}"
        if not manifest["parts"]:
            return [path]
        selected = (
            value
            for value in manifest["held"][layer]
            if partitions is None or value in partitions
        )
        return [
            f"{path}/{_get_partition_spec(manifest).name}={value}" for value in selected
        ]

    def _load(
        self,
        manifest: dict,
        layers: list[str],
        scans: list | None = None,
        *,
        marks: bool = False,
    ) -> DataFrame:
        """Read the given layers. With ``marks``, include the tombstone flag and layer number."""
        spark = self.folder.spark
        schema = StructType.fromJson(manifest["schema"])
        is_filtered = any(scan.condition is not None for scan in scans or [])
        if marks:
            schema.add(_CLEARED, "boolean").add(_LAYER, "long")
        read_schema = StructType([*schema, *_INDEX_SCHEMA]) if is_filtered else schema
        options = delimited.READ_OPTIONS if manifest["format"] == "csv" else {}
        reader = (
            spark.read.format(manifest["format"]).options(**options).schema(read_schema)
        )
        dfs = []
        for partitions, condition in [(None, None)] if scans is None else scans:
            if paths := [
                path
                for name in layers
                for path in self._paths(manifest, name, partitions)
            ]:
                df = reader.load(paths)
                if marks:
                    df = df.withColumn(_LAYER, _layer_number(manifest))
                dfs.append(
                    df.where(condition).drop(*_INDEX_SCHEMA.names)
                    if is_filtered
                    else df
                )
        return without_places(
            union_by_name(dfs) if dfs else create_empty_df(spark, schema)
        )

    def _overlay(
        self, manifest: dict, layers: list[str], scans: list | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest layer that contains it, including tombstones."""
        if not manifest["key"]:
            return self._load(manifest, layers, scans)
        base_df = self._load(manifest, layers[:1], scans, marks=True).drop(_LAYER)
        deltas = self._load(manifest, layers[1:], scans, marks=True)
        latest_layers = deltas.groupBy(*manifest["key"]).agg(
            F.max(_LAYER).alias(_TOP_LAYER)
        )
        older_deltas = self._load(manifest, layers[1:-1], scans, marks=True)
        joined_df = null_safe_join(
            union_by_name([base_df, older_deltas]), latest_layers, manifest["key"]
        )
        # Rows in the latest delta cannot have been superseded, so they bypass the join.
        latest_delta = self._load(manifest, layers[1:][-1:], scans, marks=True)
        retained_df = joined_df.where(F.equal_null(_LAYER, _TOP_LAYER))
        return union_by_name([retained_df, latest_delta]).drop(_LAYER, _TOP_LAYER)

    def _content(self, manifest: dict, scans: list[Scan] | None = None) -> DataFrame:
        """Read current rows, limited to any ``scans``. Only partitions with deltas need a join."""
        layers = manifest["layers"]
        if len(layers) == 1 or not manifest.get("key"):
            return self._load(manifest, layers, scans)
        unmodified_dfs = []
        if manifest["parts"]:
            delta_partitions = set().union(
                *(manifest["held"][name] for name in layers[1:])
            )
            if scans is None:
                scans = [Scan(delta_partitions.union(manifest["held"][layers[0]]))]
            base_scans = [
                scan._replace(parts=scan.parts - delta_partitions) for scan in scans
            ]
            scans = [
                scan._replace(parts=scan.parts & delta_partitions) for scan in scans
            ]
            unmodified_dfs = [self._load(manifest, layers[:1], base_scans)]
        merged_df = self._overlay(manifest, layers, scans).where(F.isnull(_CLEARED))
        return union_by_name([merged_df.drop(_CLEARED), *unmodified_dfs])


class Store:
    """The folder that holds a job's output tables.

    If no folder is given, outputs go to scratch space that lasts for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = (
            Location(spark, folder) if folder else create_scratch_folder(spark)
        )

    def table(
        self, name: str, layout: Parts | BucketSpec | None = None
    ) -> VersionedTable:
        """Return a handle to the named table, which need not exist yet."""
        return VersionedTable(self.folder / name, layout)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def write(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite a table and read it back. Accepts the options of ``VersionedTable.write``."""
        return self.table(name).write(df, **options)
