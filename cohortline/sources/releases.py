"""Publish reports to a stable path for consumers that are not version-aware.

Each release is written to a staging folder and then replaces the previous one, which is archived
permanently. The path therefore holds one complete release, or briefly none between the two renames.
This requires storage with atomic directory renames, such as HDFS.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortline.operators.rows import create_empty_df
from cohortline.sources import delimited
from cohortline.sources.layouts import write_files
from cohortline.sources.storage import Location

_DATE_FILE = "_release_date"


def _release_date(folder: Location) -> date:
    return date.fromisoformat((folder / _DATE_FILE).read_text())


class ReleasedReport:
    """A report's latest release, stored as CSV in ``folder/name``. Assumes a single writer."""

    def __init__(self, folder: Location, name: str):
        self.current = folder / name
        self._drafts = folder / f"drafts/{name}"
        self._archive = folder / f"past_releases/{name}"

    def publish(self, rows: DataFrame, release_date: date) -> DataFrame:
        """Publish rows in their existing order, and return a DataFrame of the written files.

        A release older than the current one is archived immediately instead of replacing it.

        Raises:
            FileExistsError: if the path holds something other than a release.
        """
        if self.current.exists() and not (self.current / _DATE_FILE).exists():
            raise FileExistsError(f"{self.current.path} is not a released report")
        staging_folder = self._drafts.new_folder(uuid.uuid4().hex)
        write_files(rows, staging_folder, "csv")
        (staging_folder / _DATE_FILE).create_text(release_date.isoformat())
        if self.current.exists():
            if _release_date(self.current) > release_date:
                return self._read(self._archived(staging_folder), rows.schema)
            self._archived(self.current)
        staging_folder.move_to(self.current)
        return self._read(self.current, rows.schema)

    def before(self, cutoff_date: date, schema: StructType) -> DataFrame:
        """Return the latest archived release before ``cutoff_date``, or an empty DataFrame."""
        earlier_releases = [
            name for name in self._archive.names() if name < cutoff_date.isoformat()
        ]
        if not earlier_releases:
            return create_empty_df(self.current.spark, schema)
        return self._read(self._archive / earlier_releases[-1], schema)

    def _archived(self, release: Location) -> Location:
        target = (
            self._archive / f"{_release_date(release)}.{len(self._archive.names()):06d}"
        )
        release.move_to(target)
        return target

    def _read(self, release: Location, schema: StructType) -> DataFrame:
        reader = release.spark.read.options(
            **delimited.READ_OPTIONS, recursiveFileLookup=True
        )
        return reader.csv(release.path, schema)
