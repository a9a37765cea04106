"""The date range covered by a snapshot."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.operators.rows import date_literal

DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = DAYS_PER_YEAR / 12


@dataclass(frozen=True)
class Period:
    """The inclusive date range from the registry's opening to the snapshot.

    A visit, diagnosis or death date outside this range is a data entry error. Curation keeps such
    dates; analyses ignore them, which also bounds any patient's history by the period's day count.
    """

    opening: date = date(2010, 1, 1)
    snapshot: date = date(2023, 2, 24)

    def covers(self, date_column: str) -> Column:
        """Return whether the date falls within the period."""
        return F.col(date_column).between(
            date_literal(self.opening), date_literal(self.snapshot)
        )

    def plausible(self, date_column: str) -> Column:
        """Replace dates outside the period with null, keeping the column name."""
        return F.when(self.covers(date_column), F.col(date_column)).alias(date_column)


DEFAULT_PERIOD = Period()
