"""Select, rename, reorder and transform the columns of a table with an evolving schema.

Forms gain questions over time, so columns are selected by pattern or position as well as by name,
and unreferenced columns pass through unchanged.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    available: Sequence[str], required: Iterable[str], table: str = "table"
) -> None:
    """Raise a single ``MissingColumnsError`` listing all missing required columns, if any."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{table} lacks the column(s): {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


@dataclass(frozen=True)
class Selector:
    """Selects column names in schema order. Selectors combine with ``|``, ``&`` and ``~``."""

    pick: Callable[[Sequence[str]], set[str]]

    def __call__(self, names: Sequence[str]) -> list[str]:
        selected = self.pick(names)
        return [name for name in names if name in selected]

    def __or__(self, other: "Selector") -> "Selector":
        return Selector(lambda names: self.pick(names) | other.pick(names))

    def __and__(self, other: "Selector") -> "Selector":
        return Selector(lambda names: self.pick(names) & other.pick(names))

    def __invert__(self) -> "Selector":
        return Selector(lambda names: set(names) - self.pick(names))


def all_columns() -> Selector:
    """Select all columns."""
    return Selector(set)


def by_name(*required: str) -> Selector:
    """Select the named columns, all of which must exist."""

    def pick(names: Sequence[str]) -> set[str]:
        require_columns(names, required)
        return set(required)

    return Selector(pick)


def starts_with(prefix: str) -> Selector:
    """Select columns by case-insensitive prefix."""
    return Selector(
        lambda names: {n for n in names if n.lower().startswith(prefix.lower())}
    )


def ends_with(suffix: str) -> Selector:
    """Select columns by case-insensitive suffix."""
    return Selector(
        lambda names: {n for n in names if n.lower().endswith(suffix.lower())}
    )


def between(first: str, last: str) -> Selector:
    """Select the inclusive range of columns between ``first`` and ``last``, both of which must exist."""

    def pick(names: Sequence[str]) -> set[str]:
        require_columns(names, (first, last))
        start, end = sorted((names.index(first), names.index(last)))
        return set(names[start : end + 1])

    return Selector(pick)


def select_columns(df: DataFrame, selector: Selector) -> DataFrame:
    """Keep the selected columns."""
    return df.drop(*(~selector)(df.columns))


def drop_columns(df: DataFrame, selector: Selector) -> DataFrame:
    """Drop the selected columns."""
    return df.drop(*selector(df.columns))


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving order. Unlike ``withColumnsRenamed``, fail if a column is missing."""
    require_columns(df.columns, renames)
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def move_columns(
    df: DataFrame,
    names: Sequence[str],
    *,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Move columns, in the given order, before or after an anchor column, or to the front by default.

    The anchor may itself be one of the moved columns.
    """
    if before and after:
        raise ValueError("give either 'before' or 'after', not both")
    anchor = before or after
    require_columns(df.columns, [*names, anchor] if anchor else names)
    insert_index = df.columns.index(anchor) + bool(after) if anchor else 0
    left = [name for name in df.columns[:insert_index] if name not in names]
    right = [name for name in df.columns[insert_index:] if name not in names]
    return df.select(*map(quoted, [*left, *names, *right]))


def transform_columns(
    df: DataFrame, selector: Selector, function: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``function`` to every selected column, in a single projection."""
    return df.withColumns(
        {name: function(column(name)) for name in selector(df.columns)}
    )
