"""Test helpers for building small snapshots and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortline import plain_sql
from cohortline.operators.rows import create_local_df
from cohortline.sources.schemas import SCHEMAS
from cohortline.sources.storage import Location

RAW_ITEM_COLUMNS = SCHEMAS["esc_val_ela"].names[4:17]


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write raw table rows to Parquet. Omitted fields are null; omitted row numbers are generated."""
    schema = to_arrow_schema(SCHEMAS[table])
    for name in dict.fromkeys(
        name for row in rows for name in row if name not in schema.names
    ):
        schema = schema.append(pa.field(name, pa.string()))
    if schema.names[0].endswith("_no"):
        rows = [
            {schema.names[0]: row_no, **row} for row_no, row in enumerate(rows, start=1)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_snapshot(snapshot_dir: Path, **tables: Sequence[dict]) -> str:
    for table in SCHEMAS:
        write_rows(snapshot_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(snapshot_dir)


def assessment(
    pid, visit_date, item_scores="4 4 4 4 4 - 4 4 4 4 4 4 4", **fields
) -> dict:
    answers = dict(zip(RAW_ITEM_COLUMNS, item_scores.split(), strict=True))
    return {"pid": pid, "fecha_visita_esc_val_ela": visit_date, **answers, **fields}


def make_nutrition_form(pid, visit_date, advised=None, fitted=None, **fields) -> dict:
    peg_flags = {"indicacion_peg": advised, "portador_peg": fitted}
    return {"pid": pid, "fecha_visita_datos_antro": visit_date, **peg_flags, **fields}


def make_respiratory_form(pid, visit_date, **fields) -> dict:
    return {"pid": pid, "fecha_visita_fun_res": visit_date, **fields}


def run_reference_sql(snapshot_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference SQL statement against a snapshot in DuckDB."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(table)
    return connection.sql(plain_sql.build_statement(name))


def evaluate(spark, column_fn, inputs: Iterable) -> dict:
    """Apply a column function to each input string and return the results keyed by input."""
    df = create_local_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def _sort_key(row):
    return [(v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def stopped_at(path_part: str):
    """Inject and expect a failure after a matching version is written but before it is published."""
    original_create_text = Location.create_text

    def create_text_or_fail(location, text):
        if path_part in location.path:
            raise InterruptedError("stopped on purpose")
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="on purpose"
    ):
        monkeypatch.setattr(Location, "create_text", create_text_or_fail)
        yield
