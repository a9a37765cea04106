"""Read and write a lossless CSV dialect.

As in PostgreSQL's CSV, a null is an empty field and an empty string is ``""``. Quotes are doubled,
backslashes are literal, and surrounding whitespace and embedded line breaks are preserved.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortline.operators.sizes import get_conf_bytes, estimate_input_bytes
from cohortline.sources.records import UnsplittableError, read_records

logger = logging.getLogger(__name__)

# Splitting a file across tasks requires a second scan, so output files are kept small.
ROWS_PER_FILE = 500_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": ROWS_PER_FILE}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Spark reads any matching value as null, quoted or not, so this must never match real data.
    "nullValue": uuid.uuid4().hex,
}


def write_delimited(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with headers to a new directory, optionally compressed (e.g. ``gzip``)."""
    df.write.options(**WRITE_OPTIONS).csv(path, compression=compression)


def _has_large_file(lines: DataFrame, path: str) -> bool:
    """Return whether any splittable file exceeds the session's maximum partition size."""
    spark = lines.sparkSession
    split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    if estimate_input_bytes(lines) <= split_bytes:
        return False
    files = spark.read.format("binaryFile").load(path)
    return not files.where(
        f"length > {split_bytes} AND NOT endswith(path, '.gz')"
    ).isEmpty()


def _read_in_splits(
    spark: SparkSession, path: str, header: str, schema: StructType
) -> DataFrame:
    records = read_records(spark, path, header, len(schema))
    if header.endswith("\r"):
        records = records.select(F.regexp_replace("line", r"\r\z", "").alias("line"))
    parsed = F.from_csv("line", schema.toDDL(), READ_OPTIONS)
    # Using a generator ensures each record is parsed once, regardless of how its columns are used.
    return records.where(F.col("line") != "").select(F.inline(F.array(parsed)))


def read_delimited(
    spark: SparkSession, path: str, declared_schema: StructType
) -> DataFrame:
    """Read CSV files with a header. Declared columns use their declared type; others are strings.

    The line ending (LF or CRLF) is detected from the first header. A file with a different line
    ending fails header validation.

    Large files are split across tasks. Reading falls back to one task per file only if the end of
    a quoted value is ambiguous because of an unescaped quote or a missing closing quote.
    """
    lines = spark.read.text(path, lineSep="\n")
    (header,) = lines.first() or [""]
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    reader = spark.read.options(**READ_OPTIONS).option("lineSep", line_sep)
    types = {field.name.lower(): field.dataType for field in declared_schema}
    names = reader.csv(path).columns
    schema = StructType(
        [StructField(n, types.get(n.lower(), StringType())) for n in names]
    )
    if _has_large_file(lines, path):
        try:
            return _read_in_splits(spark, path, header, schema)
        except UnsplittableError as error:
            logger.warning("each file of %s is read by one task: %s", path, error)
    return reader.schema(schema).csv(path)
