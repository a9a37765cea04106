"""Parallel record parsing for large delimited files whose values may contain line breaks.

A line break ends a record unless it is inside a quoted value. A line's quote-state transition
depends only on that line: it preserves the state, toggles it, or resets it to a fixed value.
Counting quotes is not enough, as an unquoted value may contain an inch mark. These transitions are
closed under composition, so a prefix scan within each split, and then across splits, gives every
line's state. Only *fragments* are shuffled for this: lines that affect the quote state or are not
complete data records. All other lines stay in their partitions.

Finally, each record is validated as exactly one complete record, which guarantees that the result
matches a sequential read of the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.operators.rows import union_by_name
from cohortline.sources.storage import ScratchScope, materialise

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Spark treats text directly after a closing quote as unquoted, reading up to the next comma.
_VALUE_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"(?:[^\x00-\x20,][^,\n]*+)?+|(?!")[^,\n]*+)'
)
_RECORD_PATTERN = rf"\A{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+\r?\z"
# Match a line that starts outside a quoted value and ends inside one, and vice versa.
_OPENS_QUOTE_PATTERN = rf'\A(?:{_VALUE_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_VALUE_PATTERN})*+\r?\z'
_SPLIT_KEYS = ["file", "split"]
_LINE_KEYS = ["file", "number"]
_RECORD_KEYS = ["file", "record"]


class UnsplittableError(ValueError):
    """The files have mismatched headers or an improperly terminated quoted value."""


def _is_fragment(header: str, n_columns: int) -> Column:
    line = F.col("line")
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    # Most lines have no quotes or only doubled quotes, so they can skip the regex checks.
    has_unescaped_quote = F.replace(line, F.lit('""')).contains('"')
    is_ambiguous = has_unescaped_quote & (
        line.rlike(_CLOSES_QUOTE_PATTERN) | ~line.rlike(_RECORD_PATTERN)
    )
    return (n_commas < n_columns - 1) | (line == header) | is_ambiguous


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file, its split, and a sequential ``position`` within the split."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _toggles_before_last_reset() -> Column:
    """Build an aggregate for the toggle count discarded by the last reset, or null if no reset."""
    return F.max(F.when(F.col("resets"), F.col("turns_before")))


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative quote state of preceding lines or splits: ``was_reset`` and ``parity``.

    Each transition first sets the state to unquoted if ``resets`` is true, then toggles it
    ``turns`` times. ``parity`` covers only the toggles since the last reset.
    """
    return (
        transitions.withColumn(
            "turns_before", F.zeroifnull(F.sum("turns").over(_preceding_rows(window)))
        )
        .withColumn(
            "undone", _toggles_before_last_reset().over(_preceding_rows(window))
        )
        .withColumn("was_reset", F.isnotnull("undone"))
        .withColumn("parity", (F.col("turns_before") - F.zeroifnull("undone")) % 2)
    )


def _last_record_start(entry_parity: Column) -> Column:
    """Build an aggregate for the last record's start position, given the split's initial parity."""
    state = F.col("parity") + F.when(F.col("was_reset"), 0).otherwise(entry_parity)
    return F.max(F.when(state % 2 == 0, F.col("position")))


def _summarise_splits(line_states: DataFrame) -> DataFrame:
    """Compute each split's line number offset (``shift``), ``entry`` parity and ``open_record``.

    Splits are aggregated for both parities, as the actual one is known only after the prefix scan.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    summaries = line_states.groupBy(*_SPLIT_KEYS).agg(
        F.min("first").alias("first"),
        (F.max("last") - F.min("first") + 1).alias("size"),
        F.bool_or("resets").alias("resets"),
        (F.sum("turns") - F.zeroifnull(_toggles_before_last_reset())).alias("turns"),
        F.array(_last_record_start(F.lit(0)), _last_record_start(F.lit(1))).alias(
            "last_starts"
        ),
    )
    last_start = F.get("last_starts", F.col("parity").cast("int")) + F.col("shift")
    return (
        _with_quote_state(summaries, file_window)
        .withColumn(
            "shift",
            F.zeroifnull(F.sum("size").over(_preceding_rows(file_window)))
            - F.col("first"),
        )
        .withColumn("open_record", F.max(last_start).over(_preceding_rows(file_window)))
        .select(*_SPLIT_KEYS, "shift", F.col("parity").alias("entry"), "open_record")
    )


def _scan_lines(
    lines: DataFrame, is_fragment: Column, scratch: ScratchScope
) -> tuple[DataFrame, DataFrame]:
    """Return split summaries and fragments keyed by their record's first line number, in one scan."""
    fragment_columns = (
        F.when(is_fragment, F.col(name)).alias(name) for name in ("position", "line")
    )
    bounds = F.min("position").alias("first"), F.max("position").alias("last")
    opens = F.col("line").rlike(_OPENS_QUOTE_PATTERN)
    closes = F.col("line").rlike(_CLOSES_QUOTE_PATTERN)
    transition = {"resets": opens != closes, "turns": opens.cast("int")}
    # Non-fragment lines have null fragment columns, so they aggregate to one row per split map-side.
    line_states = scratch.store(
        lines.groupBy(*_SPLIT_KEYS, *fragment_columns)
        .agg(*bounds)
        .withColumns(transition)
    )

    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    line_states = _with_quote_state(line_states, split_window)
    splits = _summarise_splits(line_states)
    start_in_split = _last_record_start(F.col("entry")).over(split_window) + F.col(
        "shift"
    )
    fragments = (
        line_states.where(F.isnotnull("line"))
        .join(splits, _SPLIT_KEYS)
        .withColumn("record", F.coalesce(start_in_split, "open_record"))
        .select("file", F.expr("position + shift").alias("number"), "record", "line")
    )
    return splits, fragments


def _assemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate fragments into one ``line`` per record, keeping their source line numbers."""
    parts = F.sort_array(F.collect_list(F.struct("number", "line"))).alias("parts")
    line = F.array_join("parts.line", "\n").alias("line")
    line_numbers = F.col("parts.number")
    return (
        fragments.groupBy(*_RECORD_KEYS)
        .agg(parts)
        .select(*_RECORD_KEYS, line, line_numbers.alias("numbers"))
    )


def _embedded_lines(records: DataFrame) -> DataFrame:
    """Find lines that look like complete records but are embedded in a quoted value."""
    line_range = F.sequence(F.array_min("numbers"), F.array_max("numbers"))
    return records.select(
        *_RECORD_KEYS, F.explode(F.array_except(line_range, "numbers")).alias("number")
    )


def _validate_records(records: DataFrame, splits: DataFrame, header: str) -> int:
    """Validate headers and quoting, and return the row count of ``_embedded_lines``."""
    is_header = (F.col("record") == 0) & (F.col("line") == header)
    embedded_per_record = (
        F.array_max("numbers") - F.array_min("numbers") + 1 - F.array_size("numbers")
    )
    counts = union_by_name([records, splits.select("file")]).agg(
        (F.count_distinct("file") - F.count_if(is_header)).alias("headless"),
        F.count_if(~F.col("line").rlike(_RECORD_PATTERN)).alias("misquoted"),
        F.sum(embedded_per_record).alias("missed"),
    )
    n_header_mismatches, n_misquoted, n_embedded = counts.first()
    if n_header_mismatches or n_misquoted:
        raise UnsplittableError(
            f"{n_header_mismatches} other header(s), {n_misquoted} misquoted record(s)"
        )
    return n_embedded


def read_records(
    spark: SparkSession, path: str, header: str, n_columns: int
) -> DataFrame:
    """Read files that all start with ``header``, returning one ``line`` per data record.

    Raises:
        UnsplittableError: if the records can only be parsed by reading each file sequentially.
    """
    lines = _read_lines(spark, path)
    is_fragment = _is_fragment(header, n_columns)
    with ScratchScope() as scratch:
        splits, fragments = _scan_lines(lines, is_fragment, scratch)
        records, single_line_records = materialise(
            _assemble_records(fragments)
        ), lines.where(~is_fragment)
        if _validate_records(records, splits, header):
            # A later scan may split the files differently, so materialise to keep positions stable.
            lines = materialise(lines)
            splits, fragments = _scan_lines(lines, is_fragment, scratch)
            embedded = materialise(_embedded_lines(_assemble_records(fragments)))
            numbered = lines.where(~is_fragment).join(
                materialise(splits), ["file", "split"]
            )
            numbered = numbered.select(
                "file", F.expr("position + shift").alias("number"), "line"
            )
            records = materialise(
                _assemble_records(
                    union_by_name([fragments, numbered.join(embedded, _LINE_KEYS)])
                )
            )
            _validate_records(records, splits, header)
            single_line_records = numbered.join(embedded, _LINE_KEYS, "anti")
    return union_by_name(
        df.select("line")
        for df in (single_line_records, records.where(F.col("record") != 0))
    )
