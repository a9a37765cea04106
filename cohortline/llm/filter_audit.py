"""Audit filter interactions: rows removed per step of every filter order, and Shapley values.

The filters are modelled as players in a cooperative game, where a coalition's value is the number
of documents that fail at least one of its filters. The rows removed by any step are the difference
between two coalition values, and a filter's Shapley value is the difference between two potentials
(Hart and Mas-Colell, "Potential, Value, and Consistency"). The documents are therefore scanned
once, regardless of the number of orders. A coalition is a bitmask with one bit per filter.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.corpus import clean_text
from cohortline.operators.columns import column
from cohortline.sources.storage import materialise

# With more filters, the permutations would produce hundreds of thousands of rows per corpus part.
MAX_FILTERS = 7
# Salt buckets per digest, to avoid skew when joining each row to its text's minimum doc_id.
NUM_SALTS = 1024

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_STEPS_SCHEMA = "array<struct<filter_order string, step int, earlier int, own int>>"


@dataclass(frozen=True)
class TextFilterConfig:
    """Thresholds for the per-document text filters. Words are case-sensitive."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    forbidden_pattern: str = "[#$%&*|]"


def _with_duplicate_flag(df: DataFrame) -> DataFrame:
    """Flag rows that share a ``digest`` with a smaller ``doc_id``, using a salted join."""
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64("row"), NUM_SALTS))
    digest_window = Window.partitionBy("digest")
    min_ids_df = (
        salted_df.groupBy("digest", "salt")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .withColumn("first", F.min("low").over(digest_window))
        .where(F.col("high") > F.col("first"))
        .select("digest", "salt", "first")
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    flagged_df = salted_df.join(min_ids_df, ["digest", "salt"], "left").withColumn(
        "is_copy", is_duplicate
    )
    return flagged_df.drop("row", "digest", "salt", "first")


def evaluate_filters(
    docs: DataFrame,
    config: TextFilterConfig = TextFilterConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Evaluate five filters independently on every row.

    Null text is treated as empty, so it fails only the length filter and possibly the duplicate
    filter. A row is a duplicate if its SHA-256 matches a text with a smaller id in any corpus part.
    Repeated rows therefore get the same flags, and rows with a null id are ignored by duplicate
    detection. Texts are never truncated and need about 30 bytes of heap per input byte. Only
    digests and flags are shuffled.

    Returns:
        ``doc_id``, ``part``, and the flags ``is_short``, ``is_repetitive``, ``is_shouting``,
        ``has_symbols`` and ``is_copy``.
    """
    text = F.col("text")
    num_words, num_distinct = (
        F.size(col).cast("long") for col in ("words", F.array_distinct("words"))
    )
    uppercase_text = F.regexp_replace(text, "[^A-Z]+", "")
    num_chars, num_uppercase = (
        F.length(col).cast("long") for col in (text, uppercase_text)
    )
    key_cols = column(id_col).alias("doc_id"), column(part_col).alias("part")
    flags_df = (
        docs.select(*key_cols, clean_text(text_col).alias("text"))
        .withColumn("words", F.array_remove(F.split(text, _WHITESPACE_PATTERN), ""))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "part",
            (num_words < config.min_words).alias("is_short"),
            (100 * num_distinct < config.min_distinct_percent * num_words).alias(
                "is_repetitive"
            ),
            (100 * num_uppercase > config.max_capital_percent * num_chars).alias(
                "is_shouting"
            ),
            text.rlike(config.forbidden_pattern).alias("has_symbols"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    return _with_duplicate_flag(materialise(flags_df))


def _compute_coalition_values(metric: str, num_coalitions: int) -> Column:
    """For each coalition, sum a metric over the failure ``patterns`` that the coalition removes."""

    def coalition_value(coalition: Column) -> Column:
        matched = F.filter("patterns", lambda x: x["fails"].bitwiseAND(coalition) != 0)
        return F.aggregate(
            matched, F.lit(0).cast("long"), lambda acc, x: acc + x[metric]
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_coalitions - 1)), coalition_value)


def _compute_shapley_potentials(coalition_values: Column, num_filters: int) -> Column:
    """Compute each coalition's potential, scaled by the factorial of its size to be an integer.

    A potential is ``(value(S) + the sum of potential(S without i) over all i in S) / size(S)``.
    Removing a member always gives a smaller bitmask, so a single ascending pass is enough.
    """

    def append_potential(potentials: Column, coalition: Column) -> Column:
        total = F.factorial(F.bit_count(coalition) - 1) * coalition_values[coalition]
        for bit in (1 << i for i in range(num_filters)):
            total += F.when(
                coalition.bitwiseAND(bit) != 0, potentials[coalition - bit]
            ).otherwise(0)
        return F.array_append(potentials, total)

    coalitions = F.sequence(F.lit(1), F.lit((1 << num_filters) - 1))
    return F.aggregate(coalitions, F.lit([0]).cast("array<long>"), append_potential)


def _steps(filter_names: Sequence[str]) -> Column:
    """List every step of every order, with bitmasks of the ``earlier`` filters and its ``own``."""
    separator = "" if all(len(name) == 1 for name in filter_names) else ">"
    steps = [
        {
            "filter_order": separator.join(filter_names[i] for i in order),
            "step": position + 1,
            "earlier": sum(1 << i for i in order[:position]),
            "own": 1 << order[position],
        }
        for order in permutations(range(len(filter_names)))
        for position in range(len(filter_names))
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)


def audit_filters(
    flags_df: DataFrame,
    filters: Mapping[str, Column],
    loss_conditions: Mapping[str, Column] | None = None,
    *,
    part_col: str = "part",
) -> DataFrame:
    """Compute row counts for every step of every filter order, per corpus part.

    Rows are aggregated by failure pattern before the shuffle, so a large part costs no more than
    a small one. Repeated rows are all counted. A null condition is treated as false and a null
    part as the empty string. Empty input produces no output rows.

    Args:
        filters: maps each filter name to the condition under which a row fails. An order is
            labelled by joining the names with ``>``, or directly if all are single letters.
        loss_conditions: maps an output column name to a condition. The column counts the matching
            rows that each step removes.

    Returns:
        ``part``, ``filter_order`` and ``step`` (1-based); the rows ``kept`` after the step and
        ``removed`` by it; those that fail its filter but were already removed (``redundant``) and
        those that fail only its filter (``unique_fails``); one column per loss condition; and
        ``shapley``, the rows that its filter removes, summed over all orders.
    """
    num_filters, loss_conditions = len(filters), dict(loss_conditions or {})
    if not 1 <= num_filters <= MAX_FILTERS:
        raise ValueError(f"there must be from 1 to {MAX_FILTERS} filters")
    metrics = {
        f"kind_{i}": cond
        for i, cond in enumerate([F.lit(True), *loss_conditions.values()])
    }
    failure_mask = sum(
        F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())
    )
    part = F.coalesce(column(part_col).cast("string"), F.lit(""))
    patterns = F.collect_list(F.struct("fails", *metrics)).alias("patterns")
    coalition_values_df = (
        flags_df.groupBy(part.alias("part"), failure_mask.alias("fails"))
        .agg(*(F.count_if(cond).alias(name) for name, cond in metrics.items()))
        .groupBy("part")
        .agg(F.sum("kind_0").alias("n"), patterns)
        .select(
            "part",
            "n",
            *(
                _compute_coalition_values(name, 1 << num_filters).alias(name)
                for name in metrics
            ),
        )
    )
    removed_counts, *loss_counts = map(F.col, metrics)
    potentials = F.col("potentials")
    full_mask = (1 << num_filters) - 1
    earlier_mask = F.col("earlier")
    filter_bit = F.col("own")

    def marginal_gain(values: Column, coalition: Column = earlier_mask) -> Column:
        return values[coalition + filter_bit] - values[coalition]

    steps_df = coalition_values_df.withColumn(
        "potentials", _compute_shapley_potentials(removed_counts, num_filters)
    ).select("*", F.inline(_steps(list(filters))))
    return steps_df.select(
        "part",
        "filter_order",
        "step",
        (F.col("n") - removed_counts[earlier_mask + filter_bit]).alias("kept"),
        marginal_gain(removed_counts).alias("removed"),
        (removed_counts[filter_bit] - marginal_gain(removed_counts)).alias("redundant"),
        marginal_gain(removed_counts, full_mask - filter_bit).alias("unique_fails"),
        *(
            marginal_gain(counts).alias(name)
            for name, counts in zip(loss_conditions, loss_counts, strict=True)
        ),
        (
            potentials[full_mask] - num_filters * potentials[full_mask - filter_bit]
        ).alias("shapley"),
    )
