"""Per-patient visit timelines with the feeding-tube (PEG) state forward-filled.

Within a patient-day, every assessment is paired with every nutrition form. Pairs are ordered by
date (nulls last), assessment and nutrition form, and each flag takes its last non-null value up to
that pair. To avoid sorting all of a patient's pairs in one task, the states are computed in a
narrow state table of days and nutrition forms, which is joined once to the wide assessments. If
the assessments are bucketed, the join shuffles only the state table.

The state table takes four shuffles and is only needed for long histories. When the forms are cheap
to sample, short histories are split off and paired with a single shuffle by patient.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.functions.scores import ITEMS
from cohortline.operators.carry import (
    NULL_DATE_ORDER,
    BLOCK_COL,
    FIRST_BLOCK_SIZE,
    block_id,
    last_non_null_over,
    day_order,
    forward_fill_blocks,
    last_non_null,
)
from cohortline.operators.columns import move_columns, quoted
from cohortline.operators.joins import null_safe_join
from cohortline.operators.places import bucketed_join, drop_bucket_key_if_skewed
from cohortline.operators.rows import union_by_name, union_with_label
from cohortline.registry.curation import VISIT_KEYS
from cohortline.sources.storage import materialise

PEG_FLAGS = ("indicacion_peg", "portador_peg")
PAIR_KEYS = ("functional_row_no", "nutrition_row_no")
PAIR_ORDER = (*VISIT_KEYS, *PAIR_KEYS)
# Above this limit, a patient's adjacent spans are merged and also cover the days between them.
SPANS_PER_PATIENT = 8
# Approximate form count at which a patient's history is split across tasks.
LONG_HISTORY_THRESHOLD = 1_024
# If more histories than this are long, all are treated as long.
MAX_LONG_HISTORIES = 1_000

_FORMS_PER_SAMPLE = 64

# The state table stores each flag twice: for a day's first assessment and for its later ones. For
# example, a patient without a tube has two nutrition forms on one day, null and then "yes". The
# first assessment's pairs get (no, yes). The second sorts after that "yes" and gets (yes, yes).
_LATER_FLAG_COLUMNS = {flag: f"_later_{flag}" for flag in PEG_FLAGS}
_FIRST_ASSESSMENT = "_first_assessment"


def patient_history_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by patient and ``keys`` and ordered by visit date.

    Use it only on data with one row per day. All callers share the same ordering, and so one sort.
    """
    return Window.partitionBy("pid", *keys).orderBy(F.asc_nulls_last("fecha_visita"))


def visit_days(*visit_tables: DataFrame) -> DataFrame:
    """Return the patient and date of every form in these curated tables, including duplicates."""
    return union_by_name(visits.select(*VISIT_KEYS) for visits in visit_tables)


def peg_answers(nutrition: DataFrame) -> DataFrame:
    """Select the curated nutrition columns needed to build a timeline."""
    return nutrition.select("row_no", *VISIT_KEYS, *PEG_FLAGS)


def pair_sort_keys(functional: DataFrame) -> DataFrame:
    """Return the leading ``PAIR_ORDER`` columns, distributed as in the pairs, using only a scan."""
    return functional.select(*VISIT_KEYS, F.col("row_no").alias("functional_row_no"))


def order_sensitive_days(nutrition: DataFrame) -> DataFrame:
    """Return the patient-days with multiple nutrition forms.

    Only on these days does an assessment's PEG state depend on whether it is the day's first. On
    any other day, adding or removing an assessment affects only its own row.
    """
    return (
        nutrition.groupBy(*VISIT_KEYS).count().where(F.col("count") > 1).drop("count")
    )


def _has_long_history(*form_tables: DataFrame) -> Column:
    """Build a ``pid`` predicate from a sample of the forms. It affects the plan, not the result."""
    forms = union_by_name(df.select("row_no", "pid") for df in form_tables)
    sample = forms.where(F.xxhash64("row_no") % _FORMS_PER_SAMPLE == 0)
    pid_hash = F.xxhash64("pid")
    long_histories = (
        sample.groupBy(pid_hash)
        .count()
        .where(F.col("count") * _FORMS_PER_SAMPLE >= LONG_HISTORY_THRESHOLD)
    )
    hot_keys = [key for key, _ in long_histories.take(MAX_LONG_HISTORIES + 1)]
    return (
        pid_hash.isin(hot_keys)
        if 0 < len(hot_keys) <= MAX_LONG_HISTORIES
        else F.lit(bool(hot_keys))
    )


def affected_spans(
    new_assessments: DataFrame, new_nutrition: DataFrame, nutrition: DataFrame
) -> DataFrame:
    """Return the date spans in which new forms can change the pairs of other assessments.

    A nutrition form affects the days from its own until later forms have overwritten all of its
    non-null flags. An assessment affects only its own day, and only if that day is order-sensitive.

    Args:
        nutrition: all nutrition forms of the affected patients, including the new ones.

    Returns:
        ``pid``, ``since`` and ``until``, with the bounds encoded as ``day_order`` values.
    """
    forms = {
        "assessed": visit_days(new_assessments),
        "new": new_nutrition,
        "all": nutrition,
    }
    is_new = F.col("source") == "new"
    day = F.col("since")
    desc_window = Window.partitionBy("pid").orderBy(day.desc())
    counts = [F.count_if(F.col("source") == name).alias(f"n_{name}") for name in forms]
    span_ends = []
    for flag in PEG_FLAGS:
        counts.append(F.count(flag).alias(flag))
        counts.append(F.count_if(is_new & F.isnotnull(flag)).alias(f"new_{flag}"))
        next_answer_day = F.min(F.when(F.col(flag) > 0, day))
        next_answer_day = next_answer_day.over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span_ends.append(
            F.when(
                F.col(f"new_{flag}") > 0, F.nvl(next_answer_day, F.lit(NULL_DATE_ORDER))
            )
        )

    def compute_spans(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("pid", day_order("fecha_visita").alias("since"))
            .agg(*counts)
            .withColumn("until", F.greatest(day, *span_ends))
            .where("n_new > 0 OR (n_assessed > 0 AND n_all > 1)")
            .withColumn("span", F.ntile(SPANS_PER_PATIENT).over(desc_window))
            .groupBy("pid", "span")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
            .drop("span")
        )

    # Aggregate long histories by day before they reach a single task. Shuffle short ones only once.
    labelled_forms = union_with_label("source", forms).select(
        "source", *VISIT_KEYS, *PEG_FLAGS
    )
    is_long = _has_long_history(new_assessments, nutrition)
    return union_by_name(
        map(
            compute_spans,
            [
                labelled_forms.where(is_long),
                labelled_forms.where(~is_long).repartition("pid"),
            ],
        )
    )


def _initial_states(
    assessments: DataFrame, answers: DataFrame, other_visits: Sequence[DataFrame]
) -> DataFrame:
    """Compute the initial state of each block of nutrition forms and of each day without any."""
    assessment_keys = assessments.select(
        *VISIT_KEYS, F.col("functional_row_no").alias(_FIRST_ASSESSMENT)
    )
    blocks = (
        union_by_name([answers, assessment_keys, *map(visit_days, other_visits)])
        .groupBy(*VISIT_KEYS, BLOCK_COL)
        .agg(
            F.min(_FIRST_ASSESSMENT).alias(_FIRST_ASSESSMENT),
            *(
                last_non_null(flag, "nutrition_row_no").alias(flag)
                for flag in PEG_FLAGS
            ),
        )
        .withColumn("_day", day_order("fecha_visita"))
    )
    patient_window = Window.partitionBy("pid").orderBy("_day", BLOCK_COL)
    day_window = Window.partitionBy("pid", "_day").orderBy(BLOCK_COL)
    states = {}
    for flag, later_flag in _LATER_FLAG_COLUMNS.items():
        states[flag] = last_non_null_over(flag, patient_window, end=-1)
        end_of_day_state = last_non_null_over(
            flag, day_window, end=Window.unboundedFollowing
        )
        states[later_flag] = F.coalesce(
            last_non_null_over(flag, day_window, end=-1), end_of_day_state, states[flag]
        )
    day_columns = {
        _FIRST_ASSESSMENT: last_non_null_over(
            _FIRST_ASSESSMENT, day_window, end=Window.unboundedFollowing
        ),
        "_last_block": last_non_null_over(
            BLOCK_COL, day_window, end=Window.unboundedFollowing
        ),
    }
    # Other form types have a null block. Keep their row only on days without nutrition forms.
    return (
        blocks.withColumns(states | day_columns)
        .where(F.isnotnull(BLOCK_COL) | F.isnull("_last_block"))
        .drop("_day", "_last_block")
    )


def _build_state_table(
    assessments: DataFrame,
    nutrition: DataFrame,
    other_visits: Sequence[DataFrame] = (),
    first_block: int = FIRST_BLOCK_SIZE,
) -> DataFrame:
    """Compute the forward-filled state for every nutrition form and every other visit day."""
    answers = nutrition.select(
        *VISIT_KEYS,
        block_id("row_no", first_block),
        F.col("row_no").alias("nutrition_row_no"),
        *PEG_FLAGS,
    )
    filled = forward_fill_blocks(
        answers.withColumns(
            {
                later_flag: F.col(flag)
                for flag, later_flag in _LATER_FLAG_COLUMNS.items()
            }
        ),
        _initial_states(assessments, answers, other_visits),
        [*VISIT_KEYS, BLOCK_COL],
        "nutrition_row_no",
    )
    return filled.where(F.isnotnull("nutrition_row_no") | F.isnull(BLOCK_COL))


def _resolve_flags(pairs: DataFrame) -> DataFrame:
    """Keep the version of each flag that applies to the pair's assessment."""
    is_later = F.col("functional_row_no") > F.col(_FIRST_ASSESSMENT)
    flags = {
        flag: F.when(is_later, F.col(later_flag)).otherwise(F.col(flag))
        for flag, later_flag in _LATER_FLAG_COLUMNS.items()
    }
    return pairs.withColumns(flags).drop(
        BLOCK_COL, _FIRST_ASSESSMENT, *_LATER_FLAG_COLUMNS.values()
    )


def _assessments(functional: DataFrame, nutrition: DataFrame) -> DataFrame:
    return drop_bucket_key_if_skewed(functional, nutrition).withColumnRenamed(
        "row_no", "functional_row_no"
    )


def _pairs_via_state_table(functional: DataFrame, nutrition: DataFrame) -> DataFrame:
    assessments = _assessments(functional, nutrition)
    state_table = _build_state_table(assessments, nutrition)
    return _resolve_flags(bucketed_join(assessments, state_table, VISIT_KEYS, "inner"))


def _pairs_via_window(functional: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Build the pairs for short histories with a single shuffle and sort.

    A day's nutrition forms sort before its assessments, so assessments get the end-of-day state.
    """
    assessments = _assessments(functional, nutrition)
    answers = peg_answers(nutrition).withColumnRenamed("row_no", "nutrition_row_no")
    patient_window = Window.partitionBy("pid").orderBy("_day", *PAIR_KEYS)
    day_window = Window.partitionBy("pid", "_day").orderBy(*PAIR_KEYS)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = F.struct("nutrition_row_no", *PEG_FLAGS, *_LATER_FLAG_COLUMNS.values())
    day_columns = {
        "_forms": F.collect_list(F.when(F.isnotnull("nutrition_row_no"), states)).over(
            full_day_window
        ),
        _FIRST_ASSESSMENT: F.min("functional_row_no").over(full_day_window),
    }
    form = F.col("_form")
    is_later = F.col("functional_row_no") > F.col(_FIRST_ASSESSMENT)
    flags = (
        F.when(is_later | form.isNull(), F.coalesce(form[later_flag], flag))
        .otherwise(form[flag])
        .alias(flag)
        for flag, later_flag in _LATER_FLAG_COLUMNS.items()
    )
    return (
        union_by_name([assessments, answers.withColumnsRenamed(_LATER_FLAG_COLUMNS)])
        .withColumn("_day", day_order("fecha_visita"))
        .withColumns(
            {
                flag: last_non_null_over(later_flag, patient_window)
                for flag, later_flag in _LATER_FLAG_COLUMNS.items()
            }
        )
        .withColumns(
            {
                later_flag: last_non_null_over(later_flag, day_window)
                for later_flag in _LATER_FLAG_COLUMNS.values()
            }
        )
        .withColumns(day_columns)
        .where(F.isnotnull("functional_row_no"))
        .withColumn("_form", F.explode_outer("_forms"))
        .select(*map(quoted, assessments.columns), "_form.nutrition_row_no", *flags)
    )


def assessments_with_peg_state(
    functional: DataFrame, nutrition: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Pair each assessment with every same-day nutrition form, if any, and forward-fill the flags.

    Args:
        stored: whether both tables are cheap to re-read. If so, a short Spark job finds the long
            histories, and only those use the state table. The result is the same either way.
    """
    if stored:
        is_long = _has_long_history(functional, nutrition)
        short_history_pairs = _pairs_via_window(
            functional.where(~is_long), nutrition.where(~is_long)
        )
        long_history_pairs = _pairs_via_state_table(
            functional.where(is_long), nutrition.where(is_long)
        )
        pairs = union_by_name([long_history_pairs, short_history_pairs])
    else:
        pairs = _pairs_via_state_table(functional, nutrition)
    return move_columns(move_columns(pairs, PAIR_KEYS), PEG_FLAGS, after="fecha_visita")


def assessments_by_peg_state(functional: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Like ``assessments_with_peg_state``, but pairs with equal flags are counted in ``n_pairs``.

    This is enough for aggregations and scales linearly on days with many forms of both types.
    """
    assessments = _assessments(functional, nutrition)
    state_table = _build_state_table(assessments, nutrition).drop("nutrition_row_no")
    state_counts = state_table.groupBy(*state_table.columns).agg(
        F.count("*").alias("n_pairs")
    )
    return _resolve_flags(bucketed_join(assessments, state_counts, VISIT_KEYS, "inner"))


def full_timeline(
    functional: DataFrame,
    nutrition: DataFrame,
    respiratory: DataFrame,
    *,
    first_block: int = FIRST_BLOCK_SIZE,
) -> DataFrame:
    """Return every visit day with its form pairs, if any, and the forward-filled flags."""
    assessments = functional.select(
        *VISIT_KEYS, F.col("row_no").alias("functional_row_no")
    )
    state_table = materialise(
        _build_state_table(assessments, nutrition, [respiratory], first_block)
    )
    # An outer join would also work, but only an inner join can split a skewed day's assessments.
    assessed = null_safe_join(assessments, state_table, VISIT_KEYS, "inner")
    pairs = union_by_name([assessed, state_table.where(F.isnull(_FIRST_ASSESSMENT))])
    return _resolve_flags(pairs).select(*VISIT_KEYS, *PAIR_KEYS, *PEG_FLAGS)


def last_assessment_per_day(functional: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Return the last pair for each patient-day that has an assessment.

    That pair holds the day's last assessment and the end-of-day state, so no pairs are built:
    forms are aggregated by day before the first shuffle.
    """
    assessment = F.struct(F.col("row_no").alias("functional_row_no"), *ITEMS).alias(
        "assessment"
    )
    forms = union_by_name(
        [
            functional.select(*VISIT_KEYS, "row_no", assessment),
            nutrition.select(*VISIT_KEYS, "row_no", *PEG_FLAGS),
        ]
    )
    return (
        forms.groupBy(*VISIT_KEYS)
        .agg(
            *(
                last_non_null(name, "row_no").alias(name)
                for name in ("assessment", *PEG_FLAGS)
            )
        )
        .withColumns(
            {
                flag: last_non_null_over(flag, patient_history_window())
                for flag in PEG_FLAGS
            }
        )
        .where(F.isnotnull("assessment"))
        .select(*VISIT_KEYS, "assessment.*", *PEG_FLAGS)
    )
