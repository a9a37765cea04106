"""Data quality checks on forms: missing, unparseable, duplicate and conflicting values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key
from cohortline.functions import parsing
from cohortline.functions.categories import Category
from cohortline.functions.scores import ITEMS
from cohortline.functions.text import first_matching_label, tokens
from cohortline.operators.columns import quoted
from cohortline.operators.joins import null_safe_join
from cohortline.operators.rows import date_literal, explode_variants, union_with_label
from cohortline.plans.loading import fill_missing_field_counts, unpivot_text_cells
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.forms import (
    CLINICAL,
    FORMS,
    FUNCTIONAL,
    NUTRITION,
    RESPIRATORY,
    FormSpec,
    Parser,
)
from cohortline.registry.summary import latest_patient_records
from cohortline.registry.timeline import PEG_FLAGS
from cohortline.sources.schemas import AUDIT_COLUMNS
from cohortline.sources.snapshot import read_table
from cohortline.sources.storage import materialise, materialised
from cohortline.sources.tables import Store

TARGET_TYPES = {
    parsing.read_date: "date",
    parsing.read_integer: "integer",
    parsing.read_double: "double",
    parsing.read_yes_no: "boolean",
    parsing.read_checkbox: "boolean",
}

# Fields that should match across all of a patient's forms for the same date.
SAME_DAY_FIELDS = {
    FUNCTIONAL.table: ITEMS,
    NUTRITION.table: ("peso", *PEG_FLAGS),
    RESPIRATORY.table: ("indicacion_vmni", "portador_vmni"),
}

TOKENISED_NOTE_COLUMNS = ("distribucion_al_inicio", "estudio_genetico_otro")
# Midpoint of the guaranteed inclusion (0.5%) and exclusion (0.4%) frequency thresholds.
MIN_TOKEN_SHARE = 0.0045
# This many counters keeps the sketch's count error below 0.05% of the total token count.
SKETCH_COUNTERS = 10_000
SKETCH_SHARDS = 64


def missing_value_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count missing values by type, and total and distinct non-missing values, per raw column."""
    tables = Registry(spark, snapshot_dir).raw_forms
    text = F.col("text")
    is_answered = parsing.answer(F.col("text")).isNotNull()
    dash_marker, no_answer_marker = parsing.MISSING_VALUE_MARKERS
    conditions = {
        "n_null": text.isNull(),
        "n_empty": text == "",
        "n_dash": text == dash_marker,
        "n_ns_nc": text == no_answer_marker,
        "n_answered": is_answered,
    }
    counts = (
        unpivot_text_cells(tables)
        .groupBy("form_table", "field", "text")
        .count()
        .groupBy("form_table", "field")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count"))).alias(name)
                for name, cond in conditions.items()
            ),
            F.count_if(is_answered).alias("n_distinct"),
        )
    )
    return fill_missing_field_counts(counts, tables)


def _target_type(parser: Parser) -> str | None:
    """Return the name of a parser's output type, or ``None`` if it accepts any value."""
    is_closed_category = isinstance(parser, Category) and parser.levels
    return "category" if is_closed_category else TARGET_TYPES.get(parser)


def _unparseable_cells(raw_df: DataFrame, form: FormSpec) -> DataFrame:
    parsers = {
        n: parser
        for n, parser in form.raw_readers(raw_df.columns).items()
        if _target_type(parser)
    }
    field, value = F.col("field"), F.col("raw_value")
    failed_type = first_matching_label(
        (
            field.isin([name for name in parsers if parsers[name] is parser])
            & parser(value).isNull(),
            _target_type(parser),
        )
        for parser in dict.fromkeys(parsers.values())
    )
    return (
        raw_df.unpivot("row_no", list(map(quoted, parsers)), "field", "raw_value")
        .where(parsing.answer(value).isNotNull())
        .withColumn("target_type", failed_type)
        .where(F.isnotnull("target_type"))
    )


def unreadable_values(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the raw values that parsing silently converts to null, so that staff can patch them."""
    tables = Registry(spark, snapshot_dir).raw_forms
    unparseable = {
        form.table: _unparseable_cells(tables[form.table], form) for form in FORMS
    }
    return (
        union_with_label("form_table", unparseable)
        .groupBy("form_table", "field", "raw_value", "target_type")
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
    )


def _content_hashes(raw_df: DataFrame) -> DataFrame:
    """Hash each form's patient ID and answers with SHA-256 to avoid shuffling the full rows."""
    content = F.to_json(
        F.array(*map(quoted, raw_df.drop("row_no", "id", *AUDIT_COLUMNS).columns))
    )
    return raw_df.select("row_no", "id", F.unhex(F.sha2(content, 256)).alias("digest"))


def _find_duplicates(hashes_df: DataFrame) -> DataFrame:
    """Return all but the first form per digest, using an aggregation to handle skewed digests."""
    # Put the digest first because only the leading sort key gets a cheap prefix comparison.
    dedup_keys = ["digest", "form_table"]
    originals = (
        hashes_df.groupBy(*dedup_keys)
        .agg(
            F.min("row_no").alias("kept_row_no"),
            F.min_by("id", "row_no").alias("kept_id"),
            F.count("*").alias("n_copies"),
        )
        .where(F.col("n_copies") > 1)
    )
    has_same_id = F.isnotnull("id") & F.equal_null("id", "kept_id")
    return (
        null_safe_join(hashes_df, originals, dedup_keys, "inner")
        .where(F.col("row_no") != F.col("kept_row_no"))
        .select("form_table", "row_no", "kept_row_no", has_same_id.alias("same_id"))
    )


def repeated_forms(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find forms submitted or imported more than once and publish the deduplicated tables.

    Duplicates have the same patient and answers; the first occurrence is kept. Returns one row per
    removed duplicate.
    """
    tables = Registry(spark, snapshot_dir).raw_forms
    store = Store(spark, output_dir)
    hashes_df = union_with_label(
        "form_table", {name: _content_hashes(df) for name, df in tables.items()}
    )
    with materialised(hashes_df) as materialised_df:
        duplicates = store.write("repeated_forms", _find_duplicates(materialised_df))

    def write_deduplicated(name: str) -> None:
        table_duplicates = duplicates.where(F.col("form_table") == name)
        store.write(
            f"deduplicated/{name}",
            tables[name].join(table_duplicates, "row_no", "anti"),
        )

    run_for_each_key(spark, tables, write_deduplicated)
    return duplicates


def _unpivot_answers(
    visit_keys_df: DataFrame, forms: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Unpivot the forms matching ``visit_keys_df`` to one row per non-null answer, as a double."""
    numeric_df = null_safe_join(forms, visit_keys_df, VISIT_KEYS, "semi").select(
        "row_no", *VISIT_KEYS, *(F.col(name).cast("double") for name in fields)
    )
    answers = numeric_df.unpivot(["row_no", *VISIT_KEYS], None, "field", "value")
    return answers.where(F.isnotnull("value"))


def same_day_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find fields with conflicting values across forms of the same type, patient and date.

    Few patient-days have multiple forms, so those are found first and only their forms unpivoted.
    """
    visits = Registry(spark, snapshot_dir).visit_forms
    form_counts = (
        union_with_label("form_table", visits)
        .groupBy("form_table", *VISIT_KEYS)
        .count()
    )
    duplicate_keys = materialise(form_counts.where(F.col("count") > 1)).dropna()
    answers = {
        table: _unpivot_answers(
            duplicate_keys.where(F.col("form_table") == table), visits[table], fields
        )
        for table, fields in SAME_DAY_FIELDS.items()
    }
    return (
        union_with_label("form_table", answers)
        .groupBy("form_table", *VISIT_KEYS, "field")
        .agg(
            F.count_distinct("value").alias("n_values"),
            F.count("*").alias("n_forms"),
            F.max("row_no").alias("last_row_no"),
        )
        .where(F.col("n_values") > 1)
    )


def chronology_violations(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag visits and diagnoses dated before birth, after death or outside the registry period."""
    registry = Registry(spark, snapshot_dir, period)

    def select_events(forms: DataFrame, date_column: str) -> DataFrame:
        return forms.select("row_no", "pid", F.col(date_column).alias("event_date"))

    events = {
        table: select_events(forms, "fecha_visita")
        for table, forms in registry.visit_forms.items()
    }
    events[CLINICAL.table] = select_events(registry.clinical, "fecha_diagnostico")
    patient_dates = latest_patient_records(
        registry.patients, "fecha_nacimiento", "fecha_exitus"
    )

    event_date = F.col("event_date")
    opening_date = date_literal(period.opening)
    snapshot_date = date_literal(period.snapshot)
    lower_bounds = {
        "before_registry": opening_date,
        "before_birth": F.col("fecha_nacimiento"),
    }
    upper_bounds = {
        "after_snapshot": snapshot_date,
        "after_death": F.col("fecha_exitus"),
    }
    violations = {
        **{
            name: {"limit_date": F.when(event_date < bound, bound)}
            for name, bound in lower_bounds.items()
        },
        **{
            name: {"limit_date": F.when(event_date > bound, bound)}
            for name, bound in upper_bounds.items()
        },
    }
    return (
        null_safe_join(union_with_label("form_table", events), patient_dates, ["pid"])
        .where(
            (event_date < F.greatest(*lower_bounds.values()))
            | (event_date > F.least(*upper_bounds.values()))
        )
        .select("*", explode_variants("violation", violations))
        .where(F.isnotnull("limit_date"))
        .select("form_table", "row_no", "violation", "pid", "event_date", "limit_date")
    )


def approx_frequent_note_tokens(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find frequent tokens in the onset and genetics notes, which the parsing rules should cover.

    Tokens making up at least 0.5% of a field's tokens are always returned; those below 0.4% never
    are. Fixed-size frequent-item sketches are merged in two stages to avoid shuffling the long
    tail of rare tokens.
    """
    forms = read_table(spark, snapshot_dir, CLINICAL.table)
    max_items_tracked = F.lit(SKETCH_COUNTERS)
    top_k = F.lit(int(1 / MIN_TOKEN_SHARE) + 1)
    return (
        forms.unpivot([], TOKENISED_NOTE_COLUMNS, "field", "note")
        .select("field", F.explode(tokens(F.col("note"))).alias("token"))
        .where(parsing.answer(F.col("token")).isNotNull())
        .withColumn("shard", F.spark_partition_id() % SKETCH_SHARDS)
        .groupBy("field", "shard")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "token", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
        .groupBy("field")
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select(
            "*", F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
        )
        .where(F.col("count") >= MIN_TOKEN_SHARE * F.col("n_tokens"))
        .selectExpr("field", "item AS token", "count AS estimated_count", "n_tokens")
    )
