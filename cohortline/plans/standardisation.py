"""Jobs that apply a single type conversion or vocabulary mapping to an entire raw table.

They use the same expressions as curation but skip corrections and keep every row, so each rule's
effect can be inspected in isolation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.parsing import (
    read_checkbox,
    read_date,
    read_double,
    read_integer,
    read_yes_no,
    without_markers,
)
from cohortline.operators.columns import (
    Selector,
    between,
    column,
    by_name,
    select_columns,
    transform_columns,
)
from cohortline.operators.numbering import with_row_number
from cohortline.operators.rows import explode_variants, create_local_df, union_by_name
from cohortline.registry import Registry, vocabulary
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.forms import (
    CLINICAL,
    DATE_COLUMNS,
    FUNCTIONAL,
    NUTRITION,
    PATIENTS,
    Parser,
)
from cohortline.sources.snapshot import read_table

RESPIRATORY_MEASURES = (*vocabulary.MEASUREMENT_THRESHOLDS, "odi3")
ORDERED_CATEGORIES = {"estudios": vocabulary.EDUCATION, "uso_peg": vocabulary.PEG_USE}


def parse_columns(df: DataFrame, selector: Selector, parser: Parser) -> DataFrame:
    """Apply ``parser`` to the selected string columns of a form table and return them with ``row_no``."""
    return select_columns(
        transform_columns(df, selector, parser), by_name("row_no") | selector
    )


def null_sentinels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Replace missing-value sentinels with null in every string column of the clinical forms."""
    forms = read_table(spark, snapshot_dir, CLINICAL.table)
    return parse_columns(forms, ~by_name("row_no"), without_markers)


def type_dates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse all date columns of the nutrition forms using a lenient day-month-year format."""
    return parse_columns(
        read_table(spark, snapshot_dir, NUTRITION.table), DATE_COLUMNS, read_date
    )


def type_integers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse the assessments' range of ALSFRS-R item columns as strict 32-bit integers."""
    items = between("lenguaje", "insuficiencia_respiratoria")
    return parse_columns(
        read_table(spark, snapshot_dir, FUNCTIONAL.table), items, read_integer
    )


def type_doubles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse the body measurements on the nutrition forms as doubles with a dot decimal separator."""
    measures = by_name(
        "estatura", "peso", "peso_premorbido", "peso_colocacion_peg", "imc_actual"
    )
    return parse_columns(
        read_table(spark, snapshot_dir, NUTRITION.table), measures, read_double
    )


def type_booleans(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse the yes/no and checkbox columns of the nutrition forms as nullable booleans."""
    forms = read_table(spark, snapshot_dir, NUTRITION.table)
    boolean_columns = (
        parser(column(name)).alias(name)
        for name, parser in NUTRITION.raw_readers(forms.columns).items()
        if parser in (read_yes_no, read_checkbox)
    )
    return forms.select("row_no", *boolean_columns)


def std_education_employment(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Standardise education into eight ordinal levels and employment into an open-ended category."""
    education = vocabulary.EDUCATION(F.col("estudios"))
    employment = vocabulary.EMPLOYMENT(F.col("situacion_laboral_actual"))
    return read_table(spark, snapshot_dir, PATIENTS.table).select(
        "row_no",
        education.alias("estudios"),
        vocabulary.EDUCATION.rank(education).alias("estudios_rank"),
        employment.alias("situacion_laboral_al_inicio"),
    )


def std_municipality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Clean the patients' municipality names and normalise them to ASCII."""
    return Registry(spark, snapshot_dir).patients.select(
        "row_no", "municipio_residencia"
    )


def std_cognition(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Standardise the cognitive diagnosis into seven levels."""
    result = vocabulary.COGNITION(F.col("estudio_cognitivo")).alias(
        "resultado_estudio_cognitivo"
    )
    return read_table(spark, snapshot_dir, CLINICAL.table).select("row_no", result)


def std_phenotype(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Standardise the disease phenotype at diagnosis and at death."""
    forms = read_table(spark, snapshot_dir, CLINICAL.table)
    phenotypes = by_name("fenotipo_al_diagnostico", "fenotipo_al_exitus")
    return parse_columns(forms, phenotypes, vocabulary.PHENOTYPE)


def std_feeding(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Standardise dysphagia into four levels and PEG use into four ordinal levels."""
    peg_use = vocabulary.PEG_USE(F.col("uso_peg"))
    return read_table(spark, snapshot_dir, NUTRITION.table).select(
        "row_no",
        vocabulary.DYSPHAGIA(F.col("disfagia")).alias("disfagia"),
        peg_use.alias("uso_peg"),
        vocabulary.PEG_USE.rank(peg_use).alias("uso_peg_rank"),
    )


def classify_onset(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Derive onset region, motor neuron involvement and predominance from the onset note."""
    onset_columns = vocabulary.onset_columns(F.col("distribucion_al_inicio"))
    return read_table(spark, snapshot_dir, CLINICAL.table).select(
        "row_no", *onset_columns
    )


def extract_gene_results(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the coded C9 and SOD1 results and extract ATXN2 and Kennedy results from free text."""
    return read_table(spark, snapshot_dir, CLINICAL.table).select(
        "row_no",
        vocabulary.GENE_RESULT(F.col("resultado_estudio_c9")).alias("estudio_gen_c9"),
        vocabulary.GENE_RESULT(F.col("resultado_estudio_sod1")).alias(
            "estudio_gen_sod1"
        ),
        *vocabulary.noted_gene_columns(F.col("estudio_genetico_otro")),
    )


def respiratory_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Unpivot the curated respiratory visits to one row per reading and parse each as a number.

    The status is ``measured``, ``unreadable`` or ``below_limit``. A ``below_limit`` reading takes
    the limit as its value.
    """
    measures = {
        name: {
            "text": F.col(name),
            "limit": F.lit(vocabulary.MEASUREMENT_THRESHOLDS.get(name)).cast("int"),
        }
        for name in RESPIRATORY_MEASURES
    }
    is_below_limit = F.col("text") == F.concat(
        F.lit("<"), F.col("limit").cast("string")
    )
    status = (
        F.when(is_below_limit, "below_limit")
        .when(F.isnotnull("number"), "measured")
        .otherwise("unreadable")
    )
    reading = F.when(is_below_limit, F.col("limit")).otherwise(F.col("number"))
    return (
        Registry(spark, snapshot_dir)
        .respiratory.select(
            "row_no", *VISIT_KEYS, explode_variants("measure", measures)
        )
        .where(F.isnotnull("text"))
        .withColumn("number", read_double(F.col("text")))
        .select(
            "row_no",
            "measure",
            *VISIT_KEYS,
            status.alias("status"),
            reading.alias("reading"),
        )
    )


def category_levels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build a codebook with the index and row count of each open-ended or ordered category level.

    Open-ended categories list their observed labels in code point order. Ordered categories list
    all declared levels, including unused ones.
    """
    registry = Registry(spark, snapshot_dir)

    def unpivot_labels(df: DataFrame, *fields: str) -> DataFrame:
        return df.unpivot([], list(fields), "field", "label").dropna()

    def count_labels(*dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(dfs)
            .groupBy("field", "label")
            .agg(F.count("*").alias("n_rows"))
        )

    open_counts = count_labels(
        unpivot_labels(registry.patients, "situacion_laboral_al_inicio"),
        unpivot_labels(
            registry.clinical,
            "fumador",
            "fenotipo_al_diagnostico",
            "fenotipo_al_exitus",
        ),
    )
    declared_levels = create_local_df(
        spark,
        (
            (field, label, level_no)
            for field, category in ORDERED_CATEGORIES.items()
            for level_no, label in enumerate(category.levels, start=1)
        ),
        "field string, label string, level_no bigint",
    )
    ordered_counts = count_labels(
        unpivot_labels(registry.patients, "estudios"),
        unpivot_labels(registry.nutrition, "uso_peg"),
    )
    level_dfs = [
        with_row_number(open_counts, "field", "label", "level_no"),
        declared_levels.join(ordered_counts, ["field", "label"], "left").fillna(
            {"n_rows": 0}
        ),
    ]
    return union_by_name(level_dfs).select(
        "field",
        "label",
        F.col("level_no").cast("int"),
        F.col("field").isin(*ORDERED_CATEGORIES).alias("is_ordered"),
        "n_rows",
    )
