"""Transform raw, string-typed forms into typed tables.

Apart from the joins with the correction lists, all transformations are row-level, so visit forms
can also be streaming DataFrames. Unparseable values become null and unknown columns pass through.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.categories import Category
from cohortline.functions.folding import fold_to_ascii
from cohortline.functions.parsing import read_integer, without_markers
from cohortline.functions.scores import ITEMS, body_mass_index
from cohortline.operators.columns import (
    column,
    drop_columns,
    move_columns,
    by_name,
    quoted,
    rename_columns,
)
from cohortline.operators.joins import anti_join
from cohortline.operators.patches import patch_cells
from cohortline.operators.places import BUCKET_KEY
from cohortline.operators.rows import all_null
from cohortline.registry import vocabulary
from cohortline.registry.forms import (
    CLINICAL,
    DATE_COLUMNS,
    FUNCTIONAL,
    NUTRITION,
    PATIENTS,
    RESPIRATORY,
    FormSpec,
    Parser,
)
from cohortline.sources.schemas import AUDIT_COLUMNS

VISIT_KEYS = ("pid", "fecha_visita")
VISIT_ORDER = (*VISIT_KEYS, "row_no")

# Maps an invalid calendar date found on nutrition forms to the intended date.
NUTRITION_DATE_REPAIRS = {"29-02-2015": "28-02-2015"}

PATIENT_COLUMNS = """
    row_no pid nhc cip fecha_nacimiento sexo exitus fecha_exitus estudios
    situacion_laboral_al_inicio situacion_laboral_al_inicio_otro ultima_ocupacion_al_inicio
    estudios_otros municipio_residencia
""".split()

CLINICAL_COLUMNS = """
    row_no pid fecha_primera_visita fecha_diagnostico
    historia_familiar historia_familiar_motoneurona historia_familiar_motoneurona_grado
    historia_familiar_alzheimer historia_familiar_alzheimer_grado
    historia_familiar_parkinson historia_familiar_parkinson_grado historia_familiar_otros
    deterioro_cognitivo antecedentes_otros
    resultado_estudio_cognitivo resultado_estudio_cognitivo_otros
    fenotipo_al_diagnostico fenotipo_al_exitus fenotipo_al_exitus_otro fumador
    patron_debilidad_inicial afectacion_motoneurona_inicial predominio_motoneurona_inicial
    estudio_gen_c9 estudio_gen_sod1 estudio_gen_atxn2 estudio_gen_kennedy estudio_gen_otros
    fecha_inicio_riluzol riluzol
""".split()


@cache
def _parse_column(name: str, reader: Parser) -> Column:
    metadata = reader.metadata if isinstance(reader, Category) else None
    return reader(column(name)).alias(name, metadata=metadata)


def _parse_forms(df: DataFrame, form: FormSpec) -> DataFrame:
    """Parse renamed forms in a single projection, dropping the form ID and audit timestamps."""
    names = [name for name in df.columns if name not in ("id", *AUDIT_COLUMNS)]
    parsers = form.readers_of(names)
    return df.select(
        *(
            _parse_column(name, parsers[name]) if name in parsers else quoted(name)
            for name in names
        )
    )


def keyed_forms(raw: DataFrame, form: FormSpec) -> DataFrame:
    """Return renamed, unparsed visit forms with a non-null patient ID and visit date.

    Missing-value markers and unparseable dates pass this filter, so curated keys can still be null.
    """
    renamed_df = rename_columns(raw, form.renames)
    return renamed_df.where(F.isnotnull("pid") & F.isnotnull("fecha_visita"))


def patchable_fields(raw: DataFrame, form: FormSpec) -> list[str]:
    """Return the curated names of the source columns that a patch may overwrite."""
    protected_columns = ("row_no", "id", BUCKET_KEY)
    return [
        form.renames.get(name, name)
        for name in raw.columns
        if name not in protected_columns
    ]


def patches_for_form(patches: DataFrame, form: FormSpec) -> DataFrame:
    """Return the patches that target the given form's table."""
    return patches.where(F.col("form_table") == form.table)


def patched_forms(raw: DataFrame, form: FormSpec, patches: DataFrame) -> DataFrame:
    """Apply patches to the unparsed forms returned by ``keyed_forms``."""
    fields = patchable_fields(raw, form)
    return patch_cells(keyed_forms(raw, form), patches_for_form(patches, form), fields)


def excluded_pids(exclusions: DataFrame) -> DataFrame:
    """Return the patient IDs listed for exclusion, ignoring missing-value markers."""
    has_valid_pid = without_markers(F.col("pid")).isNotNull()
    return exclusions.where(
        (F.col("form_table") == CLINICAL.table) & has_valid_pid
    ).select("pid")


def patients(raw: DataFrame) -> DataFrame:
    """Return typed demographics, one row per registration form."""
    typed_df = _parse_forms(rename_columns(raw, PATIENTS.renames), PATIENTS)
    normalized_df = typed_df.withColumn(
        "municipio_residencia", fold_to_ascii(F.col("municipio_residencia"))
    )
    return move_columns(normalized_df, PATIENT_COLUMNS)


@cache
def _columns_from_notes() -> list[Column]:
    return [
        *vocabulary.onset_columns(F.col("distribucion_al_inicio")),
        *vocabulary.noted_gene_columns(F.col("estudio_gen_otros")),
    ]


def clinical(raw: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return typed history, phenotype, onset and genetics, filtering out excluded patients."""
    typed_df = _parse_forms(rename_columns(raw, CLINICAL.renames), CLINICAL)
    superseded = by_name(
        "distribucion_al_inicio", "estudio_genetico_c9", "estudio_genetico_sod1"
    )
    derived_df = drop_columns(typed_df.select("*", *_columns_from_notes()), superseded)
    return anti_join(
        move_columns(derived_df, CLINICAL_COLUMNS), excluded_pids(exclusions)
    )


def nutrition(raw: DataFrame, patches: DataFrame) -> DataFrame:
    """Return patched, typed nutrition visits, computing missing BMI values where possible."""
    forms = patched_forms(raw, NUTRITION, patches)
    repaired_df = forms.replace(
        NUTRITION_DATE_REPAIRS, subset=list(map(quoted, DATE_COLUMNS(forms.columns)))
    )
    computed_bmi = body_mass_index(F.col("peso"), F.col("estatura"))
    return _parse_forms(repaired_df, NUTRITION).withColumn(
        "imc", F.coalesce("imc", computed_bmi)
    )


def respiratory(raw: DataFrame, patches: DataFrame) -> DataFrame:
    """Return patched, typed respiratory visits.

    Measurements remain strings and get a below-threshold flag.
    """
    threshold_flags = {
        f"{measurement}_por_debajo_del_umbral": F.col(measurement) == f"<{threshold}"
        for measurement, threshold in vocabulary.MEASUREMENT_THRESHOLDS.items()
    }
    return _parse_forms(
        patched_forms(raw, RESPIRATORY, patches), RESPIRATORY
    ).withColumns(threshold_flags)


def functional(raw: DataFrame, *, keep_tallies: bool = False) -> DataFrame:
    """Return typed assessments with at least one parseable item.

    The rater's manually calculated totals and MiToS stage are dropped unless ``keep_tallies``
    is set.
    """
    valid_df = _parse_forms(keyed_forms(raw, FUNCTIONAL), FUNCTIONAL).where(
        ~all_null(ITEMS)
    )
    return valid_df if keep_tallies else valid_df.drop("total", "total_bulbar", "mitos")


def rejected_visit_forms(raw: DataFrame, form: FormSpec) -> DataFrame:
    """Return the raw visit forms that curation drops, with the first matching rejection reason."""
    reason = F.when(F.isnull("pid"), "missing_pid")
    reason = reason.when(F.isnull(form.raw_name("fecha_visita")), "missing_date")
    if form is FUNCTIONAL:
        first_valid_item = F.coalesce(
            *(read_integer(F.col(form.raw_name(item))) for item in ITEMS)
        )
        reason = reason.when(first_valid_item.isNull(), "blank")
    return raw.withColumn("reason", reason).where(F.isnotnull("reason"))
