"""Required schemas for snapshot tables. Misspelled column names match the source system."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

AUDIT_COLUMNS = ("created_datetime", "updated_datetime")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _form(answer_columns: str) -> StructType:
    """Build a form schema: source row number, form and patient keys, answers and audit columns."""
    names = ("id", "pid", *answer_columns.split(), *AUDIT_COLUMNS)
    return StructType([StructField("row_no", LongType()), *_string_fields(*names)])


FORM_SCHEMAS = {
    "pacientes": _form("""
        nhc fecha_nacimiento sexo exitus fecha_exitus estudios situacion_laboral_actual
        situacion_laboral_actual_otra ultima_ocupacion estudios_otro_cual municipio_residencia cip
    """),
    "datos_clinicos": _form("""
        fecha_visita_datos_clinicos fecha_diagnostico_ela fecha_inicio_riluzol fumador
        historia_familiar historia_familiar_alzheimer historia_familiar_parkinson
        historia_familiar_motoneurona deterioro_cognitivo riluzol otros_antecedentes_de_interes
        historia_familiar_cual historia_familiar_alzheimer_quien historia_familiar_parkinson_quien
        historia_familiar_motoneurona_quien estudio_cognitivo estudio_cognitivo_otros
        estudio_genetico_c9 estudio_genetico_sod1 resultado_estudio_c9 resultado_estudio_sod1
        estudio_genetico_otro fenotipo_al_diagnostico fenotipo_al_exitus fenotipo_al_exitus_otro
        distribucion_al_inicio
    """),
    "datos_antro": _form("""
        fecha_visita_datos_antro fecha_suplementacion_nutricional
        fecha_inicio_suplementacion_nutricional_entera fecha_indicacion_peg fecha_complicacion_peg
        estatura peso peso_premorbido peso_colocacion_peg imc_actual indicacion_peg portador_peg
        complicacion_peg retirada espesante suplementacion_nutricional_oral
        suplementacion_nutricional_entera restrenimiento laxante motivo_indicacion_disfagia
        motivo_indicacion_peso uso_peg disfagia
    """),
    "fun_res": _form("""
        fecha_visita_fun_res fecha_realizacion_polisomnografia
        sintomas_sintomas_de_hipoventilacion_nocturna sintomas_tos
        tipo_patologia_respiratoria_patologia_instersticial patologia_respiratoria_previa cpap
        vmni_indicacion portador_vmni retirada_vmni polisomnografia complicacion_vmni pcf pim
        sao2_media odi3 sas_apneas_no_claramanete_obstructivas cumplimiento_cpap
        complicacion_vmni_cual
    """),
    "esc_val_ela": _form("""
        fecha_visita_esc_val_ela lenguaje salivacion deglucion escritura cortar_sin_peg
        cortar_con_peg vestido cama caminar subir_escaleras disnea ortopnea
        insuficiencia_respiratoria total total_bulbar kings mitos
    """),
}

SNAPSHOT_TABLES = (*FORM_SCHEMAS, "patches", "exclusions")

CHANGE_FIELDS = (
    StructField("change_no", LongType()),
    StructField("snapshot_date", DateType()),
    StructField("deleted", BooleanType()),
)

SCHEMAS = {
    **FORM_SCHEMAS,
    "patches": StructType(
        [
            StructField("patch_no", LongType()),
            *_string_fields("form_table", "id", "field", "new_value"),
        ]
    ),
    "exclusions": StructType(_string_fields("form_table", "pid")),
    "esc_val_ela_updates": StructType([*CHANGE_FIELDS, *FORM_SCHEMAS["esc_val_ela"]]),
}
