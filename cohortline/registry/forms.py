"""Column name mappings and parsers for each of the five forms.

Curation, patch validation and the audits of unparseable values all use these specifications.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from cohortline.functions.parsing import (
    answer,
    read_checkbox,
    read_date,
    read_double,
    read_integer,
    read_yes_no,
    without_markers,
)
from cohortline.functions.scores import ITEMS
from cohortline.operators.columns import (
    Selector,
    ends_with,
    all_columns,
    by_name,
    starts_with,
)
from cohortline.registry import vocabulary

Parser = Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class FormSpec:
    """Column mapping and parsing rules for one form type.

    Attributes:
        table: the name of the raw table.
        renames: maps raw column names to curated names.
        readers: maps each parser to a selector over curated column names. The first match takes
            precedence, and unmatched columns pass through unchanged.
    """

    table: str
    renames: Mapping[str, str]
    readers: Mapping[Parser, Selector]

    def raw_name(self, curated_name: str) -> str:
        """Return the raw column name for a curated column."""
        return next(
            (old for old, new in self.renames.items() if new == curated_name),
            curated_name,
        )

    def readers_of(self, curated_names: Sequence[str]) -> dict[str, Parser]:
        """Return the parser for each string column that has one, keyed by curated name."""
        string_columns = [name for name in curated_names if name != "row_no"]
        parsers: dict[str, Parser] = {}
        for parser, selector in self.readers.items():
            for name in selector(string_columns):
                parsers.setdefault(name, parser)
        return parsers

    def raw_readers(self, raw_names: Sequence[str]) -> dict[str, Parser]:
        """Return the same parsers as ``readers_of``, keyed by raw column name."""
        parsers = self.readers_of([self.renames.get(name, name) for name in raw_names])
        return {self.raw_name(name): parser for name, parser in parsers.items()}


DATE_COLUMNS = starts_with("fecha")

PATIENTS = FormSpec(
    "pacientes",
    renames={
        "situacion_laboral_actual": "situacion_laboral_al_inicio",
        "situacion_laboral_actual_otra": "situacion_laboral_al_inicio_otro",
        "ultima_ocupacion": "ultima_ocupacion_al_inicio",
        "estudios_otro_cual": "estudios_otros",
    },
    readers={
        read_date: by_name("fecha_nacimiento", "fecha_exitus"),
        read_integer: by_name("nhc"),
        read_yes_no: by_name("exitus"),
        vocabulary.SEX: by_name("sexo"),
        vocabulary.EDUCATION: by_name("estudios"),
        vocabulary.EMPLOYMENT: by_name("situacion_laboral_al_inicio"),
        vocabulary.repair_municipality: by_name("municipio_residencia"),
        without_markers: all_columns(),
    },
)

CLINICAL = FormSpec(
    "datos_clinicos",
    renames={
        "fecha_visita_datos_clinicos": "fecha_primera_visita",
        "fecha_diagnostico_ela": "fecha_diagnostico",
        "otros_antecedentes_de_interes": "antecedentes_otros",
        "historia_familiar_cual": "historia_familiar_otros",
        "historia_familiar_alzheimer_quien": "historia_familiar_alzheimer_grado",
        "historia_familiar_parkinson_quien": "historia_familiar_parkinson_grado",
        "historia_familiar_motoneurona_quien": "historia_familiar_motoneurona_grado",
        "estudio_cognitivo": "resultado_estudio_cognitivo",
        "estudio_cognitivo_otros": "resultado_estudio_cognitivo_otros",
        "resultado_estudio_c9": "estudio_gen_c9",
        "resultado_estudio_sod1": "estudio_gen_sod1",
        "estudio_genetico_otro": "estudio_gen_otros",
    },
    readers={
        read_date: DATE_COLUMNS,
        read_yes_no: by_name(
            "historia_familiar",
            "historia_familiar_alzheimer",
            "historia_familiar_parkinson",
            "historia_familiar_motoneurona",
            "deterioro_cognitivo",
            "riluzol",
        ),
        vocabulary.SMOKING: by_name("fumador"),
        vocabulary.COGNITION: by_name("resultado_estudio_cognitivo"),
        vocabulary.GENE_RESULT: by_name("estudio_gen_c9", "estudio_gen_sod1"),
        vocabulary.PHENOTYPE: by_name("fenotipo_al_diagnostico", "fenotipo_al_exitus"),
        without_markers: all_columns(),
    },
)

NUTRITION = FormSpec(
    "datos_antro",
    renames={
        "fecha_visita_datos_antro": "fecha_visita",
        "fecha_suplementacion_nutricional": "fecha_inicio_supl_oral",
        "fecha_inicio_suplementacion_nutricional_entera": "fecha_inicio_supl_enteral",
        "imc_actual": "imc",
        "retirada": "retirada_peg",
        "suplementacion_nutricional_oral": "supl_oral",
        "suplementacion_nutricional_entera": "supl_enteral",
        "restrenimiento": "estreñimiento",
    },
    readers={
        read_date: DATE_COLUMNS,
        read_double: by_name(
            "estatura", "peso", "peso_premorbido", "peso_colocacion_peg", "imc"
        ),
        read_yes_no: by_name(
            "indicacion_peg",
            "portador_peg",
            "complicacion_peg",
            "retirada_peg",
            "espesante",
            "supl_oral",
            "supl_enteral",
            "estreñimiento",
            "laxante",
        ),
        read_checkbox: starts_with("motivo_indicacion_"),
        vocabulary.PEG_USE: by_name("uso_peg"),
        vocabulary.DYSPHAGIA: by_name("disfagia"),
        without_markers: all_columns(),
    },
)

RESPIRATORY = FormSpec(
    "fun_res",
    renames={
        "fecha_visita_fun_res": "fecha_visita",
        "sintomas_sintomas_de_hipoventilacion_nocturna": "sintomas_hipoventilacion_nocturna",
        "tipo_patologia_respiratoria_patologia_instersticial": (
            "tipo_patologia_respiratoria_intersticial"
        ),
        "vmni_indicacion": "indicacion_vmni",
        "sas_apneas_no_claramanete_obstructivas": "sas_apneas_no_claramente_obstructivas",
    },
    readers={
        read_date: DATE_COLUMNS,
        read_checkbox: starts_with("sintomas_")
        | starts_with("tipo_patologia_respiratoria_"),
        read_yes_no: by_name(
            "patologia_respiratoria_previa",
            "cpap",
            "indicacion_vmni",
            "portador_vmni",
            "retirada_vmni",
            "polisomnografia",
            "complicacion_vmni",
        ),
        answer: ~(by_name("cumplimiento_cpap") | ends_with("_cual")),
    },
)

FUNCTIONAL = FormSpec(
    "esc_val_ela",
    renames={
        "fecha_visita_esc_val_ela": "fecha_visita",
        "insuficiencia_respiratoria": "insuf_resp",
        "kings": "kings_r",
    },
    readers={
        read_date: by_name("fecha_visita"),
        read_integer: by_name(*ITEMS),
        without_markers: all_columns(),
    },
)

FORMS = (PATIENTS, CLINICAL, NUTRITION, RESPIRATORY, FUNCTIONAL)
VISIT_FORMS = (FUNCTIONAL, NUTRITION, RESPIRATORY)
PATCHED_FORMS = (NUTRITION, RESPIRATORY)

# Assessment change log captured from later snapshots.
UPDATES_TABLE = "esc_val_ela_updates"
