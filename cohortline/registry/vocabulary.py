"""Mappings from the registry's form labels to standardised values.

Keys are the source labels verbatim, including misspellings, and are matched exactly.
"""

from pyspark.sql import Column

from cohortline.functions.categories import Category, map_labels_or_keep
from cohortline.functions.parsing import without_markers
from cohortline.functions.text import (
    TokenRule,
    classify_tokens,
    extract_keyword_result,
    replace_first,
)

SEX = Category(
    ("Male", "Female"), {"Hombre": "Male", "Mujer": "Female"}, recodes_only=True
)

EDUCATION = Category(
    levels=(
        "Otros",
        "Analfabeto",
        "Primarios incompletos",
        "Primarios completos",
        "Secundarios",
        "Formacion profesional",
        "Universitarios",
        "Doctorado",
    ),
    recodes={
        "No sabe leer ni escribir": "Analfabeto",
        "Secundarios (ESO, BUP, COU, etc)": "Secundarios",
        "FP (grado medio o superior)": "Formacion profesional",
        "Universidad": "Universitarios",
        "Otro": "Otros",
    },
    ordered=True,
)

EMPLOYMENT = Category(
    recodes={
        "Parado": "En paro (sin subsidio)",
        "Parado con subsidio | Prestación": "En paro (con subsidio)",
        "Incapacitado (o con invalidez permanente)": "Incapacitado",
        "Otra": "Otros",
    }
)

SMOKING = Category()

COGNITION = Category(
    levels=(
        "Otros",
        "Normal",
        "DCL-Cognitivo",
        "DCL-Conductual",
        "DCL-Mixto",
        "DTA",
        "DFT",
    ),
    recodes={
        "Deterioro Cognitivo Leve cognitivo (DCL cognitivo)": "DCL-Cognitivo",
        "Deterioro Cognitivo Leve conductual (DCL conductual)": "DCL-Conductual",
        "Deterioro Cognitivo Leve mixto (DCL mixto)": "DCL-Mixto",
        "Demencia frontotemporal": "DFT",
        "Demencia tipo alzheimer": "DTA",
    },
)

PHENOTYPE = Category(
    recodes={
        "Atrofia Muscular Progresiva (AMP)": "AMP",
        "Esclerosis Lateral Primaria (ELP)": "ELP",
        "Parálisis bulbar progresiva": "PBP",
        "Flail arm": "Flail-Arm",
        "Flail leg": "Flail-Leg",
        "Hemipléjica (Mills)": "Hemiplejica",
        "Monomiélica": "Monomielica",
        "Pseudopolineurítica": "Pseudopolineuritica",
    }
)

DYSPHAGIA = Category(
    levels=("No", "Solidos", "Liquidos", "Mixta"),
    recodes={
        "Sí sólidos": "Solidos",
        "Sí líquidos": "Liquidos",
        "Sí líquidos y sólidos": "Mixta",
    },
)

PEG_USE = Category(
    levels=(
        "Hidratacion",
        "Hidratacion + Medicacion",
        "Hidratacion + Medicacion + Nutricion parcial",
        "Nutricion completa",
    ),
    recodes={
        "HidratacionMeditacion": "Hidratacion + Medicacion",
        "HidratacionMedicaciónNutricionParcial": "Hidratacion + Medicacion + Nutricion parcial",
        "NutricionCompleta": "Nutricion completa",
    },
    ordered=True,
)

GENE_RESULT = Category(("Normal", "Alterado"))

# Maps municipality names that are mistyped or mis-encoded in the source to their correct spelling.
MUNICIPALITY_ALIASES = {
    "FERROL (2)": "FERROL",
    "MOLÃƒÂ\x8d D'AVALL": "MOLI D'AVALL",
    "PRAT DE LLOBREGAT": "EL PRAT DE LLOBREGAT",
    "SANT JOAN DE VILATORRSANT JOAN DE VILASANT JOAN DE VILATORRADATORRADAADA": (
        "SANT JOAN DE VILATORRADA"
    ),
    "SANT SADURNÃ\x8d D'ANOIA": "SANT SADURNI D'ANOIA",
    "SANT LLORENÃƒÆ’Ã¢â‚¬Â¡ D'HORTONS": "SANT LLORENÇ D'HORTONS",
}

# Token rules for the onset note, in order of precedence. MMSS and MMII are the upper and lower
# limbs, MNS and MNI the upper and lower motor neuron.
ONSET_REGION = Category(("Bulbar", "Respiratoria", "MMSS", "MMII", "MMSS+MMII"))
ONSET_REGION_RULES = (
    TokenRule("MMSS", equals=("MMSS", "EESS")),
    TokenRule("MMII", equals=("MMII", "EEII")),
    TokenRule(
        "MMSS+MMII",
        equals=("AMBAS", "MMSS Y MMII", "AMBAS IZQUIERDA"),
        contains=("GENERALIZADO", "GENERALIZADA"),
    ),
    TokenRule("Bulbar", equals=("BULBAR",)),
    TokenRule("Respiratoria", contains=("RESPIRATORIO", "RESPIRATORIA")),
)
INVOLVEMENT = Category(("MNS", "MNI", "MNS+MNI"))
INVOLVEMENT_RULES = (
    TokenRule("MNS+MNI", equals=("BMN",)),
    TokenRule("MNS", equals=("UMN->BMN", "UMN")),
    TokenRule("MNI", equals=("LMN",)),
)
PREDOMINANCE = Category(("Ninguno", "MNS", "MNI"))
PREDOMINANCE_RULES = (
    TokenRule("MNS", equals=("PREDOMINIO UMN",)),
    TokenRule("MNI", equals=("PREDOMINIO LMN",)),
    TokenRule(
        "Ninguno",
        equals=(
            "NINGUN PREDOMINIO",
            "NINGUN PREDOMINIO+EXTRAPIRAMIDAL",
            "PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS",
        ),
    ),
    TokenRule("MNS", equals=("UMN",)),
    TokenRule("MNI", equals=("LMN",)),
)

# The lowest value that each respiratory device reports; anything under it is entered as "<limit".
MEASUREMENT_THRESHOLDS = {"pcf": 60, "pim": 60, "sao2_media": 90}


def repair_municipality(name: Column) -> Column:
    """Remove the whitespace after the first Catalan article ``L'`` and resolve known aliases."""
    return map_labels_or_keep(
        replace_first(without_markers(name), r"(?U)L'\s+", "L'"), MUNICIPALITY_ALIASES
    )


def onset_columns(note: Column) -> list[Column]:
    """Extract the onset region, motor neuron involvement and predominance from the onset note."""
    column_specs = (
        ("patron_debilidad_inicial", ONSET_REGION, ONSET_REGION_RULES),
        ("afectacion_motoneurona_inicial", INVOLVEMENT, INVOLVEMENT_RULES),
        ("predominio_motoneurona_inicial", PREDOMINANCE, PREDOMINANCE_RULES),
    )
    return [
        classify_tokens(note, rules).alias(name, metadata=category.metadata)
        for name, category, rules in column_specs
    ]


def noted_gene_columns(note: Column) -> list[Column]:
    """Extract the ATXN2 and Kennedy results, which have no form field, from the genetics note.

    The Kennedy rule searches the whole note, so another gene's "normal" masks a positive test.
    """
    atxn2 = extract_keyword_result(
        note,
        "ATXN2",
        {"NORMAL": "Normal", "INTERMEDI[AO]?": "Alterado"},
        same_token=True,
    )
    kennedy = extract_keyword_result(
        note, "KENNEDY", {"NORMAL": "Normal", "POSITIVO": "Alterado"}, same_token=False
    )
    return [
        atxn2.alias("estudio_gen_atxn2", metadata=GENE_RESULT.metadata),
        kennedy.alias("estudio_gen_kennedy", metadata=GENE_RESULT.metadata),
    ]
