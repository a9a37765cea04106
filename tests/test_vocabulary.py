"""Tests for normalising categories, place names and notes. Notes and garbled names are synthetic."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from cohortline.functions.folding import fold_to_ascii
from cohortline.functions.text import has_word, extract_keyword_result, replace_first
from cohortline.registry import vocabulary
from tests.support import evaluate

MISSING_VALUE_CASES = dict.fromkeys([None, "", "-", "NS/NC"])


@pytest.mark.parametrize(
    "name", ["EDUCATION", "COGNITION", "DYSPHAGIA", "PEG_USE", "GENE_RESULT"]
)
def test_closed_categories_keep_known_levels_and_map_others_to_null(spark, name):
    category = getattr(vocabulary, name)
    first_level = category.levels[0]
    null_cases = (
        dict.fromkeys([first_level.upper(), f"{first_level} ", "otra cosa"])
        | MISSING_VALUE_CASES
    )
    cases = (
        {level: level for level in category.levels}
        | dict(category.recodes)
        | null_cases
    )
    assert set(category.recodes.values()) <= set(category.levels)
    assert evaluate(spark, category, cases) == cases


@pytest.mark.parametrize("name", ["EMPLOYMENT", "PHENOTYPE", "SMOKING"])
def test_open_categories_pass_through_unknown_labels_and_are_idempotent(spark, name):
    category = getattr(vocabulary, name)
    cases = (
        dict(category.recodes)
        | {"flail arm": "flail arm", " ": " "}
        | MISSING_VALUE_CASES
    )
    assert evaluate(spark, category, cases) == cases
    assert evaluate(spark, lambda text: category(category(text)), cases) == cases


def test_sex_accepts_only_form_labels(spark):
    cases = {"Hombre": "Male", "Mujer": "Female", "Male": None, "hombre": None}
    assert evaluate(spark, vocabulary.SEX, cases) == cases


def test_ordered_category_ranks_are_one_based(spark):
    education = vocabulary.EDUCATION
    cases = {
        "Otro": 1,
        "No sabe leer ni escribir": 2,
        "Universidad": 7,
        "Doctorado": 8,
        "x": None,
    }
    assert evaluate(spark, lambda text: education.rank(education(text)), cases) == cases


def test_place_names_are_repaired_then_folded_to_ascii(spark):
    cases = {
        "L' HOSPITALET": "L'HOSPITALET",
        "L' \t ALCORA DE L' HORTA": "L'ALCORA DE L' HORTA",
        "L'ALDEA DE L' EBRE": "L'ALDEA DE L'EBRE",
        "l' escala": "l' escala",
        "L'\u00a0ESCALA\u00a0\u2003DE\u3000DALT ": "L'ESCALA  DE DALT ",
        "L’ ESCALA": "L' ESCALA",
        "PRAT DE LLOBREGAT": "EL PRAT DE LLOBREGAT",
        "FERROL (2)": "FERROL",
        "MOL\xc3ƒ\xc2\x8d D'AVALL": "MOLI D'AVALL",
        "SANT SADURN\xc3\x8d D'ANOIA": "SANT SADURNI D'ANOIA",
        "SANT LLORENÃƒÆ’Ã¢â‚¬Â¡ D'HORTONS": "SANT LLORENC D'HORTONS",
        "A CORUÑA": "A CORUNA",
        "A CORUÑA": "A CORUNA",
        "Æ Œ Ø Ł ß": "AE OE O L ss",
        "MOL·LÓ 1º 2ª": "MOL·LO 1º 2ª",
        "ЙОРК Ελλάδα 東京": "ЙОРК Ελλάδα 東京",
        **MISSING_VALUE_CASES,
        "": "",
    }
    cleaned = evaluate(
        spark, lambda t: fold_to_ascii(vocabulary.repair_municipality(t)), cases
    )
    assert cleaned == cases


def test_ascii_folding_matches_icu_transliteration_of_full_strings(spark):
    rng = random.Random(0)
    characters = [
        c for c in map(chr, range(0x20, 0x20000)) if unicodedata.category(c)[0] != "C"
    ]
    letters = [c for c in characters if c.isalpha() and c < "ƀ"]
    words = ["".join(rng.choices(letters, k=6)) for _ in range(500)]
    texts = [
        *characters,
        *words,
        *(unicodedata.normalize("NFD", word) for word in words),
    ]
    icu = spark.sparkContext._jvm.com.ibm.icu.text.Transliterator.getInstance(
        "Latin-ASCII"
    )
    expected = dict(
        zip(texts, icu.transliterate("\n".join(texts)).split("\n"), strict=True)
    )
    assert evaluate(spark, fold_to_ascii, texts) == expected


def test_replaces_only_first_match_with_literal_text(spark):
    cases = {"a1b22": "a$1\\b22", "x\n33 4": "x\n$1\\ 4", "none": "none", None: None}
    assert (
        evaluate(spark, lambda text: replace_first(text, r"(\d)+", "$1\\"), cases)
        == cases
    )


def _evaluate_structs(spark, build_columns, texts):
    results = evaluate(spark, lambda text: F.struct(*build_columns(text)), texts)
    return {text: tuple(values) for text, values in results.items()}


def test_onset_rule_precedence_ignores_token_position(spark):
    cases = {
        "BMN@PREDOMINIO UMN@BULBAR": ("Bulbar", "MNS+MNI", "MNS"),
        "BULBAR@PREDOMINIO UMN@BMN": ("Bulbar", "MNS+MNI", "MNS"),
        "MMII@MMSS": ("MMSS", None, None),
        "UMN->BMN@EESS": ("MMSS", "MNS", None),
        "LMN@BMN@EEII": ("MMII", "MNS+MNI", "MNI"),
        "UMN@PREDOMINIO LMN@AMBAS": ("MMSS+MMII", "MNS", "MNI"),
        "LMN@UMN@MMSS Y MMII": ("MMSS+MMII", "MNS", "MNS"),
        "LMN@NINGUN PREDOMINIO@AMBAS IZQUIERDA": ("MMSS+MMII", "MNI", "Ninguno"),
        "BULBAR@X@Y@DEBILIDAD GENERALIZADA": ("MMSS+MMII", None, None),
        "NINGUN PREDOMINIO+EXTRAPIRAMIDAL@INICIO RESPIRATORIO": (
            "Respiratoria",
            None,
            "Ninguno",
        ),
        "PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS": (None, None, "Ninguno"),
        "A@B@C@BULBAR": (None, None, None),
        "bulbar@BMN ": (None, None, None),
        None: (None, None, None),
    }
    assert _evaluate_structs(spark, vocabulary.onset_columns, cases) == cases


def test_gene_results_require_whole_word_matches(spark):
    cases = {
        "atxn2 intermedio@SOD1 normal": ("Alterado", None),
        "ATXN2 intermedi@normal: atxn2": ("Normal", None),
        "a@b@ATXN2@normal": ("Normal", None),
        "resultado normal\npara ATXN2": ("Normal", None),
        "ATXN2@normal": (None, None),
        "ATXN2 positivo": (None, None),
        "ATXN2 intermedios": (None, None),
        "FUS pendiente@positivo para kennedy": (None, "Alterado"),
        "KENNEDY POSITIVO@ATXN2 NORMAL": ("Normal", "Normal"),
        "x " * 10_000 + "Kennedy positivo": (None, "Alterado"),
        None: (None, None),
    }
    assert _evaluate_structs(spark, vocabulary.noted_gene_columns, cases) == cases


def test_letters_marks_digits_and_underscores_are_word_characters(spark):
    embedded = [
        "anormal",
        "normalísimo",
        "normaĺ",
        "normal2",
        "_normal",
        "\U00010400normal",
    ]
    standalone = ["normal", "(NORMAL)", "no-normal.", "\U0001f600normal"]
    cases = dict.fromkeys(embedded, False) | dict.fromkeys(standalone, True)
    assert evaluate(spark, lambda text: has_word(text, "NORMAL"), cases) == cases


def test_same_token_matching_ignores_results_in_other_tokens(spark):
    def extract_per_token(note):
        results = {"NORMAL": "Normal", "POSITIVO": "Alterado"}
        return extract_keyword_result(note, "KENNEDY", results, same_token=True)

    cases = {"KENNEDY POSITIVO@ATXN2 NORMAL": "Alterado"}
    assert evaluate(spark, extract_per_token, cases) == cases
