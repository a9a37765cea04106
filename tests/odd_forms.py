"""Generate a small random registry that consists mostly of edge cases.

All values are synthetic, including the malformed ones. They are sampled from short lists, so
duplicate keys, dates and rows are common, and one hot patient key has a third of the visits.
"""

import random
from datetime import date

from cohortline.functions import parsing
from cohortline.functions.categories import Category
from cohortline.registry import vocabulary
from cohortline.registry.forms import FORMS, FUNCTIONAL, PATCHED_FORMS, VISIT_FORMS
from cohortline.sources.schemas import SCHEMAS
from tests.support import RAW_ITEM_COLUMNS

MISSING_VALUES = [None, "", "-", "NS/NC"]
RARE_PIDS = [f"s{n}" for n in range(12)]
PIDS = [*(f"p{n}" for n in range(10)), "P1", " p1", "ñ", "\U0001f600", "～", "hot"]
DATE_STRINGS = [
    *(
        "10-01-2022",
        "10-1-2022 x",
        "11-01-2022",
        "10-04-2022",
        "09-07-2022",
        "31-12-2022",
    ),
    *(
        "31-12-2021",
        "01-01-2022",
        "01-01-2010",
        "31-12-2009",
        "24-02-2023",
        "25-02-2023",
    ),
    *(
        "28-02-2015",
        "29-02-2015",
        "05-06-2018",
        " 7- 3- 2020",
        "3-2-21",
        "20-07-3018",
        "1/2/2020",
    ),
]
VALUES_BY_PARSER = {
    parsing.read_date: DATE_STRINGS,
    parsing.read_integer: [
        *"44444444433332210" * 4,
        " 3",
        "+2",
        "44",
        "-1",
        "3.5",
        "2147483647",
    ],
    parsing.read_double: [
        "70",
        "70.0",
        "61.5",
        "175",
        "200",
        "0",
        "-3",
        "1.7e2",
        "70,5",
        "1e999",
    ],
    parsing.read_yes_no: ["Sí", "Sí", "No", "No", "No", "Si", "-"],
    parsing.read_checkbox: ["TRUE", "FALSE", "true"],
}
VALUES_BY_COLUMN = {
    "pid": [*PIDS, *RARE_PIDS],
    "id": [f"form-{n}" for n in range(60)],
    "nhc": [*map(str, range(100, 150)), "0100", " 101 ", "9999999999", "12A"],
    "cip": [*(f"CARD{n}" for n in range(50)), "card1", " CARD2 ", " ", "100"],
    "fecha_nacimiento": [
        "01-01-1950",
        "15-06-1962",
        "02-03-1971",
        "01-01-1850",
        "01-06-2022",
    ],
    "created_datetime": [
        *("2022-01-10 08:00:00", "2022-02-09 23:59:59", "2022-02-10 00:00:00"),
        *(
            "2022-03-27 02:30:00",
            "2022-02-30 10:00:00",
            "2022-01-10 24:00:00",
            "2022-1-10 8:00:00",
        ),
    ],
    "municipio_residencia": [
        *["MOLLERUSSA", "L' HOSPITALET"] * 12,
        *("MOLERUSA", "MOLLERUSSÀ", "MOL·LERUSSA", "L'HOSPITALE", "Ærø", "ЙОРК"),
        *vocabulary.MUNICIPALITY_ALIASES,
    ],
    "distribucion_al_inicio": [
        *(
            "BMN@PREDOMINIO UMN@BULBAR",
            "MMII@LMN@EESS",
            "A@B@C@BULBAR",
            "UMN->BMN@@AMBAS",
        ),
        *(
            "BMN @NINGUN PREDOMINIO@INICIO RESPIRATORIO",
            "x@y@z@GENERALIZADA",
            "@",
            "-@NS/NC",
        ),
    ],
    "estudio_genetico_otro": [
        *(
            "Kennedy positivo",
            "KENNEDY POSITIVO@ATXN2 NORMAL",
            "atxn2 intermedio@SOD1 normal",
        ),
        *(
            "a@b@ATXN2@normal",
            "ATXN2 normalísimo",
            "positivo\npara kennedy",
            "deleción SMN1",
        ),
    ],
    "kings": ["0", "1", "2", "3", "4A", "4B", "4a", "2 "],
    "total": ["40", "36", "33", "x", "-2147483647"],
    "total_bulbar": ["12", "10", "9"],
    "mitos": ["0", "1", "2"],
}
FREE_TEXT_VALUES = [
    "texto",
    " con espacios ",
    'a "b", c',
    "x\\",
    "uno\ndos",
    "uno\r\ndos\r",
    "\\N",
    "ns/nc",
]
TABLE_ROW_COUNTS = {
    "pacientes": 45,
    "datos_clinicos": 45,
    "datos_antro": 260,
    "fun_res": 150,
}


def _get_candidate_values(form) -> dict[str, list]:
    """Return the values to sample from for each raw column of a form."""
    columns = SCHEMAS[form.table].names[1:]
    parsers = form.raw_readers(columns)
    candidates = {}
    for column in columns:
        parser = parsers.get(column)
        labels = (
            [*parser.levels, *parser.recodes, "otra"]
            if isinstance(parser, Category)
            else None
        )
        candidates[column] = (
            VALUES_BY_COLUMN.get(column)
            or VALUES_BY_PARSER.get(parser)
            or labels
            or FREE_TEXT_VALUES
        )
    if form in VISIT_FORMS:
        candidates["pid"] = [*RARE_PIDS, *PIDS * 8, *["hot"] * 70]
    return candidates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    candidates = {form: _get_candidate_values(form) for form in FORMS}

    def sample_value(form, column):
        is_missing = rng.random() < (0.03 if column in RAW_ITEM_COLUMNS else 0.15)
        return rng.choice(MISSING_VALUES if is_missing else candidates[form][column])

    def generate_row(form):
        row = {column: sample_value(form, column) for column in candidates[form]}
        is_blank = form is FUNCTIONAL and rng.random() < 0.08
        if is_blank:
            row |= {
                item: rng.choice([*MISSING_VALUES, "?"]) for item in RAW_ITEM_COLUMNS
            }
        return row

    def generate_patch():
        form = rng.choice(PATCHED_FORMS)
        column = rng.choice(
            [*candidates[form], *["pid", form.raw_name("fecha_visita")] * 5]
        )
        return {
            "form_table": rng.choice([*[form.table] * 9, "esc_val_ela"]),
            "id": f"form-{rng.randrange(45, 65)}",
            "field": column if rng.random() < 0.1 else form.renames.get(column, column),
            "new_value": sample_value(form, column),
        }

    def generate_change(change_no):
        snapshot_dates = [
            date(2023, 2, 1),
            date(2023, 2, 24),
            date(2023, 3, 3),
            date(2023, 3, 10),
        ]
        metadata = {"change_no": change_no, "snapshot_date": rng.choice(snapshot_dates)}
        metadata |= {"deleted": rng.random() < 0.25, "row_no": rng.randrange(385, 430)}
        return metadata if metadata["deleted"] else metadata | generate_row(FUNCTIONAL)

    tables = {}
    for form in FORMS:
        rows = [
            generate_row(form) for _ in range(TABLE_ROW_COUNTS.get(form.table, 400))
        ]
        duplicates = rng.sample(rows, 6)
        rows += [
            *duplicates,
            *({**row, "id": sample_value(form, "id")} for row in duplicates[:4]),
        ]
        tables[form.table] = rng.sample(rows, len(rows))
    changes = [generate_change(change_no) for change_no in range(1, 90)]
    return tables | {
        "patches": [generate_patch() for _ in range(120)],
        "exclusions": [
            *(
                {"form_table": "datos_clinicos", "pid": pid}
                for pid in ("p2", "p2", "", "-", "nobody")
            ),
            {"form_table": "datos_clinico", "pid": "p3"},
        ],
        "esc_val_ela_updates": [*changes, *rng.sample(changes, 10)],
    }
