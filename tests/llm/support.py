"""Helpers for building small synthetic test corpora."""

import random

from cohortline.operators.rows import create_local_df

SYLLABLES = {
    "en": "th er ing sh wh ed ly st".split(),
    "de": "sch ung keit pf tz ö ü ein".split(),
    "ru": "про ни ко ва ст ль да че".split(),
}

# Whitespace variants, special-token strings, non-Latin scripts, and very long words and texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "trailing blank ",
    "  two  blanks,\n\n\tand\r\nbreaks  ",
    "no\u00a0break\u2003 wide\u3000 \u2581 piece\u2581 \x85 next",
    "It's <|endoftext|> or <s> </s><unk> <0x41> x<|startoftext|>y",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301 ß \x00 nul",
    "漢字かな交じり文" * 300,
    "\U0001f600 \U0001f468\u200d\U0001f469 1234567 3.14",
    "x" * 5000,
    "the " * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row node kept score text_hash content range item size group label count lang_pred digest
""".split()


def words(count, seed, language="en"):
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count, seed, language="en"):
    return " ".join(words(count, seed, language))


def replace_words(text, *positions, tag="edit"):
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{tag}{n}" if n in positions else w for n, w in enumerate(text.split())
    )


def documents(spark, rows, partitions=3):
    """Build a ``doc_id``/``text`` DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return df.selectExpr("*", *extra_columns, "CAST(NULL AS INT) AS `odd.name`")
