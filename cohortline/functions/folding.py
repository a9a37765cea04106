"""ASCII folding (Unicode Latin-ASCII transliteration) as a column expression."""

import json
import unicodedata
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MARKS_ON_LATIN = r"(?=\p{Mn})(?<=[\p{IsLatin}0-9])[\p{Mn}&&\p{IsInherited}]+"
# General categories that the transliteration never changes: unassigned, private use, surrogate and
# caseless letters such as ideographs.
_SKIPPED_UNICODE_CATEGORIES = frozenset({"Cn", "Co", "Cs", "Lo"})
_SYMBOLS_END_CODEPOINT = 0x1F200


@cache
def _build_folding_map() -> dict[str, str]:
    """Build and cache the character replacement map using the ICU library bundled with Spark."""
    characters = [
        character
        for character in map(chr, range(0x80, _SYMBOLS_END_CODEPOINT))
        if unicodedata.category(character) not in _SKIPPED_UNICODE_CATEGORIES
    ]
    icu = SparkSession.active().sparkContext._jvm.com.ibm.icu.text.Transliterator
    folded = (
        icu.getInstance("Latin-ASCII").transliterate("\n".join(characters)).split("\n")
    )
    return {old: new for old, new in zip(characters, folded, strict=True) if old != new}


def fold_to_ascii(text: Column) -> Column:
    """Strip accents from Latin letters, expand ligatures and convert punctuation to ASCII.

    Handles both precomposed and combining accents. Other scripts and symbols with no ASCII
    equivalent, such as the Catalan middle dot, are left unchanged.
    """
    single_char_map = {
        old: new for old, new in _build_folding_map().items() if len(new) == 1
    }
    multi_char_map = {
        old: new for old, new in _build_folding_map().items() if len(new) != 1
    }

    def fold_single_chars(value: Column) -> Column:
        without_marks = F.regexp_replace(value, _MARKS_ON_LATIN, "")
        return F.translate(
            without_marks, "".join(single_char_map), "".join(single_char_map.values())
        )

    expansions = F.from_json(F.lit(json.dumps(multi_char_map)), "map<string,string>")
    expanded_chars = F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda character: F.coalesce(
            F.try_element_at(expansions, character), character
        ),
    )
    needs_expansion = F.translate(text, "".join(multi_char_map), "") != text
    expanded = F.when(needs_expansion, F.array_join(expanded_chars, "")).otherwise(text)
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        fold_single_chars(expanded)
    )
