"""Classification of free-text notes by tokens and keywords."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATOR = "@"
MAX_TOKENS = 3

_NON_WORD = r"[^\p{L}\p{M}\p{Nd}_]"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL OR: true if any is true, else null if any is null, else false."""
    return reduce(or_, conditions)


def first_matching_label(rules: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (condition, label), *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, F.when(condition, label))


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match with a literal string; ``regexp_replace`` replaces all matches."""
    escaped = replacement.replace("\\", r"\\").replace("$", r"\$")
    return F.regexp_replace(
        text, rf"\A(?<head>(?s:.*?))(?:{pattern})", "${head}" + escaped
    )


def tokens(note: Column) -> Column:
    """Split a note into at most three untrimmed tokens; the last keeps any remaining separators."""
    return F.split(note, TOKEN_SEPARATOR, MAX_TOKENS)


@dataclass(frozen=True)
class TokenRule:
    """Assigns ``label`` to a note if any token equals or contains one of the given strings."""

    label: str
    equals: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()

    def holds(self, note: Column) -> Column:
        """Return whether any token in the note matches this rule."""
        exact_matches = (
            [F.arrays_overlap(tokens(note), F.lit(list(self.equals)))]
            if self.equals
            else []
        )
        return any_of(
            [*exact_matches, *(note.contains(substring) for substring in self.contains)]
        )


def classify_tokens(note: Column, rules: Sequence[TokenRule]) -> Column:
    """Return the label of the first rule that matches any token, regardless of token position."""
    return first_matching_label((rule.holds(note), rule.label) for rule in rules)


def has_word(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches a whole word (case-insensitive and Unicode-aware)."""
    return text.rlike(rf"(?iu)(?:\A|{_NON_WORD})(?:{pattern})(?:\z|{_NON_WORD})")


def extract_keyword_result(
    note: Column, keyword: str, result_labels: Mapping[str, str], *, same_token: bool
) -> Column:
    """Return the label of the first result pattern that co-occurs with ``keyword``.

    Args:
        keyword: the word that must appear with the result, such as a gene name.
        result_labels: mapping from word patterns to labels, in order of precedence.
        same_token: whether both words must be in the same token, rather than anywhere in the note.
    """
    parts = (
        [F.get(tokens(note), i) for i in range(MAX_TOKENS)] if same_token else [note]
    )
    label = first_matching_label(
        (
            any_of(has_word(part, keyword) & has_word(part, pattern) for part in parts),
            label,
        )
        for pattern, label in result_labels.items()
    )
    return F.when(has_word(note, keyword), label) if same_token else label
