"""Recoding, validation and ranking of categorical values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.parsing import answer


def map_labels_or_null(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up each value in ``mapping`` by exact match, returning null for unmapped values."""
    lookup = F.create_map(*(F.lit(label) for pair in mapping.items() for label in pair))
    return F.try_element_at(lookup, text)


def map_labels_or_keep(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up each value in ``mapping`` by exact match, leaving unmapped values unchanged."""
    return F.coalesce(map_labels_or_null(text, mapping), text) if mapping else text


@dataclass(frozen=True, eq=False)
class Category:
    """A categorical variable. Call it on a string column to standardise the values.

    Attributes:
        levels: the allowed labels. If empty, any answer is accepted.
        recodes: mapping from raw form labels to standardised labels.
        ordered: whether ``levels`` are ordered from lowest to highest.
        recodes_only: whether to accept only keys of ``recodes``, rejecting levels entered directly.
    """

    levels: tuple[str, ...] = ()
    recodes: Mapping[str, str] = field(default_factory=dict)
    ordered: bool = False
    recodes_only: bool = False

    def __call__(self, text: Column) -> Column:
        if not self.levels:
            return map_labels_or_keep(answer(text), self.recodes)
        identity_map = (
            {} if self.recodes_only else {level: level for level in self.levels}
        )
        return map_labels_or_null(text, {**identity_map, **self.recodes})

    def rank(self, label: Column) -> Column:
        """Return the 1-based position of a standardised label in ``levels``."""
        return F.array_position(F.lit(list(self.levels)), label).cast("int")

    @property
    def metadata(self) -> dict:
        """Field metadata that persists the levels and their ordering in the table schema."""
        levels = {"levels": list(self.levels)} if self.levels else {}
        return {**levels, "ordered": self.ordered}
