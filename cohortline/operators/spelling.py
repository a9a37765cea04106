"""Fuzzy join that finds all string pairs within edit distance two, without a cross join.

A right-side string of ``n`` characters has ``2n + 1`` *slots* where an edit can occur: odd slots
are its characters, and even slots are the gaps around them. Applying two *masks* (``hole_1`` and
``hole_2``) over the edited slots leaves both strings with the same unmasked text, which is hashed
into a blocking key. The search starts with masks as wide as the longest string and narrows them
iteratively, keeping only those whose key occurs on both sides. This needs only aggregations.
Strings are paired at the end, when each mask is one slot wide, so strings that merely share a long
substring are never compared, regardless of their length.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.joins import semi_join
from cohortline.operators.rows import union_by_name
from cohortline.sources.storage import ScratchScope, materialise

MAX_EDITS = 2

# Number of narrower masks that each mask is split into per iteration.
_NARROWING_FACTOR = 4
# Change in string length from a deletion, a substitution and an insertion.
_LENGTH_DELTAS = (-1, 0, 1)


def _edit_script(
    delta_1: int, delta_2: int, *, is_left: bool, is_single: bool = False
) -> Column:
    """Build a candidate pair of edits. A single edit leaves the first mask empty, at the start."""
    fields = {
        "growth_1": delta_1,
        "growth_2": delta_2,
        "is_left": is_left,
        "is_single": is_single,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _initial_masks(texts: DataFrame) -> DataFrame:
    double_edits = (
        _edit_script(*deltas, is_left=True)
        for deltas in product(_LENGTH_DELTAS, repeat=2)
    )
    single_edits = (
        _edit_script(0, delta, is_left=True, is_single=True) for delta in _LENGTH_DELTAS
    )
    edit_scripts = F.inline(
        F.array(*double_edits, *single_edits, _edit_script(0, 0, is_left=False))
    )
    return (
        texts.select("text_no", "on_left", "on_right", edit_scripts)
        .where("if(is_left, on_left, on_right)")
        .withColumns({"hole_1": F.lit(0), "hole_2": F.lit(0)})
        .drop("on_left", "on_right")
    )


def _narrow_masks(masks: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Split each mask into masks of ``width`` slots and hash the unmasked text into ``key``."""
    right_length = F.col("size")
    last_mask = F.floor(2 * right_length / width)

    def explode_submasks(
        mask_col: str, lower_bound: Column, upper_bound: Column
    ) -> Column:
        first = F.col(mask_col) * _NARROWING_FACTOR
        return F.explode(
            F.sequence(
                F.greatest(first, lower_bound),
                F.least(first + _NARROWING_FACTOR - 1, upper_bound),
            )
        )

    def char_offset(mask: Column) -> Column:
        return F.least(F.floor(mask * width / 2), right_length)

    def slice_text(start: Column, end: Column, shift: Column | int) -> Column:
        return F.substring("text", start + shift + 1, end - start)

    mask_1, mask_2, delta_1, delta_2 = map(
        F.col, ("hole_1", "hole_2", "growth_1", "growth_2")
    )
    unmasked_segments = (
        slice_text(F.lit(0), char_offset(mask_1), 0),
        slice_text(char_offset(mask_1 + 1), char_offset(mask_2), delta_1),
        slice_text(char_offset(mask_2 + 1), right_length, delta_1 + delta_2),
    )
    return (
        masks.join(texts, "text_no")
        .withColumn("size", F.length("text") - delta_1 - delta_2)
        .where(right_length >= 0)
        .withColumn(
            "hole_1",
            explode_submasks(
                "hole_1", F.lit(0), last_mask * (~F.col("is_single")).cast("int")
            ),
        )
        .withColumn("hole_2", explode_submasks("hole_2", mask_1, last_mask))
        .withColumn("key", F.xxhash64(right_length, mask_1, mask_2, *unmasked_segments))
        .drop("text", "size")
    )


def _filter_matching_masks(masks: DataFrame) -> DataFrame:
    """Keep the masks whose key occurs on both sides and in more than one distinct string."""
    has_multiple = {name: F.min(name) != F.max(name) for name in ("is_left", "text_no")}
    keys_df = masks.groupBy("key").agg(
        (has_multiple["is_left"] & has_multiple["text_no"]).alias("is_shared")
    )
    return semi_join(masks, keys_df.where("is_shared").select("key"))


def _blocking_keys(texts: DataFrame) -> DataFrame:
    """Compute blocking keys per side, such that strings sharing a key are within two edits."""
    (max_length,) = texts.where("on_right").agg(F.max(F.length("text"))).first()
    widths = [1]
    while widths[0] * _NARROWING_FACTOR <= 2 * (max_length or 0):
        widths.insert(0, widths[0] * _NARROWING_FACTOR)
    masks = _initial_masks(texts)
    text_lookup = texts.select("text_no", "text")
    # A gap slot allows only an insertion; a character slot allows only a substitution or deletion.
    valid_edit_conditions = [
        f"if(hole_{n} % 2 = 0, growth_{n} >= 0, growth_{n} <= 0)" for n in (1, 2)
    ]
    with ScratchScope() as scratch:
        for width in widths:
            narrowed_masks = _narrow_masks(masks, text_lookup, width)
            if width == 1:
                narrowed_masks = narrowed_masks.where(
                    " AND ".join(valid_edit_conditions)
                )
            masks = _filter_matching_masks(scratch.store(narrowed_masks))
        keys_df = materialise(masks.select("text_no", "is_left", "key").distinct())
    return keys_df.join(text_lookup, "text_no")


def candidate_pairs(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    preference: Column | None,
) -> DataFrame:
    """Return the candidate row pairs for ``fuzzy_join``, possibly with duplicates."""
    combined_df = union_by_name(
        df.select(F.col(text_col).alias("text"), F.lit(is_left).alias("is_left"))
        for df, text_col, is_left in ((left, left_col, True), (right, right_col, False))
    )
    side_flags = F.max("is_left").alias("on_left"), (~F.min("is_left")).alias(
        "on_right"
    )
    texts = combined_df.dropna().groupBy("text").agg(*side_flags)
    keys_df = _blocking_keys(
        materialise(texts.withColumn("text_no", F.monotonically_increasing_id()))
    )

    def with_blocking_key(df: DataFrame, text_col: str, side_filter: str) -> DataFrame:
        return df.join(
            keys_df.where(side_filter).select("text", "key").toDF(text_col, "_key"),
            text_col,
        )

    keyed_left = with_blocking_key(left, left_col, "is_left")
    keyed_right = with_blocking_key(right, right_col, "NOT is_left")
    if preference is not None:
        # Right strings that share a key differ only in masked slots, so the same edits reach each.
        best_match = F.min_by(F.struct(*right.columns), preference).alias("best")
        keyed_right = (
            keyed_right.groupBy("_key").agg(best_match).select("_key", "best.*")
        )
    exact_matches = left.join(right, F.col(left_col) == F.col(right_col))
    return union_by_name(
        [exact_matches, keyed_left.join(keyed_right, "_key").drop("_key")]
    )


def fuzzy_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    preference: Column | None = None,
) -> DataFrame:
    """Join rows whose strings are within Levenshtein distance two, adding it as ``edits``.

    Distance is measured in code points. Each side must have distinct rows, and the two sides must
    not share any column names.

    Args:
        preference: an ordering of the right rows, for callers that need only each left string's
            first match within one edit and its first within two. Those are always returned. Others
            may be pruned so that each blocking key has one right row, however many are similar.
    """
    return (
        candidate_pairs(left, left_col, right, right_col, preference)
        .distinct()
        .withColumn("edits", F.levenshtein(left_col, right_col, MAX_EDITS))
        .where(F.col("edits") >= 0)
    )
