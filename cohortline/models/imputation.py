"""Imputation of missing scale items from the other answers on the same form.

The items are modelled as jointly normal, so each missing item has a best linear predictor given the
observed ones. Eleven items allow 2,048 missingness patterns: one pass sums the answers and their
products per pattern, and a second applies each pattern's weights. Neither pass shuffles the forms.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.scores import CUTTING_ITEMS, ITEMS, NORMAL
from cohortline.models.features import clamp
from cohortline.models.fitting import collect_as_matrix
from cohortline.operators.rows import create_local_df
from cohortline.registry import Registry
from cohortline.sources.tables import Store

# Only one of the cutting items applies to a patient, so a null there is not a missing answer.
IMPUTED_ITEMS = tuple(item for item in ITEMS if item not in CUTTING_ITEMS)

_SIZE = len(IMPUTED_ITEMS)
_VISIBLE = tuple(f"_visible_{item}" for item in IMPUTED_ITEMS)
# Eigenvalue floor that keeps the pairwise covariance estimate positive definite.
_MIN_EIGENVALUE = 0.02


def _with_visible_answers(forms: DataFrame) -> DataFrame:
    """Add the usable answers, with 0 for the rest, and a ``_pattern`` bitmask of the usable ones.

    An answer is unusable if it is null, out of range or the form's held-out ``test_item``.
    """
    conditions = [
        f"{item} BETWEEN 0 AND {NORMAL} AND test_item <> '{item}'"
        for item in IMPUTED_ITEMS
    ]
    column_specs = zip(conditions, IMPUTED_ITEMS, _VISIBLE, strict=True)
    pattern = " + ".join(
        f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
    return forms.selectExpr(
        "*",
        f"{pattern} AS _pattern",
        *(
            f"if({condition}, {item}, 0) AS {name}"
            for condition, item, name in column_specs
        ),
    )


def _fit_imputation_weights(forms: DataFrame) -> DataFrame:
    """Fit an intercept and item weights for each unobserved item of every pattern in the data."""
    rows, columns = np.triu_indices(_SIZE)
    product_terms = (
        f"{_VISIBLE[i]} * {_VISIBLE[j]}" for i, j in zip(rows, columns, strict=True)
    )
    agg_exprs = (F.expr(f"sum({term})") for term in ("1", *_VISIBLE, *product_terms))
    summary = collect_as_matrix(forms.groupBy("_pattern").agg(*agg_exprs))
    patterns, counts, sums, products = np.split(summary, [1, 2, 2 + _SIZE], axis=1)
    masks = (patterns.astype(int) >> np.arange(_SIZE)) & 1

    pair_counts = np.maximum(masks.T @ (counts * masks), 1)
    pair_means = sums.T @ masks / pair_counts
    second_moments = np.empty((_SIZE, _SIZE))
    second_moments[rows, columns] = second_moments[columns, rows] = products.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        second_moments / pair_counts - pair_means * pair_means.T
    )
    covariance = (
        eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE) @ eigenvectors.T
    )
    means = np.diag(pair_means)

    def solve_weights(observed: np.ndarray) -> list[tuple[str, list[float]]]:
        slopes = np.zeros((_SIZE, _SIZE))
        slopes[observed] = np.linalg.solve(
            covariance[observed][:, observed], covariance[observed]
        )
        weights = np.vstack([means - means @ slopes, slopes]).T
        return [
            (IMPUTED_ITEMS[i], weights[i].tolist()) for i in np.flatnonzero(~observed)
        ]

    models = (
        (int(p), solve_weights(mask == 1))
        for p, mask in zip(patterns[:, 0], masks, strict=True)
    )
    schema = "_pattern int, _weights map<string, array<double>>"
    return create_local_df(forms.sparkSession, models, schema)


def impute_forms(forms: DataFrame) -> DataFrame:
    """Impute null assessment items and list them in ``imputed_items``. Existing answers are kept.

    Each form's ``test_item`` is held out from both training and prediction inputs. Its predicted
    value is added as ``test_guess``, so the imputation error can be measured from the result.
    """
    masked_forms = _with_visible_answers(forms)

    def predict(_: Column, weights: Column) -> Column:
        value = sum(
            (weights[i + 1] * F.col(name) for i, name in enumerate(_VISIBLE)),
            weights[0],
        )
        return F.rint(clamp(value, NORMAL)).cast("int")

    predictions = F.col("_guesses")
    missing_items = F.array_compact(
        F.array(*(F.when(F.isnull(item), item) for item in IMPUTED_ITEMS))
    )
    # Safe to broadcast: at most 2,048 rows of about 1 KB each, regardless of the number of forms.
    return (
        masked_forms.join(
            F.broadcast(_fit_imputation_weights(masked_forms)), "_pattern"
        )
        .select(
            *forms.columns, F.transform_values("_weights", predict).alias("_guesses")
        )
        .withColumns(
            {
                **{item: F.coalesce(item, predictions[item]) for item in IMPUTED_ITEMS},
                "imputed_items": missing_items,
                "test_guess": predictions[F.col("test_item")],
            }
        )
        .drop("_guesses")
    )


def impute_missing_items(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing scale items from the rest of the form and evaluate on held-out answers.

    One item per form is held out, chosen round-robin by row number. Writes the completed forms and
    the error on the held-out answers. Returns one row per held-out or missing item.
    """
    store = Store(spark, output_dir)
    item_names = F.lit(list(IMPUTED_ITEMS))
    holdout_item = F.get(item_names, F.pmod("row_no", F.lit(_SIZE)).cast("int"))
    forms = Registry(spark, snapshot_dir).functional.withColumn(
        "test_item", holdout_item
    )
    completed = store.write("completed_assessments", impute_forms(forms))

    value = F.map_from_arrays(item_names, F.array(*IMPUTED_ITEMS))[F.col("item")]
    was_null = F.array_contains("imputed_items", F.col("item"))
    predicted_items = F.array_union("imputed_items", F.array("test_item"))
    predictions = completed.withColumn("item", F.explode(predicted_items)).select(
        "row_no",
        "item",
        (F.col("item") == F.col("test_item")).alias("is_hidden"),
        F.when(~was_null, value).alias("actual"),
        F.when(was_null, value).otherwise(F.col("test_guess")).alias("imputed"),
    )
    error = F.abs(F.col("actual").cast("bigint") - F.col("imputed"))
    metrics = predictions.rollup("item").agg(
        F.count("actual").alias("n_tested"), F.avg(error).alias("mean_absolute_error")
    )
    store.write("imputation_quality", metrics.fillna({"item": "all"}))
    return predictions
