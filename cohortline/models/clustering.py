"""Progression profiles: patients clustered by the rate of decline in each body region."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.models.fitting import ConvergenceError
from cohortline.operators.rows import create_local_df
from cohortline.plans.progression import fit_slopes
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.sources.storage import materialise
from cohortline.sources.tables import Store

REGION_SLOPES = ("slope_bulbar", "slope_fmotor", "slope_gmotor", "slope_resp")
MIN_SPAN_DAYS = 180

# Fail if k-means still produces an empty cluster after this many attempts.
_ATTEMPTS = 10
# Lloyd's algorithm always converges, so no iteration limit is needed.
_UNLIMITED = 2**31 - 1


def cluster(
    points: DataFrame, axes: Sequence[str], k: int, order_by: str
) -> tuple[DataFrame, DataFrame]:
    """Run k-means with ``k`` clusters, or one per distinct point if there are fewer than ``k``.

    Returns:
        The points with ``cluster_no`` and the ``distance`` to their centroid, and the size and
        means of each cluster. Clusters are numbered from 1 by ascending mean of ``order_by``.
    """
    vectors = VectorAssembler(inputCols=list(axes), outputCol="features").transform(
        points
    )
    measure_cols = (order_by, *axes)
    n_clusters = min(points.select(*axes).distinct().count(), k)
    predictions = vectors.withColumn("prediction", F.lit(0))
    cluster_stats = []
    for attempt in range(_ATTEMPTS):
        if len(cluster_stats) == n_clusters:
            break
        # A cluster can end up empty. Retries initialise from distinct points to make that unlikely.
        kmeans = KMeans(k=k, seed=attempt, maxIter=_UNLIMITED, tol=1e-3, solver="row")
        if attempt:
            kmeans.setInitMode("random").setWeightCol("count")
        model = kmeans.fit(vectors.groupBy("features").count() if attempt else vectors)
        predictions = model.transform(vectors)
        cluster_stats = (
            predictions.groupBy("prediction")
            .agg(F.count("*"), *map(F.avg, measure_cols))
            .collect()
        )
    if len(cluster_stats) < n_clusters:
        raise ConvergenceError(
            f"k-means keeps finding only {len(cluster_stats)} of {n_clusters} clusters"
        )

    sorted_stats = sorted(cluster_stats, key=lambda row: row[2:])
    centroids = create_local_df(
        points.sparkSession,
        ((cluster_no, *row) for cluster_no, row in enumerate(sorted_stats, start=1)),
        "cluster_no int, prediction int, n_points bigint, "
        + ", ".join(f"mean_{name} double" for name in measure_cols),
    )
    distance = F.sqrt(
        sum((F.col(feature) - F.col(f"mean_{feature}")) ** 2 for feature in axes)
    )
    assignments = predictions.join(centroids, "prediction").select(
        *points.columns, "cluster_no", distance.alias("distance")
    )
    return assignments, centroids.drop("prediction")


def cluster_progression(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    profiles: int = 4,
) -> DataFrame:
    """Cluster patients followed for at least ``MIN_SPAN_DAYS`` into progression profiles.

    Profile 1 declines fastest. Writes each profile's size and mean slopes to
    ``progression_profiles``.
    """
    slopes = fit_slopes(Registry(spark, snapshot_dir, period).daily_totals)
    points = materialise(slopes.where(F.col("span_days") >= MIN_SPAN_DAYS))
    assignments, centroids = cluster(
        points, REGION_SLOPES, profiles, order_by="slope_total"
    )
    Store(spark, output_dir).write(
        "progression_profiles", centroids.orderBy("cluster_no")
    )
    return assignments.select("pid", "slope_total", "cluster_no", "distance")
