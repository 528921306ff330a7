"""Cluster players into performance archetypes so expensive players can be compared with similar, cheaper ones."""

import logging
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from operator import add
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelink.session import checkpoint_with_metrics, run_concurrently

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("plays", "epa_per_play", "success_rate", "fantasy_pts")

Points = list[list[float]]


@dataclass(frozen=True)
class Archetypes:
    """A k-means model over the standardised ``FEATURE_COLUMNS``.

    Attributes:
        means: The mean of each feature.
        scales: The reciprocal of each feature's standard deviation, or 0 if the feature is constant.
        centres: The cluster centroids; each player is assigned to the nearest one.
        member_means: The mean of each cluster's training points, from which distances are measured.
    """

    means: list[float]
    scales: list[float]
    centres: Points
    member_means: Points

    @classmethod
    def fit(cls, performance: DataFrame, n_clusters: int = 6, n_runs: int = 3) -> Self:
        """Run k-means ``n_runs`` times and keep the lowest-cost result.

        No cluster is empty, and there are fewer than ``n_clusters`` only if there are too few distinct points.
        """
        players = performance.dropna(subset=FEATURE_COLUMNS)
        scales = (
            F.when(
                F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev_pop(name))
            )
            for name in FEATURE_COLUMNS
        )
        n_players, *scaling_params = players.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURE_COLUMNS)),
            F.array(*map(F.zeroifnull, scales)),
        ).first()
        origin = [[0.0] * len(FEATURE_COLUMNS)]
        model = cls(*scaling_params, origin, origin)
        if not n_players:
            return model

        point_counts = players.groupBy(model._point().alias("point")).count()
        points, metrics = checkpoint_with_metrics(point_counts, points=F.count("*"))
        centres = (
            _fit_kmeans(points, n_clusters, n_runs)
            if metrics["points"] > n_clusters
            else origin
        )
        centres, member_means = _reseed_empty_clusters(points, centres, n_clusters)
        return replace(model, centres=centres, member_means=member_means)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table. The path must not already exist."""
        columns = (F.lit(value).alias(name) for name, value in asdict(self).items())
        spark.range(0, 1, numPartitions=1).select(*columns).write.parquet(path)
        log.info("Archetypes are saved at %s", path)

    def assign(self, performance: DataFrame) -> DataFrame:
        """Return the ``archetype`` and ``distance`` to the cluster mean for each player with no missing features."""
        point = F.col("point")
        return (
            performance.dropna(subset=FEATURE_COLUMNS)
            .select("player_id", self._point().alias("point"))
            .withColumn("archetype", _nearest_centroid(point, self.centres)["group"])
            .withColumn("middle", F.lit(self.member_means)[F.col("archetype")])
            .select(
                "player_id",
                "archetype",
                F.sqrt(_squared_distance(point, F.col("middle"))).alias("distance"),
            )
        )

    def _point(self) -> Column:
        scaling_params = zip(FEATURE_COLUMNS, self.means, self.scales, strict=True)
        return F.array(
            *((F.col(name) - mean) * scale for name, mean, scale in scaling_params)
        )


def train_archetypes(performance: DataFrame, path: str) -> DataFrame:
    """Fit and save the model, then assign players to archetypes."""
    model = Archetypes.fit(performance)
    model.save(performance.sparkSession, path)
    return model.assign(performance)


def _fit_kmeans(points: DataFrame, n_clusters: int, n_runs: int) -> Points:
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    estimators = [
        KMeans(k=n_clusters, weightCol="count", maxIter=30, tol=0.01, seed=seed)
        for seed in range(n_runs)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    return [
        centre.tolist()
        for centre in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def _reseed_empty_clusters(
    points: DataFrame, centres: Points, n_clusters: int
) -> tuple[Points, Points]:
    """Reseed empty clusters with the points farthest from any centroid, and return the centroids and cluster means."""
    nearest = F.col("nearest")
    mean = F.array(
        *(
            F.sum(F.col("point")[axis] * F.col("count")) / F.sum("count")
            for axis in range(len(FEATURE_COLUMNS))
        )
    )
    while True:
        clusters = sorted(
            points.withColumn("nearest", _nearest_centroid(F.col("point"), centres))
            .groupBy(nearest["group"].alias("group"))
            .agg(
                mean.alias("middle"),
                F.max(F.struct(nearest["gap"].alias("gap"), "point")).alias("outlier"),
            )
            .collect()
        )
        centres = [centres[row.group] for row in clusters]
        farthest = max(row.outlier for row in clusters)
        if len(centres) == n_clusters or farthest.gap == 0:
            return centres, [row.middle for row in clusters]
        centres.append(farthest.point)


def _nearest_centroid(point: Column, centres: Points) -> Column:
    distances = (
        F.struct(
            _squared_distance(point, centre).alias("gap"),
            F.lit(cluster_id).alias("group"),
        )
        for cluster_id, centre in enumerate(centres)
    )
    return F.array_min(F.array(*distances))


def _squared_distance(point: Column, other: Column | list[float]) -> Column:
    return reduce(
        add, ((point[axis] - other[axis]) ** 2 for axis in range(len(FEATURE_COLUMNS)))
    )
