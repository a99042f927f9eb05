"""Cluster locations by price level and by the cheapest offer's discount to the median price."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from bonusgrid.operators.ordered import median, middle_prices
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.schemas import LOCATION_KEY, RANKING_KEY, SNAPSHOT_KEY
from bonusgrid.sources.files import Journal
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import checkpoint, new_scratch_path, stage

FEATURES = ("price_level", "top_discount")
SEGMENTS = 4
SEED = 7


def place_profiles(market: DataFrame) -> DataFrame:
    """Return the median of each of the `FEATURES` across each location's rankings.

    A ranking's price level is its median price relative to all locations with the same feed, date
    and consumption. Its discount is the fraction by which its lowest price is below its median.
    """
    priced = market.filter("price_sum_net > 0")
    min_price = F.min("price_sum_net").alias("lowest")
    rankings = stage(middle_prices(priced, RANKING_KEY, "price_sum_net", min_price))
    peer_keys = [*SNAPSHOT_KEY, "consumption"]
    middle_sum = F.sum(col("lower_middle") + col("upper_middle")).cast("double")
    avg_medians = rankings.groupBy(*peer_keys).agg(
        (middle_sum / count("*") / 2).alias("usual")
    )
    return (
        rankings.join(broadcast_if_small(avg_medians), peer_keys)
        .groupBy(*LOCATION_KEY)
        .agg(
            F.median(median() / col("usual")).alias("price_level"),
            F.median(1 - col("lowest") / median()).alias("top_discount"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """The standard deviation of each feature, and the segment centroids in scaled feature space."""

    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, num_segments: int = SEGMENTS) -> "Segmentation":
        """Fit k-means and number the segments by ascending price level."""
        num_locations, *stddevs = profiles.agg(
            count("*"), *map(stddev_pop, FEATURES)
        ).first()
        model = cls([stddev or 1.0 for stddev in stddevs], [[0.0] * len(FEATURES)])
        if not num_locations:
            return model
        points = profiles.select(
            array_to_vector(array(*model._point())).alias("features")
        )
        centroids = (
            KMeans(k=num_segments, seed=SEED, tol=0.01).fit(points).clusterCenters()
        )
        fitted = replace(model, centres=[centroid.tolist() for centroid in centroids])
        return fitted._settle(profiles, num_segments)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segmentation":
        _, entry = Journal(spark, model_dir).head()
        return cls(**entry)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        Journal(spark, model_dir).append(asdict(self))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a `segment` column with the 1-based index of the nearest centroid."""
        return profiles.withColumn(
            "segment", (self._nearest()["index"] + 1).cast("long")
        )

    def _settle(self, profiles: DataFrame, num_segments: int) -> "Segmentation":
        """Sort non-empty clusters by price level, reseeding missing ones at the farthest point."""
        farthest = F.max(
            struct("nearest.distance", array(*self._point()).alias("point"))
        )
        stats = (
            profiles.withColumn("nearest", self._nearest())
            .groupBy(col("nearest.index").alias("centre"))
            .agg(avg(FEATURES[0]).alias("level"), farthest.alias("worst"))
            .collect()
        )
        centroids = [
            self.centres[row.centre] for row in sorted(stats, key=lambda row: row.level)
        ]
        distance, point = max(row.worst for row in stats)
        if len(centroids) == num_segments or distance == 0:
            return replace(self, centres=centroids)
        return replace(self, centres=[*centroids, point])._settle(
            profiles, num_segments
        )

    def _point(self) -> list[Column]:
        return [
            col(name) / scale for name, scale in zip(FEATURES, self.scales, strict=True)
        ]

    def _nearest(self) -> Column:
        def distance_to(index: int, centroid: list[float]) -> Column:
            distance = sum(
                (x - c) ** 2 for x, c in zip(self._point(), centroid, strict=True)
            )
            return struct(distance.alias("distance"), lit(index).alias("index"))

        return array_min(
            array(*(distance_to(*entry) for entry in enumerate(self.centres)))
        )


def segment_places(market: DataFrame, model_dir: str) -> DataFrame:
    """Return each location's profile and segment, and save the fitted model to `model_dir`."""
    profiles = checkpoint(place_profiles(market))
    model = Segmentation.fit(profiles)
    model.save(market.sparkSession, model_dir)
    return model.assign(profiles)


def place_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four segments by price and competition, as candidate area types."""
    return segment_places(
        read_market(spark, data_dir), new_scratch_path(spark, "segments")
    )
