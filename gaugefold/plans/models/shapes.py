"""K-means clustering of series by daily load shape.

Clusters are initialised by the quarter of the day in which each series peaks. Unlike random
initialisation, this is independent of partitioning, and the result is never worse than that initial
grouping. Each iteration runs one aggregation and collects only the four centroids to the driver.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    map_entries,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from gaugefold.functions.clock import HOURS_PER_DAY
from gaugefold.functions.grains import HOUR
from gaugefold.functions.measures import TOLERANCE, integer_divide
from gaugefold.operators.selection import aligned_cells
from gaugefold.schemas import INT, LONG, PROJECT_SERIES_KEY, VECTOR, schema
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import materialize
from gaugefold.sources.tables import CELLS, Store, create_working_store

NUM_CLUSTERS = 4

LOAD_SHAPES = TableSpec(
    "load_shapes",
    schema(cluster_id=INT, series_count=LONG, centre=VECTOR),
    ("cluster_id",),
)

# Round centroids between iterations so that summation order cannot change a cluster assignment.
_CENTROID_DECIMALS = 9
# Stop iterating once every centroid moves less than this, in standard deviations of a shape.
_CONVERGENCE_TOLERANCE = 1e-3

Centroids = dict[int, list[float]]


def compute_daily_shapes(cells: DataFrame) -> DataFrame:
    """Return each series' 24 standardised hourly means, excluding incomplete or constant shapes."""
    hourly_means = (
        aligned_cells(cells, HOUR, "avg_value")
        .groupBy(*PROJECT_SERIES_KEY, F.hour("time").alias("hour"))
        .agg(avg("avg_value").alias("mean"), count("*").alias("cells"))
    )
    has_variation = F.max("mean") - F.min("mean") > TOLERANCE * F.max(F.abs("mean"))
    shape = transform("day.mean", lambda mean: (mean - col("level")) / col("spread"))
    return (
        hourly_means.groupBy(*PROJECT_SERIES_KEY)
        .agg(
            F.sum("cells").alias("cell_count"),
            sort_array(collect_list(struct("hour", "mean"))).alias("day"),
            avg("mean").alias("level"),
            stddev_pop("mean").alias("spread"),
            has_variation.alias("uneven"),
        )
        .filter(col("uneven") & (size("day") == HOURS_PER_DAY))
        .select(*PROJECT_SERIES_KEY, "cell_count", shape.alias("shape"))
    )


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("shape", centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_cluster_id(centroids: Centroids) -> Column:
    centroid_map = from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    distances = transform(
        map_entries(centroid_map),
        lambda entry: struct(
            _squared_distance(entry["value"]), entry["key"].alias("cluster_id")
        ),
    )
    return array_min(distances)["cluster_id"].cast("int")


def _has_converged(previous: Centroids, centroids: Centroids) -> bool:
    return all(
        cluster_id in previous
        and math.dist(previous[cluster_id], centroid) < _CONVERGENCE_TOLERANCE
        for cluster_id, centroid in centroids.items()
    )


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute the size and centroid (``centre``) of each cluster."""
    means_sql = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS_PER_DAY))
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("series_count"), expr(f"array({means_sql})").alias("centre")
    )


def assign_clusters(shapes: DataFrame) -> DataFrame:
    """Run k-means and add a ``cluster_id`` to each shape, scanning ``shapes`` once per iteration.

    Convergence is guaranteed because every centroid move reduces the total squared distance.
    """
    peak_hour = array_position("shape", array_max("shape")) - 1
    cluster_id = integer_divide(peak_hour * NUM_CLUSTERS, HOURS_PER_DAY).cast("int")
    centroids: Centroids = {}
    while True:
        previous = centroids
        centroids = {
            row.cluster_id: [round(mean, _CENTROID_DECIMALS) for mean in row.centre]
            for row in compute_centroids(
                shapes.withColumn("cluster_id", cluster_id)
            ).collect()
        }
        if _has_converged(previous, centroids):
            break
        cluster_id = _nearest_cluster_id(centroids)
    return shapes.withColumn("cluster_id", cluster_id)


def cluster_series(store: Store) -> DataFrame:
    """Store the centroids and return each series' cluster and squared distance to its centroid."""
    clustered = assign_clusters(
        materialize(compute_daily_shapes(store.read(CELLS, HOUR)))
    )
    centroids = store.table(LOAD_SHAPES).replace(compute_centroids(clustered)).rows
    return clustered.join(centroids, "cluster_id").select(
        *PROJECT_SERIES_KEY,
        "cell_count",
        "cluster_id",
        _squared_distance(col("centre")).alias("distance"),
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by daily load shape to identify workloads that could share machines."""
    return cluster_series(create_working_store(spark, data_dir))
