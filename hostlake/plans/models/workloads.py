"""K-means clustering of workloads from hourly host CPU usage profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from hostlake.functions.clock import HOUR, window_start
from hostlake.functions.telemetry import cpu_time_fraction
from hostlake.operators.intervals import host_intervals
from hostlake.session import materialize_with_metric, create_work_dir
from hostlake.sources.tables import read_table

FEATURES = {
    "user_share": ("user", "nice"),
    "kernel_share": ("system", "irq", "soft_irq"),
    "iowait_share": ("iowait",),
    "steal_share": ("steal",),
}
PROFILES_PER_TASK = 200_000


def hourly_profiles(cpu: DataFrame) -> DataFrame:
    """Return the CPU time share of each of ``FEATURES`` per host and hour, dropping rows whose sums overflow."""
    host_hours = host_intervals(cpu).groupBy(
        "host", window_start("ts", HOUR).alias("hour_start")
    )
    profiles = host_hours.agg(
        *(cpu_time_fraction(*states).alias(name) for name, states in FEATURES.items())
    )
    return profiles.dropna(subset=list(FEATURES))


def fit_workload_model(
    profiles: DataFrame, model_dir: str, num_clusters: int = 4, seed: int = 1
) -> None:
    """Fit and save the k-means model.

    Initialisation samples per partition, so rows are first repartitioned and sorted deterministically.
    The same profiles then produce the same model regardless of Spark cluster size.
    """
    num_partitions = profiles.count() // PROFILES_PER_TASK + 1
    partitioned = profiles.repartition(
        num_partitions, "host", "hour_start"
    ).sortWithinPartitions("host", "hour_start")
    # Only the row solver handles having fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=60, solver="row", predictionCol="cluster"
    )
    k_means.fit(_with_features(partitioned)).save(model_dir)


def assign_workload_clusters(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Assign each profile to its nearest ``cluster`` using the saved model."""
    return (
        KMeansModel.load(model_dir).transform(_with_features(profiles)).drop("features")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(array(*FEATURES)))


def host_load_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit four workload clusters and assign each hourly host profile to one."""
    profiles, count = materialize_with_metric(
        hourly_profiles(read_table(spark, tables_dir, "cpu_lake")), F.count("*")
    )
    if not count:
        return profiles.withColumn("cluster", lit(0))
    model_dir = f"{create_work_dir(spark, 'models')}/workloads"
    fit_workload_model(profiles, model_dir)
    return assign_workload_clusters(profiles, model_dir)
