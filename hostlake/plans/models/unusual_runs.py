"""Log sequence anomaly detection for service runs.

A *run* is one process of a unit within a boot. Each unit's message sequence is modelled as a Markov chain over
message patterns, fitted on the whole fleet. A transition's surprisal is computed from all *other* runs
(leave-one-out), so a run cannot make a rare transition look normal by repeating it. A run is flagged for its mean
surprisal or for a single highly improbable transition, such as terminating where other runs continue.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from hostlake.functions.text import message_pattern
from hostlake.operators.copies import deduplicate_records
from hostlake.operators.joins import join_aggregate
from hostlake.operators.ordering import ordering_by_seqnum, with_previous
from hostlake.schemas import JOURNAL_FEED_KEY
from hostlake.session import materialize, create_work_dir
from hostlake.sources.tables import read_table, write_table

RUN_KEY = [*JOURNAL_FEED_KEY, "boot_id", "systemd_unit", "pid"]
TRANSITION_KEY = ["systemd_unit", "from_pattern", "to_pattern"]

# Patterns are identified by hash; these sentinel states precede a run's first message and follow its last.
RUN_START, RUN_END = 0, 1

MIN_RUNS = 5
OUTLIER_DEVIATIONS = 3.0
MIN_SPREAD_BITS = 0.25
MIN_TRANSITION_SPREAD_BITS = 1.0
PRIOR_TRANSITIONS = 5


def count_run_transitions(journal: DataFrame) -> DataFrame:
    """Count each run's transitions between patterns, with their sequence number and timestamp ranges."""
    complete_records = journal.dropna(
        subset=["boot_id", "systemd_unit", "pid", "message"]
    )
    pattern_hash = xxhash64(message_pattern("message")).alias("to_pattern")
    records = deduplicate_records(
        complete_records, "boot_id", "systemd_unit", "pid", "ts", pattern_hash
    )
    pairs = with_previous(records, ordering_by_seqnum(*RUN_KEY), "to_pattern")
    from_pattern = coalesce("previous_to_pattern", lit(RUN_START)).alias("from_pattern")
    return pairs.groupBy(*RUN_KEY, from_pattern, "to_pattern").agg(
        count("*").alias("steps"),
        F.min("seqnum").alias("seqnum"),
        F.max("seqnum").alias("last_seqnum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def with_end_transitions(transitions: DataFrame) -> DataFrame:
    """Add a ``RUN_END`` transition to each run known to have ended because its unit restarted or its host rebooted."""
    last = max_by(struct("last_seqnum", "to_pattern", "last_ts"), "last_seqnum").alias(
        "last"
    )
    runs = (
        transitions.groupBy(*RUN_KEY)
        .agg(F.min("seqnum").alias("began"), last)
        .select(*RUN_KEY, "began", "last.*")
    )
    unit_key = [*JOURNAL_FEED_KEY, "systemd_unit"]
    latest_starts = runs.groupBy(*unit_key).agg(F.max("began").alias("restarted"))
    latest_boots = runs.groupBy(*JOURNAL_FEED_KEY).agg(
        max_by("boot_id", "last_seqnum").alias("current_boot")
    )
    joined = join_aggregate(
        join_aggregate(runs, latest_starts, unit_key), latest_boots, JOURNAL_FEED_KEY
    )
    end_transitions = joined.where(
        "restarted > last_seqnum OR current_boot != boot_id"
    ).withColumns(
        {
            "from_pattern": col("to_pattern"),
            "to_pattern": lit(RUN_END),
            "steps": lit(1),
            "seqnum": col("last_seqnum"),
            "first_ts": col("last_ts"),
        }
    )
    return transitions.union(end_transitions.select(*transitions.columns))


def fit_markov_chain(transitions: DataFrame) -> DataFrame:
    """Return fleet-wide transition counts for each unit."""
    return transitions.groupBy(*TRANSITION_KEY).agg(F.sum("steps").alias("taken"))


def score_runs(transitions: DataFrame, chain: DataFrame) -> DataFrame:
    """Return each run's mean ``surprise`` in bits per transition and its least likely record, ``oddest_seqnum``.

    ``oddest_surprise`` is the surprisal of that transition occurring at all, given the run's visits to its source
    state. ``chain`` must include ``transitions``. Probabilities use Witten-Bell smoothing towards a uniform
    distribution over the unit's patterns, so patterns with more distinct successors are smoothed more.
    """
    source_key = ["systemd_unit", "from_pattern"]
    fleet_totals = chain.groupBy(*source_key).agg(
        F.sum("taken").alias("left"), count("*").alias("successors")
    )
    run_totals = transitions.groupBy(*RUN_KEY, "from_pattern").agg(
        F.sum("steps").alias("own_left")
    )
    vocabulary_sizes = chain.groupBy("systemd_unit").agg(
        count_distinct("to_pattern").alias("patterns")
    )
    joined = (
        transitions.join(run_totals, [*RUN_KEY, "from_pattern"])
        .join(chain, TRANSITION_KEY)
        .join(fleet_totals, source_key)
    )

    successor_count = col("successors")
    probability = (col("taken") - col("steps") + successor_count / col("patterns")) / (
        col("left") - col("own_left") + successor_count
    )
    scored = joined.join(vocabulary_sizes, "systemd_unit").withColumn(
        "chance", probability
    )
    occurrence_probability = least(col("chance") * col("own_left"), lit(1.0))
    return scored.groupBy(*RUN_KEY).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum(when(col("to_pattern") != RUN_END, col("steps"))).alias("records"),
        (F.sum(-log2("chance") * col("steps")) / F.sum("steps")).alias("surprise"),
        min_by("seqnum", struct(occurrence_probability, "seqnum")).alias(
            "oddest_seqnum"
        ),
        log2(1 / F.min(occurrence_probability)).alias("oddest_surprise"),
    )


def flag_anomalous_runs(runs: DataFrame) -> DataFrame:
    """Add ``score``, the larger per-unit robust z-score of a run's two surprisal metrics, and ``is_anomaly``.

    The mean's z-score is shrunk by a pseudo-count of ``PRIOR_TRANSITIONS``, since very short runs provide little
    evidence. Units with fewer than ``MIN_RUNS`` runs have no reliable baseline and are never flagged.
    """

    def robust_z_score(name: str, min_stddev: float) -> Column:
        q1, median, q3 = (col(f"usual_{name}")[index] for index in range(3))
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        return (col(name) - median) / greatest((q3 - q1) / 1.349, lit(min_stddev))

    metrics = ("surprise", "oddest_surprise")
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"usual_{name}")
        for name in metrics
    ]
    baselines = runs.groupBy("systemd_unit").agg(*quartiles, count("*").alias("runs"))
    mean_score = (
        robust_z_score("surprise", MIN_SPREAD_BITS)
        * col("records")
        / (col("records") + PRIOR_TRANSITIONS)
    )
    score = greatest(
        mean_score, robust_z_score("oddest_surprise", MIN_TRANSITION_SPREAD_BITS)
    )
    is_anomaly = (col("runs") >= MIN_RUNS) & (score > OUTLIER_DEVIATIONS)
    return runs.join(baselines, "systemd_unit").select(
        *runs.columns, score.alias("score"), is_anomaly.alias("is_anomaly")
    )


def log_sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save each unit's Markov chain, then score every run and flag anomalies."""
    transitions = materialize(
        with_end_transitions(
            materialize(
                count_run_transitions(read_table(spark, tables_dir, "journal_lake"))
            )
        )
    )
    chain = write_table(
        fit_markov_chain(transitions),
        f"{create_work_dir(spark, 'models')}/message_order",
    )
    return flag_anomalous_runs(materialize(score_runs(transitions, chain)))
