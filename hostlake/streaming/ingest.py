"""Streaming ingestion of the built-in journal and CPU sources."""

from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_micros,
    when,
)

from hostlake.catalog import CPU_SOURCE, JOURNAL_SOURCE, Source
from hostlake.functions.telemetry import is_error, is_host_total
from hostlake.operators.cursors import StartPosition, filter_after_cursors
from hostlake.operators.framing import CONTINUED
from hostlake.operators.journal import is_blank_line, get_valid_lines
from hostlake.operators.ordering import ordering_by_seqnum, with_row_number
from hostlake.plans.ingest.incremental import CursorStore
from hostlake.plans.ingest.layout import is_outside_partition_hour
from hostlake.schemas import JOURNAL_CURSORS, RECORD_KEY
from hostlake.session import ScratchSpace, create_work_dir
from hostlake.sources.landing import (
    allocate_load_id,
    to_raw_cpu_snapshots,
    to_raw_journal_lines,
    read_landed_text,
)
from hostlake.sources.manifests import Manifests
from hostlake.sources.tables import read_table, read_tables, stream_table
from hostlake.streaming.overlaps import StoredRanges
from hostlake.streaming.pipeline import Pipeline
from hostlake.streaming.queries import BatchSink, Input
from hostlake.streaming.replay import replay_in_chunks
from hostlake.streaming.runner import MAX_DRAIN_ATTEMPTS
from hostlake.streaming.settings import Settings, SettingsError, SourceSettings
from hostlake.streaming.starts import StartPoints
from hostlake.streaming.store import BatchTransform

_LINE_OUTCOMES = ("stored", "skipped")


def cursor_sink(spark: SparkSession, state_dir: str) -> BatchSink:
    """Return the journal's ``after_store`` callback, which advances the saved cursors to the rows just written."""
    return lambda stored_rows, _: CursorStore(spark, state_dir).advance(stored_rows)


def make_resume_filter(
    cursors: CursorStore, start_position: StartPosition
) -> BatchTransform:
    """Return a batch transform that keeps only the records after their sequence's cursor."""

    def filter_new_records(records: DataFrame, *_: object) -> DataFrame:
        if start_position == "latest":
            # A new sequence's backlog is skipped, so it is safe to save its cursor before writing any rows.
            cursors.advance(records.join(cursors.positions(), "seqnum_id", "anti"))
        return filter_after_cursors(records, cursors.positions())

    return filter_new_records


def register_journal(
    pipeline: Pipeline,
    lines: Input,
    source: Source = JOURNAL_SOURCE,
    prepare: BatchTransform | None = None,
    history: DataFrame | None = None,
) -> Pipeline:
    """Register a stream of journal lines that starts or resumes as configured, and saves cursors after each write.

    ``history`` holds records stored elsewhere. Like those in the table, they determine each sequence's high-water
    mark and count as overlaps if they are redelivered.
    """
    spark = pipeline.spark
    settings = pipeline.settings
    source_settings = settings.of(source.name)
    table = source.table(spark, settings.data_dir)
    start_points = StartPoints(spark, settings.state_dir)
    stored_ranges = StoredRanges(spark, settings.state_dir)

    def read_stored_records() -> DataFrame:
        dfs = [table.read()] if history is None else [table.read(), history]
        return reduce(DataFrame.union, (df.select(*RECORD_KEY, "cursor") for df in dfs))

    def init_state() -> None:
        if source_settings.uses_cursors:
            start_points.fix(
                source_settings,
                lambda: read_stored_records()
                .select(*JOURNAL_CURSORS.names)
                .union(start_points.backlog_tails(lines, prepare)),
            )
        if source_settings.drop_overlaps:
            stored_ranges.seed(read_stored_records())

    record_filter = stored_ranges.select_new if source_settings.drop_overlaps else None
    if source_settings.resume:
        record_filter = make_resume_filter(
            CursorStore(spark, settings.state_dir), source_settings.resume
        )
    elif source_settings.uses_cursors:
        source = start_points.applied_to(source)
    return pipeline.register(
        source,
        lines,
        cursor_sink(spark, settings.state_dir),
        prepare,
        record_filter,
        init_state,
    )


def landing_pipeline(spark: SparkSession, settings: Settings) -> Pipeline:
    """Build a pipeline over the landing directories of the built-in sources enabled in ``settings``."""
    if unknown_sources := settings.sources.keys() - {"journal", "cpu"}:
        raise SettingsError(f"unknown sources: {', '.join(sorted(unknown_sources))}")
    enabled_sources = {
        name: source_settings
        for name, source_settings in settings.sources.items()
        if source_settings.enabled
    }
    pipeline = Pipeline(spark, replace(settings, sources=enabled_sources))
    for name, source_settings in enabled_sources.items():
        if not source_settings.landing_dir:
            raise SettingsError(f"source {name} needs a landing_dir")
        if name == "journal":
            register_journal(
                pipeline,
                _get_landing_input(spark, source_settings),
                prepare=partial(_load_journal_lines, settings),
            )
        elif (
            source_settings.uses_cursors
            or source_settings.drop_overlaps
            or source_settings.framing != "lines"
        ):
            raise SettingsError(
                f"source {name} has no cursors, overlaps or framing to set"
            )
        elif source_settings.manifest_dir:
            pipeline.register(
                CPU_SOURCE,
                _get_landing_input(spark, source_settings),
                prepare=partial(_read_manifest_snapshots, source_settings),
            )
        else:
            pipeline.register(
                CPU_SOURCE,
                to_raw_cpu_snapshots(_get_landing_input(spark, source_settings)),
            )
    return pipeline


def _get_landing_input(spark: SparkSession, own: SourceSettings) -> Input:
    """Return a source's streaming input: text from its landing directory, or just the file names in its manifests."""
    if own.manifest_dir:
        return Manifests(spark, own.landing_dir, own.manifest_dir).follow
    return read_landed_text(spark, own.landing_dir, own.framing, streaming=True)


def _resolve_landed_text(own: SourceSettings, landings: DataFrame) -> DataFrame:
    if not own.manifest_dir:
        return landings
    spark = landings.sparkSession
    return read_landed_text(
        spark,
        Manifests(spark, own.landing_dir, own.manifest_dir).paths(landings),
        own.framing,
    )


def _load_journal_lines(
    settings: Settings, landings: DataFrame, batch_id: int, scratch: ScratchSpace
) -> DataFrame:
    source_settings = settings.of("journal")
    load_id = allocate_load_id(
        landings.sparkSession,
        settings.data_dir,
        f"batch {batch_id} of {settings.state_dir}",
    )
    return to_raw_journal_lines(
        _resolve_landed_text(source_settings, landings),
        load_id,
        source_settings.framing,
        scratch.write,
    )


def _read_manifest_snapshots(
    own: SourceSettings, names: DataFrame, *_: object
) -> DataFrame:
    return to_raw_cpu_snapshots(_resolve_landed_text(own, names))


def create_temp_settings(spark: SparkSession) -> Settings:
    """Create settings with new working directories for data and state."""
    return Settings(create_work_dir(spark, "data"), create_work_dir(spark, "state"))


def filter_enabled_hosts(raw: DataFrame, hosts: DataFrame, source: Source) -> DataFrame:
    """Keep only the rows from hosts that have the source enabled in the inventory."""
    return raw.join(hosts.where(f"{source.name}_enabled"), "host", "semi")


def reconcile_input_counts(
    source: Source, raw: DataFrame, is_blank: Column, hosts: DataFrame, data_dir: str
) -> DataFrame:
    """Reconcile a source's input count with its skipped, quarantined and stored counts for each host."""
    spark = raw.sparkSession
    input_counts = raw.groupBy("host").agg(
        count("*").alias("inputs"), count_if(is_blank).alias("blank")
    )
    rejected_counts = (
        source.quarantine(spark, data_dir)
        .read()
        .groupBy("host")
        .agg(count("*").alias("rejected"))
    )
    stored_stats = (
        source.table(spark, data_dir)
        .read()
        .groupBy("host")
        .agg(*_stored_summary_aggregates())
    )
    host_stats = (
        input_counts.join(hosts, "host", "left")
        .join(rejected_counts, "host", "left")
        .join(stored_stats, "host", "left")
    )
    skipped_count = when(col(f"{source.name}_enabled"), col("blank")).otherwise(
        col("inputs")
    )
    return host_stats.fillna(0, ["rejected", "stored"]).select(
        lit(source.name).alias("source"),
        "host",
        "inputs",
        skipped_count.alias("skipped"),
        "rejected",
        "stored",
        "first_ts",
        "last_ts",
    )


def describe_sequences(journal: DataFrame, positions: DataFrame) -> DataFrame:
    """Summarise a journal table by sequence, alongside each sequence's saved position."""
    stored_count, first_ts, last_ts = _stored_summary_aggregates()
    sequences = journal.groupBy("seqnum_id").agg(
        stored_count,
        count_distinct("seqnum").alias("records"),
        count_if(is_error()).alias("errors"),
        first_ts,
        last_ts,
    )
    saved_positions = positions.withColumnsRenamed(
        {"seqnum": "saved_seqnum", "cursor": "saved_cursor"}
    )
    return sequences.join(saved_positions, "seqnum_id", "left")


def describe_starts(lines: DataFrame, settings: Settings) -> DataFrame:
    """Report the start position, row counts and saved position of each sequence in the streamed ``lines``."""
    sequences = _reconcile_sequence_counts(lines, settings).where(
        col("stored") + col("skipped") > 0
    )
    saved_seqnum = col("final_seqnum").alias("saved_seqnum")
    return sequences.select(
        "seqnum_id",
        "start_mode",
        "start_seqnum",
        *_LINE_OUTCOMES,
        "first_ts",
        "last_ts",
        saved_seqnum,
    )


def describe_cursor_checks(lines: DataFrame, settings: Settings) -> DataFrame:
    """Report cursor staleness and ingestion results for each sequence that has a cursor or appears in ``lines``."""
    sequences = _reconcile_sequence_counts(lines, settings)
    relevant_sequences = sequences.where(
        col("saved_seqnum").isNotNull() | (col("stored") + col("skipped") > 0)
    )
    staleness_cols = ("saved_seqnum", "head_seqnum", "stale")
    return relevant_sequences.select(
        "seqnum_id", *staleness_cols, "start_seqnum", *_LINE_OUTCOMES, "final_seqnum"
    )


def _reconcile_sequence_counts(lines: DataFrame, settings: Settings) -> DataFrame:
    spark = lines.sparkSession
    start_points = (
        StartPoints(spark, settings.state_dir)
        .read()
        .withColumnRenamed("seqnum", "start_seqnum")
    )
    saved_positions = (
        CursorStore(spark, settings.state_dir)
        .positions()
        .withColumnRenamed("seqnum", "final_seqnum")
    )
    stored_stats = (
        JOURNAL_SOURCE.table(spark, settings.data_dir)
        .read()
        .groupBy("seqnum_id")
        .agg(*_stored_summary_aggregates())
    )
    sequences = (
        get_valid_lines(lines)
        .groupBy("seqnum_id")
        .count()
        .join(start_points.drop("cursor"), "seqnum_id", "full")
    )
    for lookup in (saved_positions, stored_stats):
        sequences = sequences.join(lookup, "seqnum_id", "left")
    filled = sequences.fillna(
        {"start_mode": "new", "stale": False, "count": 0, "stored": 0}
    )
    return filled.withColumn("skipped", col("count") - col("stored"))


def trace_lines(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return the outcome of each journal line. ``place`` is its 1-based position in the host's arrival order.

    Stored lines include their sequence, timestamp and ``extra_cols``. The rest of a corrupt file counts as one line.
    """
    value_cols = ["seqnum_id", "seqnum", "ts", *extra_cols]
    stored = (
        JOURNAL_SOURCE.table(spark, data_dir)
        .read()
        .select("host", "line_id", *value_cols)
    )
    rejected = (
        JOURNAL_SOURCE.quarantine(spark, data_dir)
        .read()
        .select("host", "line_id", "reject_reason")
    )
    lines = stored.unionByName(
        rejected.where(col("reject_reason") != CONTINUED), allowMissingColumns=True
    )
    numbered = with_row_number(
        lines.dropna(subset=["host", "line_id"]),
        ordering_by_seqnum("host", position="line_id"),
        "place",
    )
    return numbered.select("host", "place", "reject_reason", *value_cols)


def describe_cpu_hours(cpu: DataFrame) -> DataFrame:
    """Summarise a CPU table by host and hourly partition."""
    stored_count, first_ts, last_ts = _stored_summary_aggregates()
    return cpu.groupBy("host", "date", "hour").agg(
        stored_count,
        count_distinct("boot_id", "ts").alias("snapshots"),
        count_distinct(when(~is_host_total(), col("cpu"))).alias("cores"),
        first_ts,
        last_ts,
        F.max("user").alias("max_user"),
        F.max("idle").alias("max_idle"),
    )


def _stored_summary_aggregates() -> tuple[Column, Column, Column]:
    return (
        count("*").alias("stored"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def all_sources_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both sources for the hosts that have them enabled, and reconcile the input counts."""
    settings = create_temp_settings(spark)
    hosts = read_table(spark, tables_dir, "fleet_hosts")
    inputs = [
        (JOURNAL_SOURCE, "journal_raw", is_blank_line()),
        (CPU_SOURCE, "cpu_raw", lit(False)),
    ]
    pipeline = Pipeline(spark, settings)
    for source, table_name, _ in inputs:
        pipeline.register(
            source,
            filter_enabled_hosts(
                stream_table(spark, tables_dir, table_name), hosts, source
            ),
        )
    pipeline.drain()
    reconciliations = [
        reconcile_input_counts(
            source,
            read_table(spark, tables_dir, table_name),
            is_blank,
            hosts,
            settings.data_dir,
        )
        for source, table_name, is_blank in inputs
    ]
    return reduce(DataFrame.union, reconciliations)


def journal_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the journal lines in arrival order, with a restart midway, and summarise the stored rows and cursors."""
    settings = create_temp_settings(spark)
    for lines in replay_in_chunks(
        read_table(spark, tables_dir, "journal_raw"), order=unix_micros("landed_at")
    ):
        Pipeline(spark, settings).register(
            JOURNAL_SOURCE, lines, cursor_sink(spark, settings.state_dir)
        ).drain()
    stored = JOURNAL_SOURCE.table(spark, settings.data_dir).read()
    return describe_sequences(
        stored, CursorStore(spark, settings.state_dir).positions()
    )


def journal_overlap_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines with two restarts, storing each record not in history exactly once, however late it arrives."""
    stored = JOURNAL_SOURCE.table(
        spark, _ingest_deduplicated_journal(spark, tables_dir).data_dir
    ).read()
    return stored.select("line_id", *RECORD_KEY, "cursor", "ts", "priority", "message")


def journal_stored_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the journal with deduplication, and return the sequence number ranges used to track stored records."""
    return StoredRanges(
        spark, _ingest_deduplicated_journal(spark, tables_dir).state_dir
    ).read()


def cpu_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the CPU snapshots in timestamp order, with a restart midway, and summarise the stored table."""
    return describe_cpu_hours(_ingest_snapshots(spark, tables_dir, unix_micros("ts")))


def cpu_stream_host_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the CPU snapshots in three chunks into the hosts' partition layout, and summarise each batch."""
    settings = replace(
        create_temp_settings(spark),
        sources={"cpu": SourceSettings(partition_by="first_row")},
    )
    for snapshots in replay_in_chunks(
        read_table(spark, tables_dir, "cpu_raw"), count=3, order=unix_micros("ts")
    ):
        Pipeline(spark, settings).register(CPU_SOURCE, snapshots).drain()
    batches = (
        CPU_SOURCE.batched_table(spark, settings.data_dir)
        .read()
        .groupBy("host", "batch_no", "date", "hour")
    )
    return batches.agg(
        *_stored_summary_aggregates(),
        count_if(is_outside_partition_hour()).alias("spilled"),
    ).select(
        "host",
        "batch_no",
        col("stored").alias("row_count"),
        "first_ts",
        "last_ts",
        "date",
        "hour",
        "spilled",
    )


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the CPU snapshots newest first, simulating a backfill behind a live stream. No late rows are dropped."""
    return _ingest_snapshots(spark, tables_dir, bitwise_not(unix_micros("ts")))


def stream_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all available raw journal lines in one run, and return the stored table."""
    settings = create_temp_settings(spark)
    Pipeline(spark, settings).register(
        JOURNAL_SOURCE, stream_table(spark, tables_dir, "journal_raw")
    ).drain()
    return JOURNAL_SOURCE.table(spark, settings.data_dir).read()


def stream_timed_flush(
    spark: SparkSession, tables_dir: str, max_age: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Stream the CPU snapshots, flushing every ``max_age`` until all are stored, and return the table."""
    settings = replace(
        create_temp_settings(spark),
        sources={"cpu": SourceSettings(max_age_seconds=max_age.total_seconds())},
    )
    pipeline = Pipeline(spark, replace(settings, attempts=MAX_DRAIN_ATTEMPTS))
    chunks = replay_in_chunks(read_table(spark, tables_dir, "cpu_raw"))
    pipeline.register(CPU_SOURCE, next(chunks)).follow()
    try:
        pipeline.await_flush()
        for _ in chunks:
            pipeline.await_flush()
        # List the table's files before stop(), whose final drain would mask a flush timer that never fired.
        flushed = CPU_SOURCE.table(spark, settings.data_dir).read()
    finally:
        pipeline.stop()
    if error := pipeline.errors.get("cpu"):
        raise error
    return flushed


def _ingest_deduplicated_journal(spark: SparkSession, tables_dir: str) -> Settings:
    settings = replace(
        create_temp_settings(spark),
        sources={"journal": SourceSettings(drop_overlaps=True)},
    )
    history, raw_lines = read_tables(spark, tables_dir, "journal_lake", "journal_raw")
    for lines in replay_in_chunks(raw_lines, count=3, order=col("line_id")):
        register_journal(Pipeline(spark, settings), lines, history=history).drain()
    return settings


def _ingest_snapshots(spark: SparkSession, tables_dir: str, order: Column) -> DataFrame:
    settings = create_temp_settings(spark)
    for snapshots in replay_in_chunks(
        read_table(spark, tables_dir, "cpu_raw"), order=order
    ):
        Pipeline(spark, settings).register(CPU_SOURCE, snapshots).drain()
    return CPU_SOURCE.table(spark, settings.data_dir).read()
