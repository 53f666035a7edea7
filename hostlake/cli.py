"""Command-line interface for running the ingest pipeline, table maintenance and built-in jobs."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from hostlake.catalog import CPU_SOURCE, JOURNAL_SOURCE
from hostlake.functions.clock import utc_midnight
from hostlake.jobs import ready_made_jobs
from hostlake.plans.ingest.repair import JournalRepairs
from hostlake.plans.lake.exports import write_exports
from hostlake.plans.lake.upkeep import compact_table, delete_expired_records
from hostlake.schemas import LANDED_RECORD_KEY
from hostlake.sources.manifests import Manifests
from hostlake.sources.tables import write_table
from hostlake.streaming.host_folders import host_folder_pipeline
from hostlake.streaming.ingest import landing_pipeline
from hostlake.streaming.pipeline import Pipeline, PipelineFailedError
from hostlake.streaming.settings import Settings, SettingsError
from hostlake.streaming.store import get_source_table

EXIT_FAILED, EXIT_BAD_SETTINGS = 1, 2

_SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hostlake").setLevel(options.log_level)
    try:
        options.command(options)
    except (SettingsError, PipelineFailedError) as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_SETTINGS if isinstance(error, SettingsError) else EXIT_FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hostlake", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", help="store what has landed in the folders that a settings file names"
    )
    ingest_parser.add_argument("settings", help="a TOML file")
    ingest_parser.add_argument(
        "--follow", action="store_true", help="keep running until interrupted"
    )
    ingest_parser.set_defaults(command=_run_ingest)

    import_parser = subparsers.add_parser(
        "import",
        help="store the new files of the data folders that hosts wrote themselves",
    )
    import_parser.add_argument("settings", help="a TOML file")
    import_parser.add_argument(
        "hosts_dir", help="the folder that holds them as host=NAME"
    )
    import_parser.add_argument(
        "--nanoseconds",
        action="append",
        default=[],
        metavar="SOURCE",
        help="its times have those",
    )
    import_parser.add_argument(
        "--follow", action="store_true", help="keep running until interrupted"
    )
    import_parser.set_defaults(command=_run_import)

    announce_parser = subparsers.add_parser(
        "announce", help="write manifests for the landed files that none names"
    )
    announce_parser.add_argument("settings", help="a TOML file")
    announce_parser.add_argument(
        "--after-hours",
        type=float,
        default=24,
        help="how long a shipper may take over a manifest",
    )
    announce_parser.set_defaults(command=_publish_manifests)

    maintenance_parser = subparsers.add_parser(
        "upkeep", help="compact the ingested hours that have new files"
    )
    maintenance_parser.add_argument("settings", help="a TOML file")
    maintenance_parser.add_argument(
        "--expire-before",
        type=date.fromisoformat,
        metavar="DAY",
        help="also drop routine records",
    )
    maintenance_parser.set_defaults(command=_run_maintenance)

    repair_parser = subparsers.add_parser(
        "repair", help="store the quarantined records that their cursors can complete"
    )
    repair_parser.add_argument("settings", help="a TOML file")
    repair_parser.set_defaults(command=_run_repair)

    export_parser = subparsers.add_parser(
        "export", help="write the stored journal as export files"
    )
    export_parser.add_argument("settings", help="a TOML file")
    export_parser.add_argument("output", help="a new folder for the files")
    export_parser.set_defaults(command=_run_export)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=ready_made_jobs(), metavar="job")
    run_parser.add_argument("tables_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    conf_overrides = dict(setting.partition("=")[::2] for setting in options.conf)
    return (
        SparkSession.builder.appName("hostlake")
        .config(map=_SPARK_DEFAULTS | conf_overrides)
        .getOrCreate()
    )


def _run_ingest(options: argparse.Namespace) -> None:
    settings = Settings.from_toml(options.settings)
    _run_pipeline(
        landing_pipeline(_get_spark_session(options), settings), options.follow
    )


def _run_import(options: argparse.Namespace) -> None:
    settings = Settings.from_toml(options.settings)
    pipeline = host_folder_pipeline(
        _get_spark_session(options), options.hosts_dir, settings, options.nanoseconds
    )
    _run_pipeline(pipeline, options.follow)


def _run_pipeline(pipeline: Pipeline, follow: bool) -> None:
    if follow:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: pipeline.ask_to_stop())
        pipeline.follow()
        pipeline.wait()
    else:
        pipeline.drain()
    for source, counts in pipeline.progress.items():
        print(
            f"{source}: {counts['rows']} rows stored, {counts['rejects']} inputs refused"
        )


def _publish_manifests(options: argparse.Namespace) -> None:
    for name, source_settings in Settings.from_toml(options.settings).sources.items():
        if (
            source_settings.enabled
            and source_settings.landing_dir
            and source_settings.manifest_dir
        ):
            manifests = Manifests(
                _get_spark_session(options),
                source_settings.landing_dir,
                source_settings.manifest_dir,
            )
            print(
                f"{name}: {manifests.announce_forgotten(timedelta(hours=options.after_hours))} files announced"
            )


def _run_maintenance(options: argparse.Namespace) -> None:
    settings = Settings.from_toml(options.settings)
    journal, cpu = (
        get_source_table(_get_spark_session(options), source, settings)
        for source in (JOURNAL_SOURCE, CPU_SOURCE)
    )
    for table, key in ((journal, LANDED_RECORD_KEY), (cpu, CPU_SOURCE.schema.names)):
        print(f"{table.source}: {len(compact_table(table, key))} hours compacted")
    if options.expire_before:
        print(
            f"journal: {delete_expired_records(journal, utc_midnight(options.expire_before)).count()} records expired"
        )


def _run_repair(options: argparse.Namespace) -> None:
    data_dir = Settings.from_toml(options.settings).data_dir
    repairs = JournalRepairs(_get_spark_session(options), data_dir)
    repairs.run()
    print(f"journal: {repairs.unrepaired().count()} lines stay quarantined")


def _run_export(options: argparse.Namespace) -> None:
    data_dir = Settings.from_toml(options.settings).data_dir
    write_exports(
        JOURNAL_SOURCE.table(_get_spark_session(options), data_dir).read(),
        options.output,
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in ready_made_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = ready_made_jobs()[options.job](
        _get_spark_session(options), options.tables_dir
    )
    if options.output:
        write_table(result_df, options.output)
    else:
        result_df.show()
