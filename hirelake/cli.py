"""Command-line interface with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake import schemas
from hirelake.operators import checks
from hirelake.plans import (
    changes,
    clustering,
    compaction,
    discovery,
    etl,
    event_log,
    ingest,
    inventory,
    merge,
    metrics,
    quality,
    reconciliation,
    reporting,
    transform,
)
from hirelake.queries.catalog import QUERIES, run_query
from hirelake.session import build_session, local_session
from hirelake.sources.arrivals import read_deliveries
from hirelake.sources.feeds import open_landing, stream_event_files
from hirelake.sources.lake import TABLE_FORMATS, Lake
from hirelake.sources.table import PARQUET, Table
from hirelake.streaming import applications, events, routing
from hirelake.streaming.runner import run_available_now, run_at_interval

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MEGABYTE = 1024**2

# Maps each streaming job name to its function and input stream schemas.
_STREAM_JOBS = {
    "records": (events.land_records, [schemas.WORKFLOW_EVENTS]),
    "bronze": (events.to_bronze, [schemas.WORKFLOW_EVENTS]),
    "silver": (events.to_silver, [schemas.WORKFLOW_EVENTS]),
    "hire-dates": (events.to_hire_dates, [schemas.WORKFLOW_EVENTS]),
    "all-layers": (events.through_all_layers, [schemas.WORKFLOW_EVENTS]),
    "live-metrics": (
        partial(events.through_all_layers, publish=True),
        [schemas.WORKFLOW_EVENTS],
    ),
    "daily-counts": (events.to_daily_status_counts, [schemas.WORKFLOW_EVENTS]),
    "routes": (routing.route_events, [schemas.WORKFLOW_EVENTS]),
    "updates": (applications.apply_updates, [schemas.APPLICATION_UPDATES]),
    "alerts": (
        applications.alert_early_hires,
        [schemas.WORKFLOW_EVENTS, schemas.APPLICATIONS],
    ),
}


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.base, args.format, args.by_delivery_day)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """land the five raw feeds as bronze tables"""
    return ingest.run_ingest(_create_lake(spark, args), open_landing(spark, args.raw))


def _vet(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the malformed records of raw files in the quarantine table, without loading them"""
    return ingest.run_quarantine(
        _create_lake(spark, args), open_landing(spark, args.raw)
    )


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare the keys in raw JSON files with the declared schemas"""
    return ingest.schema_drift(open_landing(spark, args.raw))


def _discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """land the JSON feeds with a column for every field, declared or not"""
    return discovery.land_all_fields(
        _create_lake(spark, args), open_landing(spark, args.raw)
    )


def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """build silver and the gold star schema from bronze"""
    return transform.run_transform(_create_lake(spark, args))


def _etl(spark: SparkSession, args: Namespace) -> DataFrame:
    """ingest, then transform"""
    return etl.run_etl(_create_lake(spark, args), open_landing(spark, args.raw))


def _all(spark: SparkSession, args: Namespace) -> DataFrame:
    """ingest and transform, then metrics, quality, reporting and quarantine"""
    return etl.run_full_pipeline(
        _create_lake(spark, args), open_landing(spark, args.raw)
    )


def _metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """rebuild time to hire per application, job and department"""
    return metrics.run_metrics(
        _create_lake(spark, args), by_hire_date=args.by_hire_date
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """add a day's snapshot of department time to hire, from the new events only"""
    lake = _create_lake(spark, args)
    metrics.run_daily_refresh(lake, args.run_date)
    return metrics.daily_snapshots(lake).filter(col("run_date") == args.run_date)


def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """check uniqueness, freshness, volume and ordering"""
    return quality.run_quality(
        _create_lake(spark, args), tolerance_pct=args.tolerance_pct
    )


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """check that silver and gold hold exactly the rows of bronze"""
    return reconciliation.run_reconciliation(_create_lake(spark, args))


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """reload the flat reporting tables and answer the standing questions"""
    return reporting.run_reporting(_create_lake(spark, args))


def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """list and preview every table"""
    tables = inventory.run_inventory(_create_lake(spark, args), args.layers, args.rows)
    for table in tables.filter("readable").collect():
        print(f"{table.layer}.{table.table_name}", *table.preview, "", sep="\n")
    return tables.drop("preview")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a Spark SQL query over the tables of a layer"""
    reporting.register_views(_create_lake(spark, args).layer(args.layer))
    return spark.sql(args.statement)


def _cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """store a copy of a gold table for quick lookups by any of several keys"""
    gold = _create_lake(spark, args).gold
    df = gold.read(args.table)
    clustered = clustering.store_clustered(
        gold, f"{args.table}_clustered", df, args.keys
    )
    return clustering.estimate_lookup_costs(clustered, args.keys)


def _apply(spark: SparkSession, args: Namespace) -> None:
    """merge changes of applications and jobs into silver and gold"""
    changes.apply_changes(
        _create_lake(spark, args),
        spark.read.schema(schemas.APPLICATION_UPDATES).parquet(*args.applications),
        spark.read.schema(schemas.JOB_UPDATES).parquet(*args.jobs),
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """merge Parquet rows into a table by key"""
    table = Table(spark, args.table)
    source_df = spark.read.parquet(args.source)
    if args.history:
        merge.merge_batches(
            table, source_df, args.keys, args.order, Table(spark, args.history)
        )
    else:
        merge.merge(table, source_df, args.keys, args.order)


def _as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """read a table as it stood after an earlier batch of upserts"""
    table = Table(spark, args.table)
    history = Table(spark, args.history)
    return merge.read_after_batch(table, history, args.batch_no)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """add a Parquet delivery of events to a date-partitioned table, once"""
    events_df = spark.read.parquet(args.source)
    event_log.add_delivery(
        Table(spark, args.table), events_df, args.name or args.source
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """rewrite a table's small files as large, sorted ones"""
    table = Table(spark, args.table)
    file_counts = compaction.compact(table, args.cluster_by, args.target_mb * _MEGABYTE)
    print(f"Rewrote {sum(file_counts.values())} files of {len(file_counts)} partitions")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """run a streaming job over the files that arrive in its input folders"""
    job, input_schemas = _STREAM_JOBS[args.job]
    if len(args.folders) != len(input_schemas):
        raise SystemExit(f"the job {args.job} takes {len(input_schemas)} input folders")
    streams = [
        (
            stream_event_files(spark, input_dir)
            if args.json_lines and schema == schemas.WORKFLOW_EVENTS
            else read_deliveries(spark, input_dir, schema)
        )
        for input_dir, schema in zip(args.folders, input_schemas, strict=True)
    ]
    writers = job(_create_lake(spark, args), *streams)
    if args.every:
        run_at_interval(spark, writers, args.every)
    else:
        run_available_now(writers)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """bring time to hire per job and department up to the streamed hire dates"""
    lake = _create_lake(spark, args)
    events.publish_time_to_hire(lake)
    return events.read_live_time_to_hire(lake)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a ready-made query over a folder of Parquet extracts"""
    return run_query(spark, args.name, args.data_dir, args.base)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hirelake", description="Jobs of the recruiting lakehouse."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    lake_args, table_args, raw_args, strict_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument("base", help="base folder of the lake")
    lake_args.add_argument(
        "--format", choices=TABLE_FORMATS, default=PARQUET, help="of its tables"
    )
    lake_args.add_argument(
        "--by-delivery-day",
        action=BooleanOptionalAction,
        default=True,
        help="partition the landed events by the day they were received",
    )
    table_args.add_argument("table", help="folder of the Parquet table")
    raw_args.add_argument(
        "raw", help="folder of raw files, or a Parquet table that archives them"
    )
    strict_args.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )
    output_args.add_argument(
        "--rows", type=int, default=inventory.PREVIEW_ROWS, help="rows to print"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    def add_command(name: str, handler: Command, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler, strict=False)
        return subparser.add_argument

    add_command("ingest", _ingest, raw_args, lake_args, output_args)
    add_command("vet", _vet, raw_args, lake_args, output_args)
    add_command("drift", _drift, raw_args, output_args)
    add_command("discover", _discover, raw_args, lake_args, output_args)
    add_command("transform", _transform, lake_args, output_args)
    add_command("etl", _etl, raw_args, lake_args, output_args)
    add_command("all", _all, raw_args, lake_args, strict_args, output_args)
    add_command("reconcile", _reconcile, lake_args, output_args)
    add_command("report", _report, lake_args, output_args)

    add_arg = add_command("metrics", _metrics, lake_args, output_args)
    add_arg(
        "--by-hire-date",
        action="store_true",
        help="partition the table per application",
    )

    add_arg = add_command("refresh", _refresh, lake_args, output_args)
    add_arg(
        "run_date", type=date.fromisoformat, help="the last delivery day to take in"
    )

    add_arg = add_command("quality", _quality, lake_args, strict_args, output_args)
    add_arg(
        "--tolerance-pct",
        type=float,
        default=checks.TOLERANCE_PCT,
        help="of the row count",
    )

    add_arg = add_command("inventory", _inventory, lake_args, output_args)
    add_arg("--layers", nargs="+", default=inventory.LAYERS)

    add_arg = add_command("sql", _sql, lake_args, output_args)
    add_arg("statement")
    add_arg("--layer", default="gold")

    add_arg = add_command("cluster", _cluster, lake_args, output_args)
    add_arg("table", help="name of the gold table")
    add_arg("--keys", nargs="+", required=True)

    add_arg = add_command("apply", _apply, lake_args)
    add_arg(
        "--applications",
        nargs="+",
        default=(),
        help="Parquet files or folders of updates",
    )
    add_arg("--jobs", nargs="+", default=(), help="Parquet files or folders of updates")

    add_arg = add_command("upsert", _upsert, table_args)
    add_arg("source")
    add_arg("--keys", nargs="+", required=True)
    add_arg(
        "--order",
        nargs="+",
        default=(),
        help="of a repeated key, take the greatest by these",
    )
    add_arg(
        "--history", help="merge by batch_no, and keep the replaced rows in this folder"
    )

    add_arg = add_command("as-of", _as_of, table_args, output_args)
    add_arg("history")
    add_arg("batch_no", type=int)

    add_arg = add_command("backfill", _backfill, table_args)
    add_arg("source")
    add_arg(
        "--name", help="by which a retry is recognised; the source's path by default"
    )

    add_arg = add_command("compact", _compact, table_args)
    add_arg("--cluster-by", default="application_id")
    add_arg("--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // _MEGABYTE)

    add_arg = add_command("stream", _stream, lake_args)
    add_arg("job", choices=_STREAM_JOBS)
    add_arg(
        "folders",
        nargs="+",
        help="one for each input; alerts take events, then applications",
    )
    add_arg(
        "--json-lines",
        action="store_true",
        help="event files are raw JSON Lines, not Parquet",
    )
    add_arg("--every", help="keep running at an interval such as '5 minutes'")

    add_command("publish", _publish, lake_args, output_args)

    add_arg = add_command("query", _query, output_args)
    add_arg("name", choices=QUERIES, metavar="name", help="one of %(choices)s")
    add_arg("data_dir")
    add_arg(
        "--base", help="the lake for queries that store tables; a new one by default"
    )
    return parser


def _get_or_create_session(cores: int | None) -> SparkSession:
    return SparkSession.getActiveSession() or (
        local_session(cores) if cores else build_session()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print or write its result, and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = args.run(_get_or_create_session(args.cores), args)
    except (FileNotFoundError, FileExistsError, merge.DuplicateKeyError) as error:
        parser.error(str(error))
    if result is None:
        return 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    has_failed = col("status").isin(checks.FAIL, checks.ERROR)
    return int(args.strict and not result.filter(has_failed).isEmpty())
