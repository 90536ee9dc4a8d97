"""Command-line interface with one subcommand per job. Run ``python -m tillwatch --help`` to list them."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.rules import CHURN_RULE, ChurnRule
from tillwatch.jobs.anomalies import backfill_scores, screen_export, train_detector
from tillwatch.jobs.dashboard import refresh_dashboard
from tillwatch.jobs.ingest import ingest_export, load_with_inferred_schema
from tillwatch.jobs.publish import publish_export
from tillwatch.jobs.repair import deduplicate_logs
from tillwatch.jobs.report import write_report
from tillwatch.jobs.scoring import ModelPaths, score_export
from tillwatch.jobs.segmentation import select_best_segmentation
from tillwatch.jobs.watchlist import merge_alerts
from tillwatch.jobs.workflow import run_workflow
from tillwatch.models.clusters import ELBOW_K_VALUES, CustomerClusters
from tillwatch.models.detector import AnomalyDetector
from tillwatch.models.features import FeatureModel
from tillwatch.models.satisfaction import SatisfactionClassifier, filter_labelled_rows
from tillwatch.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillwatch.operators.cleaning import filter_valid_rows
from tillwatch.plans.catalog import discover_queries
from tillwatch.schema import AT_RISK_LOG_SCHEMA, RECORD_SCHEMA
from tillwatch.session import build_session
from tillwatch.sources.collections import (
    COLLECTIONS,
    CollectionStore,
    LogTableSource,
    open_store,
    read_log_stream,
)
from tillwatch.sources.console import print_table
from tillwatch.sources.storage import SnapshotTable
from tillwatch.sources.topics import Topic, open_topic
from tillwatch.streaming import scoring, totals
from tillwatch.streaming.adaptation import TREES_PER_UPDATE, start_detector_updates
from tillwatch.streaming.alerts import (
    AlertSink,
    start_anomaly_alerts,
    start_risk_alerts,
)
from tillwatch.streaming.archive import start_archive
from tillwatch.streaming.collections import start_collection_writers
from tillwatch.streaming.drift import start_drift_monitor
from tillwatch.streaming.running import StreamRun, await_queries

COLLECTIONS_BY_NAME = {collection.name: collection for collection in COLLECTIONS}

FITTERS = {
    "features": lambda df, _: FeatureModel.fit(filter_valid_rows(df)),
    "clusters": lambda df, settings: CustomerClusters.fit(
        df, settings.clusters, settings.seed
    ),
    "classifier": lambda df, _: SatisfactionClassifier.fit(filter_labelled_rows(df)),
    "detector": lambda df, settings: AnomalyDetector.fit(
        df, settings.forest, settings.contamination
    ),
}

SCORERS = {
    "features": scoring.start_preprocessing,
    "clusters": scoring.start_cluster_assignment,
    "classifier": scoring.start_satisfaction_prediction,
}

Job = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]

parser = ArgumentParser(
    prog="tillwatch", description="Customer behaviour analytics on Spark."
)
_commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")


def required_option(flag: str, description: str, **kwargs) -> Option:
    """Define a required option."""
    return flag, {"help": description, "required": True, **kwargs}


def option(flag: str, description: str, **kwargs) -> Option:
    """Define an optional flag or a positional argument."""
    return flag, {"help": description, **kwargs}


def model_setting_option(name: str, description: str) -> Option:
    """Define an option for a ``ModelSettings`` field."""
    default = getattr(DEFAULT_SETTINGS, name)
    return option(
        f"--{name.replace('_', '-')}",
        f"{description} (default {default})",
        type=type(default),
        default=default,
    )


def command(*options: Option) -> Callable[[Job], Job]:
    """Register a job as a subcommand named after the function, using its docstring as the help text."""

    def register(job: Job) -> Job:
        subparser = _commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(job=job)
        return job

    return register


DATA_OPTION = required_option("--data", "folder of <table>.parquet tables")
EXPORT_OPTION = required_option(
    "--export", "CSV file or folder, or a .parquet table of export lines"
)
TOPIC_OPTION = required_option("--topic", "kafka://host:port/name, or a folder")
STORE_OPTION = required_option(
    "--collections", "mongodb://host:port/database, or a folder"
)
DATABASE_OPTION = option(
    "--database", "database of the collections, in place of one in their address"
)
CUSTOMERS_OPTION = required_option("--customers", "Parquet table of records")
MODEL_OPTION = required_option("--model", "folder of the saved model")
OUTPUT_OPTION = required_option("--output", "folder for the result")
CHECKPOINT_OPTION = required_option(
    "--checkpoint", "folder for the stream's position and state"
)
STREAM_OPTIONS = (
    CHECKPOINT_OPTION,
    option(
        "--drain", "end once the current messages are processed", action="store_true"
    ),
    option(
        "--interval",
        "time between micro-batches, such as '10 seconds'",
        default=StreamRun.interval,
    ),
    option(
        "--state-partitions",
        "partitions of a new checkpoint's state; by default as for shuffles",
        type=int,
    ),
)
TOPIC_STREAM_OPTIONS = (
    TOPIC_OPTION,
    *STREAM_OPTIONS,
    option(
        "--starting-offsets",
        "where a new checkpoint starts in a Kafka topic",
        default="earliest",
    ),
    option(
        "--batch-size",
        "most messages of a Kafka topic, or files of a folder, per micro-batch",
        type=int,
    ),
)
ALERT_OPTIONS = (
    option("--output", "table to store the alerts in"),
    option(
        "--table-only", "store the alerts without printing them", action="store_true"
    ),
)
CLUSTERS_OPTION = model_setting_option("clusters", "number of k-means clusters")
FOREST_OPTIONS = model_setting_option(
    "trees", "trees of the isolation forest"
), model_setting_option("contamination", "share of training rows to flag")
TRAIN_SHARE_OPTION = model_setting_option(
    "train_share", "share of the records to train on"
)
SEED_OPTION = model_setting_option("seed", "seed of splits, clusters and forests")
CHURN_RULE_OPTIONS = (
    option(
        "--quiet-days",
        "days without a purchase that are still safe",
        type=int,
        default=CHURN_RULE.quiet_days,
    ),
    option("--level", "satisfaction level that is at risk", default=CHURN_RULE.level),
)


@command(
    option("name", "one of: %(choices)s", choices=discover_queries(), metavar="NAME"),
    DATA_OPTION,
    option("--output", "table to store the whole result in"),
    option("--rows", "rows to print", type=int, default=20),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    result_df = discover_queries()[args.name](spark, args.data)
    print_table(
        (
            SnapshotTable(spark, args.output).replace(result_df)
            if args.output
            else result_df
        ),
        args.rows,
    )


@command(EXPORT_OPTION, OUTPUT_OPTION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load an export's new and changed files into a typed table."""
    ingest_export(spark, args.export, args.output)


@command(EXPORT_OPTION, OUTPUT_OPTION)
def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table from arbitrary CSV files, inferring the schema from their headers and values."""
    load_with_inferred_schema(spark, args.export, args.output).printSchema()


@command(EXPORT_OPTION, TOPIC_OPTION)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an export's records to the topic."""
    publish_export(args.export, open_topic(spark, args.topic))


@command(
    EXPORT_OPTION,
    OUTPUT_OPTION,
    CLUSTERS_OPTION,
    *FOREST_OPTIONS,
    TRAIN_SHARE_OPTION,
    SEED_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Write the full batch analysis of an export."""
    print_table(
        write_report(spark, args.export, args.output, _build_model_settings(args))
    )


@command(
    STORE_OPTION,
    DATABASE_OPTION,
    OUTPUT_OPTION,
    option(
        "--only", "refresh just this collection's chart", choices=COLLECTIONS_BY_NAME
    ),
    option(
        "--log-tables",
        "the folder holds plainly appended <name>_log.parquet tables",
        action="store_true",
    ),
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard datasets from the collections."""
    source = (
        LogTableSource(spark, args.collections)
        if args.log_tables
        else _open_store(spark, args)
    )
    refresh_dashboard(
        source,
        args.output,
        [COLLECTIONS_BY_NAME[args.only]] if args.only else COLLECTIONS,
    )


@command(
    EXPORT_OPTION,
    TOPIC_OPTION,
    STORE_OPTION,
    DATABASE_OPTION,
    CHECKPOINT_OPTION,
    OUTPUT_OPTION,
)
def workflow(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline: publish an export, update the collections and refresh the dashboard."""
    topic = open_topic(spark, args.topic)
    store = _open_store(spark, args)
    run_workflow(args.export, topic, store, args.checkpoint, args.output)


@command(DATA_OPTION, OUTPUT_OPTION)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the log tables, removing duplicates caused by retries."""
    dedup_stats_df = deduplicate_logs(spark, args.data, args.output)
    print_table(
        dedup_stats_df.groupBy("collection").sum(
            "stored_rows", "kept_rows", "removed_rows"
        )
    )


@command(required_option("--alerts", "Parquet table of logged alerts"), OUTPUT_OPTION)
def watchlist(spark: SparkSession, args: Namespace) -> None:
    """Merge logged alerts into the watchlist."""
    merge_alerts(
        spark.read.schema(AT_RISK_LOG_SCHEMA).parquet(args.alerts), args.output
    )


@command(
    option("kind", "the model", choices=FITTERS),
    CUSTOMERS_OPTION,
    MODEL_OPTION,
    CLUSTERS_OPTION,
    *FOREST_OPTIONS,
    SEED_OPTION,
)
def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the full customer table and save it."""
    FITTERS[args.kind](_read_customers(spark, args), _build_model_settings(args)).save(
        spark, args.model
    )


@command(
    CUSTOMERS_OPTION,
    OUTPUT_OPTION,
    option("--counts", "cluster counts to try (default 2 to 10)", type=int, nargs="+"),
    SEED_OPTION,
)
def segment(spark: SparkSession, args: Namespace) -> None:
    """Select the number of clusters by silhouette score, save the best model and label the customers."""
    select_best_segmentation(
        _read_customers(spark, args),
        args.output,
        args.counts or ELBOW_K_VALUES,
        args.seed,
    )


@command(
    EXPORT_OPTION,
    *[
        required_option(f"--{name}", f"folder of the saved {name}")
        for name in ModelPaths._fields
    ],
    OUTPUT_OPTION,
    option(
        "--collections", "MongoDB server or folder to publish the scored records to"
    ),
    DATABASE_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Write each record of an export with its cluster, class scores, feature vector and anomaly flag."""
    model_paths = ModelPaths(args.clusters, args.classifier, args.detector)
    score_export(
        spark,
        args.export,
        model_paths,
        args.output,
        _open_store(spark, args) if args.collections else None,
    )


@command(
    EXPORT_OPTION,
    MODEL_OPTION,
    option("--output", "folder for the held-out anomaly map"),
    *FOREST_OPTIONS,
    TRAIN_SHARE_OPTION,
    SEED_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the anomaly detector on an export, evaluate it on held-out records and save it."""
    train_detector(
        spark, args.export, args.model, args.output, _build_model_settings(args)
    )


@command(EXPORT_OPTION, MODEL_OPTION, OUTPUT_OPTION)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Write the export records that the detector flags as anomalous."""
    screen_export(spark, args.export, args.model, args.output)


@command(TOPIC_OPTION, MODEL_OPTION, OUTPUT_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rescore the topic's retained messages with the detector."""
    backfill_scores(open_topic(spark, args.topic), args.model, args.output)


@command(*TOPIC_STREAM_OPTIONS, *ALERT_OPTIONS, *CHURN_RULE_OPTIONS)
def stream_risk_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for every customer at risk of churn."""
    sink = AlertSink(spark, args.output, console=not args.table_only)
    await_queries(
        start_risk_alerts(
            _open_topic(spark, args),
            sink,
            _build_stream_run(args),
            ChurnRule(args.quiet_days, args.level),
        )
    )


@command(
    *TOPIC_STREAM_OPTIONS,
    MODEL_OPTION,
    *ALERT_OPTIONS,
    option("--scores", "table to keep every scored message in"),
)
def stream_anomaly_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for every anomalous message."""
    sink = AlertSink(spark, args.output, console=not args.table_only)
    await_queries(
        start_anomaly_alerts(
            _open_topic(spark, args),
            args.model,
            sink,
            _build_stream_run(args),
            args.scores,
        )
    )


@command(*TOPIC_STREAM_OPTIONS, STORE_OPTION, DATABASE_OPTION)
def stream_collections(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to the dashboard's three collections."""
    await_queries(
        *start_collection_writers(
            _open_topic(spark, args), _open_store(spark, args), _build_stream_run(args)
        )
    )


@command(
    *TOPIC_STREAM_OPTIONS,
    OUTPUT_OPTION,
    option("--history", "Parquet table of records to start the totals from"),
)
def stream_segments(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of running totals per segment."""
    if args.history:
        history_df = spark.read.schema(RECORD_SCHEMA).parquet(args.history)
        await_queries(
            totals.start_totals_with_history(
                _open_topic(spark, args),
                history_df,
                args.output,
                _build_stream_run(args),
            )
        )
    else:
        await_queries(
            totals.start_running_totals(
                _open_topic(spark, args), args.output, _build_stream_run(args)
            )
        )


@command(*TOPIC_STREAM_OPTIONS, OUTPUT_OPTION, *CHURN_RULE_OPTIONS)
def stream_reach(spark: SparkSession, args: Namespace) -> None:
    """Maintain an approximate distinct count of at-risk customers per city."""
    rule = ChurnRule(args.quiet_days, args.level)
    await_queries(
        totals.start_city_risk_counts(
            _open_topic(spark, args), args.output, _build_stream_run(args), rule
        )
    )


@command(
    option(
        "collection",
        "whose totals the log holds",
        choices=[c.name for c in COLLECTIONS if c.keys],
    ),
    required_option("--log", "folder where Parquet files of logged totals arrive"),
    *STREAM_OPTIONS,
    OUTPUT_OPTION,
)
def stream_upserts(spark: SparkSession, args: Namespace) -> None:
    """Upsert logged totals into a table, keeping the latest row per key."""
    collection = COLLECTIONS_BY_NAME[args.collection]
    updates_df = read_log_stream(spark, args.log, collection)
    await_queries(
        totals.start_log_upserts(
            updates_df, collection.keys, args.output, _build_stream_run(args)
        )
    )


@command(
    *TOPIC_STREAM_OPTIONS,
    OUTPUT_OPTION,
    required_option("--quarantine", "table for the messages that are not clean"),
)
def stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive valid records and quarantine invalid messages."""
    await_queries(
        start_archive(
            _open_topic(spark, args),
            args.output,
            args.quarantine,
            _build_stream_run(args),
        )
    )


@command(
    option("kind", "the model", choices=SCORERS),
    *TOPIC_STREAM_OPTIONS,
    MODEL_OPTION,
    OUTPUT_OPTION,
)
def stream_apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to every message."""
    await_queries(
        SCORERS[args.kind](
            _open_topic(spark, args), args.model, args.output, _build_stream_run(args)
        )
    )


@command(*TOPIC_STREAM_OPTIONS, MODEL_OPTION, OUTPUT_OPTION)
def stream_drift(spark: SparkSession, args: Namespace) -> None:
    """Monitor feature drift between incoming messages and a model's training data."""
    await_queries(
        start_drift_monitor(
            _open_topic(spark, args), args.model, args.output, _build_stream_run(args)
        )
    )


@command(
    *TOPIC_STREAM_OPTIONS,
    MODEL_OPTION,
    OUTPUT_OPTION,
    option(
        "--trees", "trees to replace per update", type=int, default=TREES_PER_UPDATE
    ),
    option(
        "--messages", "usable messages to wait for between updates", type=int, default=0
    ),
)
def stream_adapt(spark: SparkSession, args: Namespace) -> None:
    """Score messages and incrementally retrain the anomaly detector on them."""
    topic = _open_topic(spark, args)
    runner = _build_stream_run(args)
    await_queries(
        start_detector_updates(
            topic, args.model, args.output, runner, args.trees, args.messages
        )
    )


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(ModelSettings)
        }
    )


def _read_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    customers_df = spark.read.schema(RECORD_SCHEMA).parquet(args.customers)
    if customers_df.isEmpty():
        raise SystemExit(
            f"{args.customers} has no rows, so any saved model is left as it is."
        )
    return customers_df


def _open_store(spark: SparkSession, args: Namespace) -> CollectionStore:
    return open_store(spark, args.collections, args.database)


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, args.starting_offsets, args.batch_size)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.drain, args.interval, args.state_partitions)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in the active Spark session, creating one if needed."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.job(
        SparkSession.getActiveSession() or build_session(f"tillwatch {args.command}"),
        args,
    )
