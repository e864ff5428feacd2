"""Road-accident analytics on Spark. Each command runs one job."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs import live_scoring
from roadrisk.jobs.consume_events import EventConsumer
from roadrisk.jobs.export_dashboard import export_dashboard
from roadrisk.jobs.ingest_collisions import ingest_pages, start_ingestion_stream
from roadrisk.jobs.load_accidents import load_accidents
from roadrisk.jobs.load_layers import load_layers
from roadrisk.jobs.locate_collisions import locate_collisions
from roadrisk.jobs.predict import serve_predictions, score_accidents
from roadrisk.jobs.report_factors import report_factors
from roadrisk.jobs.train_model import (
    SAMPLE_BOOSTING,
    SAMPLE_FRACTION,
    train_model,
    tune_model,
)
from roadrisk.ml import selection
from roadrisk.ml.training import BoostingParams, ForestParams, split_examples
from roadrisk.operators.streets import SEARCH_RADIUS_METRES
from roadrisk.session import get_session
from roadrisk.sources import accident_csv
from roadrisk.sources.accidents import read_accidents
from roadrisk.sources.collision_pages import read_page_files, stream_page_files
from roadrisk.sources.collision_store import (
    BoundingBox,
    CollisionStore,
    read_collisions,
)
from roadrisk.sources.tables import WRITE_MODES, read_table, stream_table, write_table
from roadrisk.streaming.chain import JobChain
from roadrisk.streaming.logs import FolderLog, KafkaLog, MessageLog
from roadrisk.streaming.subscriptions import NOW, Subscriber

Options = argparse.Namespace

_KAFKA = "kafka://"
_MAX_DISPLAY_ROWS = 50
_MODELS = {"boosted": BoostingParams(), "forest": ForestParams()}

_ARGUMENTS = {
    "csv": {"help": "a CSV export, or a folder of them"},
    "accidents": {"help": "the accident history, as a table or a CSV export"},
    "requests": {"help": "a table of prediction requests"},
    "pages": {"help": "a folder of numbered JSON page files"},
    "store": {"help": "the folder of the collision store"},
    "collisions": {"help": "the collision store, or a table of collisions"},
    "layers": {"help": "the folder of the loaded map layers"},
    "models": {"help": "the folder of the saved models"},
    "output": {"help": "the folder for the results"},
    "reports": {"help": "the folder in which incident reports land"},
    "weather": {"help": "a table of weather observations"},
    "state_names": {"help": "a table of state codes and names"},
    "log": {"help": f"the message log: a folder, or {_KAFKA}host:port"},
    "folder": {"help": "the job's own folder, from which it resumes"},
    "--mode": {"choices": WRITE_MODES, "default": "append"},
    "--start": {"type": date.fromisoformat, "help": "the first day, as yyyy-mm-dd"},
    "--end": {"type": date.fromisoformat, "help": "the last day"},
    "--model": {"choices": _MODELS, "default": "boosted"},
    "--iterations": {"type": int, "help": "for boosted models"},
    "--trees": {"type": int, "help": "for a forest"},
    "--depth": {"type": int, "help": "of each tree"},
    "--sample": {
        "type": float,
        "default": 1.0,
        "help": "the fraction of the accidents to use",
    },
    "--depths": {"type": int, "nargs": "+", "default": selection.DEPTHS},
    "--tree-counts": {"type": int, "nargs": "+", "default": selection.TREE_COUNTS},
    "--seed-table": {
        "help": "an existing table of collisions for a new store to start from"
    },
    "--replace": {"action": "store_true", "help": "discard what the store held"},
    "--offset": {
        "type": int,
        "default": 0,
        "help": "how many of the newest records to skip",
    },
    "--limit": {"type": int, "help": "for a trial run, how many records to use"},
    "--streets": {"help": "GeoJSON files, or a table of shape records"},
    "--zones": {"help": "GeoJSON files, or a table of GeoJSON features"},
    "--metres": {
        "type": float,
        "default": SEARCH_RADIUS_METRES,
        "help": "how far a street may be",
    },
    "--city": {
        "action": "store_true",
        "help": "add street addresses and accept stale weather",
    },
    "--state": {"help": "follow only this state"},
    "--borough": {"help": "the borough's exact name"},
    "--box": {
        "type": float,
        "nargs": 4,
        "default": (),
        "metavar": ("SOUTH", "NORTH", "WEST", "EAST"),
    },
    "--ids": {"type": int, "nargs": "+", "help": "collision ids"},
    "--since": {
        "help": f"on the first start, skip messages that arrived before this time, or before '{NOW}'"
    },
    "--pace": {
        "type": int,
        "help": "the most files, or Kafka records, per batch; a backlog then takes several",
    },
    "--interval": {
        "help": "keep running, with a batch every e.g. '1 second'; otherwise end when caught up"
    },
}

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _command(name: str, *arg_names: str) -> Callable:
    """Register the decorated function as a subcommand with the named arguments from :data:`_ARGUMENTS`."""

    def register(
        handler: Callable[[SparkSession, Options], DataFrame | dict | None],
    ) -> Callable:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return register


def _log(spark: SparkSession, options: Options) -> MessageLog:
    if options.log.startswith(_KAFKA):
        kafka_options = (
            {"maxOffsetsPerTrigger": str(options.pace)} if options.pace else {}
        )
        return KafkaLog(spark, options.log.removeprefix(_KAFKA), kafka_options)
    return FolderLog(spark, options.log, options.pace)


def _read_event_inputs(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, str, DataFrame]:
    reports = stream_table(spark, options.reports, "incident_reports", options.pace)
    return reports, options.weather, read_table(spark, options.state_names)


def _override_model_settings(
    params: BoostingParams | ForestParams, options: Options
) -> BoostingParams | ForestParams:
    overrides = {name: getattr(options, name, None) for name in vars(params)}
    return replace(
        params,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_streaming_job(
    job: JobChain | Subscriber, trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.start(trigger_interval)
        job.wait()
    else:
        job.catch_up()


@_command("load-accidents", "csv", "output", "--mode")
def _load_accidents(spark: SparkSession, options: Options) -> DataFrame:
    """Load CSV exports into the accident table, and list the rejected files."""
    return load_accidents(
        accident_csv.read_csv_files(spark, options.csv), options.output, options.mode
    ).rejected_files


@_command("export-dashboard", "accidents", "output", "--start", "--end")
def _export_dashboard(spark: SparkSession, options: Options) -> None:
    """Write the dashboard's JSON documents."""
    export_dashboard(
        read_accidents(spark, options.accidents),
        options.output,
        options.start,
        options.end,
    )


@_command(
    "train",
    "accidents",
    "models",
    "--model",
    "--iterations",
    "--trees",
    "--depth",
    "--sample",
)
def _train(spark: SparkSession, options: Options) -> dict:
    """Train, evaluate and save a severity model."""
    params = _override_model_settings(_MODELS[options.model], options)
    return train_model(
        spark, options.accidents, options.models, params, options.sample
    ).report


@_command("train-on-sample", "accidents", "models", "--iterations", "--depth")
def _train_on_sample(spark: SparkSession, options: Options) -> dict:
    """Train boosted models on a sample with half the iterations to reduce cost."""
    params = _override_model_settings(SAMPLE_BOOSTING, options)
    return train_model(
        spark, options.accidents, options.models, params, SAMPLE_FRACTION
    ).report


@_command("compare", "accidents", "--iterations", "--trees", "--depth")
def _compare(spark: SparkSession, options: Options) -> DataFrame:
    """Compare the three model types on the same test set."""
    splits = split_examples(read_accidents(spark, options.accidents))
    return selection.compare_models(
        splits,
        _override_model_settings(BoostingParams(), options),
        _override_model_settings(ForestParams(), options),
    )


@_command("tune", "accidents", "models", "--depths", "--tree-counts")
def _tune(spark: SparkSession, options: Options) -> DataFrame:
    """Tune the random forest's depth and tree count by cross-validation and save the best model."""
    return tune_model(
        spark,
        options.accidents,
        options.models,
        depths=options.depths,
        tree_counts=options.tree_counts,
    )


@_command("score", "accidents", "models", "output")
def _score(spark: SparkSession, options: Options) -> None:
    """Score the accident history with the saved model."""
    write_table(
        score_accidents(read_accidents(spark, options.accidents), options.models),
        options.output,
        "replace",
    )


@_command("answer-requests", "requests", "models", "output")
def _serve_predictions(spark: SparkSession, options: Options) -> None:
    """Serve prediction requests with the saved model."""
    serve_predictions(
        read_table(spark, options.requests), options.models, options.output
    )


@_command(
    "ingest-collisions",
    "pages",
    "store",
    "--seed-table",
    "--replace",
    "--start",
    "--end",
    "--offset",
    "--limit",
)
def _ingest_collisions(spark: SparkSession, options: Options) -> dict:
    """Merge downloaded pages into the collision store."""
    pages = read_page_files(spark, options.pages)
    store = CollisionStore(spark, options.store, options.seed_table)
    return ingest_pages(
        pages,
        store,
        options.replace,
        options.start,
        options.end,
        options.offset,
        options.limit,
    )


@_command("follow-collisions", "pages", "store", "--seed-table", "--interval")
def _stream_collisions(spark: SparkSession, options: Options) -> None:
    """Merge pages into the collision store as they land."""
    store = CollisionStore(spark, options.store, options.seed_table)
    start_ingestion_stream(
        stream_page_files(spark, options.pages), store, options.interval
    ).awaitTermination()


@_command(
    "find-collisions",
    "store",
    "output",
    "--start",
    "--end",
    "--borough",
    "--box",
    "--ids",
)
def _find_collisions(spark: SparkSession, options: Options) -> DataFrame:
    """Write the stored collisions that match all the given filters to a table."""
    store = CollisionStore(spark, options.store)
    matched_df = store.lookup(
        options.start,
        options.end,
        options.borough,
        BoundingBox(*options.box),
        options.ids,
    )
    return write_table(matched_df, options.output, "replace").select(
        "collision_id", "crash_date", "borough"
    )


@_command("report-factors", "collisions", "output", "--limit")
def _report_factors(spark: SparkSession, options: Options) -> DataFrame:
    """Write the report on contributing factors."""
    collisions = read_collisions(spark, options.collisions, options.limit)
    return report_factors(collisions, options.output).orderBy("rank").select("line")


@_command("load-layers", "layers", "--streets", "--zones")
def _load_layers(spark: SparkSession, options: Options) -> DataFrame:
    """Load the street layer, the zone layer or both."""
    return load_layers(spark, options.layers, options.streets, options.zones)


@_command("locate-collisions", "collisions", "layers", "output", "--metres")
def _locate_collisions(spark: SparkSession, options: Options) -> None:
    """Enrich each collision with its nearest street and its zone."""
    locate_collisions(
        read_collisions(spark, options.collisions),
        options.layers,
        options.output,
        options.metres,
    )


@_command(
    "publish-events",
    "reports",
    "weather",
    "state_names",
    "log",
    "folder",
    "--city",
    "--pace",
    "--interval",
)
def _publish_events(spark: SparkSession, options: Options) -> DataFrame:
    """Enrich incident reports and publish them as events."""
    log = _log(spark, options)
    job = live_scoring.EventPublishingJob(
        *_read_event_inputs(spark, options), log, options.folder, options.city
    )
    _run_streaming_job(job, options.interval)
    return job.counts.read().orderBy("messages", ascending=False)


@_command(
    "score-events",
    "log",
    "models",
    "folder",
    "--state",
    "--since",
    "--pace",
    "--interval",
)
def _score_events(spark: SparkSession, options: Options) -> None:
    """Score live events, and publish predictions and alerts. Changing --state between runs affects only new events."""
    log = _log(spark, options)
    scorer = live_scoring.EventScorer(
        log, log, options.models, options.folder, options.state, options.since
    )
    _run_streaming_job(scorer, options.interval)


@_command(
    "consume-events", "log", "folder", "--state", "--since", "--pace", "--interval"
)
def _consume_events(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the latest events and weather alerts. A different state than last time switches the topic."""
    consumer = EventConsumer(
        _log(spark, options), options.folder, options.state, since=options.since
    )
    consumer.switch(options.state)
    _run_streaming_job(consumer, options.interval)
    return (
        consumer.buffers()
        .select("buffer", "position", "id", "state", "city")
        .orderBy("position", "buffer")
    )


@_command("prediction-feed", "log", "folder", "--state", "--pace", "--interval")
def _run_prediction_feed(spark: SparkSession, options: Options) -> DataFrame:
    """Buffer the latest predictions for the dashboard. Changing --state between runs clears the feed."""
    feed = live_scoring.PredictionFeed(
        _log(spark, options), options.folder, options.state
    )
    if feed.state != options.state:
        feed.switch(options.state)
    _run_streaming_job(feed, options.interval)
    return feed.read().orderBy("position")


@_command("feed-status", "log", "folder")
def _get_feed_status(spark: SparkSession, options: Options) -> dict:
    """Show the state, size, severity counts and latest alerts of a feed, which may be running."""
    feed = live_scoring.PredictionFeed(_log(spark, options), options.folder)
    counts = {
        row.severity_name: row.predictions for row in feed.severity_counts().collect()
    }
    alerts = [row.asDict() for row in feed.alerts().orderBy("position").collect()]
    return {**feed.status(), "severity_counts": counts, "alerts": alerts}


@_command(
    "live",
    "reports",
    "weather",
    "state_names",
    "models",
    "log",
    "folder",
    "--city",
    "--pace",
    "--interval",
)
def _run_live_pipeline(spark: SparkSession, options: Options) -> DataFrame:
    """Run the end-to-end streaming pipeline, from incident reports to the dashboard feed."""
    log = _log(spark, options)
    job = live_scoring.LiveScoringJob(
        *_read_event_inputs(spark, options),
        options.models,
        log,
        options.folder,
        options.city,
    )
    _run_streaming_job(job, options.interval)
    return job.feed.read().orderBy("position")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="roadrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, pace=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and print its result."""
    options = build_parser().parse_args(argv)
    result = options.run(get_session(f"roadrisk {options.command}"), options)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))
