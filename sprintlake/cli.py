"""Command-line interface: run ``python -m sprintlake <job> ...``, or pass the same arguments via ``spark-submit``."""

import json
import logging
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from sprintlake.changes.entities import ENTITIES, OPERATIONS
from sprintlake.jobs import (
    assistant,
    audit,
    changes,
    dashboard,
    load,
    marts,
    mirror,
    publish,
    rebuild,
    training,
)
from sprintlake.plans.catalog import all_queries
from sprintlake.session import build_session
from sprintlake.sources.files import stream_files
from sprintlake.sources.jdbc import JdbcTables
from sprintlake.sources.schemas import SCHEMAS
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, open_tables, read_source
from sprintlake.sources.topics import open_topics
from sprintlake.streaming import (
    bug_flow,
    counters,
    landing,
    live_health,
    task_changes,
    transitions,
    triage,
    warehouse,
    window_metrics,
)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: the job to run and the space-separated names of its required and optional options."""

    summary: str
    run: Callable[..., object]
    required: str
    optional: str = ""


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, _, source_name = text.partition("=")
    if table not in SCHEMAS or not source_name:
        raise ArgumentTypeError(
            f"expected TABLE=NAME with one of the tables {', '.join(SCHEMAS)}"
        )
    return table, source_name


def _options() -> dict[str, dict]:
    """Return the argparse settings for each option. Jobs receive options as keyword arguments of the same name."""
    now, queries = datetime.now(UTC), all_queries()
    summaries = (
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    return {
        "source": {"help": "a Parquet folder, a store or a JDBC URL"},
        "table_names": {
            "nargs": "+",
            "type": _parse_table_mapping,
            "metavar": "TABLE=NAME",
            "help": "the source's own names",
        },
        "connections": {
            "type": int,
            "help": "how many key ranges of a database table to read at a time",
        },
        "store": {"help": "the folder that results are kept in"},
        "topics": {"help": "a topic folder, or kafka://<servers>[/<topic prefix>]"},
        "models": {"help": "the folder of the model registry"},
        "requests": {"help": "the Parquet folder of the request log"},
        "run_date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "default: today",
        },
        "run_id": {
            "help": "what this run's training examples are filed under; a repeat replaces them"
        },
        "as_of": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "in UTC unless it has a zone; default: now",
        },
        "delivery": {"help": "a label that makes the run safe to repeat"},
        "interval": {
            "help": 'keep running, with a batch this often ("30 seconds"); default: catch up and stop'
        },
        "entities": {
            "nargs": "+",
            "choices": list(ENTITIES),
            "help": "only requests about these",
        },
        "operations": {
            "nargs": "+",
            "choices": OPERATIONS,
            "help": "only requests of these kinds",
        },
        "names": {
            "nargs": "+",
            "choices": list(training.MODELS),
            "help": "default: all but sales",
        },
        "name": {"choices": list(training.MODELS), "help": "the model to score with"},
        "connect": {
            "type": resolve_name,
            "help": "module:function that returns a prompt-to-reply function",
        },
        "concurrency": {"type": int, "help": "how many calls to make at a time"},
        "url": {"help": "the JDBC URL of the target database"},
        "tables": {"nargs": "+", "help": "the stored tables to export"},
        "mode": {"choices": ("overwrite", "append"), "help": "default: overwrite"},
        "query": {
            "choices": list(queries),
            "metavar": "QUERY",
            "help": "\n".join(summaries),
        },
    }


def _make_consumer_command(
    summary: str, start_query: Callable[..., StreamingQuery], required: str = ""
) -> Command:
    def run(spark: SparkSession, topics: str, store: str, **arguments: object) -> None:
        start_query(
            open_topics(spark, topics).stream(), store, **arguments
        ).awaitTermination()

    return Command(summary, run, f"topics store {required}", "interval")


def _open_source(
    spark: SparkSession,
    source: str,
    table_names: Sequence[tuple[str, str]] = (),
    connections: int | None = None,
) -> Tables:
    if connections is None:
        return open_tables(spark, source, dict(table_names))
    if not source.startswith("jdbc:"):
        raise ValueError("connections only apply to a JDBC source")
    return JdbcTables(spark, source, dict(table_names), connections)


def _rebuild(spark: SparkSession, topics: str, store: str, run_date: date) -> DataFrame:
    rebuilt = rebuild.rebuild_from_topics(
        open_topics(spark, topics).read(), store, run_date
    )
    return rebuilt.read(rebuild.MESSAGE_COUNTS).groupBy("topic").count()


def _list_unused_folders(spark: SparkSession, store: str) -> list[str]:
    return Store(spark, store).unused_folders()


def _list_model_runs(spark: SparkSession, models: str) -> list[dict]:
    runs = training.report_models(spark, models).orderBy("model", "run_no")
    return [
        json.loads(run_json)
        for (run_json,) in runs.select(to_json(struct("*"))).collect()
    ]


def _stream_task_changes(
    spark: SparkSession, source: str, requests: str, store: str, **arguments: object
) -> None:
    stream = stream_files(spark, requests, SCHEMAS["change_requests"])
    task_changes.start_task_changes(
        stream, store, *read_source(spark, source, "tasks"), **arguments
    ).awaitTermination()


def _apply_changes(spark: SparkSession, **arguments: object) -> DataFrame:
    return (
        changes.apply_change_log(spark, **arguments)
        .read(changes.OUTCOMES)
        .groupBy("outcome")
        .count()
    )


def _train(spark: SparkSession, **arguments: object) -> dict:
    return {
        model.name: {
            "version": model.version,
            "method": model.method,
            "samples": model.samples,
            "score": model.score,
        }
        for model in training.train_models(spark, **arguments)
    }


def _run_query(
    spark: SparkSession, query: str, source: str, store: str | None = None
) -> DataFrame:
    df = all_queries()[query](spark, source)
    if store is None:
        return df
    with Store(spark, store).commit() as txn:
        txn.replace(query, df)
    return txn.read(query)


COMMANDS = {
    "load": Command(
        "copy the tracker tables into a store", load.load_entity_tables, "source store"
    ),
    "mirror": Command(
        "bring the stored tables up to date and log the changes",
        mirror.mirror_tracker,
        "source store",
    ),
    "rebuild": Command(
        "rebuild tables and marts from the topics alone",
        _rebuild,
        "topics store",
        "run_date",
    ),
    "unused-folders": Command(
        "list the folders that a store no longer needs", _list_unused_folders, "store"
    ),
    "export": Command(
        "write stored tables to a database",
        load.export_tables,
        "store url tables",
        "mode",
    ),
    "full-marts": Command(
        "rebuild the main marts",
        marts.refresh_full_marts,
        "source store",
        "run_date run_id",
    ),
    "light-marts": Command(
        "rebuild the three small marts", marts.refresh_light_marts, "source store"
    ),
    "dashboard": Command(
        "refresh every dashboard panel",
        dashboard.refresh_dashboard,
        "source store",
        "as_of",
    ),
    "audit": Command(
        "find values and links that break the rules",
        audit.audit_quality,
        "source store",
    ),
    "apply-changes": Command(
        "apply a request log",
        _apply_changes,
        "source requests store",
        "entities operations",
    ),
    "train": Command("train and register models", _train, "source models", "names"),
    "predict": Command(
        "score a table",
        training.store_predictions,
        "source models store name",
        "run_date",
    ),
    "score": Command(
        "store all answers and their prompts",
        training.refresh_predictions,
        "source models store",
    ),
    "models": Command("report the saved models", _list_model_runs, "models"),
    "prompts": Command(
        "write a prompt per bug and project", assistant.write_prompts, "source store"
    ),
    "advice": Command(
        "ask your language model",
        assistant.generate_advice,
        "source store connect",
        "concurrency",
    ),
    "publish": Command(
        "send everything to the topics once",
        publish.publish_snapshot,
        "source topics",
        "delivery",
    ),
    "sync": Command(
        "send what is new to the topics", publish.sync_round, "source topics store"
    ),
    "sync-to-counters": Command(
        "send what is new and count it", publish.sync_to_counters, "source topics store"
    ),
    "hourly-counters": _make_consumer_command(
        "count messages per hour and project", counters.start_hourly_counters
    ),
    "window-metrics": _make_consumer_command(
        "count messages in windows", window_metrics.start_window_metrics
    ),
    "warehouse": _make_consumer_command(
        "keep counters and metrics in a database",
        warehouse.start_warehouse_feed,
        required="url",
    ),
    "decode": _make_consumer_command(
        "land messages in a typed table", landing.start_decoding
    ),
    "route": _make_consumer_command(
        "split the topics into a task and a bug feed", landing.start_routing
    ),
    "bug-flow": _make_consumer_command(
        "track how fast bugs are found and resolved", bug_flow.start_bug_flow_rates
    ),
    "transitions": _make_consumer_command(
        "count task status changes", transitions.start_status_transitions
    ),
    "live-health": _make_consumer_command(
        "keep project health current", live_health.start_live_health
    ),
    "triage": _make_consumer_command(
        "predict the severity of arriving bugs",
        triage.start_bug_triage,
        required="models",
    ),
    "task-changes": Command(
        "keep the task table current",
        _stream_task_changes,
        "source requests store",
        "interval",
    ),
    "fold-task-changes": Command(
        "merge pending changes into the task table",
        task_changes.fold_task_changes,
        "store",
    ),
    "query": Command(
        "show or store a ready-made query", _run_query, "query source", "store"
    ),
}


def parse(argv: Sequence[str] | None) -> tuple[str, dict]:
    """Parse ``argv`` into the job name and its keyword arguments."""
    parser = ArgumentParser(
        prog="sprintlake", description="Analytics jobs for software-delivery data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    options = _options()
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.summary,
            argument_default=SUPPRESS,
            formatter_class=RawTextHelpFormatter,
        )
        required = command.required.split()
        source_options = ("table_names", "connections") if "source" in required else ()
        for option in (*required, *source_options, *command.optional.split()):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=option in required,
                **options[option],
            )
    arguments = vars(parser.parse_args(argv))
    return arguments.pop("job"), arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report."""
    job, arguments = parse(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sprintlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"sprintlake {job}")
    if source_options := {
        name: arguments.pop(name)
        for name in ("table_names", "connections")
        if name in arguments
    }:
        arguments["source"] = _open_source(spark, arguments["source"], **source_options)
    report = COMMANDS[job].run(spark, **arguments)
    if isinstance(report, DataFrame):
        report.show(truncate=60)
    elif report is not None:
        print(json.dumps(report))
