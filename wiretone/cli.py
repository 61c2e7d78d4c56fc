"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from wiretone.jobs import questions, searches
from wiretone.jobs.adhoc import DEFAULT_ROW_CAP, query_tables
from wiretone.jobs.alerts import AlertFeed
from wiretone.jobs.audio_index import Corpus
from wiretone.jobs.backfill import backfill
from wiretone.jobs.compaction import compact_stats
from wiretone.jobs.keyword_index import KeywordIndex
from wiretone.jobs.repair import repair_history, repair_report
from wiretone.jobs.transcription import Transcripts
from wiretone.operators.anomalies import HighTraffic
from wiretone.operators.causes import anomaly_causes
from wiretone.operators.reports import dashboard
from wiretone.session import build_session
from wiretone.sources.audio_files import open_upload_folder, read_files_as_uploads
from wiretone.sources.datasets import (
    TrafficTables,
    database_traffic_tables,
    load_table,
    load_traffic,
    traffic_tables,
)
from wiretone.sources.files import Folder
from wiretone.sources.registry import read_registry
from wiretone.sources.tables import FileTable
from wiretone.sources.topics import MessageFolder, open_topic
from wiretone.streaming.anomalies import Cutover
from wiretone.streaming.archive import read_archive
from wiretone.streaming.monitor import (
    CLOCK_SKEW_SECONDS,
    monitor_mac_traffic,
    monitor_traffic,
)
from wiretone.streaming.publisher import publish_captures
from wiretone.streaming.revisions import AlertLog, stream_anomaly_revisions
from wiretone.streaming.runs import SAVE_INTERVAL_SECONDS, Mode, StreamRun
from wiretone.streaming.totals import get_json_sinks, stream_running_totals

Arguments = argparse.Namespace

_MODEL_OPTION = {"type": resolve_name, "metavar": "MODULE:FUNCTION"}
OPTIONS = {
    "--data": {"required": True, "help": "the data folder that holds the tables"},
    "--topic": {
        "required": True,
        "type": open_topic,
        "help": "kafka://SERVERS/NAME, parquet:FOLDER or FOLDER",
    },
    "--checkpoint": {"required": True, "help": "where the job saves its progress"},
    "--mode": {
        "type": Mode,
        "choices": list(Mode),
        "default": Mode.FOLLOW,
        "help": "how long the job runs",
    },
    "--interval": {
        "type": float,
        "default": SAVE_INTERVAL_SECONDS,
        "help": "seconds within which results follow",
    },
    "--starting": {
        "choices": ["earliest", "latest"],
        "default": "latest",
        "help": "where a new checkpoint starts",
    },
    "--registry": {
        "required": True,
        "help": "the device registry: a JSON file, or a folder of them",
    },
    "--archive": {"required": True, "help": "the Parquet folder of decoded packets"},
    "--jdbc-url": {
        "help": "write the traffic tables to this database instead of the data folder"
    },
    "--batch-bytes": {
        "type": int,
        "help": "the most input that a micro-batch takes, by default 64 MB per core",
    },
    "--skew": {
        "type": int,
        "default": CLOCK_SKEW_SECONDS,
        "help": "seconds that a window waits before it is stored",
    },
    "--take-over-at": {
        "type": datetime.fromisoformat,
        "help": "start here, with the stored statistics as baselines",
    },
    "--ttl": {
        "type": int,
        "help": "seconds after which an idle connection is forgotten, by default never",
    },
    "--packets": {
        "required": True,
        "help": "the folder to which Parquet files of packets are added",
    },
    "--logs": {"required": True, "help": "the folder of sniffer logs"},
    "--exclude-host": {
        "action": "append",
        "default": [],
        "metavar": "IP",
        "help": "may be given several times",
    },
    "--min-score": {
        "type": float,
        "default": HighTraffic.min_score,
        "help": "the z-score above which to alert",
    },
    "--cut": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an ISO time, by default in UTC",
    },
    "--target": {
        "required": True,
        "help": "the folder that the job fills; its earlier rows are replaced",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "an ISO time, by default now"},
    "--hours": {"type": float, "default": 24, "help": "how far to look back"},
    "--row-cap": {
        "type": int,
        "default": DEFAULT_ROW_CAP,
        "help": "the most rows; a LIMIT lifts it only in answer",
    },
    "--reviewed": {
        "help": "a Parquet table of the sql_text that a person has approved"
    },
    "--uploads": {
        "required": True,
        "help": "an upload folder, or any folder of audio files",
    },
    "--speech-model": {
        "required": True,
        "help": "loads the model that transcribes clips",
        **_MODEL_OPTION,
    },
    "--text-model": {
        "required": True,
        "help": "loads the model that encodes transcripts",
        **_MODEL_OPTION,
    },
    "--query-model": {
        "help": "loads the model that encoded the corpus; needed to search by words",
        **_MODEL_OPTION,
    },
    "--language-model": {
        "required": True,
        "help": "loads the model that writes SQL",
        **_MODEL_OPTION,
    },
    "--decoder": {"help": "a decoder for formats other than PCM WAVE", **_MODEL_OPTION},
    "--corpus": {
        "help": "search the target of a reindex instead of the data folder's corpus"
    },
    "--by": {
        "choices": ["vectors", "words", "samples", "words-and-samples", "keywords"],
        "default": "vectors",
        "help": "which parts of the requests to search by; keywords are looked up in the index of index-keywords",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "statement": {"help": "a trusted SELECT"},
    "name": {
        "help": "a function of wiretone.queries, such as reports.top_destinations"
    },
}
RUN_OPTIONS = ("--checkpoint", "--mode", "--interval", "--batch-bytes")
STREAM_OPTIONS = ("--topic", *RUN_OPTIONS)
MONITOR_OPTIONS = (
    *STREAM_OPTIONS,
    "--starting",
    "--archive",
    "--data",
    "--jdbc-url",
    "--skew",
    "--take-over-at",
    "--ttl",
)


def _build_stream_run(spark: SparkSession, args: Arguments) -> StreamRun:
    return StreamRun(spark, args.checkpoint, args.mode, args.interval, args.batch_bytes)


def _get_monitor_tables(spark: SparkSession, args: Arguments) -> TrafficTables:
    return (
        database_traffic_tables({"url": args.jdbc_url})
        if args.jdbc_url
        else traffic_tables(spark, args.data)
    )


def _get_monitor_options(spark: SparkSession, args: Arguments) -> dict[str, object]:
    cutover = args.take_over_at and Cutover(
        load_table(spark, args.data, "subscriber_stats"), args.take_over_at
    )
    return {
        "starting": cutover or args.starting,
        "skew_seconds": args.skew,
        "ttl_seconds": args.ttl,
    }


def _read_uploads(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    if Folder(spark, args.uploads).exists("manifest"):
        return open_upload_folder(spark, args.uploads)
    return (files := read_files_as_uploads(spark, args.uploads)), files


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish sniffer logs as packet messages."""
    if isinstance(args.topic, MessageFolder):
        raise SystemExit(
            "Messages can be published to Kafka or to a folder of lines, but not to Parquet"
        )
    reverse_dns = load_table(spark, args.data, "reverse_dns")
    publish_captures(
        _build_stream_run(spark, args),
        args.logs,
        args.topic,
        reverse_dns,
        args.exclude_host,
    )


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the three traffic tables and an alert feed."""
    tables = _get_monitor_tables(spark, args)
    alerts = AlertFeed(spark, f"{args.data}/alerts")
    options = _get_monitor_options(spark, args)
    monitor_traffic(
        _build_stream_run(spark, args),
        args.topic,
        args.registry,
        args.archive,
        tables,
        alerts,
        **options,
    )


def _mac_monitor(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the three traffic tables, keyed by MAC address."""
    options = {"min_score": args.min_score, **_get_monitor_options(spark, args)}
    monitor_mac_traffic(
        _build_stream_run(spark, args),
        args.topic,
        args.archive,
        _get_monitor_tables(spark, args),
        **options,
    )


def _revise_alerts(spark: SparkSession, args: Arguments) -> None:
    """Emit alerts at the end of each minute of capture time, and revise them as late packets arrive."""
    alert_log = AlertLog(spark, f"{args.data}/alert_changes")
    subscribers = read_registry(spark, args.registry)
    stream_anomaly_revisions(
        _build_stream_run(spark, args),
        args.packets,
        subscribers,
        alert_log,
        ttl_seconds=args.ttl,
    )


def _show_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show what has become of each alert of revise-alerts."""
    return AlertLog(spark, f"{args.data}/alert_changes").verdicts(args.as_of)


def _explain_anomalies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Break down the traffic spikes and drops in an archive by device, direction and protocol."""
    return anomaly_causes(
        read_archive(spark, args.archive), read_registry(spark, args.registry)
    )


def _stream_running_totals(spark: SparkSession, args: Arguments) -> None:
    """Stream running totals from the topic to two JSON sinks."""
    sinks = get_json_sinks(spark, f"{args.data}/running_totals")
    stream_running_totals(
        _build_stream_run(spark, args), args.topic, args.registry, *sinks
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute the traffic tables after a cutoff from archived packets."""
    archive = read_archive(spark, args.archive)
    subscribers = read_registry(spark, args.registry)
    backfill(archive, subscribers, traffic_tables(spark, args.data), args.cut)


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate the traffic tables into a target, writing duplicates caused by restarts to its removed/ folder."""
    repaired = traffic_tables(spark, args.target)
    removed = traffic_tables(spark, f"{args.target}/removed")
    repair_history(load_traffic(spark, args.data), repaired, removed)
    return repair_report(repaired, removed)


def _get_monitor_output_tables(spark: SparkSession, args: Arguments) -> list[FileTable]:
    return [
        *traffic_tables(spark, args.data),
        AlertFeed(spark, f"{args.data}/alerts").lines,
    ]


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Roll up subscriber statistics before a cutoff by hour, and compact the tables' small files and corrections."""
    compact_stats(spark, args.data, args.cut)
    for table in _get_monitor_output_tables(spark, args):
        table.consolidate()


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the traffic table folders superseded by rewrites, in the order they should be deleted."""
    for table in _get_monitor_output_tables(spark, args):
        for folder in table.superseded():
            print(folder)


def _show_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the top subscribers, top destinations and anomaly severities."""
    stats, anomalies = (
        load_table(spark, args.data, name)
        for name in ("subscriber_stats", "traffic_anomalies")
    )
    return dashboard(stats, anomalies, args.hours, args.as_of)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SELECT over the traffic tables."""
    return query_tables(spark, args.statement, args.data, args.row_cap)


def _index_audio(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add uploaded clips to the corpus, and count its indexing outcomes by status."""
    corpus, (uploads, contents) = Corpus(spark, args.data), _read_uploads(spark, args)
    corpus.index(uploads, args.speech_model, args.text_model, args.decoder, contents)
    return corpus.outcomes().groupBy("status").count()


def _transcribe(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store timestamped transcripts of uploaded clips, and list the uploads that could not be transcribed."""
    transcripts, (uploads, contents) = Transcripts(spark, args.data), _read_uploads(
        spark, args
    )
    transcripts.add(uploads, args.speech_model, args.decoder, contents)
    return transcripts.errors()


def _reindex(spark: SparkSession, args: Arguments) -> None:
    """Write the corpus to a target with text embeddings from another model."""
    searches.reindex(
        load_table(spark, args.data, "audio_corpus"), args.target, args.text_model
    )


def _get_keyword_index(spark: SparkSession, args: Arguments) -> KeywordIndex:
    return KeywordIndex(spark, f"{args.data}/keyword_index")


def _index_keywords(spark: SparkSession, args: Arguments) -> None:
    """Build the full-text index of the corpus's transcripts."""
    _get_keyword_index(spark, args).build(load_table(spark, args.data, "audio_corpus"))


def _add_keywords(spark: SparkSession, args: Arguments) -> None:
    """Add unindexed clips to the full-text index."""
    _get_keyword_index(spark, args).add(load_table(spark, args.data, "audio_corpus"))


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the search requests. Requests that yield no valid vector are written to search_errors."""
    requests = load_table(spark, args.data, "search_requests")
    if args.by == "keywords":
        return _get_keyword_index(spark, args).search(requests)
    reindexed = args.corpus and searches.read_reindexed(spark, args.corpus)
    corpus = reindexed or load_table(spark, args.data, "audio_corpus")
    errors = FileTable(
        spark, f"{args.data}/search_errors", searches.REQUEST_ERRORS_SCHEMA
    )
    if "words" in args.by and not args.query_model:
        raise SystemExit("Searching by words needs --query-model")
    if args.by == "words":
        return searches.search_by_words(requests, corpus, errors, args.query_model)
    if args.by == "samples":
        return searches.search_by_samples(requests, corpus, errors, args.decoder)
    if args.by == "words-and-samples":
        return searches.search_by_text_and_samples(
            requests, corpus, errors, args.query_model, args.decoder
        )
    return searches.search_by_vectors(requests, corpus, errors)


def _route_questions(spark: SparkSession, args: Arguments) -> None:
    """Route the logged questions to accepted_statements or refused_questions."""
    accepted = FileTable(
        spark, f"{args.data}/accepted_statements", questions.ACCEPTED_STATEMENTS_SCHEMA
    )
    refused = FileTable(
        spark, f"{args.data}/refused_questions", questions.REFUSED_QUESTIONS_SCHEMA
    )
    questions.route_questions(
        load_table(spark, args.data, "sql_questions"), accepted, refused
    )


def _answer_questions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer the logged questions from the traffic tables."""
    sql_questions = load_table(spark, args.data, "sql_questions")
    tables = load_traffic(spark, args.data)
    as_of = args.as_of or datetime.now(UTC)
    reviewed = args.reviewed and spark.read.parquet(args.reviewed)
    return questions.answer_questions(
        sql_questions, tables, args.language_model, as_of, args.row_cap, reviewed
    )


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return resolve_name(f"wiretone.queries.{args.name}")(spark, args.data)


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame | None], Sequence[str]]
] = {
    "publish": (_publish, (*STREAM_OPTIONS, "--logs", "--data", "--exclude-host")),
    "monitor": (_monitor, (*MONITOR_OPTIONS, "--registry")),
    "mac-monitor": (_mac_monitor, (*MONITOR_OPTIONS, "--min-score")),
    "revise-alerts": (
        _revise_alerts,
        (*RUN_OPTIONS, "--packets", "--registry", "--data", "--ttl"),
    ),
    "alerts": (_show_alerts, ("--data", "--as-of", "--output")),
    "causes": (_explain_anomalies, ("--archive", "--registry", "--output")),
    "running-totals": (
        _stream_running_totals,
        (*STREAM_OPTIONS, "--registry", "--data"),
    ),
    "backfill": (_backfill, ("--archive", "--registry", "--data", "--cut")),
    "repair": (_repair, ("--data", "--target", "--output")),
    "compact": (_compact, ("--data", "--cut")),
    "superseded": (_list_superseded, ("--data",)),
    "dashboard": (_show_dashboard, ("--data", "--hours", "--as-of", "--output")),
    "sql": (_run_sql, ("statement", "--data", "--row-cap", "--output")),
    "index-audio": (
        _index_audio,
        (
            "--uploads",
            "--data",
            "--speech-model",
            "--text-model",
            "--decoder",
            "--output",
        ),
    ),
    "transcribe": (
        _transcribe,
        ("--uploads", "--data", "--speech-model", "--decoder", "--output"),
    ),
    "reindex": (_reindex, ("--data", "--target", "--text-model")),
    "index-keywords": (_index_keywords, ("--data",)),
    "add-keywords": (_add_keywords, ("--data",)),
    "search": (
        _search,
        ("--data", "--corpus", "--by", "--query-model", "--decoder", "--output"),
    ),
    "sort-questions": (_route_questions, ("--data",)),
    "answer": (
        _answer_questions,
        (
            "--data",
            "--language-model",
            "--as-of",
            "--row-cap",
            "--reviewed",
            "--output",
        ),
    ),
    "query": (_run_query, ("name", "--data", "--output")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job, and show or write its result if it has one."""
    parser = argparse.ArgumentParser(
        prog="wiretone", description="Network traffic analytics and audio search."
    )
    subcommands = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wiretone").setLevel(logging.INFO)
    job, _ = COMMANDS[args.command]
    result = job(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(DEFAULT_ROW_CAP, truncate=60)
