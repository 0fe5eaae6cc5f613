"""CLI entry point. Run `python -m pricecast --help`, or pass this file to `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricecast.jobs import index_upkeep
from pricecast.jobs.forecasting import (
    extend_history,
    extend_with_stored_model,
    publish_symbol_forecasts,
)
from pricecast.jobs.repair import ArchiveRepair
from pricecast.plans.catalog import get_named_queries
from pricecast.sources.datasets import read_table
from pricecast.sources.landing import CsvFormat
from pricecast.sources.outputs import OutputSink
from pricecast.sources.topics import (
    PREDICTION_TOPIC,
    ParquetTopicStore,
    KafkaTopicStore,
    TopicStore,
)
from pricecast.streaming.predictions import (
    DocumentIndexJob,
    PredictionIndexJob,
    monitor,
    filter_topic_partitions,
)

SESSION_SETTINGS = {
    # Lets Spark clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets map tasks keep only the latest rows of each series before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pricecast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("pricecast")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    if args.command == "query":
        _write_or_show(
            get_named_queries()[args.name](spark, args.data_dir), args.output
        )
    elif args.command == "publish":
        publish_symbol_forecasts(
            topics=_create_topics(args),
            topic=args.topic,
            **_build_job_kwargs(spark, args),
        )
    elif args.command == "extend":
        extended = _run_extend_job(spark, args)
        if args.output or args.models:
            _write_or_show(extended, args.output)
    elif args.command == "repair":
        archive, trades = (
            read_table(spark, args.data_dir, n) for n in ("candles", "trades")
        )
        ArchiveRepair(spark, args.folder).run(archive, trades).groupBy(
            "action"
        ).count().show()
    elif args.command == "index":
        records = _filter_assigned_partitions(
            _create_topics(args).subscribe(spark, args.topic), args
        )
        _create_index_job(spark, args).start(
            records, every=args.every
        ).awaitTermination()
    elif args.command == "audit":
        records = _filter_assigned_partitions(
            _create_topics(args).read(spark, args.topic), args
        )
        reconciliation = index_upkeep.audit(
            _create_index_job(spark, args).index, records
        )
        _write_or_show(
            reconciliation.faults() if args.records else reconciliation.report(),
            args.output,
        )
    elif args.command == "backfill":
        records = _filter_assigned_partitions(
            _create_topics(args).read(spark, args.topic), args
        )
        index_upkeep.backfill(_create_index_job(spark, args), records)
    elif args.command == "compact":
        index_upkeep.compact(
            _create_index_job(spark, args).index, args.into, args.file_bytes
        )
    else:
        records = _create_topics(args).subscribe(spark, args.topic)
        monitor(records, args.folder, every=args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricecast", description="Price forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")
    query = subparsers.add_parser("query", help="run a named query on a data folder")
    publish = subparsers.add_parser(
        "publish", help="train on candle files, and publish forecasts"
    )
    extend = subparsers.add_parser(
        "extend", help="train on candle files, and extend their history"
    )
    repair = subparsers.add_parser(
        "repair", help="mend the candle archive from the trade feed"
    )
    index = subparsers.add_parser(
        "index", help="consume a topic into the table price_data"
    )
    audit = subparsers.add_parser(
        "audit", help="count the records that an index lacks or repeats"
    )
    backfill = subparsers.add_parser(
        "backfill", help="add the records that an index lacks"
    )
    compact = subparsers.add_parser(
        "compact", help="copy an index into large files, without repeats"
    )
    monitor_parser = subparsers.add_parser("monitor", help="print a topic's payloads")

    query.add_argument("name", choices=get_named_queries(), metavar="name")
    for command in (query, repair):
        command.add_argument("data_dir", help="folder that holds the input tables")
    repair.add_argument(
        "folder", help="where the repaired archive and its quarantine are kept"
    )
    for command in (query, extend, audit):
        command.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
    for command, steps in ((publish, 20), (extend, 4)):
        command.add_argument(
            "input", help="CSV file or folder; a file's folder names its symbol"
        )
        command.add_argument(
            "--steps", type=int, default=steps, help="how many steps to forecast"
        )
        command.add_argument(
            "--interval", type=int, default=60, help="seconds between steps"
        )
        command.add_argument(
            "--stride", type=int, help="seconds between steps after the first"
        )
        command.add_argument(
            "--by-header", action="store_true", help="read columns by their names"
        )
        command.add_argument(
            "--id-field", help="with --by-header, a column that orders equal times"
        )
        command.add_argument(
            "--no-quotes", action="store_true", help="take quotes for damage"
        )
    extend.add_argument(
        "--models", help="Parquet table of tree nodes to use in place of training"
    )
    extend.add_argument(
        "--model-name", default="deep", help="which of those models to use"
    )
    audit.add_argument("--records", action="store_true", help="list each faulty record")
    compact.add_argument("--into", required=True, help="folder of the compacted index")
    compact.add_argument(
        "--file-bytes",
        type=int,
        default=index_upkeep.TARGET_FILE_BYTES,
        help="file size",
    )
    for command in (index, audit, backfill):
        command.add_argument(
            "--partitions",
            type=_parse_partition_spec,
            help="a share of the topic, such as 0,2/3",
        )
    for command in (index, audit, backfill, compact):
        command.add_argument(
            "--whole-documents", action="store_true", help="keep undeclared fields"
        )
        for name, default in (("--index", "parquet"), ("--debug", "json")):
            command.add_argument(
                name,
                nargs="+",
                default=[default],
                help="a format, then key=value options",
            )
    for command in (index, audit, backfill, compact, monitor_parser):
        command.add_argument(
            "folder", help="where the job keeps its checkpoint and tables"
        )
    for command in (index, monitor_parser):
        command.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    for command in (publish, index, audit, backfill, monitor_parser):
        backend_group = command.add_mutually_exclusive_group(required=True)
        backend_group.add_argument(
            "--kafka", help="bootstrap servers of a Kafka cluster"
        )
        backend_group.add_argument(
            "--topic-folder", help="folder that stands in for Kafka"
        )
        command.add_argument("--topic", default=PREDICTION_TOPIC)
    return parser


def _build_job_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    csv_format = CsvFormat(args.by_header, not args.no_quotes, args.id_field)
    horizon = {name: getattr(args, name) for name in ("steps", "interval", "stride")}
    return {
        "lines": csv_format.read(spark, args.input),
        "csv_format": csv_format,
        **horizon,
    }


def _run_extend_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_kwargs = _build_job_kwargs(spark, args)
    if args.models is None:
        return extend_history(**job_kwargs)
    nodes = spark.read.parquet(args.models)
    return extend_with_stored_model(
        stored_nodes=nodes, model_name=args.model_name, **job_kwargs
    )


def _create_index_job(
    spark: SparkSession, args: argparse.Namespace
) -> PredictionIndexJob:
    job_cls = DocumentIndexJob if args.whole_documents else PredictionIndexJob
    return job_cls(
        spark,
        args.folder,
        _parse_output_spec(args.index),
        _parse_output_spec(args.debug),
    )


def _filter_assigned_partitions(
    records: DataFrame, args: argparse.Namespace
) -> DataFrame:
    return (
        filter_topic_partitions(records, *args.partitions)
        if args.partitions
        else records
    )


def _parse_partition_spec(text: str) -> tuple[list[int], int]:
    remainders, modulus = text.split("/")
    return [int(remainder) for remainder in remainders.split(",")], int(modulus)


def _parse_output_spec(spec: Sequence[str]) -> OutputSink:
    return OutputSink(spec[0], dict(option.split("=", 1) for option in spec[1:]))


def _create_topics(args: argparse.Namespace) -> TopicStore:
    return (
        KafkaTopicStore(args.kafka)
        if args.kafka
        else ParquetTopicStore(args.topic_folder)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


if __name__ == "__main__":
    main()
