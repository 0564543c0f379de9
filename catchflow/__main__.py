"""Command-line runner.

    python -m catchflow run JOB FOLDER [--out PATH] [--format parquet|csv] [--show N] [--publish PATH]
    python -m catchflow import-files KIND PATH FOLDER
    python -m catchflow publish-folder RAW OUT
    python -m catchflow merge-archives FOLDER --table PATH
    python -m catchflow stream {notes,note-files,reports} --incoming PATH --table PATH --checkpoint PATH [--once]

``run`` executes one job of :mod:`catchflow.jobs` over the landing tables in
FOLDER and writes its result (or shows its first rows); jobs that publish
files do so at ``--publish``. ``import-files`` reads raw note files, archives
or reports below PATH into their landing table in FOLDER. ``publish-folder``
turns the exports and reports below RAW into monthly tables in OUT. ``merge-archives``
merges the archives of FOLDER not yet taken into the upsert table at
``--table``. ``stream`` starts a streaming job over table rows arriving as
Parquet files in ``--incoming``; with ``--once`` it processes what is there
and stops.
"""

from __future__ import annotations

import argparse
import inspect as pyinspect

from pyspark.sql import SparkSession

from catchflow import jobs
from catchflow.plans.merge import merge_new_archives
from catchflow.plans.publish import publish_folder
from catchflow.sinks.files import write_csv, write_parquet
from catchflow.sources.files import FILE_TABLES, read_files
from catchflow.sources.tables import read_table

JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if pyinspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
)
STREAM_TABLES = {"notes": "landing_notes", "note-files": "note_files", "reports": "landing_reports"}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m catchflow", description="Run catchflow jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of landing tables")
    run.add_argument("job", choices=JOB_NAMES)
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--publish", help="where a publishing job writes; earlier output there is replaced")
    load = sub.add_parser("import-files", help="read raw files into a landing table")
    load.add_argument("kind", choices=sorted(FILE_TABLES))
    load.add_argument("path")
    load.add_argument("folder")
    publish = sub.add_parser("publish-folder", help="publish monthly tables from a folder of raw exports and reports")
    publish.add_argument("raw")
    publish.add_argument("out")
    merge = sub.add_parser("merge-archives", help="merge new archives into an upsert table")
    merge.add_argument("folder")
    merge.add_argument("--table", required=True)
    stream = sub.add_parser("stream", help="start a streaming job")
    stream.add_argument("kind", choices=sorted(STREAM_TABLES))
    stream.add_argument("--incoming", required=True, help="folder where table rows arrive as Parquet files")
    stream.add_argument("--schema-from", help="folder of landing tables to take the row schema from")
    stream.add_argument("--table", required=True, help="output table")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    return parser


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from catchflow.streaming.monthly import landing_lines_totals, note_file_totals, start_upsert_stream
    from catchflow.streaming.reports import start_reports_stream

    table_name = STREAM_TABLES[args.kind]
    schema = (read_table(spark, args.schema_from, table_name) if args.schema_from else spark.read.parquet(args.incoming)).schema
    rows = spark.readStream.schema(schema).parquet(args.incoming)
    if args.kind == "reports":
        query = start_reports_stream(rows, args.table, args.checkpoint, available_now=args.once)
    else:
        totals = landing_lines_totals(rows) if args.kind == "notes" else note_file_totals(rows)
        query = start_upsert_stream(totals, args.table, args.checkpoint, available_now=args.once)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"catchflow {args.command}").getOrCreate()
    if args.command == "run":
        job = getattr(jobs, args.job)
        if args.publish and "out" not in pyinspect.signature(job).parameters:
            raise SystemExit(f"{args.job} publishes nothing; use --out")
        result = job(spark, args.folder, **({"out": args.publish} if args.publish else {}))
        if args.out is None:
            result.show(args.show, truncate=False)
        elif args.format == "csv":
            write_csv(result, args.out)
        else:
            write_parquet(result, args.out)
    elif args.command == "import-files":
        write_parquet(read_files(spark, args.path, args.kind), f"{args.folder.rstrip('/')}/{args.kind}.parquet")
    elif args.command == "publish-folder":
        publish_folder(spark, args.raw, args.out).groupBy("output").count().orderBy("output").show(1000, truncate=False)
    elif args.command == "merge-archives":
        version = merge_new_archives(spark, read_table(spark, args.folder, "landing_archives"), args.table)
        print(f"merged table at part {version}")
    else:
        _stream(spark, args)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
