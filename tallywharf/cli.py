"""Run the library's jobs from a shell or a scheduler."""

import argparse
import dataclasses
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywharf.plans import (
    boundaries,
    csv_loads,
    json_loads,
    stage_reports,
    table_loads,
)
from tallywharf.plans.tiered_loads import SIZE_THRESHOLD, TieredLoader
from tallywharf.session import build_session
from tallywharf.sources.csv_files import CsvFeed, CsvFormat
from tallywharf.sources.stage import Stage
from tallywharf.sources.table import Table, create_table_as
from tallywharf.streaming import arrivals

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    result = options.command(spark, options)
    if options.save:
        result = create_table_as(result, Table(spark, options.save))
    result.show(options.show, truncate=80)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on the warehouse tables."""
    return pkgutil.resolve_name(f"tallywharf.{options.job}")(spark, options.data_dir)


def _list_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a stage's files with their sizes."""
    return stage_reports.list_stage(_build_stage(spark, options))


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first fields of a few records."""
    return stage_reports.preview(
        _build_stage(spark, options),
        options.show,
        options.width,
        _build_csv_format(options),
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count a stage's lines by folder and number of fields."""
    return stage_reports.profile_lines(_build_stage(spark, options))


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List every error that a CSV load would encounter."""
    return csv_loads.validate_files(_build_csv_feed(spark, options))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite a table with the error-free CSV files and report the errors."""
    return csv_loads.ingest_files(
        _build_csv_feed(spark, options), Table(spark, options.target)
    ).errors


def _append(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append valid CSV records to a table and quarantine invalid ones."""
    return csv_loads.append_files(
        _build_csv_feed(spark, options), Table(spark, options.target), options.label
    )


def _load_by_tier(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append each CSV file once, in two tiers by size."""
    return TieredLoader(
        _build_csv_feed(spark, options), Table(spark, options.target), options.threshold
    ).run()


def _stream_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append CSV files as they land."""
    return arrivals.load_new_files(
        _build_csv_feed(spark, options), Table(spark, options.target), options.interval
    )


def _load_json(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite a table with documents from JSON files."""
    return json_loads.load_raw_documents(
        _build_stage(spark, options), Table(spark, options.target), options.lines
    )


def _load_parquet(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append Parquet datasets by column name, creating the table from their schema if it doesn't exist."""
    target = Table(spark, options.target)
    if not target.exists():
        table_loads.create_from_template(options.paths, target)
    return table_loads.copy_by_name(options.paths, target)


def _count_overlaps(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the constituencies in each region from two CSV files of boundary points."""
    return boundaries.count_overlaps(
        spark, options.regions, options.constituencies, options.target
    ).counts


def _build_stage(spark: SparkSession, options: argparse.Namespace) -> Stage:
    return Stage(
        spark, options.root, options.folder, options.pattern, options.decompress
    )


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(CsvFormat)
        }
    )


def _build_csv_feed(spark: SparkSession, options: argparse.Namespace) -> CsvFeed:
    return CsvFeed(
        _build_stage(spark, options), options.schema, _build_csv_format(options)
    )


def _build_parser() -> argparse.ArgumentParser:
    output, stage, csv, schema, target = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    output.add_argument(
        "--save", metavar="TABLE", help="also store the whole result in this table"
    )
    stage.add_argument("root", help="the stage; file names are relative to it")
    stage.add_argument("--folder", default="", help="take only this sub-folder")
    stage.add_argument(
        "--pattern",
        help="take only the files whose relative path matches this regular expression",
    )
    stage.add_argument(
        "--decompress",
        action="store_true",
        help="unpack files named like *.gz, *.bz2 or *.zst",
    )
    csv.add_argument(
        "--header", action="store_true", help="skip each file's first line"
    )
    csv.add_argument(
        "--quoted", action="store_true", help="fields may be enclosed in double quotes"
    )
    csv.add_argument("--delimiter", default=",")
    csv.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )
    csv.add_argument(
        "--empty-text",
        action="store_true",
        help="a quoted empty field is empty text, not null",
    )
    csv.add_argument(
        "--fractional-seconds",
        action="store_true",
        help="times may have up to six decimals",
    )
    schema.add_argument(
        "--schema", required=True, help="the columns, such as 'id bigint, name string'"
    )
    target.add_argument("--target", required=True, help="the folder to write to")

    parser = argparse.ArgumentParser(prog="tallywharf", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, parents=[*parents, output]
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", help="such as plans.audit.audit_tagged_access")
    run_parser.add_argument("data_dir", help="the folder of the warehouse tables")
    add_command("list", _list_files, stage)
    add_command("preview", _preview, stage, csv).add_argument(
        "--width", type=int, default=3, help="how many fields"
    )
    add_command("profile", _profile, stage)
    add_command("validate", _validate, stage, csv, schema)
    load_parents = (stage, csv, schema, target)
    add_command("ingest", _ingest, *load_parents)
    add_command("append", _append, *load_parents).add_argument(
        "--label", help="names the load, so that a retry appends nothing twice"
    )
    add_command("load-by-tier", _load_by_tier, *load_parents).add_argument(
        "--threshold", type=int, default=SIZE_THRESHOLD
    )
    add_command("follow", _stream_csv, *load_parents).add_argument(
        "--interval", help="keep running, with a batch every such interval"
    )
    add_command("load-json", _load_json, stage, target).add_argument(
        "--lines", action="store_true", help="a document per line"
    )
    add_command("load-parquet", _load_parquet, target).add_argument("paths", nargs="+")
    overlaps_parser = add_command("count-overlaps", _count_overlaps, target)
    overlaps_parser.add_argument("regions")
    overlaps_parser.add_argument("constituencies")
    return parser
