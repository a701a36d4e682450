"""Command-line interface: ``python -m chronatlas COMMAND``. Uses standard Spark configuration."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chronatlas.jobs.combine import combine_levels, country_files
from chronatlas.jobs.extract import Extract
from chronatlas.jobs.publish import list_bucket, publish_folder
from chronatlas.jobs.release import release
from chronatlas.jobs.shrink import MAX_FILE_BYTES, STYLES, shrink_oversize_files
from chronatlas.operators.catalog import BASE_URL
from chronatlas.operators.publishing import ENVIRONMENTS
from chronatlas.schemas import BUCKET_OBJECTS, REGION_VERSIONS
from chronatlas.session import build_session
from chronatlas.sources import database
from chronatlas.sources.tables import read_parquet
from chronatlas.storage import resolve_folder

_PATH_ARGUMENTS = ("table", "folder", "log", "bucket")
_ARGUMENTS = {
    "url": {"help": "JDBC URL of the database"},
    "view": {"help": "name of the region view"},
    "table": {"help": "where the new Parquet table goes"},
    "source": {"help": "Parquet table of region versions"},
    "folder": {"help": "the export folder"},
    "log": {"help": "folder for reports and progress, outside the export folder"},
    "environment": {"choices": ENVIRONMENTS},
    "bucket": {"help": "root of the environment's bucket"},
    "--objects": {
        "help": "Parquet inventory of the buckets; by default the bucket is listed"
    },
    "--country-codes": {
        "nargs": "+",
        "help": "write only the endpoints of these codes",
    },
    "--base-url": {"default": BASE_URL, "help": "the export folder's public address"},
    "--max-bytes": {
        "type": int,
        "default": MAX_FILE_BYTES,
        "help": "size limit of a file",
    },
    "--style": {
        "choices": STYLES,
        "default": "standard",
        "help": "how files are simplified",
    },
    "--keep-going": {
        "action": "store_true",
        "help": "publish even if some levels failed",
    },
    "--columns": {
        "nargs": "+",
        "default": [],
        "help": "the view's own names, as STORED=OWN",
    },
    "--split-column": {
        "help": "the view's column by whose ranges the connections share it"
    },
    "--enter-snapshot": {
        "help": "SQL that makes a connection see one fixed state of the database"
    },
}


def _run_snapshot(spark: SparkSession, given: argparse.Namespace) -> bool:
    """Copy the region view out of its database."""
    view_df = database.read_view(
        spark,
        given.url,
        given.view,
        (
            {"sessionInitStatement": given.enter_snapshot}
            if given.enter_snapshot
            else None
        ),
        columns=dict(pair.split("=", 1) for pair in given.columns),
        split_column=given.split_column,
    )
    snapshot_df = database.snapshot(
        view_df, given.table, frozen=bool(given.enter_snapshot)
    )
    print(f"{snapshot_df.count()} versions")
    return True


def _run_extract(spark: SparkSession, given: argparse.Namespace) -> bool:
    """Write the catalog, the endpoint files and the combined files, or resume doing so."""
    source_df = read_parquet(spark, given.source, REGION_VERSIONS, spread=True)
    extract = Extract(
        source_df, given.folder, given.log, given.country_codes, given.base_url
    )
    print(f"{extract.run().count()} files, {extract.n_failed_levels} levels failed")
    return extract.n_failed_levels == 0


def _run_combine(spark: SparkSession, given: argparse.Namespace) -> bool:
    """Combine the country files into one file per level."""
    levels_df, _ = combine_levels(
        country_files(spark, given.folder), given.folder, given.log
    )
    return "failed" not in _count_outcomes(levels_df, "status")


def _run_simplify(spark: SparkSession, given: argparse.Namespace) -> bool:
    """Shrink the oversize feature files in place."""
    style = STYLES[given.style]
    files_df = shrink_oversize_files(
        spark, given.folder, given.log, given.max_bytes, **style
    )
    return "failed" not in _count_outcomes(files_df, "action")


def _run_publish(spark: SparkSession, given: argparse.Namespace) -> bool:
    """Copy the new and changed files to an environment."""
    result_df = publish_folder(
        given.folder,
        _list_bucket_objects(spark, given),
        given.environment,
        given.bucket,
    )
    _count_outcomes(result_df, "action")
    return True


def _run_release(spark: SparkSession, given: argparse.Namespace) -> bool:
    """Extract, simplify and publish."""
    source_df = read_parquet(spark, given.source, REGION_VERSIONS, spread=True)
    target = (_list_bucket_objects(spark, given), given.environment, given.bucket)
    options = (
        given.base_url,
        given.max_bytes,
        given.country_codes,
        given.style,
        given.keep_going,
    )
    result_df = release(source_df, given.folder, given.log, *target, *options)
    _count_outcomes(result_df, "action")
    return True


_COMMANDS = {
    "snapshot": (
        _run_snapshot,
        "url view table --columns --split-column --enter-snapshot",
    ),
    "extract": (_run_extract, "source folder log --country-codes --base-url"),
    "combine": (_run_combine, "folder log"),
    "simplify": (_run_simplify, "folder log --max-bytes --style"),
    "publish": (_run_publish, "folder environment bucket --objects"),
    "release": (
        _run_release,
        "source folder log environment bucket --objects --base-url --max-bytes --country-codes "
        "--style --keep-going",
    ),
}


def _list_bucket_objects(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.objects:
        return read_parquet(spark, given.objects, BUCKET_OBJECTS)
    return list_bucket(spark, given.bucket, given.environment)


def _count_outcomes(df: DataFrame, outcome_col: str) -> dict[str, int]:
    counts = dict(sorted(df.groupBy(outcome_col).count().collect()))
    print(
        ", ".join(f"{count} {name}" for name, count in counts.items())
        or "nothing to do"
    )
    return counts


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if any level or file failed; see the log for details."""
    parser = argparse.ArgumentParser(prog="chronatlas", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    spark = build_session(f"chronatlas {args.command}")
    for name in vars(args).keys() & _PATH_ARGUMENTS:
        setattr(args, name, resolve_folder(spark, getattr(args, name)))
    return 0 if args.run(spark, args) else 1
