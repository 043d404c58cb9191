"""Run a job or a query from the command line."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogrec.catalog import queries as catalog_queries
from catalogrec.catalog.rankings import RankingSettings
from catalogrec.catalog.tables import CatalogFolder, open_raw_catalog
from catalogrec.plans import queries as job_queries
from catalogrec.plans.catalog_load import load_catalog
from catalogrec.plans.catalog_update import run_catalog_update
from catalogrec.plans.full_refresh import JOBS, FullRefresh, stored_catalog
from catalogrec.plans.playlist_mining import run_playlist_mining
from catalogrec.plans.statistics import run_statistics
from catalogrec.plans.track_similarity import (
    SimilarityStages,
    look_up_similar,
    run_track_similarity,
)
from catalogrec.playlists import queries as playlist_queries
from catalogrec.playlists.mining import MiningSettings
from catalogrec.recommend import queries as recommend_queries
from catalogrec.schemas import EXPORT_LINE_SCHEMA
from catalogrec.session import build_session
from catalogrec.sound import queries as sound_queries
from catalogrec.sound.features import FeatureSettings
from catalogrec.sources.csv_exports import load_as_views
from catalogrec.storage.files import join_path
from catalogrec.storage.publish import Endpoint, publish
from catalogrec.streaming import queries as streaming_queries
from catalogrec.streaming.feeds import start_log_filter
from catalogrec.streaming.running import await_all

log = logging.getLogger(__name__)

QUERY_MODULES = (
    job_queries,
    catalog_queries,
    playlist_queries,
    sound_queries,
    recommend_queries,
    streaming_queries,
)
REFRESH_SETTINGS = (RankingSettings, MiningSettings, FeatureSettings)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name. Each runs on a folder of raw tables."""
    return {
        name: func
        for module in QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(build_session(f"catalogrec-{options.command}"), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV exports of a manifest; store the cleaned tables and the search documents."""
    search_endpoint = _parse_endpoint(options, "search")
    search_sink = None if search_endpoint == Endpoint() else search_endpoint
    load_catalog(spark, options.manifest, options.output, search_sink).show()


def _statistics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the eight popularity rankings of a loaded catalogue."""
    catalog = CatalogFolder(spark, options.catalog)
    run_statistics(
        catalog, options.output, _parse_settings(options, RankingSettings)
    ).show()


def _mine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the frequent track sets and association rules of a loaded catalogue."""
    run_playlist_mining(
        CatalogFolder(spark, options.catalog),
        options.output,
        _parse_settings(options, MiningSettings),
        with_sets=not options.skip_sets,
        with_rules=not options.skip_rules,
    )


def _similarity(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the learned distance between every two popular tracks of a loaded catalogue."""
    catalog = CatalogFolder(spark, options.catalog)
    settings = _parse_settings(options, FeatureSettings)
    run_track_similarity(catalog, options.output, settings)
    if options.for_lookup:
        distances_df = SimilarityStages(
            catalog, options.output, settings
        ).distances_by_origin
        log.info("%d distances can be looked up", distances_df.count())


def _similar(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the tracks most similar to some tracks, from what 'similarity --for-lookup' stored."""
    similar_df = look_up_similar(spark, options.stored, options.track_ids)
    similar_df.orderBy("rank", "ori_track_id").show(
        10 * len(options.track_ids), truncate=False
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all four batch jobs on a folder of raw tables, skipping what is up to date."""
    catalog = stored_catalog(open_raw_catalog(spark, options.tables), options.output)
    for name, row_count in (
        _build_full_refresh(catalog, options).run(options.until).items()
    ):
        log.info("%s: %d rows", name, row_count)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a table of export lines into a loaded catalogue, and update its results."""
    export_lines_df = spark.read.schema(EXPORT_LINE_SCHEMA).parquet(options.exports)
    refresh = _build_full_refresh(CatalogFolder(spark, options.catalog), options)
    run_catalog_update(refresh, export_lines_df).show(truncate=False)


def _build_full_refresh(
    catalog: CatalogFolder, options: argparse.Namespace
) -> FullRefresh:
    settings = (
        _parse_settings(options, settings_cls) for settings_cls in REFRESH_SETTINGS
    )
    return FullRefresh(catalog, options.output, *settings)


def _filter_log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forward the payloads of user-log lines, resuming the application's earlier run."""
    endpoints = (
        _parse_endpoint(options, name) for name in ("source", "sink", "rejects")
    )
    streams = start_log_filter(
        spark, *endpoints, options.application, options.positions, options.interval
    )
    await_all(*streams)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the result of a statement over the uncleaned CSV exports of a manifest."""
    load_as_views(spark, options.manifest)
    spark.sql(options.statement).show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one named query on a folder of raw tables, and show its first rows."""
    query = get_all_queries()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = query(
        spark, options.tables, **({"output": options.output} if accepts_output else {})
    )
    if options.output is not None:
        result_df = publish(
            result_df, join_path(options.output, "results"), options.name
        )
    result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catalogrec", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    _add_endpoint_args(add_command("load", _load, "manifest", "output"), "search")
    _add_settings_args(
        add_command("statistics", _statistics, "catalog", "output"), RankingSettings
    )
    _add_settings_args(
        add_command("update", _update, "exports", "catalog", "output"),
        *REFRESH_SETTINGS,
    )

    similarity_parser = add_command("similarity", _similarity, "catalog", "output")
    _add_settings_args(similarity_parser, FeatureSettings)
    similarity_parser.add_argument(
        "--for-lookup", action="store_true", help="also store them by track"
    )
    add_command("similar", _similar, "stored").add_argument(
        "track_ids", nargs="+", metavar="track_id"
    )

    mine_parser = add_command("mine", _mine, "catalog", "output")
    _add_settings_args(mine_parser, MiningSettings)
    mine_parser.add_argument("--skip-sets", action="store_true")
    mine_parser.add_argument("--skip-rules", action="store_true")

    refresh_parser = add_command("refresh", _refresh, "tables", "output")
    _add_settings_args(refresh_parser, *REFRESH_SETTINGS)
    refresh_parser.add_argument(
        "--until", choices=JOBS, default=JOBS[-1], help="the last job to run"
    )

    filter_log_parser = add_command(
        "filter-log", _filter_log, "application", "positions"
    )
    _add_endpoint_args(filter_log_parser, "source", "sink", "rejects")
    filter_log_parser.add_argument(
        "--interval", help="keep running, with this time between batches"
    )

    add_command("sql", _sql, "manifest", "statement")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="the folder for the result and all stored steps"
    )
    return parser


def _add_settings_args(
    parser: argparse.ArgumentParser, *settings_classes: type
) -> None:
    for field in (
        field
        for settings_cls in settings_classes
        for field in dataclasses.fields(settings_cls)
    ):
        flag = f"--{field.name.replace('_', '-')}"
        help_text = f"default: {field.default}"
        parser.add_argument(
            flag, type=field.type, default=field.default, help=help_text
        )


def _parse_settings[Settings](
    options: argparse.Namespace, kind: type[Settings]
) -> Settings:
    return kind(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(kind)
        }
    )


def _add_endpoint_args(parser: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(f"--{name}", metavar="PATH")
        parser.add_argument(f"--{name}-format", default="parquet", metavar="FORMAT")
        parser.add_argument(
            f"--{name}-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
        )


def _parse_endpoint(options: argparse.Namespace, name: str) -> Endpoint:
    args = vars(options)
    return Endpoint(args[name], args[f"{name}_format"], dict(args[f"{name}_option"]))
