"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from kinrate.functions.weights import TREE_WEIGHT
from kinrate.jobs import deliveries
from kinrate.jobs.deliveries import FolderLayout
from kinrate.jobs.erasure import HistoryStore
from kinrate.jobs.loading import LoadPolicy, RatingArchive, RequestBatch
from kinrate.jobs.retraining import TrainingStore, retrain_on_delivery
from kinrate.jobs.upserts import ProfileStore
from kinrate.models.trees import TreeSettings
from kinrate.models.weighting import Weighting
from kinrate.operators.set_join import THRESHOLD
from kinrate.plans.catalog import all_queries
from kinrate.runtime.session import build_session
from kinrate.sources.json_lines import BUSINESSES, USERS, read_profiles
from kinrate.sources.stored import superseded_paths
from kinrate.sources.tables import read_tables
from kinrate.streaming.files import RESCAN_INTERVAL_SECONDS, RatingFileLoader

PROFILE_KINDS = {"users": USERS, "businesses": BUSINESSES}


def similar_businesses(spark: SparkSession, args: Namespace) -> None:
    """Write the pairs of businesses with nearly the same raters as CSV."""
    deliveries.find_similar_businesses(spark, args.ratings, args.output, args.threshold)


def predict_item_cf(spark: SparkSession, args: Namespace) -> None:
    """Write item-based predictions for the requests as CSV."""
    deliveries.predict_by_neighborhood(
        spark, args.ratings, args.requests, args.output, Weighting(args.weighting)
    )


def predict_trees(spark: SparkSession, args: Namespace) -> None:
    """Train boosted trees on a delivered folder and write their predictions as CSV."""
    options = _settings_from_args(args, TreeSettings), _settings_from_args(
        args, FolderLayout
    )
    deliveries.predict_by_trees(
        spark, args.folder, args.requests, args.output, *options
    )


def predict_hybrid(spark: SparkSession, args: Namespace) -> None:
    """Write the blend of boosted trees and item-based predictions as CSV."""
    options = _settings_from_args(args, TreeSettings), _settings_from_args(
        args, FolderLayout
    )
    blending = args.tree_share, Weighting(args.weighting)
    deliveries.predict_by_blend(
        spark, args.folder, args.requests, args.output, *options, *blending
    )


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Add a delivered folder to a store, retrain on all of it and write the blended predictions as CSV."""
    store = TrainingStore(spark, args.store)
    if args.tables:
        store.seed(
            *read_tables(
                spark, args.tables, "ratings", "user_profiles", "business_profiles"
            )
        )
    options = (
        _settings_from_args(args, settings)
        for settings in (TreeSettings, FolderLayout, LoadPolicy)
    )
    retrain_on_delivery(store, args.folder, args.requests, args.output, *options)


def load_ratings(spark: SparkSession, args: Namespace) -> None:
    """Add what is new in rating files to a typed table, and print how many files had which outcome."""
    report = RatingArchive(spark, args.store).load(
        args.files, _settings_from_args(args, LoadPolicy)
    )
    for outcome, n_files in sorted(report.groupBy("outcome").count().collect()):
        print(outcome, n_files)


def watch_ratings(spark: SparkSession, args: Namespace) -> None:
    """Add rating files to a typed table as they arrive in a folder, and again when they change."""
    loader = RatingFileLoader(spark, args.store, _settings_from_args(args, LoadPolicy))
    loader.watch(args.folder, args.every, args.sweep_seconds)


def load_requests(spark: SparkSession, args: Namespace) -> None:
    """Load request files into a typed table."""
    RequestBatch(spark, args.store).load(args.files)


def merge_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge a JSON Lines dump into a table of profiles, creating the table if need be."""
    kind = PROFILE_KINDS[args.kind]
    ProfileStore(spark, args.store, kind).apply_dump(
        read_profiles(spark, args.dump, kind)
    )


def erase_accounts(spark: SparkSession, args: Namespace) -> None:
    """Erase the users without a profile from a stored history. Fails while older versions remain to be deleted."""
    store = HistoryStore(spark, args.store)
    if store.ratings.is_new():
        if not args.tables:
            raise SystemExit(f"{args.store} holds no history; name one with --tables")
        store.rebuild(*read_tables(spark, args.tables, "ratings"))
    store.erase_all_but(spark.read.parquet(args.profiles)).write.parquet(args.report)
    if leftovers := store.leftovers():
        raise SystemExit("\n".join(["To complete the erasure, delete:", *leftovers]))


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the paths that a stored table no longer needs. Nothing is deleted."""
    for path in superseded_paths(spark, args.table):
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables and write its result as Parquet."""
    store = [args.store] if args.store else []
    all_queries()[args.name](spark, args.tables, *store).write.parquet(args.output)


def _add_settings_arguments(parser: ArgumentParser, settings: type) -> None:
    group = parser.add_argument_group(
        inspect.getdoc(settings).splitlines()[0].rstrip(".")
    )
    for field in fields(settings):
        flag = f"--{field.name.replace('_', '-')}"
        if field.default is False:
            group.add_argument(flag, action="store_true")
        else:
            group.add_argument(
                flag,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )


def _settings_from_args(args: Namespace, settings: type):
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "kinrate", description="Audience similarity and rating prediction on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    similar = command(similar_businesses, "ratings", "output")
    similar.add_argument(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="lowest similarity (default: %(default)s)",
    )

    item_cf = command(predict_item_cf, "ratings", "requests", "output")
    trees = command(predict_trees, "folder", "requests", "output")
    hybrid = command(predict_hybrid, "folder", "requests", "output")
    hybrid.add_argument(
        "--tree-share", type=float, default=TREE_WEIGHT, help="default: %(default)s"
    )
    retraining = command(retrain, "store", "folder", "requests", "output")
    for subparser in (
        retraining,
        command(erase_accounts, "store", "profiles", "report"),
    ):
        subparser.add_argument(
            "--tables", help="a folder of Parquet tables that a new store starts from"
        )
    rules = [rule.value for rule in Weighting]
    for subparser in (item_cf, hybrid):
        subparser.add_argument(
            "--weighting", choices=rules, default=Weighting.CORRELATION.value
        )
    for subparser in (trees, hybrid, retraining):
        _add_settings_arguments(subparser, TreeSettings)
        _add_settings_arguments(subparser, FolderLayout)

    loading = command(load_ratings, "files", "store")
    watch = command(watch_ratings, "folder", "store")
    for subparser in (retraining, loading, watch):
        _add_settings_arguments(subparser, LoadPolicy)
    watch.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    watch.add_argument(
        "--sweep-seconds",
        type=float,
        default=RESCAN_INTERVAL_SECONDS,
        help="between looks for changed files",
    )
    command(load_requests, "files", "store")
    command(merge_profiles, "dump", "store").add_argument(
        "--kind", choices=PROFILE_KINDS, required=True
    )
    command(list_superseded, "table")

    named = command(query)
    named.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    named.add_argument("tables")
    named.add_argument("output")
    named.add_argument(
        "--store", help="where a query that keeps tables or a model puts them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is query
        and args.store
        and "store_path" not in inspect.signature(all_queries()[args.name]).parameters
    ):
        parser.error(f"{args.name} stores nothing")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.run(build_session(f"kinrate {args.run.__name__}"), args)
