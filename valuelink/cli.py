"""Rank football contracts by production per dollar, and keep a star schema of the results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from valuelink.jobs import (
    backfill,
    extract,
    incremental,
    publish,
    ranking,
    refresh,
    registry,
    reviews,
    rosters,
)
from valuelink.plans import star
from valuelink.plans.contracts import CONTRACT_COLUMNS
from valuelink.plans.rosters import roster_as_of
from valuelink.queries import (
    feed,
    market,
    models,
    names,
    plays,
    statistics,
    valuation,
    warehouse,
)
from valuelink.session import build_session
from valuelink.settings import DEFAULTS, Settings
from valuelink.sources.inputs import Inputs
from valuelink.sources.quarantine import Quarantine
from valuelink.sources.tables import SnapshotTable
from valuelink.streaming.contracts import ContractStream
from valuelink.streaming.feed import (
    ReleaseToSigningStream,
    SigningStream,
    TeamActivityStream,
)
from valuelink.streaming.plays import PlayIngest, PrimaryRoleStream
from valuelink.streaming.weekly import CorrectedTotalsStream

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (statistics, plays, feed, names, valuation, warehouse, market, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "plays": lambda inputs, path, settings: PlayIngest(inputs.spark, path),
    "primary-roles": lambda inputs, path, settings: PrimaryRoleStream(
        inputs.spark, path, settings.season
    ),
    "corrected-totals": lambda inputs, path, settings: CorrectedTotalsStream(
        inputs.spark, path
    ),
    "signings": lambda inputs, path, settings: SigningStream(inputs.spark, path),
    "team-activity": lambda inputs, path, settings: TeamActivityStream(
        inputs.spark, path
    ),
    "release-to-signing": lambda inputs, path, settings: ReleaseToSigningStream(
        inputs.spark, path
    ),
    "contracts": ContractStream,
}

# Maps each CLI option to the input table whose path it overrides.
_LOCATION_OPTIONS = {
    "weekly": "weekly_stats",
    "plays": "play_by_play",
    "feed": "transaction_feed",
    "sheet": "financials",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the first rows of its result. Return exit code 0 on success or 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("valuelink").setLevel(logging.INFO)
    try:
        settings = Settings(**_settings_overrides(args))
        paths = {
            table: getattr(args, option) for option, table in _LOCATION_OPTIONS.items()
        }
        inputs = Inputs(
            build_session(args.master),
            args.input,
            {table: path for table, path in paths.items() if path},
        )
        args.command(inputs, settings, args).show(args.show, truncate=False)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


def _refresh(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Refresh the star schema from the raw inputs."""
    target = refresh.Warehouse(inputs.spark, args.output)
    if args.seed:
        target.create_missing(Inputs(inputs.spark, args.seed).stored)
    return refresh.refresh(inputs, target, settings)


def _rank(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Show the best-value signings, and store the borderline matches."""
    return ranking.rank_signings(inputs, settings, args.output, args.show)


def _report(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Store all contract valuations and ranks, plus the best candidate for each unmatched name."""
    return ranking.report_signings(inputs, settings, args.output).orderBy("value_rank")


def _rosters(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Rebuild each player's team and status history from the feed, or read the roster as of a date."""
    if args.on:
        return roster_as_of(
            rosters.get_periods_table(inputs, args.output).read(), args.on
        ).orderBy("team", "name_key")
    return rosters.rebuild_rosters(inputs, args.output)


def _stats(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Store one season's player statistics."""
    return _stored(
        extract.extract_stats(inputs, settings), f"{args.output}/season_stats"
    )


def _contracts(
    inputs: Inputs, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Store one month's contracts."""
    quarantine = Quarantine(inputs.spark, f"{args.output}/quarantine")
    contracts, _ = extract.extract_contracts(inputs, settings.signing_month, quarantine)
    return _stored(
        contracts.select(*CONTRACT_COLUMNS), f"{args.output}/month_contracts"
    )


def _backfill(
    inputs: Inputs, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Backfill a history table for all or selected periods."""
    if season_job := {
        "stats": backfill.backfill_stats,
        "weeks": backfill.backfill_weeks,
    }.get(args.table):
        return season_job(
            inputs, args.output, [int(season) for season in args.only]
        ).read()
    month_job = (
        backfill.backfill_contracts
        if args.table == "contracts"
        else backfill.backfill_transactions
    )
    return month_job(inputs, args.output, [_month(month) for month in args.only]).read()


def _merge_weeks(
    inputs: Inputs, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Merge weekly rows into the table of current versions."""
    weeks = incremental.CurrentWeeks(
        inputs.spark, f"{args.output}/weekly_versions", inputs.weekly.schema
    )
    weeks.merge(inputs.weekly)
    return weeks.read()


def _add_weeks(
    inputs: Inputs, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Add the season's new weeks of plays to the running EPA totals."""
    totals = incremental.RoleTotals(
        inputs.spark, f"{args.output}/role_totals", settings.season
    )
    totals.catch_up(
        extract.filter_season_type(inputs.plays, settings), args.bulk_through
    )
    return totals.read()


def _identities(
    inputs: Inputs, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Update the identity registry."""
    return registry.update_registry(inputs, args.output, settings.threshold)


def _publish(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Upsert a refreshed star schema into a relational database, one transaction per table."""
    tables = refresh.Warehouse(inputs.spark, args.warehouse).read_as_written()
    quarantine = Quarantine(inputs.spark, f"{args.warehouse}/quarantine")
    return star.join_star_tables(publish.publish(tables, args.url, quarantine))


def _reprice(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Update stored contracts from an edited sheet, without reading the feed or statistics."""
    target = refresh.Warehouse(inputs.spark, args.output)
    target.reprice(inputs.sheet)
    return target.read("fact_contracts")


def _reviews(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Apply manual review decisions to the month's name matches, and queue the undecided ones."""
    return reviews.apply_reviews(inputs, settings, args.output)


def _stream(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as files arrive."""
    job = STREAMS[args.job](inputs, args.output, settings)
    job.start(
        job.landed_files(args.landing, args.files_per_batch), args.interval
    ).awaitTermination()
    return job.read()


def _query(inputs: Inputs, settings: Settings, args: argparse.Namespace) -> DataFrame:
    """Run a named query over the input folder."""
    if inputs.locations:
        raise ValueError("named queries read all of their tables from --input")
    query = QUERIES[args.name]
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else _settings_overrides(args)
    )
    result = query(inputs.spark, inputs.folder, **kwargs)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return inputs.spark.read.parquet(args.save)


def _settings_overrides(args: argparse.Namespace) -> dict[str, int | str]:
    options = {
        "season": args.season,
        "season_type": args.season_type,
        "threshold": args.threshold,
    }
    if args.month:
        options |= {"year": args.month.year, "month": args.month.month}
    return {name: value for name, value in options.items() if value is not None}


def _stored(df: DataFrame, path: str) -> DataFrame:
    table = SnapshotTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--input", default=".", help="folder that holds <table>.parquet for each input"
    )
    for option, table in _LOCATION_OPTIONS.items():
        shared.add_argument(
            f"--{option}", metavar="PATH", help=f"another location for {table}"
        )
    shared.add_argument("--season", type=int, help=f"default {DEFAULTS.season}")
    shared.add_argument(
        "--season-type",
        choices=["REG", "POST"],
        help="use only this part of the season",
    )
    shared.add_argument(
        "--month",
        type=_month,
        metavar="YYYY-MM",
        help=f"default {DEFAULTS.signing_month:%Y-%m}",
    )
    shared.add_argument(
        "--threshold",
        type=int,
        help=f"lowest name score that matches, default {DEFAULTS.threshold}",
    )
    shared.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    shared.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print",
    )

    parser = argparse.ArgumentParser(prog="valuelink", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., DataFrame], needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[shared], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if needs_output:
            subparser.add_argument(
                "--output",
                required=True,
                help="folder for the tables that the job keeps",
            )
        return subparser

    add_command("refresh", _refresh).add_argument(
        "--seed", metavar="FOLDER", help="fill absent tables from <table>.parquet"
    )
    add_command("rank", _rank)
    add_command("report", _report)
    add_command("rosters", _rosters).add_argument(
        "--on", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_command("stats", _stats)
    add_command("contracts", _contracts)
    subparser = add_command("backfill", _backfill)
    subparser.add_argument(
        "table", choices=["stats", "weeks", "contracts", "transactions"]
    )
    subparser.add_argument(
        "--only",
        nargs="+",
        default=[],
        metavar="PERIOD",
        help="seasons, or months as YYYY-MM",
    )
    add_command("merge-weeks", _merge_weeks)
    add_command("add-weeks", _add_weeks).add_argument(
        "--bulk-through", type=int, default=0, metavar="WEEK"
    )
    add_command("identities", _identities)
    add_command("reviews", _reviews)
    add_command("reprice", _reprice)
    subparser = add_command("publish", _publish, needs_output=False)
    subparser.add_argument(
        "--warehouse", required=True, help="the output folder of a refresh"
    )
    subparser.add_argument("--url", required=True, help="JDBC URL of the database")
    subparser = add_command("stream", _stream)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    subparser = add_command("query", _query, needs_output=False)
    subparser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="also write the result as Parquet to this new path",
    )
    return parser
