"""Command-line interface: `python -m lapledger refresh|run|list`."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from lapledger.league.scoring import LEAGUE_POINTS_RULE, PointsRule
from lapledger.plans.league import FIRST_PAGE_SIZES
from lapledger.plans.refresh import refresh
from lapledger.session import build_session
from lapledger.storage.targets import JdbcTarget

QUERY_PACKAGES = ("plans", "reports", "models", "streaming", "steps")
# Read database credentials from environment variables so they never appear on the command line.
CREDENTIAL_VARIABLES = {
    "user": "LAPLEDGER_DB_USER",
    "password": "LAPLEDGER_DB_PASSWORD",
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose required parameters are exactly `spark` and `data_dir`, keyed by name."""
    queries = {}
    for package in (import_module(f"lapledger.{name}") for name in QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


def _refresh(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    target = None
    if arguments.jdbc_url:
        credentials = {
            option: os.environ[name]
            for option, name in CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        target = JdbcTarget(
            spark, arguments.jdbc_url, credentials, text_length=arguments.max_length
        )
    report = refresh(
        spark,
        arguments.data_dir,
        arguments.out,
        arguments.run_time,
        force=arguments.force,
        target=target,
        max_length=arguments.max_length,
        quarantine=arguments.quarantine,
        training=arguments.training,
        favorites=arguments.favorites,
        list_limits=FIRST_PAGE_SIZES if arguments.first_pages else {},
        max_maps=arguments.max_maps,
        rule=PointsRule(arguments.podium, arguments.tie_ms),
    )
    print(json.dumps({"succeeded": report.succeeded, **asdict(report)}))
    return 0 if report.succeeded else 1


def _run(arguments: argparse.Namespace) -> int:
    query = discover_queries().get(arguments.query)
    if query is None:
        raise SystemExit(f"There is no query {arguments.query}; `list` shows them all.")
    if arguments.out and "out" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.query} keeps no tables; use --save to write its result."
        )
    options = {"out": arguments.out} if arguments.out else {}
    result = query(build_session(arguments.master), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=40)
    return 0


def _list(_: argparse.Namespace) -> int:
    print(
        "".join(
            f"{name:28}{query.__doc__.splitlines()[0]}\n"
            for name, query in discover_queries().items()
        ),
        end="",
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapledger", description="Scorekeeping for time-trial leagues."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "refresh", help="compute, publish and archive the four league tables"
    )
    subparser.set_defaults(action=_refresh)
    subparser.add_argument("data_dir", help="folder with the input tables")
    subparser.add_argument(
        "out", help="folder for stored inputs, published tables and the archive"
    )
    subparser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamp of the run (default: now)",
    )
    subparser.add_argument(
        "--force",
        action="store_true",
        help="rebuild the stored roster and official maps",
    )
    subparser.add_argument(
        "--no-training",
        dest="training",
        action="store_false",
        help="leave out the training maps",
    )
    subparser.add_argument(
        "--no-favorites",
        dest="favorites",
        action="store_false",
        help="leave out the favorites",
    )
    subparser.add_argument(
        "--first-pages",
        action="store_true",
        help="use only the first page of each list",
    )
    subparser.add_argument(
        "--max-maps", type=int, help="score only this many catalog maps"
    )
    subparser.add_argument(
        "--podium", type=int, default=LEAGUE_POINTS_RULE.podium, help="points for a win"
    )
    subparser.add_argument(
        "--tie-ms",
        type=int,
        default=LEAGUE_POINTS_RULE.tie_ms,
        help="width of a tie in milliseconds",
    )
    subparser.add_argument(
        "--max-length", type=int, help="fail before publishing if any text is longer"
    )
    subparser.add_argument(
        "--quarantine",
        action="store_true",
        help="set such rows aside and go on instead",
    )
    subparser.add_argument(
        "--jdbc-url", help="publish to this database instead of OUT/tables"
    )

    subparser = subparsers.add_parser("run", help="run one query")
    subparser.set_defaults(action=_run)
    subparser.add_argument("query", help="a name from `list`")
    subparser.add_argument("data_dir", help="folder with the input tables")
    subparser.add_argument(
        "--out", help="folder in which the query keeps its tables, if it has any"
    )
    subparser.add_argument(
        "--save",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    subparser.add_argument("--show", type=int, default=20, help="rows to show")

    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    return arguments.action(arguments)
