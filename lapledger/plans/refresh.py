"""Scheduled refresh: compute the four league tables, publish them, and archive snapshots on success."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.league import schemas
from lapledger.league.scoring import LEAGUE_POINTS_RULE, PointsRule
from lapledger.league.season import CLOSING_RUN
from lapledger.league.standings import compute_campaign_standings
from lapledger.league.summaries import summarize_catalog
from lapledger.operators.codes import IdCodes
from lapledger.plans.league import League, map_stats
from lapledger.session import run_concurrently
from lapledger.storage.conform import (
    MAX_TEXT_LENGTH,
    conform,
    mark_too_long,
    require_fit,
)
from lapledger.storage.folders import (
    ID_CODEC,
    PARQUET_CODEC_KEY,
    StagingFolder,
    materialize,
    new_temp_path,
    make_overwrite_writer,
    get_shared_root,
    overwrite_parquet,
)
from lapledger.storage.snapshots import SnapshotArchive, format_run_stamp, write_csv
from lapledger.storage.targets import FolderTarget, Target

log = logging.getLogger(__name__)

PUBLISHED_TABLES = ("map_records", "map_stats", "campaign_stats", "player_data")
ARCHIVED_TABLES = {
    "map_records": schemas.MAP_RECORDS_SCHEMA,
    "map_stats": schemas.MAP_STATS_SCHEMA,
}


@dataclass(frozen=True)
class Home:
    """Root directory for a league's stored inputs, published tables and snapshot archive."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, out: str | None) -> "Home":
        """Return a `Home` rooted at `out`, defaulting to a new temporary path."""
        return cls(spark, out or new_temp_path(spark, "league"))

    @property
    def store(self) -> str:
        return f"{self.folder}/store"

    @property
    def tables(self) -> FolderTarget:
        return FolderTarget(self.spark, f"{self.folder}/tables")

    @property
    def quarantine(self) -> FolderTarget:
        return FolderTarget(self.spark, f"{self.folder}/quarantine")

    @property
    def archive(self) -> SnapshotArchive:
        return SnapshotArchive(self.spark, f"{self.folder}/archive")

    def run_catalog(self, stamp: str) -> str:
        """Return the path of an archived run's catalog, which is retained so the run can be rescored."""
        return f"{self.store}/run_catalogs/{stamp}"


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh: row counts, quarantined row counts per table, and the error message if it failed."""

    stamp: str
    players: int
    maps: int
    records: int
    quarantined: dict[str, int]
    error: str | None

    @property
    def succeeded(self) -> bool:
        return self.error is None


class Publication(ExitStack):
    """Context manager that stages one run's four tables and publishes them to a target.

    Each table is written once, to a staging folder. Derived tables and snapshots are computed from the staged scored
    table, and a folder target commits staged tables by renaming them. Remaining staging folders are deleted on exit.
    """

    def __init__(self, home: Home, target: Target | None = None):
        super().__init__()
        self.home = home
        self.target = target or home.tables
        self._drafts: dict[str, StagingFolder] = {}
        self._schemas: dict[str, str] = {}

    def compute(
        self,
        scored: DataFrame,
        catalog: DataFrame,
        roster: DataFrame,
        rule: PointsRule = LEAGUE_POINTS_RULE,
        codes: IdCodes | None = None,
    ) -> None:
        """Compute and stage all four tables. Raises TypeError for column types that targets do not support."""
        self._stage("map_records", scored)
        derived_tables = {
            "map_stats": summarize_catalog(self.scored, catalog, rule, codes=codes),
            "campaign_stats": compute_campaign_standings(self.scored, catalog, roster),
            "player_data": roster,
        }
        run_concurrently(
            self.home.spark,
            lambda table: self._stage(table, derived_tables[table]),
            derived_tables,
        )

    def read(self, table: str) -> DataFrame:
        """Read all rows of a staged table, conformed to the target schema."""
        return self.home.spark.read.schema(self._schemas[table]).parquet(
            self._drafts[table].folder
        )

    @property
    def scored(self) -> DataFrame:
        """The staged scored table. Source IDs are never null, so null IDs are restored to empty strings."""
        return self.read("map_records").fillna("", ["map_id", "player_id"])

    def publish(self, table: str, max_length: int | None = None) -> int:
        """Overwrite one target table. Quarantine rows with strings over `max_length` and return their count."""
        quarantined_count = 0
        if max_length is not None:
            flagged = mark_too_long(self.read(table), max_length)
            self.home.quarantine.replace(table, flagged.where("too_long IS NOT NULL"))
            quarantined_count = self.home.quarantine.read(table).count()
        if quarantined_count:
            self.target.replace(
                table, flagged.where("too_long IS NULL").drop("too_long")
            )
        elif isinstance(self.target, FolderTarget):
            self.target.adopt(table, self._drafts[table])
        else:
            self.target.replace(table, self.read(table))
        return quarantined_count

    def archive(self, stamp: str) -> None:
        """Write both snapshots, including quarantined rows. Restore booleans and empty strings in the summary."""
        flags = {name: col(name) == 1 for name in ("multi_user", "untied")}
        summary = self.read("map_stats").withColumns(flags).fillna("")
        self.home.archive.write_run(
            stamp, {"map_stats": summary, "map_records": self.scored}
        )

    def _stage(self, table: str, df: DataFrame) -> None:
        df, spark = conform(df), self.home.spark
        parent = (
            self.target.folder
            if isinstance(self.target, FolderTarget)
            else get_shared_root(spark)
        )
        self._drafts[table], self._schemas[table] = (
            self.enter_context(StagingFolder(spark, parent)),
            df.schema.toDDL(),
        )
        codec = spark.conf.get(PARQUET_CODEC_KEY, None) or ID_CODEC
        make_overwrite_writer(df).option("compression", codec).parquet(
            self._drafts[table].folder
        )


def refresh(
    spark: SparkSession,
    data_dir: str,
    out: str,
    run_time: datetime | None = None,
    *,
    force: bool = False,
    target: Target | None = None,
    max_length: int | None = None,
    quarantine: bool = False,
    fetched_before: datetime | None = None,
    **league_options,
) -> RefreshReport:
    """Run one refresh with `out` as the `Home` directory, publishing to `target` (default: `Home.tables`).

    All four tables are computed and validated before any is overwritten, and snapshots are written only after all
    are published. If a write fails, the report contains the error, every table in a folder target stays readable,
    and the next run recovers without manual cleanup.

    Strings over `max_length` raise before any table is overwritten. With `quarantine`, those rows are written
    untruncated to `Home.quarantine` instead; they still count in the other tables and the snapshots.
    `fetched_before` replays an earlier run from the records available to it. `league_options` are passed to `League`.
    """
    if quarantine and max_length is None:
        raise ValueError("A quarantine needs a max_length.")
    home = Home(spark, out)
    league = League(spark, data_dir, store=home.store, force=force, **league_options)
    stamp = format_run_stamp(run_time or datetime.now(UTC))
    # Missing inputs raise here. Unreadable records fail the run in the try block below.
    _ = league.bests
    catalog = league.catalog
    roster = league.roster
    counts, quarantined, error = [0, 0, 0], {}, None
    try:
        with Publication(home, target) as publication:
            publication.compute(
                league.scored(fetched_before),
                catalog,
                roster,
                league.rule,
                league.scoring_codes,
            )
            counts = run_concurrently(
                spark, lambda df: df.count(), [roster, catalog, publication.scored]
            )
            for table in (
                PUBLISHED_TABLES if max_length is not None and not quarantine else ()
            ):
                require_fit(table, publication.read(table), max_length)
            for table in PUBLISHED_TABLES:
                quarantined[table] = publication.publish(
                    table, max_length if quarantine else None
                )
            write_csv(catalog, home.run_catalog(stamp))
            publication.archive(stamp)
    except (PySparkException, Py4JJavaError, OSError) as exc:
        error = str(exc)
        log.error("Refresh %s failed: %s", stamp, error)
    report = RefreshReport(stamp, *counts, quarantined, error)
    log.info("%s", report)
    return report


def require_success(report: RefreshReport) -> RefreshReport:
    """Return the report, or raise RuntimeError if the refresh failed."""
    if not report.succeeded:
        raise RuntimeError(f"Refresh {report.stamp} failed: {report.error}")
    return report


def measure(name: str, df: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row of metrics: table name, row count, total points and any extra aggregates."""
    points = "coalesce(sum(points), 0)" if "points" in df.columns else "0"
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"bigint({points}) AS points_sum",
        *extra_aggs,
    )


def read_run_outputs(home: Home, stamp: str) -> dict[tuple[str, str], DataFrame]:
    """Read the published tables and a run's snapshots, keyed by (target kind, table name)."""
    tables = {("table", name): home.tables.read(name) for name in PUBLISHED_TABLES}
    for name, schema in ARCHIVED_TABLES.items():
        tables["snapshot", name] = home.archive.read(name, schema, [stamp]).drop(
            "stamp"
        )
    return tables


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_time: datetime = CLOSING_RUN,
) -> DataFrame:
    """Run the refresh end to end and return metrics for its four tables and two snapshots."""
    home = Home.at(spark, out)
    stamp = require_success(refresh(spark, data_dir, home.folder, run_time)).stamp
    metrics = (
        measure(name, df, f"'{kind}' AS target")
        for (kind, name), df in read_run_outputs(home, stamp).items()
    )
    return reduce(DataFrame.unionByName, metrics).selectExpr(
        "target",
        "table_name",
        f"if(target = 'snapshot', '{stamp}', NULL) AS stamp",
        "row_count",
        "points_sum",
    )


def refresh_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_time: datetime = CLOSING_RUN,
) -> DataFrame:
    """Run the whole refresh for a target with 200 characters of text, and measure tables, quarantines and snapshots."""
    home = Home.at(spark, out)
    report = refresh(
        spark,
        data_dir,
        home.folder,
        run_time,
        max_length=MAX_TEXT_LENGTH,
        quarantine=True,
    )
    outputs = read_run_outputs(home, require_success(report).stamp)
    outputs |= {
        ("quarantine", name): home.quarantine.read(name).drop("too_long")
        for name in PUBLISHED_TABLES
    }

    def build_max_length_expr(df: DataFrame) -> str:
        lengths = ", ".join(
            f"max(length({name}))" for name, dtype in df.dtypes if dtype == "string"
        )
        return f"greatest(0L, {lengths}) AS longest_text"

    metrics = (
        measure(name, df, build_max_length_expr(df), f"'{kind}' AS target")
        for (kind, name), df in outputs.items()
    )
    columns = "target", "table_name", "row_count", "points_sum", "longest_text"
    return reduce(DataFrame.unionByName, metrics).select(*columns)


def publish_with_quarantine(
    table: str,
    df: DataFrame,
    target: Target,
    quarantine: str,
    max_length: int = MAX_TEXT_LENGTH,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a table with the rows within the database's length limit, and quarantine the rest untruncated.

    Returns all rows, conformed and with a `too_long` column. With `strict`, any value over `max_length` raises
    instead, before anything is published or quarantined.
    """
    flagged = materialize(mark_too_long(conform(df), max_length))
    if strict:
        require_fit(table, flagged.drop("too_long"), max_length)
    overwrite_parquet(flagged.where("too_long IS NOT NULL"), quarantine)
    target.replace(table, flagged.where("too_long IS NULL").drop("too_long"))
    return flagged


def sink_conform(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the map summary to a target that takes only integers, instants and text of up to 200 characters."""
    home = Home.at(spark, out)
    quarantine_path = f"{home.folder}/quarantine/map_stats"
    return publish_with_quarantine(
        "map_stats",
        map_stats(spark, data_dir),
        home.tables,
        quarantine_path,
        strict=strict,
    )
