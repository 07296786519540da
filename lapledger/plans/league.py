"""Load a league from a data folder and query its main tables.

Queries that write output use a subfolder of `out`, or a new folder on shared storage if `out` is not given.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.instants import in_utc
from lapledger.functions.text import map_level
from lapledger.league import catalog as catalogs
from lapledger.league import schemas
from lapledger.league.records import (
    get_best_records,
    get_best_times,
    get_bests_across_runs,
    deduplicate_drives,
    valid_records,
)
from lapledger.league.roster import build_roster, get_member_accounts
from lapledger.league.scoring import (
    LEAGUE_POINTS_RULE,
    PointsRule,
    join_bests_to_roster,
    score_entries,
    score_league,
    score_runs,
)
from lapledger.league.standings import compute_campaign_standings
from lapledger.league.summaries import summarize_catalog
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import with_global_row_number
from lapledger.session import run_concurrently
from lapledger.sources.tables import read_table
from lapledger.storage.csv_files import CacheResult, read_through_cache, overwrite_csv
from lapledger.storage.folders import materialize, resolve_output_folder

# Maximum number of maps in a run when the map limit is enabled.
MAP_LIMIT = 1000
# Number of entries on the first page of each of the service's list endpoints.
FIRST_PAGE_SIZES = {
    "official_campaigns": 50,
    "club_campaigns": 10,
    "favorite_list": 1000,
}


@dataclass(frozen=True)
class League:
    """Lazily built tables derived from the inputs in `data_dir`.

    `inputs` overrides input tables by name. `stored_bests` replaces the fetched records for a scoring-only run.

    If a `store` folder is given, the roster and official maps are cached there as CSV and reused by later runs
    unless `force` is set; the catalog is always rewritten. `training` and `favorites` control whether those maps
    are included. No limits apply by default: `list_limits` (e.g. `FIRST_PAGE_SIZES`) limits the input lists and
    `max_maps` limits the catalog.
    """

    spark: SparkSession
    data_dir: str
    _: KW_ONLY
    inputs: Mapping[str, DataFrame] = field(default_factory=dict)
    stored_bests: DataFrame | None = None
    store: str | None = None
    force: bool = False
    training: bool = True
    favorites: bool = True
    list_limits: Mapping[str, int] = field(default_factory=dict)
    max_maps: int | None = None
    rule: PointsRule = LEAGUE_POINTS_RULE

    def table(self, name: str) -> DataFrame:
        """Return a raw input table, applying any override or row limit."""
        df = (
            self.inputs[name]
            if name in self.inputs
            else read_table(self.spark, self.data_dir, name)
        )
        return (
            df.orderBy("list_pos").limit(self.list_limits[name])
            if name in self.list_limits
            else df
        )

    def _through_store(
        self, name: str, schema: str, build: Callable[[], DataFrame]
    ) -> CacheResult:
        if self.store is None:
            return CacheResult(build(), rebuilt=True)
        return read_through_cache(
            self.spark, f"{self.store}/{name}", schema, build, self.force
        )

    @cached_property
    def cached_roster(self) -> CacheResult:
        """The roster and whether it was rebuilt."""
        return self._through_store("roster", schemas.ROSTER_SCHEMA, self.build_roster)

    @cached_property
    def roster(self) -> DataFrame:
        """One row per username and team, with the account ID."""
        return (
            self.cached_roster.rows
            if self.store
            else materialize(self.cached_roster.rows)
        )

    def build_roster(self) -> DataFrame:
        """Build the roster from the inputs, bypassing the cache."""
        return build_roster(self.table("team_list"), self.table("account_lookups"))

    @cached_property
    def official(self) -> CacheResult:
        """Catalog rows for the official and training campaigns. A cached copy is reused even if the options changed."""
        return self._through_store(
            "official_maps", schemas.CATALOG_SCHEMA, self.build_official
        )

    @property
    def campaigns(self) -> DataFrame:
        """The campaigns included in the league, with their playlists."""
        training_df = (
            catalogs.find_club_campaign(self.table("club_campaigns"))
            if self.training
            else None
        )
        return catalogs.build_league_campaigns(
            self.table("official_campaigns"), training_df
        )

    def build_official(self) -> DataFrame:
        """Build the official maps from the inputs, bypassing the cache."""
        return catalogs.build_campaign_catalog(
            self.campaigns, self.table("map_details")
        )

    @cached_property
    def official_rows(self) -> DataFrame:
        """The official maps, materialized to storage."""
        return self.official.rows if self.store else materialize(self.official.rows)

    def _with_favorites(self) -> DataFrame:
        """Union official and favorite maps, keeping duplicates.

        Only the favorites depend on the roster, so the official maps are built concurrently with it.
        """
        official_df, roster_df = run_concurrently(
            self.spark, partial(getattr, self), ["official_rows", "roster"]
        )
        favorites_df = catalogs.build_favorites_catalog(
            self.table("favorite_list"), roster_df
        )
        return official_df.unionByName(
            favorites_df if self.store else materialize(favorites_df)
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The maps included in scoring. Favorites are reloaded even when the official maps are cached."""
        catalog_df = self._with_favorites() if self.favorites else self.official_rows
        return catalogs.limit_catalog(
            (
                overwrite_csv(catalog_df, f"{self.store}/catalog")
                if self.store
                else catalog_df
            ),
            self.max_maps,
        )

    @cached_property
    def fetched(self) -> DataFrame:
        """The raw records. Files are listed only once, so ID codes and records derive from the same rows."""
        return self.table("race_records")

    @cached_property
    def record_codes(self) -> IdCodes:
        """The encoding for the IDs in the records."""
        return IdCodes.covering(self.fetched)

    @cached_property
    def scoring_codes(self) -> IdCodes:
        """The encoding for the IDs in the records, roster and catalog. No account list is left on storage."""
        return IdCodes.covering(
            self.fetched, self.catalog, self.roster, keep_book=False
        )

    @cached_property
    def records(self) -> DataFrame:
        """The valid fetched records for all accounts and maps, including duplicates."""
        return valid_records(self.fetched)

    @property
    def drives(self) -> DataFrame:
        """The valid drives, deduplicated."""
        return deduplicate_drives(self.records)

    @property
    def bests(self) -> DataFrame:
        """Each account's best record on each map."""
        return (
            get_best_records(self.records)
            if self.stored_bests is None
            else self.stored_bests
        )

    @property
    def entries(self) -> DataFrame:
        """Members' personal bests on all maps, with one row per matching roster row."""
        return join_bests_to_roster(self.bests, self.roster)

    @property
    def times(self) -> DataFrame:
        """Personal bests without the timestamp and medal; cheaper to compute than `bests`."""
        return get_best_times(self.records)

    def coded_times(self, codes: IdCodes) -> DataFrame:
        """Return `times` with encoded IDs, which further reduces the cost."""
        return get_best_times(codes.encode(self.records))

    @property
    def member_times(self) -> DataFrame:
        """The best times of roster accounts on all maps, with one row per account and map."""
        return skew_join(self.times, get_member_accounts(self.roster), "account_id")

    @property
    def counting_times(self) -> DataFrame:
        """Members' best times on catalog maps, with one row per account and map even if either is listed repeatedly."""
        return skew_join(
            self.member_times, self.catalog.select("map_id").distinct(), "map_id"
        )

    @property
    def scored_times(self) -> DataFrame:
        """Scored rows without the timestamp and medal; cheaper to compute than `scored`."""
        return score_entries(
            join_bests_to_roster(self.times, self.roster), self.catalog, self.rule
        )

    def scored(self, fetched_before: datetime | None = None) -> DataFrame:
        """Return the scored fact table, optionally as of `fetched_before`."""
        if fetched_before is None and self.stored_bests is not None:
            return score_league(self.stored_bests, self.catalog, self.roster, self.rule)
        records_df = self.scoring_codes.encode(self.records)
        if fetched_before is not None:
            records_df = records_df.where(
                records_df.fetched_at < in_utc(fetched_before)
            )
        return score_league(
            get_best_records(records_df),
            self.catalog,
            self.roster,
            self.rule,
            self.scoring_codes,
        )

    def scored_runs(
        self, earlier_runs: Sequence[datetime], latest_run: datetime
    ) -> dict[datetime, DataFrame]:
        """Compute each run's `scored` table in one pass, keyed by run time. The latest run includes all records."""
        cutoffs = sorted(set(map(in_utc, earlier_runs)))
        codes = self.scoring_codes
        bests_df = get_bests_across_runs(codes.encode(self.records), cutoffs)
        scored_dfs = score_runs(
            bests_df, self.catalog, self.roster, self.rule, codes, len(cutoffs) + 1
        )
        return {
            run_time: scored_dfs[cutoffs.index(in_utc(run_time))]
            for run_time in earlier_runs
        } | {latest_run: scored_dfs[-1]}


def player_data(
    spark: SparkSession, data_dir: str, out: str | None = None, force: bool = False
) -> DataFrame:
    """Return the league roster, cached as CSV and reused unless `force` is set."""
    return League(
        spark, data_dir, store=resolve_output_folder(spark, out, "store"), force=force
    ).roster


def official_maps(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    force: bool = False,
    training: bool = True,
) -> DataFrame:
    """Return the official and training campaign maps, cached as CSV and reused unless `force` is set."""
    cache_dir = resolve_output_folder(spark, out, "store")
    return League(
        spark, data_dir, store=cache_dir, force=force, training=training
    ).official.rows


def favorite_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the favorite maps authored by league members, under the Favorites campaign."""
    league = League(spark, data_dir)
    return catalogs.build_favorites_catalog(
        league.table("favorite_list"), league.build_roster()
    ).select(catalogs.MAP_COLUMNS)


def map_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None, force: bool = False
) -> DataFrame:
    """Write the full catalog of official, training and favorite maps as CSV and return it."""
    return League(
        spark, data_dir, store=resolve_output_folder(spark, out, "store"), force=force
    ).catalog


def catalog_cap(
    spark: SparkSession, data_dir: str, max_maps: int = MAP_LIMIT
) -> DataFrame:
    """Return the maps retained under the map limit, with their catalog position and level."""
    numbered_df = with_global_row_number(
        League(spark, data_dir, max_maps=max_maps).catalog,
        catalogs.CATALOG_ORDER,
        "place",
    )
    return numbered_df.select(
        "place", "campaign", "map_name", "map_id", map_level().alias("map_level")
    )


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best record per account and map, including accounts and maps outside the league."""
    return League(spark, data_dir).bests


def map_records(
    spark: SparkSession, data_dir: str, max_maps: int | None = None
) -> DataFrame:
    """Return each member's record on each catalog map, with the points it earns."""
    return League(spark, data_dir, max_maps=max_maps).scored()


def map_stats(
    spark: SparkSession, data_dir: str, max_maps: int | None = None
) -> DataFrame:
    """Return the leader, runner-up, gap and all points for every catalog map, including unplayed maps."""
    league = League(spark, data_dir, max_maps=max_maps)
    return summarize_catalog(league.entries, league.catalog, per_listing=False)


def campaign_stats(
    spark: SparkSession, data_dir: str, max_maps: int | None = None
) -> DataFrame:
    """Return the points and most valuable player for every team in every campaign."""
    league = League(spark, data_dir, max_maps=max_maps)
    return compute_campaign_standings(
        league.scored_times, league.catalog, league.roster
    )
