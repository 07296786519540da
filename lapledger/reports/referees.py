"""Referee reports: rulings on individual times, their effect on the standings, and cheat screening hit rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct, try_divide

from lapledger.league.records import get_best_times
from lapledger.league.scoring import join_bests_to_roster, score_entries
from lapledger.models.cheating import cheat_risk_scores
from lapledger.operators.codes import IdCodes
from lapledger.operators.joins import skew_join
from lapledger.plans.league import League
from lapledger.reports.outlook import compare_totals, team_points_by_map
from lapledger.sources.tables import read_table
from lapledger.storage.folders import materialize

TIME_KEY = ["map_id", "account_id", "record_time"]


def get_final_rulings(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per reviewed time as `ruling`, flagged as `overturned` if it differs from the first.

    Verdicts are ordered by `decided_at`, then `verdict_id`. Only `cheated` and `clean` verdicts count. Duplicates
    and verdicts with a null map, account or time are dropped.
    """
    valid_verdicts = verdicts.dropna(subset=TIME_KEY).where(
        "verdict IN ('cheated', 'clean')"
    )
    history = valid_verdicts.select(
        *TIME_KEY, struct("decided_at", "verdict_id", "verdict").alias("step")
    ).distinct()
    first, last = F.min("step"), F.max("step")
    return history.groupBy(TIME_KEY).agg(
        last["verdict"].alias("ruling"),
        last["decided_at"].alias("decided_at"),
        count("*").alias("verdicts"),
        (first["verdict"] != last["verdict"]).alias("overturned"),
    )


def apply_rulings_to_bests(records: DataFrame, rulings: DataFrame) -> DataFrame:
    """Return each best `record_time` with `upheld_time`, the best time not ruled cheated (null if there is none)."""
    flagged = skew_join(
        records,
        rulings.where("ruling = 'cheated'").select(*TIME_KEY, "ruling"),
        TIME_KEY,
        "left",
    )
    return get_best_times(
        flagged, upheld_time=expr("min(record_time) FILTER (WHERE ruling IS NULL)")
    )


def count_convictions_by_risk(
    risk_scores: DataFrame, rulings: DataFrame, bands: int = 10
) -> DataFrame:
    """Count the accounts in each `risk` band: in total, with any ruling, and with a `cheated` ruling."""
    reviewed_accounts = rulings.groupBy("account_id").agg(
        expr("bool_or(ruling = 'cheated') AS cheated")
    )
    lower_bound = expr(
        f"least(floor(risk * {bands}), {bands - 1}) / {bands} AS lowest_risk"
    )
    by_band = risk_scores.join(reviewed_accounts, "account_id", "left").groupBy(
        lower_bound
    )
    count_exprs = count("*").alias("accounts"), count("cheated").alias("reviewed")
    band_counts = by_band.agg(*count_exprs, count_if("cheated").alias("convicted"))
    return band_counts.withColumn("hit_rate", try_divide("convicted", "reviewed"))


def referee_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final ruling on each reviewed time after all appeals."""
    return get_final_rulings(read_table(spark, data_dir, "referee_verdicts"))


def standings_after_rulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute team points and ranks without the times ruled cheated, falling back to each player's next best."""
    league = League(spark, data_dir)
    rulings = referee_rulings(spark, data_dir)
    codes = IdCodes.covering(
        league.fetched, rulings, league.catalog, league.roster, keep_book=False
    )
    records, rulings, catalog, roster = map(
        codes.encode, (league.records, rulings, league.catalog, league.roster)
    )
    times = materialize(apply_rulings_to_bests(records, rulings))
    upheld_times = times.selectExpr(
        "map_id", "account_id", "upheld_time AS record_time"
    ).dropna()
    scored_dfs = (
        score_entries(join_bests_to_roster(bests, roster), catalog)
        for bests in (times, upheld_times)
    )
    return compare_totals(
        *(team_points_by_map(scored, roster) for scored in scored_dfs)
    )


def screening_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conviction rate of reviewed accounts in each of ten equal-width cheating risk bands."""
    return count_convictions_by_risk(
        cheat_risk_scores(spark, data_dir), referee_rulings(spark, data_dir)
    )
