"""Player activity reports. Records are first deduplicated to one row per account and day or month, so the date range
bounds the number of rows any account contributes to a task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from lapledger.functions.instants import epoch_day, utc_month
from lapledger.plans.league import League

ACCOUNT_DAY_WINDOW = "OVER (PARTITION BY account_id ORDER BY day)"


def active_days(records: DataFrame) -> DataFrame:
    """Return the distinct UTC days on which each account has a drive, as days since the Unix epoch."""
    return records.select("account_id", epoch_day("driven_at").alias("day")).distinct()


def compute_streaks(records: DataFrame) -> DataFrame:
    """Summarize each account's streaks of consecutive active days, including the longest (earliest on ties)."""
    streaks = (
        active_days(records)
        .withColumn("run", expr(f"day - row_number() {ACCOUNT_DAY_WINDOW}"))
        .groupBy("account_id", "run")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return streaks.groupBy("account_id").agg(
        expr("sum(days) AS active_days"),
        expr("count(*) AS streaks"),
        expr("max(days) AS longest_days"),
        expr(
            "date_from_unix_date(min(struct(-days, first_day)).first_day) AS longest_start"
        ),
        expr("date_from_unix_date(max(last_day)) AS last_active"),
    )


def retention(records: DataFrame) -> DataFrame:
    """Compute active account counts and retention rates by cohort (first active month) and month offset."""
    active_months = records.select(
        "account_id", utc_month("driven_at").alias("month")
    ).distinct()
    return (
        active_months.withColumn(
            "cohort", expr("min(month) OVER (PARTITION BY account_id)")
        )
        .groupBy(
            "cohort", expr("bigint(months_between(month, cohort)) AS months_later")
        )
        .agg(count("*").alias("accounts"))
        .withColumn("cohort_size", expr("max(accounts) OVER (PARTITION BY cohort)"))
        .withColumn("retention", expr("accounts / cohort_size"))
    )


def count_rolling_active_accounts(
    records: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact counts per date of new accounts and of distinct active accounts in each trailing window.

    An account is counted on a date through its most recent active day, so each active day covers the interval up to
    the account's next one. Identical intervals are pre-aggregated before being exploded into dates.
    """
    max_days = max(window_days)
    intervals = (
        active_days(records)
        .selectExpr(
            "day",
            f"least(lead(day) {ACCOUNT_DAY_WINDOW} - day, {max_days}) AS reach",
            f"lag(day) {ACCOUNT_DAY_WINDOW} IS NULL AS new",
        )
        .groupBy("day", "reach")
        .agg(count("*").alias("accounts"), count_if("new").alias("newcomers"))
    )
    counts = (
        intervals.withColumn("age", expr("explode(sequence(0, reach - 1))"))
        .groupBy(expr("date_from_unix_date(day + age) AS drive_date"))
        .agg(
            *(
                expr(f"sum(accounts) FILTER (WHERE age < {days}) AS active_{days}")
                for days in window_days
            ),
            expr("sum(newcomers) FILTER (WHERE age = 0) AS newcomers"),
        )
    )
    date_spine = intervals.selectExpr(
        "sequence(min(day), max(day)) AS days"
    ).selectExpr("explode(days) AS day")
    return (
        date_spine.selectExpr("date_from_unix_date(day) AS drive_date")
        .join(counts, "drive_date", "left")
        .fillna(0)
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's longest streak of consecutive days with a new record."""
    return compute_streaks(League(spark, data_dir).records)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many players in each monthly cohort set records in later months."""
    return retention(League(spark, data_dir).records)


def rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact rolling 1-day, 7-day and 28-day active player counts for each date."""
    return count_rolling_active_accounts(League(spark, data_dir).records)
