"""Progress reports: map record history, personal best improvements, and initial versus current points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from lapledger.functions.instants import epoch_day
from lapledger.functions.integers import to_whole_seconds
from lapledger.league.records import PERSONAL_BEST_KEY, DRIVE_KEY
from lapledger.league.scoring import LEAGUE_POINTS_RULE
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import filter_new_minimums, top_k
from lapledger.plans.league import League
from lapledger.storage.folders import checkpoint


def find_record_breaking_drives(drives: DataFrame) -> DataFrame:
    """Return every drive that set a map record, with the previous holder and when the new record was beaten."""
    records = filter_new_minimums(
        drives.select(DRIVE_KEY),
        ["map_id"],
        ["driven_at", "record_time", "account_id"],
        "record_time",
    )
    # The window only sees a map's record-setting drives. Each is faster than the last, so this order is chronological.
    over_clause = "OVER (PARTITION BY map_id ORDER BY record_time DESC)"
    return records.selectExpr(
        "map_id",
        f"bigint(row_number() {over_clause}) AS record_no",
        "account_id",
        "record_time",
        "driven_at AS set_at",
        f"lead(driven_at) {over_clause} AS beaten_at",
        f"lag(account_id) {over_clause} AS previous_holder",
        "previous_low - record_time AS gain_ms",
    )


def improvements(drives: DataFrame) -> DataFrame:
    """Summarize the progress from first time to personal best for each account and map with an improvement."""
    best_history = filter_new_minimums(
        drives.select(DRIVE_KEY),
        PERSONAL_BEST_KEY,
        ["driven_at", "record_time"],
        "record_time",
    )
    return (
        best_history.withColumn("day", epoch_day("driven_at"))
        .groupBy(PERSONAL_BEST_KEY)
        .agg(
            expr("count(previous_low) AS improvements"),
            expr("max(record_time) AS first_time"),
            expr("min(record_time) AS best_time"),
            expr("max(previous_low - record_time) AS biggest_gain"),
            expr("bigint(max(day) - min(day)) AS days_to_best"),
        )
        .where("improvements > 0")
    )


def compute_rival_arrival_times(arrivals: DataFrame, k: int) -> DataFrame:
    """Return, per map and second, when the first `k` distinct accounts were faster and when the first `k` drove at all.

    `arrivals` holds each account's earliest timestamp per map and one-second bucket. Only the earliest `k` rows of
    a bucket can affect the result. These feed a running top-k from the fastest bucket to the slowest: each slot
    keeps its earliest candidate and passes the later one to the next slot, unless that account already holds a slot.
    """
    candidates = top_k(arrivals, ["map_id", "second"], ["arrived_at", "account_id"], k)
    candidates = candidates.selectExpr(
        "map_id", "second", "position", "struct(arrived_at, account_id) AS offer"
    )
    map_window = Window.partitionBy("map_id").orderBy("second", "position")
    preceding_window = map_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = map_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for slot in range(k):
        evicted = f"greatest(offer, held_{slot})"
        holders = ", ".join(f"holder_{index}" for index in range(slot + 1))
        candidates = (
            candidates.withColumn(f"held_{slot}", F.min("offer").over(preceding_window))
            .withColumn(f"final_{slot}", F.min("offer.arrived_at").over(full_window))
            .withColumn(f"holder_{slot}", expr(f"least(offer, held_{slot}).account_id"))
            .withColumn(
                "offer",
                expr(f"if({evicted}.account_id IN ({holders}), NULL, {evicted})"),
            )
        )
    return candidates.where("position = 1").select(
        "map_id",
        "second",
        array(*(f"held_{slot}.arrived_at" for slot in range(k))).alias("faster_since"),
        array(*(f"final_{slot}" for slot in range(k))).alias("present_since"),
    )


def compare_initial_and_current_points(records: DataFrame) -> DataFrame:
    """Score each personal best both as of the time it was driven and against all drives."""
    arrivals = checkpoint(
        records.groupBy(*PERSONAL_BEST_KEY, to_whole_seconds().alias("second")).agg(
            F.min("driven_at").alias("arrived_at"),
            expr("min(struct(record_time, driven_at)) AS best"),
        )
    )
    bests = arrivals.groupBy(PERSONAL_BEST_KEY).agg(
        expr("min(second) AS second"), expr("min(best).driven_at AS driven_at")
    )
    rival_arrivals = compute_rival_arrival_times(
        arrivals.drop("best"), LEAGUE_POINTS_RULE.podium
    )

    def build_points_expr(predicate: str):
        field_size, ahead_count = (
            f"size(filter({column}, since -> {predicate}))"
            for column in ("present_since", "faster_since")
        )
        return LEAGUE_POINTS_RULE.points(expr(field_size), expr(ahead_count))

    return skew_join(bests, rival_arrivals, ["map_id", "second"]).select(
        *PERSONAL_BEST_KEY,
        "driven_at",
        build_points_expr("since <= driven_at").alias("points_then"),
        build_points_expr("since IS NOT NULL").alias("points_now"),
    )


def map_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's record history, including who set each record and how long it stood."""
    return find_record_breaking_drives(League(spark, data_dir).drives)


def personal_best_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's improvement on each map, from first time to personal best."""
    return improvements(League(spark, data_dir).drives)


def points_when_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points each personal best earned when it was set with the points it earns now."""
    return compare_initial_and_current_points(League(spark, data_dir).records)
