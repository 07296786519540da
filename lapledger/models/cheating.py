"""A cheating risk score that prioritizes accounts for referee review. A high score is not proof of cheating.

Three signals are counted per account, each relative to its number of opportunities:

- `fast_times`: personal bests far below the other times on the map;
- `sudden_gains`: large improvements on an already typical time;
- `overlaps`: drives that last longer than the time elapsed since the account's previous finish.

Times are compared with the other times on the same map, however few. Maps with small samples are down-weighted.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from lapledger.league.records import (
    PERSONAL_BEST_KEY,
    DRIVE_KEY,
    get_best_times,
    deduplicate_drives,
)
from lapledger.league.summaries import compute_map_leaders
from lapledger.operators.joins import skew_join
from lapledger.operators.ordering import Running, with_preceding_aggregates
from lapledger.operators.salting import find_hot_keys
from lapledger.plans.league import League
from lapledger.reports.estimates import QUANTILE_ACCURACY
from lapledger.session import get_static_partition_count
from lapledger.storage.folders import checkpoint

# Weight of each signal's evidence. Clock and upload issues also cause overlaps, so those have the lowest weight.
SIGNAL_WEIGHTS = {"fast_times": 1.0, "sudden_gains": 0.5, "overlaps": 0.25}
# A time compared with this many others has weight 0.5; the weight increases with more rivals.
HALF_WEIGHT_RIVALS = 2
# A best is flagged below this fraction of the map's first quartile, or of the runner-up's time if that is slower.
FAST_TIME_RATIO = 0.75
# An improvement is flagged if the new time is below this fraction of both the previous best and the map's median.
SUDDEN_GAIN_RATIO = 0.8
# The weighted evidence, in nats, at which the risk score is 0.5.
HALF_RISK_EVIDENCE = 5.0


def add_drive_history(records: DataFrame, hot_accounts: Collection = ()) -> DataFrame:
    """Deduplicate drives and add the account's preceding `last_finish`, and its `previous_low` and `best` on the map.

    All windows share one shuffle by account. `hot_accounts`, too large for a single task, are scanned in slices.
    """
    order_cols = ["driven_at", "record_time", "map_id"]
    is_hot = col("account_id").isin(list(hot_accounts))
    account_map_window = Window.partitionBy(*reversed(PERSONAL_BEST_KEY)).orderBy(
        *order_cols
    )
    regular_history = deduplicate_drives(
        records.where(~is_hot).repartition("account_id")
    ).select(
        *DRIVE_KEY,
        lag("driven_at")
        .over(Window.partitionBy("account_id").orderBy(*order_cols))
        .alias("last_finish"),
        F.min("record_time")
        .over(account_map_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_low"),
        F.min("record_time")
        .over(Window.partitionBy(*reversed(PERSONAL_BEST_KEY)))
        .alias("best"),
    )
    if not hot_accounts:
        return regular_history
    hot_drives = checkpoint(deduplicate_drives(records.where(is_hot)).select(DRIVE_KEY))
    hot_history = with_preceding_aggregates(
        hot_drives, ["account_id"], order_cols, last_finish=Running.max("driven_at")
    )
    hot_history = with_preceding_aggregates(
        hot_history,
        PERSONAL_BEST_KEY,
        order_cols,
        previous_low=Running.min("record_time"),
    )
    hot_bests = get_best_times(hot_drives).withColumnRenamed("record_time", "best")
    return regular_history.unionByName(
        skew_join(hot_history, hot_bests, PERSONAL_BEST_KEY)
    )


def count_signals(drives: DataFrame) -> DataFrame:
    """Count each account's `drives` and, per signal, its hits, weighted hits and weighted opportunities.

    The weighted sums are named `SIGNAL_weight` and `SIGNAL_chances`. Expects the output of `add_drive_history`.
    """
    drives = checkpoint(
        drives.selectExpr(
            *PERSONAL_BEST_KEY,
            "record_time",
            "record_time = best AND (previous_low IS NULL OR record_time < previous_low) AS is_best",
            "if(record_time < previous_low, previous_low, NULL) AS beaten",
            "unix_millis(driven_at) - unix_millis(last_finish) < record_time AS overlaps",
        )
    )
    best_times = drives.where("is_best").select(*PERSONAL_BEST_KEY, "record_time")
    percentiles = percentile_approx("record_time", [0.25, 0.5], QUANTILE_ACCURACY)
    # On a map with few times the quartile is the leader's own time, so floor the baselines at the runner-up's.
    map_baselines = checkpoint(
        best_times.groupBy("map_id")
        .agg((count("*") - 1).alias("rivals"), percentiles.alias("cuts"))
        .join(compute_map_leaders(best_times), "map_id")
        .selectExpr(
            "map_id",
            "greatest(cuts[0], best_time + gap) AS quartile",
            "greatest(cuts[1], best_time + gap) AS median",
            f"rivals / (rivals + {HALF_WEIGHT_RIVALS}) AS weight",
        )
    )
    time_signals = skew_join(
        drives.where("is_best OR beaten IS NOT NULL"), map_baselines, "map_id"
    ).selectExpr(
        "account_id",
        "weight",
        f"if(is_best, record_time < {FAST_TIME_RATIO}D * quartile, NULL) AS fast_times",
        f"if(beaten IS NOT NULL, record_time < {SUDDEN_GAIN_RATIO}D * least(beaten, median), NULL) AS sudden_gains",
    )
    all_signals = time_signals.unionByName(
        drives.selectExpr("account_id", "1D AS weight", "overlaps"),
        allowMissingColumns=True,
    )
    return all_signals.groupBy("account_id").agg(
        (count("overlaps") + 1).alias("drives"),
        *(count_if(signal).alias(signal) for signal in SIGNAL_WEIGHTS),
        *(
            expr(f"sum(if({signal}, weight, 0)) AS {signal}_weight")
            for signal in SIGNAL_WEIGHTS
        ),
        *(
            expr(f"sum(if({signal} IS NULL, 0, weight)) AS {signal}_chances")
            for signal in SIGNAL_WEIGHTS
        ),
    )


def _log_likelihood_ratio(signal: str, base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of the account's rate against the league's, or 0 unless it is higher."""
    hits = col(f"{signal}_weight")
    trials = col(f"{signal}_chances")
    rate = try_divide(hits, trials)
    miss_term = when(
        rate < 1, (trials - hits) * log((1 - rate) / (1 - base_rate))
    ).otherwise(0.0)
    return when(rate > base_rate, hits * log(rate / base_rate) + miss_term).otherwise(
        0.0
    )


def compute_risk_scores(signal_counts: DataFrame) -> DataFrame:
    """Score each account's `risk` from 0 to 1 by how far its signals exceed league rates, and add its `main_signal`."""
    signal_counts = checkpoint(signal_counts)
    rate_template = (
        "coalesce((sum({0}_weight) + 1) / (sum({0}_chances) + 2), 0.5) AS {0}"
    )
    base_rates = signal_counts.selectExpr(
        *map(rate_template.format, SIGNAL_WEIGHTS)
    ).first()
    evidence = {
        signal: _log_likelihood_ratio(signal, base_rates[signal]) * weight
        for signal, weight in SIGNAL_WEIGHTS.items()
    }
    total_evidence = sum(evidence.values())
    strongest = greatest(
        *(
            struct(score, lit(signal).alias("signal"))
            for signal, score in evidence.items()
        )
    )
    return signal_counts.select(
        "account_id",
        "drives",
        *SIGNAL_WEIGHTS,
        (total_evidence / (total_evidence + HALF_RISK_EVIDENCE)).alias("risk"),
        when(total_evidence > 0, strongest["signal"]).alias("main_signal"),
    )


def cheat_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account's cheating risk from its times, improvements and sessions."""
    league = League(spark, data_dir)
    codes = league.record_codes
    accounts = codes.encode(league.fetched.select("account_id").dropna())
    hot_accounts = find_hot_keys(
        accounts, "account_id", get_static_partition_count(spark)
    )
    signal_counts = count_signals(
        add_drive_history(codes.encode(league.records), hot_accounts)
    )
    return compute_risk_scores(codes.decode(signal_counts, "account_id"))
