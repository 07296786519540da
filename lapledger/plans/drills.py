"""Drills that verify failure recovery and caching on the cluster's own storage before a season goes live.

Each drill runs in a new temporary folder and never modifies a league's published tables.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lapledger.league.catalog import TRAINING_RANK
from lapledger.league.season import CLOSING_RUN, MID_SEASON
from lapledger.plans.league import League
from lapledger.plans.refresh import PUBLISHED_TABLES, Home, measure, refresh
from lapledger.storage.folders import StagingFolder, checkpoint, new_temp_path
from lapledger.storage.targets import FolderTarget


@dataclass(frozen=True)
class FailingTarget(FolderTarget):
    """A target that simulates a storage failure when publishing the table named by `fails_at`."""

    fails_at: str

    def adopt(self, table: str, staging: StagingFolder) -> None:
        if table == self.fails_at:
            raise OSError(f"The drill stopped the run before {table}.")
        super().adopt(table, staging)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh at mid-season, fail the next run after two tables, retry, and report table metrics after each run."""
    home = Home(spark, new_temp_path(spark, "drill"))
    run_options = [
        {"run_time": MID_SEASON, "fetched_before": MID_SEASON},
        {
            "run_time": CLOSING_RUN,
            "target": FailingTarget(spark, home.tables.folder, "campaign_stats"),
        },
        {"run_time": CLOSING_RUN + timedelta(hours=1)},
    ]
    run_metrics = []
    for run_no, options in enumerate(run_options, start=1):
        report = refresh(spark, data_dir, home.folder, **options)
        table_metrics = (
            measure(name, home.tables.read(name)).selectExpr(
                f"bigint({run_no}) AS run_no",
                "table_name",
                f"{report.succeeded} AS succeeded",
                "row_count",
                "points_sum",
                f"bigint({len(home.archive.stamps(name))}) AS snapshots",
            )
            for name in PUBLISHED_TABLES
        )
        run_metrics.append(checkpoint(reduce(DataFrame.unionByName, table_metrics)))
    return reduce(DataFrame.unionByName, run_metrics)


def catalog_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official maps through one cache four times (miss, hit, forced rebuild, hit) and summarize each read."""
    cache_dir = new_temp_path(spark, "drill")
    call_options = [
        {"training": False},
        {"training": True},
        {"training": True, "force": True},
        {"training": False},
    ]
    summaries = []
    for call_no, options in enumerate(call_options, start=1):
        official_df, rebuilt = League(
            spark, data_dir, store=cache_dir, **options
        ).official
        summary_df = official_df.selectExpr(
            f"bigint({call_no}) AS call_no",
            f"{rebuilt} AS rebuilt",
            "count(*) AS row_count",
            f"count_if(source_rank = {TRAINING_RANK}) AS training_rows",
            "count(DISTINCT map_id) AS maps",
        )
        # Checkpoint now, because a later call may overwrite the cached files.
        summaries.append(checkpoint(summary_df))
    return reduce(DataFrame.unionByName, summaries)
