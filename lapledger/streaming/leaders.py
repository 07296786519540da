"""Live map leaders. State is about one row per map, regardless of the number of players."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from lapledger.league.records import get_best_times, valid_records
from lapledger.league.summaries import compute_map_leaders
from lapledger.operators.ordering import top_k
from lapledger.storage.folders import checkpoint
from lapledger.storage.versioned import AppendLog, KeyedTable
from lapledger.streaming.live import BatchMergeTable, backfill, replay_in_order


class LiveLeaders(BatchMergeTable):
    """Each map's leader and runner-up. Best times only decrease, so re-entering the top two requires a new record."""

    name = "live_leaders"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        schema = "map_id string, leader_id string, best_time bigint, second_id string, gap bigint, untied boolean"
        self.leaders = KeyedTable(spark, f"{self.folder}/leaders", schema, ["map_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        top_two = top_k(
            get_best_times(valid_records(batch)),
            ["map_id"],
            ["record_time", "account_id"],
            2,
        )
        candidates = checkpoint(top_two.drop("position"))
        unpivot_expr = "stack(2, leader_id, best_time, second_id, best_time + gap) AS (account_id, record_time)"
        affected = self.leaders.read(before=batch_id, near=candidates).join(
            candidates, "map_id", "left_semi"
        )
        existing_times = affected.selectExpr("map_id", unpivot_expr).dropna()
        self.leaders.upsert(
            compute_map_leaders(get_best_times(existing_times.unionByName(candidates))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.leaders.read()


class LeadChanges(BatchMergeTable):
    """A log of leader changes per map and fetch run. Rows must arrive in `fetched_at` order.

    A batch may end in the middle of a run, so the latest run is buffered until a later one begins or `close_run`
    is called. Batches write even table versions, and `close_run` writes the odd versions between them.
    """

    name = "lead_changes"
    in_order = True
    LEAD = "lead struct<record_time: bigint, driven_at: timestamp, account_id: string>"
    ANNOUNCEMENT = (
        "map_id string, fetched_at timestamp, leader_id string, best_time bigint, "
        "previous_id string, previous_time bigint"
    )

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        runs_schema = f"map_id string, fetched_at timestamp, {self.LEAD}"
        self.runs = KeyedTable(spark, f"{self.folder}/runs", runs_schema, [])
        self.leads = KeyedTable(
            spark, f"{self.folder}/leads", f"map_id string, {self.LEAD}", ["map_id"]
        )
        self.log = AppendLog(
            spark,
            f"{self.folder}/announcements",
            self.ANNOUNCEMENT,
            dated_by="fetched_at",
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        version = 2 * batch_id
        self._finish_closing(version - 1)
        incoming = valid_records(batch).selectExpr(
            "map_id", "fetched_at", "struct(record_time, driven_at, account_id) AS lead"
        )
        pending = incoming.unionByName(self._open_run(version)).groupBy(
            "map_id", "fetched_at"
        )
        self.runs.replace(pending.agg(F.min("lead").alias("lead")), version)
        runs = self.runs.read(before=version + 1)
        self._announce(
            runs.where(col("fetched_at") < runs.agg(F.max("fetched_at")).scalar()),
            version,
        )

    def close_run(self) -> None:
        """Close the latest run and emit its lead changes. Call only after the query has caught up and stopped."""
        if next_version := self.runs.next_version():
            version = next_version if next_version % 2 else next_version - 1
            self.runs.replace(self.runs.read().limit(0), version)
            self._finish_closing(version)

    def read(self) -> DataFrame:
        return self.log.read()

    def _finish_closing(self, version: int) -> None:
        """Emit a closed run's lead changes unless already done, as `close_run` may have been interrupted."""
        if self.runs.has(version) and not self.leads.has(version):
            self._announce(self._open_run(version), version)

    def _open_run(self, version: int) -> DataFrame:
        runs = self.runs.read(before=version)
        return runs.where(col("fetched_at") == runs.agg(F.max("fetched_at")).scalar())

    def _announce(self, runs: DataFrame, version: int) -> None:
        preceding_window = (
            Window.partitionBy("map_id")
            .orderBy("fetched_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        existing_leads = self.leads.read(before=version, near=runs).withColumnRenamed(
            "lead", "held"
        )
        improved = (
            runs.join(existing_leads, "map_id", "left")
            .withColumn("previous", least("held", F.min("lead").over(preceding_window)))
            .where("previous IS NULL OR lead < previous")
        )
        lead_changes = improved.where(
            "NOT lead.account_id <=> previous.account_id"
        ).selectExpr(
            "map_id",
            "fetched_at",
            "lead.account_id AS leader_id",
            "lead.record_time AS best_time",
            "previous.account_id AS previous_id",
            "previous.record_time AS previous_time",
        )
        self.log.append(lead_changes, version)
        self.leads.upsert(
            improved.groupBy("map_id").agg(F.min("lead").alias("lead")), version
        )


def stream_map_leaders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each map's leader, runner-up and gap as records arrive."""
    return backfill(LiveLeaders(spark, out), data_dir).read()


def stream_lead_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit the maps that have a new leader after each fetch run."""
    changes = replay_in_order(LeadChanges, spark, data_dir, out)
    changes.close_run()
    return changes.read()
