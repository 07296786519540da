"""Daily drive counts, finalized after a one-week grace period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from lapledger.functions.instants import epoch_day, utc_date
from lapledger.league import schemas
from lapledger.league.records import DRIVE_KEY, valid_records
from lapledger.storage.folders import checkpoint
from lapledger.storage.versioned import AppendLog, KeyedTable
from lapledger.streaming.live import BatchMergeTable, replay_in_order

GRACE_DAYS = 7


class DailyDriveCounts(BatchMergeTable):
    """On-time and late drive counts per day. A drive is on time if it was first fetched before its day closed.

    Rows should arrive in `fetched_at` order. Out-of-order rows are classified by the latest fetch time counted so far,
    so the on-time counts of a closed day never change. Late drives are also written to `late_drives`.
    """

    name = "daily_closing"
    in_order = True
    DRIVE = f"{schemas.DRIVES_SCHEMA}, first_fetched timestamp, drive_date date, is_late boolean"
    DAY = "drive_date date, on_time bigint, late bigint, accounts bigint, last_fetched timestamp"

    def __init__(self, spark: SparkSession, out: str | None = None):
        super().__init__(spark, out)
        self.drives = AppendLog(
            spark, f"{self.folder}/drives", self.DRIVE, ["account_id"], "driven_at"
        )
        late_schema = f"{schemas.DRIVES_SCHEMA}, first_fetched timestamp"
        self.late_drives = AppendLog(
            spark, f"{self.folder}/late_drives", late_schema, dated_by="first_fetched"
        )
        self.days = KeyedTable(spark, f"{self.folder}/days", self.DAY, [])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(
            valid_records(batch)
            .groupBy(DRIVE_KEY)
            .agg(F.min("fetched_at").alias("first_fetched"))
        )
        daily_counts = self.days.read(before=batch_id)
        existing = self.drives.read(before=batch_id, near=incoming)
        unseen = incoming.join(existing, DRIVE_KEY, "left_anti")
        as_of = greatest(
            "first_fetched", daily_counts.agg(F.max("last_fetched")).scalar()
        )
        derived_cols = {
            "drive_date": utc_date("driven_at"),
            "is_late": epoch_day(as_of) > epoch_day("driven_at") + GRACE_DAYS,
        }
        new_drives = checkpoint(unseen.withColumns(derived_cols))
        self.drives.append(new_drives, batch_id)
        self.late_drives.append(new_drives.where("is_late"), batch_id)

        visit_key = ["drive_date", "account_id"]
        new_on_time = new_drives.where("NOT is_late")
        existing_on_time = existing.where("NOT is_late")
        first_visits = (
            new_on_time.select(visit_key)
            .distinct()
            .join(existing_on_time.select(visit_key).distinct(), visit_key, "left_anti")
        )
        count_deltas = new_drives.selectExpr(
            "drive_date",
            "bigint(NOT is_late) AS on_time",
            "bigint(is_late) AS late",
            "first_fetched AS last_fetched",
        )
        totals = (
            daily_counts.unionByName(count_deltas, allowMissingColumns=True)
            .unionByName(
                first_visits.selectExpr("drive_date", "1L AS accounts"),
                allowMissingColumns=True,
            )
            .groupBy("drive_date")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("on_time", "late", "accounts")
                ),
                F.max("last_fetched").alias("last_fetched"),
            )
        )
        self.days.replace(totals.fillna(0), batch_id)

    def read(self) -> DataFrame:
        return self.days.read().drop("last_fetched")


def stream_daily_closing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Close each race day a week after it ends and route late records to a side table."""
    return replay_in_order(DailyDriveCounts, spark, data_dir, out).read()
