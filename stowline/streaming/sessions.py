"""Streaming sessionization of operator scans."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_false, null_as_zero
from stowline.functions.times import seconds_between, timestamp_ntz_lit
from stowline.operators.joins import union_by_name
from stowline.plans.stock.tasks import filter_by_known_accounts
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Source
from stowline.streaming.runner import StreamJob

SCHEMA = "admin_id bigint, first_scan timestamp_ntz, last_scan timestamp_ntz, scans bigint, units bigint"
SESSION_KEY = ["admin_id", "first_scan"]
SESSION_GAP = timedelta(minutes=30)


def stream_operator_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Group each known account's scans into sessions, split by gaps of more than 30 minutes.

    A late scan may extend a stored session or merge two, in which case the old rows are replaced.
    """
    job = StreamJob("operator_sessions", spark, source, output, landing)
    sessions_table = job.table("sessions", SCHEMA, key=SESSION_KEY)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        new_intervals = materialize(
            _preaggregate_scans(filter_by_known_accounts(batch_df, job.snap))
        )
        min_time, max_time = new_intervals.agg(
            F.min("first_scan"), F.max("last_scan")
        ).first()
        if min_time is None:
            return
        candidate_sessions = sessions_table.read().filter(
            (F.col("last_scan") >= timestamp_ntz_lit(min_time) - F.lit(SESSION_GAP))
            & (F.col("first_scan") <= timestamp_ntz_lit(max_time) + F.lit(SESSION_GAP))
        )
        intervals = materialize(_assign_sessions(candidate_sessions, new_intervals))
        merged_sessions = intervals.groupBy("admin_id", "session").agg(
            F.min("first_scan").alias("first_scan"),
            F.max("last_scan").alias("last_scan"),
            F.sum("scans").alias("scans"),
            F.sum("units").alias("units"),
        )
        superseded_sessions = intervals.filter(
            F.col("stored") & (F.col("first_scan") > F.col("session"))
        )
        sessions_table.merge(
            batch_id,
            upserts=merged_sessions.drop("session"),
            deletes=superseded_sessions,
        )

    scans = job.arrivals("inventory_transaction").filter(
        F.col("created_date").isNotNull()
    )
    job.for_each_batch(
        scans.select("created_admin_id", "created_date", "quantity"), process_batch
    )
    return sessions_table.read()


def _preaggregate_scans(scans: DataFrame) -> DataFrame:
    """Aggregate each account's scans into time buckets of length ``SESSION_GAP``.

    Scans in the same bucket always share a session. This leaves at most 48 rows per account per
    day, even for an automated account that produces most of the scans, so the per-account window
    partitions stay small at any volume.
    """
    event_time = F.col("created_date")
    day = F.to_date(event_time).cast("timestamp_ntz")
    bucket = F.floor(
        seconds_between(day, event_time) / int(SESSION_GAP.total_seconds())
    )
    return (
        scans.groupBy(
            F.col("created_admin_id").alias("admin_id"),
            F.struct(day, bucket).alias("at"),
        )
        .agg(
            F.min(event_time).alias("first_scan"),
            F.max(event_time).alias("last_scan"),
            F.count("*").alias("scans"),
            null_as_zero(F.sum("quantity")).alias("units"),
        )
        .drop("at")
    )


def _assign_sessions(stored_sessions: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Label each interval with its ``session`` start time, keeping only sessions with new scans."""
    intervals = union_by_name(
        [
            stored_sessions.withColumn("stored", F.lit(True)),
            new_intervals.withColumn("stored", F.lit(False)),
        ]
    )
    account_window = Window.partitionBy("admin_id").orderBy("first_scan")
    previous_end = F.max("last_scan").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = null_as_false(
        F.col("first_scan") <= previous_end + F.lit(SESSION_GAP)
    )
    session_window = Window.partitionBy("admin_id", "session")
    return (
        intervals.withColumn("opens", F.when(~continues_session, F.col("first_scan")))
        .withColumn("session", F.max("opens").over(account_window))
        .withColumn("untouched", F.bool_and("stored").over(session_window))
        .filter(~F.col("untouched"))
    )
