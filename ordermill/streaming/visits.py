"""Incrementally sessionize order requests by email.

Spark's session windows only emit a session once the watermark has closed it, and then drop late requests.
This job uses the output table as its state instead: each micro-batch is merged with the stored sessions
for its emails, so a late request can extend a session or merge two into one.
"""

from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, greatest, lit, unix_micros

from ordermill.functions import times
from ordermill.operators.keyed import join_aggregate, deduplicate_requests
from ordermill.shop import Change
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Changes, Version
from ordermill.streaming.job import StreamJob

SESSIONS = "visits"


def live_sessions(order_requests: DataFrame, gap_minutes: int = 30) -> StreamJob:
    """Build a job that sessionizes requests by email, starting a new session after a gap of over `gap_minutes`."""
    requests = deduplicate_requests(order_requests.dropna(subset=["email"])).select(
        "email",
        col("requested_at").alias("started_at"),
        col("requested_at").alias("ended_at"),
        lit(1).alias("request_count"),
        greatest("quantity", lit(0)).alias("units"),
    )
    return StreamJob(
        SESSIONS,
        requests,
        partial(_merge_sessions, gap=gap_minutes * times.MICROS_PER_MINUTE),
    )


def _merge_sessions(version: Version, batch_df: DataFrame, gap: int) -> Changes:
    # Requests in the same time bucket of length `gap` always share a session. Pre-aggregating them reduces
    # even a heavily skewed email to a few dozen rows per day for the window function below.
    new_df = _aggregate_sessions(
        batch_df.groupBy("email", floor(unix_micros("started_at") / gap).alias("part"))
    )
    existing_df = materialize(
        _find_extendable_sessions(
            version.read_or_empty(SESSIONS, new_df.schema), batch_df, gap
        )
    )
    email_window = Window.partitionBy("email").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        email_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sessions_df = (
        new_df.unionByName(existing_df)
        .withColumn(
            "follows_pause", times.micros_between(previous_end, "started_at") > gap
        )
        .withColumn("part", count_if("follows_pause").over(email_window))
    )
    sessions_df = _aggregate_sessions(partial_sessions_df.groupBy("email", "part"))
    return {
        SESSIONS: Change(
            added=sessions_df, removed=existing_df.select("email", "started_at")
        )
    }


def _find_extendable_sessions(
    sessions_df: DataFrame, batch_df: DataFrame, gap: int
) -> DataFrame:
    """Return the stored sessions that the batch could extend. Other sessions and their files are not rewritten."""
    time_ranges_df = batch_df.groupBy("email").agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    distance_micros = greatest(
        times.micros_between("ended_at", "first"),
        times.micros_between("last", "started_at"),
    )
    return (
        join_aggregate(sessions_df, time_ranges_df, "email", "inner")
        .filter(distance_micros <= gap)
        .select(sessions_df.columns)
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("request_count").alias("request_count"),
        F.sum("units").alias("units"),
    ).drop("part")
