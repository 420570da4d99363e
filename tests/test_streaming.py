"""Streams give the batch answer whatever the batch boundaries, and across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.streaming import feeds as streams
from tests.support import assert_same, duck


def stage_by_day(spark, folder, days_first=None):
    """Write the landing log as one Parquet file per arrival day, in arrival order."""
    lines = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="tessera-landing-")
    days = sorted(r[0] for r in lines.select(F.to_date("arrived_at").alias("d")).distinct().collect())
    for i, day in enumerate(days):
        part = lines.where(F.to_date("arrived_at") == F.lit(day))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:04d}"))
    return landing, days


def parquet_files(root):
    return [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]


def test_ingest_over_many_batches_equals_batch_job(spark, sf_tiny):
    landing, _ = stage_by_day(spark, sf_tiny)
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    stream = streams.read_feed_stream(spark, landing + "/*", max_files_per_trigger=1)
    q = streams.start_delivery_ingest(stream, root)
    q.awaitTermination()
    assert q.lastProgress is not None and q.lastProgress["batchId"] > 2
    assert_same(streams.delivery_ingest_result(spark, root), duck(sf_tiny), streams.STREAM_DELIVERY_INGEST_SQL)


def test_daily_revenue_and_monitor_resume_after_restart(spark, sf_tiny):
    landing, days = stage_by_day(spark, sf_tiny)
    folders = sorted(os.listdir(landing))
    # First run sees only the first half of the deliveries, then stops.
    half = tempfile.mkdtemp(prefix="tessera-landing-half-")
    for name in folders[: len(folders) // 2]:
        os.symlink(os.path.join(landing, name), os.path.join(half, name))
    roots = {k: tempfile.mkdtemp(prefix=f"tessera-{k}-") for k in ("days", "monitor")}
    for source in (half, half):
        streams.start_daily_order_revenue(streams.read_feed_stream(spark, source + "/*", max_files_per_trigger=2), roots["days"]).awaitTermination()
        streams.start_arrival_monitor(streams.read_feed_stream(spark, source + "/*", max_files_per_trigger=2), roots["monitor"]).awaitTermination()
        for name in folders[len(folders) // 2:]:
            if not os.path.exists(os.path.join(half, name)):
                os.symlink(os.path.join(landing, name), os.path.join(half, name))
    con = duck(sf_tiny)
    assert_same(streams.daily_order_revenue_result(spark, roots["days"]), con, streams.STREAM_DAILY_ORDER_REVENUE_SQL)
    assert_same(streams.arrival_monitor_result(spark, roots["monitor"]), con, streams.STREAM_ARRIVAL_MONITOR_SQL)


def test_customer_latest_keeps_state(spark, sf_tiny):
    landing, _ = stage_by_day(spark, sf_tiny)
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    streams.start_customer_latest(streams.read_feed_stream(spark, landing + "/*", max_files_per_trigger=3), root).awaitTermination()
    assert_same(streams.customer_latest_result(spark, root), duck(sf_tiny), streams.STREAM_CUSTOMER_LATEST_SQL)


