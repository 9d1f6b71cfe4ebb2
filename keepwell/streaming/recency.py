"""Keep per-holder activity features current while the transaction and login feeds arrive.

Each job is a Structured Streaming query over a folder the feed lands in:

    feed files -> filter -> (dedup) -> groupBy(holder_id) state -> update rows -> upsert log

* Progress and aggregation state live in the query's checkpoint, so a stop and
  restart anywhere resumes without losing or double counting a row.
* Transactions can be delivered twice, even in different batches, so the
  stream keeps one copy per ``txn_id`` in the deduplication state; only the
  rows that feed the windowed counts need their id remembered (own postings of
  the last year); older rows only move a minimum, where a copy is harmless, so
  they are folded by (holder, day, kind) and the state stays bounded by the
  one-year window instead of growing with the whole feed.
* No watermark drops late rows: postings booked up to months after posting
  still count.
* Streaming deduplication has no map-side combine: within one micro-batch,
  all copies of one transaction meet in one task.  ``max_files_per_trigger``
  bounds a batch, and with it that task.
* Each micro-batch appends the changed holders' current values to an upsert
  log, one folder per batch (a replayed batch writes identical rows again);
  :func:`current_rows` reads the newest value per holder, starting from the
  newest snapshot that :func:`compact` folded the earlier batches into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepwell.functions.exprs import NO_DAYS, as_of_literal, days_ago, flag, ts_lit
from keepwell.sources import store
from keepwell.sources.raw import RawTables
from keepwell.sources.schemas import ACCOUNT_TXNS, LOGINS


def upsert_log(out_dir: str):
    """foreachBatch sink: append the batch's changed holder rows under ``out_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)
    return write


def _complete(spark: SparkSession, out_dir: str, prefix: str) -> list[tuple[int, str]]:
    """(batch id, folder) of the complete folders of one kind (``b`` batches, ``s`` snapshots)."""
    found = []
    for d in store.list_dirs(spark, out_dir):
        if d.startswith(prefix) and store.path_exists(spark, f"{out_dir}/{d}/_SUCCESS"):
            found.append((int(d[1:13]), f"{out_dir}/{d}"))
    return sorted(found)


def current_rows(spark: SparkSession, out_dir: str, value_cols: list[str]) -> DataFrame | None:
    """Newest row per holder: the newest complete snapshot plus every complete batch after it."""
    snaps = _complete(spark, out_dir, "s")
    upto = snaps[-1][0] if snaps else -1
    paths = ([snaps[-1][1]] if snaps else []) + [p for b, p in _complete(spark, out_dir, "b") if b > upto]
    if not paths:
        return None
    log = spark.read.parquet(*paths)
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v")
    return log.groupBy("holder_id").agg(latest).select("holder_id", "v.*")


def compact(spark: SparkSession, out_dir: str, value_cols: list[str]) -> str | None:
    """Fold the log into a snapshot folder so readers skip the batches before it.

    Nothing is deleted: the snapshot is a new folder named after the last
    batch it covers, and older folders are simply no longer read.
    """
    batches = _complete(spark, out_dir, "b")
    cur = current_rows(spark, out_dir, value_cols + ["batch_id"])
    if cur is None or not batches:
        return None
    path = f"{out_dir}/s{batches[-1][0]:012d}-{uuid.uuid4().hex[:8]}"
    cur.write.parquet(path)
    return path


def txn_activity_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, as_of=None,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the transaction-activity stream (recency, 3/6/12-month counts, branch recency)."""
    a = as_of_literal(as_of)
    src = (spark.readStream.schema(ACCOUNT_TXNS).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(feed_dir))
    ago = days_ago("posted_at", a)
    own = F.col("initiated_by") == "CUSTOMER"
    branch = F.col("channel") == "BRANCH"
    # rows that are neither own nor made in a branch change no column, so they never reach the state
    v = (src.filter(F.col("amount").isNotNull() & (F.col("posted_at") < ts_lit(a)) & (own | branch))
         .select("txn_id", "holder_id", ago.alias("ago"), flag(own).alias("own"), flag(branch).alias("branch")))
    counted = (F.col("own") == 1) & (F.col("ago") <= 365)
    # remembered ids only where a copy would be counted twice; other rows fold by (holder, day, kind)
    keyed = v.withColumns({
        "k1": F.when(counted, F.col("txn_id")).otherwise(F.col("holder_id")),
        "k2": F.when(counted, F.lit(-1)).otherwise(F.col("ago") * 4 + F.col("own") * 2 + F.col("branch")),
    })
    once = keyed.dropDuplicates(["k1", "k2"])
    o = F.col("own") == 1
    agg = once.groupBy("holder_id").agg(
        F.min(F.when(o, F.col("ago"))).alias("days_since_txn"),
        F.count(F.when(o & (F.col("ago") <= 91), 1)).alias("num_txn_3m"),
        F.count(F.when(o & (F.col("ago") <= 182), 1)).alias("num_txn_6m"),
        F.count(F.when(o & (F.col("ago") <= 365), 1)).alias("num_txn_12m"),
        F.min(F.when(F.col("branch") == 1, F.col("ago"))).alias("last_branch_visit_days"),
    )
    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(upsert_log(out_dir)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


TXN_ACTIVITY_COLUMNS = ["days_since_txn", "num_txn_3m", "num_txn_6m", "num_txn_12m", "last_branch_visit_days"]


def current_txn_activity(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """The stream's result for every holder (9999 days and 0 counts without own transactions)."""
    holders = RawTables(spark, raw_dir).holders.select("holder_id")
    cur = current_rows(spark, out_dir, TXN_ACTIVITY_COLUMNS)
    df = holders if cur is None else holders.join(cur, "holder_id", "left")
    return df.select(
        "holder_id",
        *[F.coalesce(F.col(c) if cur is not None else F.lit(None), F.lit(NO_DAYS if c in (
            "days_since_txn", "last_branch_visit_days") else 0)).cast("long").alias(c) for c in TXN_ACTIVITY_COLUMNS])


def login_recency_stream(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, as_of=None,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the login-recency stream: days since the last successful login per holder.

    A minimum is unchanged by repeated deliveries and arrival order, so no
    deduplication state is needed; the state is one row per holder.
    """
    a = as_of_literal(as_of)
    src = spark.readStream.schema(LOGINS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_dir)
    ok = (F.col("outcome") == "SUCCESS") & (F.col("login_at") < ts_lit(a))
    agg = (src.filter(ok).groupBy("holder_id")
           .agg(F.min(days_ago("login_at", a)).alias("days_since_login")))
    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(upsert_log(out_dir)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_login_recency(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """The login stream's result for every holder (9999 days and inactive without a login)."""
    holders = RawTables(spark, raw_dir).holders.select("holder_id")
    cur = current_rows(spark, out_dir, ["days_since_login"])
    d = F.coalesce(F.col("days_since_login") if cur is not None else F.lit(None), F.lit(NO_DAYS)).cast("long")
    df = holders if cur is None else holders.join(cur, "holder_id", "left")
    return df.select("holder_id", d.alias("days_since_login"), flag(d < 60).alias("digital_banking_active"))
