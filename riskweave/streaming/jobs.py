"""Structured Streaming jobs: sessions, IP crowding, per-user daily activity, blocklist alerts.

Sources read a log folder (or one file of it) as an unbounded stream in file
order; rows may be late or out of time order, and nothing is dropped for
lateness, because ``day`` and clock text are not event times a watermark could
bound. Every job keeps its state in the checkpoint folder, so a restart
resumes where the last committed micro-batch ended.

Sinks that change earlier results use an *update log*: each micro-batch's
updated rows are written to ``batch_id=N/attempt=...`` under the sink; a
batch replayed after a failure writes a second attempt instead of replacing
anything, readers use one complete attempt per batch, and the current result
is the newest row per key. Alert sinks are plain appends through the file sink,
which records committed batches and so never writes one twice.

Each job has a ``start_*`` function returning the running query and a
``read_*`` function returning the current result. The ``stream_*``
functions run a job over the stored logs until all input is processed and
return the result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskweave.functions.clock import with_time_fields
from riskweave.operators.events import OP, TXN
from riskweave.operators.rules import blocklist_keys, normalised_merchant
from riskweave.session import scratch_path
from riskweave.sources.schemas import MERCHANT_BLOCKLIST, OPERATIONS, TRANSACTIONS
from riskweave.sources.sinks import is_complete, is_file, list_names
from riskweave.sources.tables import table_path

SESSION_GAP = 10
#: Files per source that a micro-batch takes at most, unless the caller says otherwise.
FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int) -> DataFrame:
    """A parquet folder, or a single parquet file, as a stream under a declared schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _write_batch(sink: str):
    """Write each micro-batch attempt to its own folder; nothing is ever replaced."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(os.path.join(sink, f"batch_id={batch_id}", attempt))
    return write


def _committed_batches(spark: SparkSession, sink: str, after: int = -1) -> list[str]:
    """One complete attempt folder per batch after ``after`` (the first by name when a batch was replayed)."""
    paths = []
    for name in list_names(spark, sink):
        if not name.startswith("batch_id=") or int(name.split("=")[1]) <= after:
            continue
        folder = os.path.join(sink, name)
        attempts = sorted(a for a in list_names(spark, folder)
                          if a.startswith("attempt=") and is_complete(spark, os.path.join(folder, a)))
        if attempts:
            paths.append(os.path.join(folder, attempts[0]))
    return paths


def _query_name(name: str) -> str:
    """A query name unique in the session, so two runs of one job can be active together."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def _start_update_log(updates: DataFrame, sink: str, checkpoint: str, name: str,
                      available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update").queryName(_query_name(name))
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


COMPACTED = "compacted"


def _batch_of(path: str) -> int:
    return int(os.path.basename(os.path.dirname(path)).split("=")[1])


def _compacted(spark: SparkSession, sink: str) -> tuple[int, str | None]:
    """The newest complete compaction: (last batch it covers, its folder)."""
    root = os.path.join(sink, COMPACTED)
    done = [(int(n.split("=")[1].split("-")[0]), os.path.join(root, n))
            for n in list_names(spark, root)
            if n.startswith("upto=") and is_complete(spark, os.path.join(root, n))]
    return max(done) if done else (-1, None)


def _latest(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Newest row per key of an update log (rows of the highest batch holding the key).

    Reads the newest compaction, if any, plus the batches after it.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    upto, base = _compacted(spark, sink)
    paths = _committed_batches(spark, sink, upto)
    parts = []
    if base is not None:
        parts.append(spark.read.schema(full).parquet(base))
    if paths:
        parts.append(spark.read.schema(full).option("basePath", sink).parquet(*paths)
                     .select(*full.names))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")) \
        .select(*schema.names)


def compact_update_log(spark: SparkSession, sink: str, log: str) -> str | None:
    """Write the current rows of an update log as one compaction; return its folder.

    ``log`` is ``"sessions"``, ``"user_day_activity"`` or ``"ip_crowding"``.
    Without batches since the last compaction there is nothing to write, and None is returned.
    Later reads start from the compaction and do not open the batches it
    covers. Nothing is
    deleted; the covered batch folders can be archived by the operator.
    """
    schema, keys = UPDATE_LOGS[log]
    batches = [_batch_of(p) for p in _committed_batches(spark, sink, _compacted(spark, sink)[0])]
    if not batches:
        return None
    upto = max(batches)
    current = _latest(spark, sink, schema, keys).withColumn("batch_id", F.lit(upto).cast("long"))
    target = os.path.join(sink, COMPACTED, f"upto={upto:09d}-{uuid.uuid4().hex[:8]}")
    current.write.mode("errorifexists").parquet(target)
    return target


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


# --- per-user daily activity -------------------------------------------------------

DAY_ACTIVITY = T.StructType([
    T.StructField("UID", T.LongType()), T.StructField("day", T.IntegerType()),
    T.StructField("op_events", T.LongType()), T.StructField("txn_events", T.LongType()),
    T.StructField("amount", T.DoubleType())])


def start_user_day_activity(spark: SparkSession, op_path: str, txn_path: str, sink: str,
                            checkpoint: str, available_now: bool = True,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Running per-(UID, day) operation and payment counts and payment amount."""
    op = read_stream(spark, op_path, OPERATIONS, files_per_trigger).select(
        "UID", "day", F.lit(OP).alias("type"), F.lit(None).cast("double").alias("amt"))
    txn = read_stream(spark, txn_path, TRANSACTIONS, files_per_trigger).select(
        "UID", "day", F.lit(TXN).alias("type"), F.col("trans_amt").alias("amt"))
    counts = (op.unionByName(txn)
              .filter(F.col("UID").isNotNull() & F.col("day").isNotNull())
              .groupBy("UID", "day")
              .agg(F.count_if(F.col("type") == OP).alias("op_events"),
                   F.count_if(F.col("type") == TXN).alias("txn_events"),
                   F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amount")))
    return _start_update_log(counts, sink, checkpoint, "user_day_activity", available_now)


def read_user_day_activity(spark: SparkSession, sink: str) -> DataFrame:
    return _latest(spark, sink, DAY_ACTIVITY, ["UID", "day"])


def stream_user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user daily operations, payments and amount, maintained as both logs stream in."""
    sink, checkpoint = _run_dirs(spark, "stream_user_day_activity")
    start_user_day_activity(spark, table_path(data_dir, "op_train"),
                            table_path(data_dir, "txn_train"), sink, checkpoint).awaitTermination()
    return read_user_day_activity(spark, sink)


# --- IP crowding ---------------------------------------------------------------------

IP_USER = T.StructType([
    T.StructField("ip1", T.StringType()), T.StructField("UID", T.LongType()),
    T.StructField("events", T.LongType()), T.StructField("first_day", T.IntegerType()),
    T.StructField("last_day", T.IntegerType())])


def start_ip_crowding(spark: SparkSession, op_path: str, sink: str, checkpoint: str,
                      available_now: bool = True,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Running per-(IP, user) operation counts and day range.

    State is keyed by (ip1, UID), so a gateway IP shared by millions of users
    spreads over every state partition instead of one.
    """
    op = read_stream(spark, op_path, OPERATIONS, files_per_trigger)
    pairs = (op.filter(F.col("ip1").isNotNull() & F.col("UID").isNotNull())
             .groupBy("ip1", "UID")
             .agg(F.count("*").alias("events"), F.min("day").alias("first_day"),
                  F.max("day").alias("last_day")))
    return _start_update_log(pairs, sink, checkpoint, "ip_crowding", available_now)


def read_ip_crowding(spark: SparkSession, sink: str) -> DataFrame:
    """Per IP: operations, distinct users, first and last day, from the current pairs."""
    pairs = _latest(spark, sink, IP_USER, ["ip1", "UID"])
    return pairs.groupBy("ip1").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("*").alias("users"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def stream_ip_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations and distinct users per IP, maintained as operations stream in."""
    sink, checkpoint = _run_dirs(spark, "stream_ip_crowding")
    start_ip_crowding(spark, table_path(data_dir, "op_train"), sink, checkpoint).awaitTermination()
    return read_ip_crowding(spark, sink)


# --- blocklist alerts --------------------------------------------------------------

ALERT_COLUMNS = ["UID", "day", "time", "merchant", "trans_amt"]


def start_blocklist_alerts(spark: SparkSession, txn_path: str, blocklist: DataFrame, sink: str,
                           checkpoint: str, available_now: bool = True,
                           files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Append one alert per incoming payment whose merchant is on the blocklist.

    Merchants match after trimming white space and ignoring case; the
    blocklist is a static table joined to every micro-batch.
    """
    keys = blocklist_keys(blocklist)
    txn = read_stream(spark, txn_path, TRANSACTIONS, files_per_trigger)
    alerts = (txn.withColumn("_mkey", normalised_merchant(F.col("merchant")))
              .join(keys, "_mkey").select(*ALERT_COLUMNS))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .queryName(_query_name("blocklist_alerts"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(sink)


def read_blocklist_alerts(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType([f for f in TRANSACTIONS.fields if f.name in ALERT_COLUMNS])
    return spark.read.schema(schema).parquet(sink).select(*ALERT_COLUMNS)


def stream_blocklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every scoring payment to a blocklisted merchant."""
    sink, checkpoint = _run_dirs(spark, "stream_blocklist_alerts")
    blocklist = spark.read.schema(MERCHANT_BLOCKLIST).parquet(table_path(data_dir, "merchant_blocklist"))
    start_blocklist_alerts(spark, table_path(data_dir, "txn_score"), blocklist, sink,
                           checkpoint).awaitTermination()
    return read_blocklist_alerts(spark, sink)


# --- sessions -----------------------------------------------------------------------

SESSION_ROWS = T.StructType([
    T.StructField("UID", T.LongType()), T.StructField("period", T.IntegerType()),
    T.StructField("start_minute", T.IntegerType()), T.StructField("end_minute", T.IntegerType()),
    T.StructField("op_events", T.LongType()), T.StructField("txn_events", T.LongType())])

# Per user: the active minutes so far with their operation and payment counts.
# A user can be active in at most 30 * 1440 minutes, which bounds the state.
MINUTE_STATE = T.StructType([
    T.StructField("minutes", T.ArrayType(T.IntegerType())),
    T.StructField("op_n", T.ArrayType(T.LongType())),
    T.StructField("txn_n", T.ArrayType(T.LongType()))])


def sessions_of(minutes: np.ndarray, op_n: np.ndarray, txn_n: np.ndarray,
                gap: int = SESSION_GAP) -> pd.DataFrame:
    """Sessions of one user's sorted active minutes: a gap over ``gap`` starts a new one."""
    starts = np.ones(len(minutes), dtype=bool)
    starts[1:] = np.diff(minutes) > gap
    period = np.cumsum(starts)
    frame = pd.DataFrame({"period": period, "minute": minutes, "op": op_n, "txn": txn_n})
    out = frame.groupby("period", sort=True).agg(
        start_minute=("minute", "min"), end_minute=("minute", "max"),
        op_events=("op", "sum"), txn_events=("txn", "sum")).reset_index()
    return out


def _update_sessions(key: tuple, batches: Iterator[pd.DataFrame],
                     state: GroupState) -> Iterator[pd.DataFrame]:
    new = pd.concat(list(batches), ignore_index=True)
    flags = pd.DataFrame({"minute_index": new["minute_index"],
                          "op": (new["type"] == OP).astype("int64"),
                          "txn": (new["type"] == TXN).astype("int64")})
    counts = flags.groupby("minute_index")[["op", "txn"]].sum()
    if state.exists:
        minutes, op_n, txn_n = state.get
        old = pd.DataFrame({"op": list(op_n), "txn": list(txn_n)},
                           index=pd.Index(list(minutes), name="minute_index"))
        counts = old.add(counts, fill_value=0)
    counts = counts.sort_index()
    minutes = counts.index.to_numpy(dtype=np.int64)
    op_n = counts["op"].to_numpy(dtype=np.int64)
    txn_n = counts["txn"].to_numpy(dtype=np.int64)
    state.update(([int(m) for m in minutes], [int(v) for v in op_n], [int(v) for v in txn_n]))
    out = sessions_of(minutes, op_n, txn_n)
    out.insert(0, "UID", key[0])
    yield out.astype({"UID": "int64", "period": "int32", "start_minute": "int32",
                      "end_minute": "int32", "op_events": "int64", "txn_events": "int64"})


def start_sessions(spark: SparkSession, op_path: str, txn_path: str, sink: str, checkpoint: str,
                   available_now: bool = True,
                   files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Running activity sessions per user; every micro-batch re-emits the touched users' sessions.

    A late event can merge two sessions or renumber later ones, so the whole
    session list of a touched user is emitted and replaces the previous one.
    """
    def side(path: str, schema: T.StructType, kind: int) -> DataFrame:
        return read_stream(spark, path, schema, files_per_trigger).select("UID", "day", "time", F.lit(kind).alias("type"))

    events = with_time_fields(side(op_path, OPERATIONS, OP).unionByName(side(txn_path, TRANSACTIONS, TXN)))
    rows = (events.filter(F.col("UID").isNotNull() & F.col("minute_index").isNotNull())
            .select("UID", "minute_index", "type"))
    sessions = rows.groupBy("UID").applyInPandasWithState(
        _update_sessions, SESSION_ROWS, MINUTE_STATE, "update", GroupStateTimeout.NoTimeout)
    return _start_update_log(sessions, sink, checkpoint, "sessions", available_now)


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    return _latest(spark, sink, SESSION_ROWS, ["UID"])


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's activity sessions, maintained as both logs stream in."""
    sink, checkpoint = _run_dirs(spark, "stream_sessions")
    start_sessions(spark, table_path(data_dir, "op_train"), table_path(data_dir, "txn_train"),
                   sink, checkpoint).awaitTermination()
    return read_sessions(spark, sink)


# Update logs by name: row schema and key columns.
UPDATE_LOGS = {
    "sessions": (SESSION_ROWS, ["UID"]),
    "user_day_activity": (DAY_ACTIVITY, ["UID", "day"]),
    "ip_crowding": (IP_USER, ["ip1", "UID"]),
}
