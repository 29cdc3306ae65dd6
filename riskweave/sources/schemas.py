"""Declared schemas of the stored tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# App operation log, 20 columns in stored order.
OPERATIONS = _struct(
    ("UID", L), ("day", I), ("mode", S), ("success", S), ("time", S), ("os", S),
    ("version", S), ("device1", S), ("device2", S), ("device_code1", S),
    ("device_code2", S), ("device_code3", S), ("mac1", S), ("mac2", S), ("ip1", S),
    ("ip2", S), ("wifi", S), ("geo_code", S), ("ip1_sub", S), ("ip2_sub", S),
)

# Payment log, 27 columns in stored order.
TRANSACTIONS = _struct(
    ("UID", L), ("channel", S), ("day", I), ("time", S), ("trans_amt", D),
    ("amt_src1", S), ("merchant", S), ("code1", S), ("code2", S), ("trans_type1", S),
    ("acc_id1", S), ("device_code1", S), ("device_code2", S), ("device_code3", S),
    ("device1", S), ("device2", S), ("mac1", S), ("ip1", S), ("bal", D), ("amt_src2", S),
    ("acc_id2", S), ("acc_id3", S), ("geo_code", S), ("trans_type2", S),
    ("market_code", S), ("market_type", S), ("ip1_sub", S),
)

# Event feeds: deliveries of log events, the same event more than once at times.
OPERATION_FEED = T.StructType([T.StructField("event_id", L), *OPERATIONS])
TRANSACTION_FEED = T.StructType([T.StructField("event_id", L), *TRANSACTIONS])

TAGS = _struct(("UID", L), ("Tag", I))
USER_SCORES = _struct(("UID", L), ("Tag", D))
MODEL_SCORES = _struct(("UID", L), ("model", S), ("fold", I), ("score", D))
USER_IDS = _struct(("UID", L))
MERCHANT_BLOCKLIST = _struct(("merchant", S), ("source", S))

TABLES: dict[str, T.StructType] = {
    "op_train": OPERATIONS,
    "op_score": OPERATIONS,
    "txn_train": TRANSACTIONS,
    "txn_score": TRANSACTIONS,
    "op_feed": OPERATION_FEED,
    "txn_feed": TRANSACTION_FEED,
    "tag_train": TAGS,
    "score_roster": USER_SCORES,
    "prior_scores": USER_SCORES,
    "model_scores": MODEL_SCORES,
    "holdout_uids": USER_IDS,
    "merchant_blocklist": MERCHANT_BLOCKLIST,
}
