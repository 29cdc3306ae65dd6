"""Rule-mining and blacklist jobs: risky values, user flags, merchant ranks and overrides.

Risky values are attribute values that many labelled users share and that
mostly abusers use; they become 0/1 user flags for a model. Merchants are
ranked by the share of their labelled payments made by abusers, and the top of
that ranking (or a hand-kept blocklist) forces scores of users who paid them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import rules as R
from riskweave.operators.events import distinct_tags
from riskweave.plans import sql_fragments as Q
from riskweave.session import scratch_path
from riskweave.sources import sinks
from riskweave.sources.tables import Tables


def value_risk_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment attribute value: distinct users and the share of them that are abusers."""
    t = Tables(spark, data_dir)
    return R.value_risk(t.txn_train, distinct_tags(t.tag_train), R.TXN_RULE_COLUMNS)


def _value_risk_sql(table: str, cols: list[str], join: str) -> str:
    return f"""
WITH t AS (SELECT UID, max(Tag) AS Tag FROM tag_train GROUP BY UID),
v AS (SELECT DISTINCT UID, "column", value FROM {Q.unpivot(table, ['UID'], cols)}
      WHERE value IS NOT NULL AND UID IS NOT NULL)
SELECT "column", value, count(*) AS users,
       CASE WHEN count(*) FILTER (WHERE t.Tag = 1) > 0
            THEN count(*) FILTER (WHERE t.Tag = 1) / count(*) END AS rate
FROM v {join} JOIN t USING (UID) GROUP BY "column", value
"""


VALUE_RISK_TXN_SQL = _value_risk_sql("txn_train", R.TXN_RULE_COLUMNS, "LEFT")


def value_risk_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation attribute value: distinct users and the share of them that are abusers."""
    t = Tables(spark, data_dir)
    return R.value_risk(t.op_train, distinct_tags(t.tag_train), R.OP_RULE_COLUMNS)


VALUE_RISK_OP_SQL = _value_risk_sql("op_train", R.OP_RULE_COLUMNS, "LEFT")


def mined_rules(t: Tables, min_rate: float = 0.8, min_users: int = 40,
                tags: DataFrame | None = None) -> DataFrame:
    """Payment values used by more than ``min_users`` tagged users, over ``min_rate`` abusers."""
    tags = distinct_tags(t.tag_train) if tags is None else tags
    risk = R.value_risk(t.txn_train, tags, R.TXN_RULE_COLUMNS, tagged_only=True)
    return R.risky(risk, min_rate, min_users)


def risky_values(spark: SparkSession, data_dir: str, min_rate: float = 0.8,
                 min_users: int = 40) -> DataFrame:
    """Payment attribute values used mostly by abusers, with enough users to trust."""
    return mined_rules(Tables(spark, data_dir), min_rate, min_users)


RISKY_VALUES_SQL = f"""
SELECT * FROM ({_value_risk_sql("txn_train", R.TXN_RULE_COLUMNS, "")})
WHERE rate > 0.8 AND users > 40
"""


def user_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mined risky payment values each training and scoring user has used."""
    t = Tables(spark, data_dir)
    rules = mined_rules(t)
    txn = (t.txn_train.withColumn("split", F.lit("train"))
           .unionByName(t.txn_score.withColumn("split", F.lit("score"))))
    return (R.risk_flags(txn, rules, R.TXN_RULE_COLUMNS, ["split"])
            .select("split", "UID", "column", "value"))


USER_RISK_FLAGS_SQL = f"""
WITH r AS ({RISKY_VALUES_SQL}),
v AS (SELECT DISTINCT split, UID, "column", value FROM
        (SELECT * FROM {Q.unpivot("(SELECT 'train' AS split, * FROM txn_train)", ['split', 'UID'],
                                  R.TXN_RULE_COLUMNS)}
         UNION ALL SELECT * FROM {Q.unpivot("(SELECT 'score' AS split, * FROM txn_score)",
                                            ['split', 'UID'], R.TXN_RULE_COLUMNS)})
      WHERE value IS NOT NULL AND UID IS NOT NULL)
SELECT split, UID, "column", value FROM v WHERE ("column", value) IN (SELECT ("column", value) FROM r)
"""


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by the share of their labelled payments made by abusers."""
    t = Tables(spark, data_dir)
    return R.merchant_ranking(t.txn_train, distinct_tags(t.tag_train))


_MERCHANT_RATES_SQL = """
SELECT merchant, count(*) AS labelled, count(*) FILTER (WHERE g.Tag = 1) / count(*) AS rate
FROM txn_train x JOIN (SELECT UID, max(Tag) AS Tag FROM tag_train GROUP BY UID) g USING (UID)
WHERE merchant IS NOT NULL GROUP BY merchant
"""

MERCHANT_RISK_RANKING_SQL = f"""
SELECT merchant, labelled, rate,
       CAST(row_number() OVER (ORDER BY rate DESC, labelled DESC, merchant ASC) AS INTEGER) AS rank
FROM ({_MERCHANT_RATES_SQL})
"""


def merchant_blacklist(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The top ``k`` merchants by abuser share of labelled payments."""
    t = Tables(spark, data_dir)
    return R.top_merchants(t.txn_train, distinct_tags(t.tag_train), k).select("merchant", "rate", "rank")


MERCHANT_BLACKLIST_SQL = f"""
SELECT merchant, rate, rank FROM ({MERCHANT_RISK_RANKING_SQL}) WHERE rank <= 50
"""


def override_job(spark: SparkSession, scores: DataFrame, users: DataFrame, table: str,
                 score_file: str | None = None) -> DataFrame:
    """Put ``scores`` into a score table by UID, then Tag 1 for those of ``users``; return their rows of the table.

    Each step writes a whole version of the table. Users without a score in
    this run keep their row there; those of this run get its answer, whatever
    an earlier list said of them. With ``score_file`` the returned rows are
    also written as a headered ``UID,Tag`` CSV folder.
    """
    current = sinks.upsert_scores(spark, table, scores)
    hit = current.join(scores.select("UID"), "UID", "left_semi").join(users.select("UID"), "UID", "left_semi")
    current = sinks.upsert_scores(spark, table, hit.withColumn("Tag", F.lit(1.0)))
    final = current.join(scores.select("UID"), "UID", "left_semi")
    if score_file:
        sinks.write_scores(final, score_file)
    return final


def blacklist_override(spark: SparkSession, data_dir: str, k: int = 50,
                       table: str | None = None, score_file: str | None = None) -> DataFrame:
    """Prior scores with Tag 1 for every scoring user who paid a top-``k`` blacklisted merchant.

    The score table and the score file default to fresh folders under the
    session's shared checkpoint folder.
    """
    t = Tables(spark, data_dir)
    blacklist = R.top_merchants(t.txn_train, distinct_tags(t.tag_train), k)
    users = R.paid_merchants(t.txn_score, blacklist)
    scores = t.prior_scores.select("UID", "Tag")
    table = table or scratch_path(spark, "blacklist_override_table")
    score_file = score_file or scratch_path(spark, "blacklist_override_scores")
    return override_job(spark, scores, users, table, score_file)


BLACKLIST_OVERRIDE_SQL = f"""
SELECT p.UID, CASE WHEN p.UID IN (SELECT UID FROM txn_score WHERE merchant IN
                                   (SELECT merchant FROM ({MERCHANT_BLACKLIST_SQL})))
                   THEN 1.0 ELSE p.Tag END AS Tag
FROM prior_scores p
"""


def manual_blocklist_override(spark: SparkSession, data_dir: str, table: str | None = None,
                              score_file: str | None = None) -> DataFrame:
    """Prior scores with Tag 1 for every scoring user who paid a hand-blocklisted merchant.

    Blocklist entries and payment merchants match after trimming white space
    and ignoring case; repeated entries count once.
    """
    t = Tables(spark, data_dir)
    users = R.paid_merchants(t.txn_score, R.blocklist_keys(t.merchant_blocklist), normalise=True)
    table = table or scratch_path(spark, "manual_blocklist_table")
    return override_job(spark, t.prior_scores.select("UID", "Tag"), users, table, score_file)


_BLOCKED = "(SELECT DISTINCT lower(trim(merchant)) AS m FROM merchant_blocklist)"

MANUAL_BLOCKLIST_OVERRIDE_SQL = f"""
SELECT p.UID, CASE WHEN p.UID IN (SELECT UID FROM txn_score WHERE lower(trim(merchant)) IN {_BLOCKED})
                   THEN 1.0 ELSE p.Tag END AS Tag
FROM prior_scores p
"""


def blocklist_hit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring users who paid a blocklisted merchant: payments, amount, first and last day."""
    t = Tables(spark, data_dir)
    keys = R.blocklist_keys(t.merchant_blocklist)
    hits = (t.txn_score.withColumn("_mkey", R.normalised_merchant(F.col("merchant")))
            .join(keys, "_mkey", "left_semi"))
    return (hits.groupBy("UID", "merchant")
            .agg(F.count("*").alias("payments"),
                 F.coalesce(F.sum("trans_amt"), F.lit(0.0)).alias("amount"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


BLOCKLIST_HIT_USERS_SQL = f"""
SELECT UID, merchant, count(*) AS payments, coalesce(sum(trans_amt), 0.0) AS amount,
       min(day) AS first_day, max(day) AS last_day
FROM txn_score WHERE lower(trim(merchant)) IN {_BLOCKED} GROUP BY UID, merchant
"""
