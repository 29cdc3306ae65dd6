"""Evaluation and split jobs: metrics of earlier models, holdouts, folds, weights, scores.

Earlier models' scores (one per user and model, with the user's fold) are
compared with the training labels; splits and folds are reproducible hash
functions of (seed, UID), so they do not depend on row order or layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators import metrics
from riskweave.operators.events import distinct_tags, spine
from riskweave.operators.ranking import ranked
from riskweave.session import scratch_path
from riskweave.sources import sinks
from riskweave.sources.tables import Tables


def unit_hash(uid: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from (seed, UID), the same on any cluster."""
    return F.pmod(F.xxhash64(F.lit(seed), uid), F.lit(1 << 53)) / float(1 << 53)


def model_scores(t: Tables) -> DataFrame:
    """One (UID, model, fold, score) per user and model; repeated rows count once."""
    return (t.model_scores.filter(F.col("UID").isNotNull() & F.col("model").isNotNull())
            .groupBy("UID", "model").agg(F.first("fold", ignorenulls=True).alias("fold"),
                                         F.first("score", ignorenulls=True).alias("score")))


def _labelled_scores(t: Tables) -> DataFrame:
    return model_scores(t).join(distinct_tags(t.tag_train), "UID")


def roc_curve(spark: SparkSession, data_dir: str, model: str = "m1") -> DataFrame:
    """ROC points of one earlier model's scores against the training labels, one per user."""
    t = Tables(spark, data_dir)
    scored = _labelled_scores(t).filter((F.col("model") == model) & F.col("score").isNotNull())
    pts = metrics.roc_points(scored.select("UID", "Tag", "score", "model"), ["model"])
    return pts.select("rank", "UID", "Tag", "score", "tp", "fp", "tpr", "fpr")


_LABELLED_SQL = """(SELECT s.UID, s.model, s.fold, s.score, g.Tag
    FROM (SELECT UID, model, any_value(fold) AS fold, any_value(score) AS score FROM model_scores
          WHERE UID IS NOT NULL AND model IS NOT NULL GROUP BY UID, model) s
    JOIN (SELECT UID, max(Tag) AS Tag FROM tag_train GROUP BY UID) g USING (UID))"""


def _roc_sql(source: str) -> str:
    return f"""(SELECT *, tp / nullif(pos, 0) AS tpr, fp / nullif(neg, 0) AS fpr FROM (
      SELECT model, UID, Tag, score, rk AS rank, tp, rk - tp AS fp, pos, neg FROM (
        SELECT *, row_number() OVER w AS rk, sum(CASE WHEN Tag = 1 THEN 1 ELSE 0 END) OVER w AS tp,
               count(*) FILTER (WHERE Tag = 1) OVER (PARTITION BY model) AS pos,
               count(*) FILTER (WHERE Tag <> 1) OVER (PARTITION BY model) AS neg
        FROM {source} WINDOW w AS (PARTITION BY model ORDER BY score DESC, UID ASC
                                   ROWS UNBOUNDED PRECEDING))))"""


ROC_CURVE_SQL = f"""
SELECT rank, UID, Tag, score, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tpr, fpr
FROM {_roc_sql(f"(SELECT * FROM {_LABELLED_SQL} WHERE model = 'm1' AND score IS NOT NULL)")}
"""


def weighted_tpr(spark: SparkSession, data_dir: str, targets=metrics.DEFAULT_TARGETS,
                 weights=metrics.DEFAULT_WEIGHTS) -> DataFrame:
    """The ranking metric per earlier model: weighted TPR at three small FPRs."""
    t = Tables(spark, data_dir)
    scored = _labelled_scores(t).filter(F.col("score").isNotNull())
    pts = metrics.roc_points(scored.select("UID", "Tag", "score", "model"), ["model"])
    return metrics.weighted_tpr(pts, ["model"], targets, weights)


def _wtpr_sql(roc: str) -> str:
    def nearest(t: float) -> str:
        return f"arg_min(tpr, (abs(fpr - {t}), rank))"
    return (f"SELECT model, CASE WHEN max(pos) > 0 AND max(neg) > 0 THEN "
            f"0.4 * {nearest(0.001)} + 0.3 * {nearest(0.005)} + 0.3 * {nearest(0.01)} END AS wtpr "
            f"FROM {roc} GROUP BY model")


WEIGHTED_TPR_SQL = _wtpr_sql(_roc_sql(f"(SELECT * FROM {_LABELLED_SQL} WHERE score IS NOT NULL)"))


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each earlier model against the training labels."""
    t = Tables(spark, data_dir)
    scored = _labelled_scores(t).filter(F.col("score").isNotNull())
    return metrics.auc(scored, ["model"]).select("model", "positives", "negatives", "auc")


MODEL_AUC_SQL = f"""
WITH s AS (SELECT * FROM {_LABELLED_SQL} WHERE score IS NOT NULL)
SELECT model, count(*) FILTER (WHERE Tag = 1) AS positives, count(*) FILTER (WHERE Tag <> 1) AS negatives,
       CASE WHEN count(*) FILTER (WHERE Tag = 1) > 0 AND count(*) FILTER (WHERE Tag <> 1) > 0 THEN
         (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
          FROM s p JOIN s n ON p.model = n.model WHERE p.model = s0.model AND p.Tag = 1 AND n.Tag <> 1)
         / (count(*) FILTER (WHERE Tag = 1) * count(*) FILTER (WHERE Tag <> 1)) END AS auc
FROM s s0 GROUP BY model
"""


def fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss of each earlier model on each fold."""
    t = Tables(spark, data_dir)
    scored = _labelled_scores(t).filter(F.col("score").isNotNull() & F.col("fold").isNotNull())
    return metrics.log_loss(scored, ["model", "fold"]).select("model", "fold", "users", "log_loss")


FOLD_LOG_LOSS_SQL = f"""
SELECT model, fold, count(*) AS users,
       avg(-(Tag * ln(least(greatest(score, 1e-15), 1 - 1e-15))
           + (1 - Tag) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM {_LABELLED_SQL} WHERE score IS NOT NULL AND fold IS NOT NULL GROUP BY model, fold
"""


def score_agreement(spark: SparkSession, data_dir: str, reference: str = "m1",
                    cut: float = 0.5) -> DataFrame:
    """Weighted TPR of every other model against pseudo-labels: reference score > cut."""
    t = Tables(spark, data_dir)
    scores = model_scores(t)
    pseudo = (scores.filter(F.col("model") == reference)
              .select("UID", (F.col("score") > cut).cast("int").alias("Tag"))
              .filter(F.col("Tag").isNotNull()))
    others = scores.filter((F.col("model") != reference) & F.col("score").isNotNull())
    pts = metrics.roc_points(others.join(pseudo, "UID").select("UID", "Tag", "score", "model"),
                             ["model"])
    return metrics.weighted_tpr(pts, ["model"])


SCORE_AGREEMENT_SQL = _wtpr_sql(_roc_sql("""(
    SELECT o.UID, o.model, o.score, p.Tag FROM
      (SELECT UID, model, any_value(score) AS score FROM model_scores
       WHERE model <> 'm1' AND score IS NOT NULL GROUP BY UID, model) o
    JOIN (SELECT UID, CAST(any_value(score) > 0.5 AS INTEGER) AS Tag FROM model_scores
          WHERE model = 'm1' AND score IS NOT NULL GROUP BY UID) p USING (UID))"""))


def average_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the scores several earlier models gave each user."""
    scores = model_scores(Tables(spark, data_dir))
    return scores.groupBy("UID").agg(F.count("model").alias("models"), F.avg("score").alias("score"))


AVERAGE_MODEL_SCORES_SQL = """
SELECT UID, count(DISTINCT model) AS models, avg(score) AS score FROM
  (SELECT UID, model, any_value(score) AS score FROM model_scores
   WHERE UID IS NOT NULL AND model IS NOT NULL GROUP BY UID, model) GROUP BY UID
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that give both classes equal total weight: majority 1, minority the ratio."""
    tags = Tables(spark, data_dir).tag_train.filter(F.col("UID").isNotNull() & F.col("Tag").isNotNull())
    counts = tags.select("UID", "Tag").distinct().groupBy("Tag").agg(F.count("*").alias("users"))
    return class_weight_table(counts)


def class_weight_table(counts: DataFrame) -> DataFrame:
    """(Tag, users) -> (Tag, users, weight): one row per class, so a global window is cheap."""
    top = F.max("users").over(Window.partitionBy())
    return counts.select("Tag", "users", (top / F.col("users")).alias("weight"))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT Tag, count(*) AS users FROM (SELECT DISTINCT UID, Tag FROM tag_train
           WHERE UID IS NOT NULL AND Tag IS NOT NULL) GROUP BY Tag)
SELECT Tag, users, (SELECT max(users) FROM c) / users AS weight FROM c
"""


def random_holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                         seed: int = 2018) -> DataFrame:
    """About ``fraction`` of labelled users marked for validation, from a hash of (seed, UID)."""
    tags = distinct_tags(Tables(spark, data_dir).tag_train)
    return tags.select("UID", "Tag", (unit_hash(F.col("UID"), seed) < fraction).alias("is_valid"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 2018) -> DataFrame:
    """Labelled users in k folds whose sizes differ by at most one within each class."""
    tags = distinct_tags(Tables(spark, data_dir).tag_train)
    return assign_folds(tags, k, seed)


def assign_folds(tags: DataFrame, k: int = 5, seed: int = 2018) -> DataFrame:
    """(UID, Tag) -> (UID, Tag, fold): hash order within class, dealt round-robin."""
    order = [F.xxhash64(F.lit(seed), F.col("UID")).asc(), F.col("UID").asc()]
    out = ranked(tags.select("UID", "Tag"), order, ["Tag"])
    return out.select("UID", "Tag", ((F.col("rank") - 1) % k).cast("int").alias("fold"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users marked for validation when they are on the fixed validation list."""
    t = Tables(spark, data_dir)
    listed = spine(t.holdout_uids).withColumn("_listed", F.lit(True))
    return (distinct_tags(t.tag_train).join(listed, "UID", "left")
            .select("UID", "Tag", F.coalesce("_listed", F.lit(False)).alias("is_valid")))


HOLDOUT_SPLIT_SQL = """
SELECT g.UID, g.Tag, g.UID IN (SELECT UID FROM holdout_uids) AS is_valid
FROM (SELECT UID, max(Tag) AS Tag FROM tag_train WHERE UID IS NOT NULL GROUP BY UID) g
"""


def complete_scores(spark: SparkSession, data_dir: str, default: float = 0.5,
                    score_file: str | None = None) -> DataFrame:
    """A score for every roster user: the earlier score when present, else ``default``.

    The scores are written as a headered ``UID,Tag`` file (by default a fresh
    folder under the shared checkpoint folder) and returned as read back.
    """
    t = Tables(spark, data_dir)
    prior = t.prior_scores.groupBy("UID").agg(F.max("Tag").alias("_prior"))
    scores = (spine(t.score_roster).join(prior, "UID", "left")
              .select("UID", F.coalesce("_prior", F.lit(default)).alias("Tag")))
    path = score_file or scratch_path(spark, "complete_scores")
    sinks.write_scores(scores, path)
    return sinks.read_scores(spark, path)


COMPLETE_SCORES_SQL = """
SELECT r.UID, coalesce(p.Tag, 0.5) AS Tag
FROM (SELECT DISTINCT UID FROM score_roster WHERE UID IS NOT NULL) r
LEFT JOIN (SELECT UID, max(Tag) AS Tag FROM prior_scores GROUP BY UID) p USING (UID)
"""
