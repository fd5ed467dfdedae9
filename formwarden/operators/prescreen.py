"""PHI suggestions for unclassified questions.

A multinomial naive Bayes model over words of field names and question
texts, trained on the fields the registry already classifies. Training and
scoring are grouped aggregations and joins over (token, label) counts, so the
model is built and applied by the cluster; only the two class totals are
small enough to matter per row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokens(text):
    """Lower-case words (letters and digits) of a text, each once."""
    words = F.split(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def training_rows(registry_raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fields of the resolved registry whose PHI flag was set explicitly in the stored registry."""
    explicit = (
        registry_raw.select("form_id", F.explode("fields").alias("f"))
        .where(F.col("f.contains_phi").isNotNull())
        .select("form_id", F.col("f.question_id").alias("question_id"))
        .distinct()
    )
    fields = resolved.select("form_id", F.explode("fields").alias("f")).select(
        "form_id",
        F.col("f.question_id").alias("question_id"),
        F.col("f.contains_phi").alias("label"),
        F.concat_ws(" ", F.col("f.field_name"), F.col("f.question_text")).alias("text"),
    )
    return fields.join(explicit, ["form_id", "question_id"], "left_semi")


def train(training: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Per-token log-likelihood ratios and the class prior ratio.

    Returns (weights[token, w], prior[b]): a row's log-odds of PHI is
    b + sum of w over its known tokens.
    """
    rows = training.select(F.col("label").cast("int").alias("y"), tokens(F.col("text")).alias("t"))
    pairs = rows.select("y", F.explode("t").alias("token"))
    counts = pairs.groupBy("token").agg(
        F.count_if(F.col("y") == 1).alias("n1"), F.count_if(F.col("y") == 0).alias("n0")
    )
    totals = pairs.agg(
        F.count_if(F.col("y") == 1).alias("N1"), F.count_if(F.col("y") == 0).alias("N0"),
        F.count_distinct("token").alias("V"),
    )
    classes = rows.agg(F.count_if(F.col("y") == 1).alias("C1"), F.count_if(F.col("y") == 0).alias("C0"))
    t = totals.first()
    c = classes.first()
    n1, n0, v = (t["N1"] or 0), (t["N0"] or 0), max(t["V"] or 0, 1)
    a = smoothing
    weights = counts.select(
        "token",
        (F.log((F.col("n1") + a) / F.lit(n1 + a * v)) - F.log((F.col("n0") + a) / F.lit(n0 + a * v))).alias("w"),
    )
    prior = math.log(((c["C1"] or 0) + a) / ((c["C0"] or 0) + a))
    return weights, prior


def score(rows: DataFrame, weights: DataFrame, prior: float, keys, text_col: str = "question") -> DataFrame:
    """Add phi_score in [0, 1] and suggested_phi to rows keyed by keys."""
    toks = rows.select(*keys, F.explode_outer(tokens(F.col(text_col))).alias("token"))
    summed = toks.join(weights, "token", "left").groupBy(*keys).agg(
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("_s")
    )
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(prior) + F.col("_s"))))
    return rows.join(summed, list(keys), "left").withColumn("phi_score", p).withColumn(
        "suggested_phi", F.col("phi_score") >= 0.5
    ).drop("_s")


def phi_prescreen(registry_raw: DataFrame, resolved: DataFrame, quarantine: DataFrame,
                  drift_changes: DataFrame) -> DataFrame:
    """Suggested PHI flags for quarantined questions and newly added live questions."""
    weights, prior = train(training_rows(registry_raw, resolved))
    q = quarantine.select("form_id", "question_id", F.col("sample_question").alias("question"))
    added = (
        drift_changes.where(F.col("change_type") == "added")
        .groupBy("form_id", "question_id")
        .agg(F.min("new_value").alias("question"))
        .join(q.select("form_id", "question_id"), ["form_id", "question_id"], "left_anti")
    )
    candidates = q.unionByName(added)
    return score(candidates, weights, prior, ["form_id", "question_id"]).select(
        "form_id", "question_id", "question", "phi_score", "suggested_phi"
    )
