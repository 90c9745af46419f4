"""Score drift against bands that are saved once, when a model is deployed.

A month is compared with the saved bands, so its own scores are all that is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed
from riskmart.operators.ranking import bucket_of, decile_edges
from riskmart.operators.scores import baseline_scores
from riskmart.sources.store import exists

BANDS = 10
#: Added to every share, so that an empty band has a logarithm.
LEAST_SHARE = 1e-6


def _per_band(scores: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Number of scores per ``keys`` and band, from 1."""
    return (scores.where(F.col("score").isNotNull()).join(edges.select("model_version", "edges"), "model_version")
            .groupBy(*keys, (bucket_of(F.col("score"), F.col("edges")) + 1).alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def save_bands(live_scores: DataFrame, path: str) -> None:
    """Save the score bands of each model's deployment month, unless ``path`` has them already.

    One row per model: ``edges`` are the nine inner deciles, ``counts`` the scores in each of the ten bands.
    """
    spark = live_scores.sparkSession
    if exists(spark, path):
        live_scores = live_scores.join(spark.read.parquet(path), "model_version", "left_anti")
    first = checkpointed(baseline_scores(live_scores))
    edges = checkpointed(decile_edges(first, ["model_version"], "score", BANDS))
    counts = _per_band(first, edges, ["model_version"]).groupBy("model_version").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("found"))
    listed = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.coalesce(F.col("found")[b], F.lit(0)))
    edges.join(counts, "model_version").select("model_version", "edges", listed.alias("counts")).coalesce(
        1).write.mode("append").parquet(path)


def compare_with_bands(scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Per model, month and band: its bounds, the scores in it at deployment and now, and its part of the PSI."""
    keys = ["model_version", "snapshot_date"]
    current = checkpointed(_per_band(scores, bands, keys))
    totals = current.groupBy(*keys).agg(F.sum("n").alias("total"))
    grid = totals.join(bands, "model_version").withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    total_before = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before = F.element_at("counts", F.col("band"))
    b, c = before / total_before + LEAST_SHARE, F.col("n_current") / F.col("total") + LEAST_SHARE
    return (grid.join(current, [*keys, "band"], "left").withColumn("n_current", F.coalesce("n", F.lit(0)))
            .select(*keys, "band", F.get("edges", F.col("band") - 2).alias("lower_edge"),
                    F.get("edges", F.col("band") - 1).alias("upper_edge"), before.alias("n_baseline"), "n_current",
                    ((c - b) * F.log(c / b)).alias("psi_part")))
