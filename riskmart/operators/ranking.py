"""Exact order statistics within groups, without putting a group in one task.

Exact AUC, exact quantiles and population stability all need, for every
distinct value of a group, the total weight of the group's values strictly
below it.  A window ordered over a whole group would send a big group (one
model and month can hold a third of all scores) to a single task.  Instead:

1. values are pre-aggregated per (group, value), with map-side partial
   aggregation, so repeated values cost nothing;
2. each group is cut into ``n_buckets`` value ranges at approximate quantile
   edges of its distinct values, so the ranges hold similar numbers of values
   (a value finds its range by binary search over the edges);
3. bucket totals are prefix-summed per group (at most ``n_buckets`` rows per
   group), and a running window inside each (group, bucket) adds the rest.

The result is exact; the approximate edges only decide how work is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

DEFAULT_BUCKETS = 256


def bucket_of(value: Column, edges: Column) -> Column:
    """Number of edges at or below ``value`` (edges sorted ascending); for short edge lists."""
    return F.size(F.filter(edges, lambda e: e <= value))


def _with_bucket(df: DataFrame, value: str, edges: str, out: str, max_edges: int) -> DataFrame:
    """Add ``out`` = number of sorted ``edges`` at or below ``value``, by binary search.

    One projection per halving step (log2 of the edge count), each a single
    compare against one array element, instead of a scan of every edge.
    """
    step = 1
    while step * 2 <= max_edges:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        candidate = F.col(out) + F.lit(step)
        df = df.withColumn(out, F.when(F.try_element_at(F.col(edges), candidate) <= F.col(value),
                                       candidate).otherwise(F.col(out)))
        step //= 2
    return df


def cumulative_weights(df: DataFrame, groups: list[str], value: str, weights: list[str],
                       n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct (group, value): each weight's sum at that value, strictly below it,
    and in the whole group.

    Returns ``groups + [value] + weights + below_<w> + total_<w>``.  NULL
    values are ignored.
    """
    per_value = checkpointed(df.where(F.col(value).isNotNull())
                             .groupBy(*groups, value)
                             .agg(*[F.sum(w).alias(w) for w in weights]))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    group_info = per_value.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx(value, probs, 4 * n_buckets)).alias("_edges"),
        *[F.sum(w).alias(f"total_{w}") for w in weights])
    with_bucket = _with_bucket(per_value.join(group_info, groups), value, "_edges", "_bucket",
                               n_buckets - 1).drop("_edges")
    bucket_totals = with_bucket.groupBy(*groups, "_bucket").agg(
        *[F.sum(w).alias(f"_bt_{w}") for w in weights])
    earlier = (Window.partitionBy(*groups).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = bucket_totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}")
          for w in weights])
    inside = (Window.partitionBy(*groups, "_bucket").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (with_bucket.join(offsets, [*groups, "_bucket"])
            .select(*groups, value, *weights,
                    *[(F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
                      .alias(f"below_{w}") for w in weights],
                    *[F.col(f"total_{w}") for w in weights]))


def exact_auc(df: DataFrame, groups: list[str], score: str, positives: str,
              negatives: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group; ties between a positive and a negative count one half.

    ``positives`` and ``negatives`` are per-row weights (usually 0/1 from a
    label, or counts after pre-aggregation).  AUC is NULL when a group lacks
    one of the classes.  Returns ``groups + [n_pos, n_neg, auc]``.
    """
    cum = cumulative_weights(df, groups, score, [positives, negatives], n_buckets)
    pairs = F.col(positives) * (F.col(f"below_{negatives}") + F.col(negatives) / 2.0)
    agg = cum.groupBy(*groups).agg(F.sum(positives).alias("n_pos"),
                                   F.sum(negatives).alias("n_neg"),
                                   F.sum(pairs).alias("_wins"))
    return agg.select(*groups, "n_pos", "n_neg",
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                      .alias("auc"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For n non-NULL values the q-quantile sits at zero-based position
    ``q * (n - 1)``.  Every distinct value knows how many values lie below it
    and in its group, so it can tell which order statistics it holds; only
    those rows survive, and one small aggregate interpolates.  Returns
    ``groups + ['prob', 'quantile']``.
    """
    counted = df.select(*groups, F.col(value).cast("double").alias(value),
                        F.lit(1).cast("bigint").alias("_n"))
    cum = cumulative_weights(counted, groups, value, ["_n"], n_buckets)
    lo, hi = F.col("below__n"), F.col("below__n") + F.col("_n")
    wanted = F.array(*[F.struct(F.lit(float(q)).alias("prob"),
                                (F.lit(float(q)) * (F.col("total__n") - 1)).alias("pos"))
                       for q in probs])
    held = F.filter(wanted, lambda t: ((F.floor(t["pos"]) >= lo) & (F.floor(t["pos"]) < hi))
                    | ((F.ceil(t["pos"]) >= lo) & (F.ceil(t["pos"]) < hi)))
    hits = cum.select(*groups, value, lo.alias("_lo"), hi.alias("_hi"),
                      F.explode(held).alias("_t"))
    return _interpolated(hits.select("*", "_t.*"), groups, value)


def _interpolated(hits: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The quantile at zero-based position ``pos`` of each (group, prob).

    A row of ``hits`` is a value that takes the positions ``_lo`` up to ``_hi``, exclusive.
    """
    def at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_lo")) & (position < F.col("_hi")), F.col(value)))

    return (hits.groupBy(*groups, "prob")
            .agg(F.first("pos").alias("pos"), at(F.floor("pos")).alias("_vlo"),
                 at(F.ceil("pos")).alias("_vhi"))
            .select(*groups, "prob",
                    (F.col("_vlo") + (F.col("pos") - F.floor("pos")) * (F.col("_vhi") - F.col("_vlo")))
                    .alias("quantile")))


def sketched_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                       accuracy: int, steps: int = 1000) -> DataFrame:
    """As ``exact_quantiles``, but ranks only the few values around each quantile.

    A sketch of each group (``percentile_approx`` at ``steps`` even steps) brackets
    every wanted quantile between two values about three steps apart.  One aggregate
    counts the values below each bracket, and only the values inside it are ranked,
    so the whole group is never shuffled.  ``accuracy`` must exceed ``steps``, so that
    the sketch errs by less than the step that each bracket is widened by.
    """
    values = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias(value))
    grid = F.percentile_approx(value, [i / steps for i in range(steps + 1)], accuracy)
    n = F.col("_n")

    def bracket(q: float) -> Column:
        pos = F.lit(float(q)) * (n - 1)
        first = F.greatest(F.floor((pos - 1) / n * steps) - 1, F.lit(0)).cast("int")
        last = F.least(F.ceil((pos + 3) / n * steps) + 1, F.lit(steps)).cast("int")
        return F.struct(F.lit(float(q)).alias("prob"), pos.alias("pos"),
                        F.col("_grid")[first].alias("low"), F.col("_grid")[last].alias("high"))

    brackets = checkpointed(values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), grid.alias("_grid"))
                            .select(*groups, F.array(*[bracket(q) for q in probs]).alias("_brackets")))
    placed = values.join(brackets, groups)
    before = placed.groupBy(*groups).agg(F.array(*[
        F.struct(F.lit(float(q)).alias("prob"),
                 F.count_if(F.col(value) < F.col("_brackets")[i]["low"]).alias("_before"))
        for i, q in enumerate(probs)]).alias("_b")).select(*groups, F.inline("_b"))
    inside = placed.select(*groups, value, F.lit(1).cast("bigint").alias("_n"), F.explode(F.filter(
        "_brackets", lambda b: F.col(value).between(b["low"], b["high"]))).alias("_b"))
    keys = [*groups, "prob"]
    ranked = cumulative_weights(inside.select(*groups, "_b.prob", value, "_n"), keys, value, ["_n"])
    start = F.col("_before") + F.col("below__n")
    positions = brackets.select(*groups, F.inline("_brackets")).select(*keys, "pos")
    return _interpolated(ranked.join(before, keys).join(positions, keys)
                         .select(*keys, "pos", value, start.alias("_lo"), (start + F.col("_n")).alias("_hi")),
                         groups, value)


def decile_edges(baseline: DataFrame, groups: list[str], value: str, n_bins: int = 10,
                 approx_accuracy: int | None = None) -> DataFrame:
    """Interior bin edges (the 1/n .. (n-1)/n quantiles) of each group's baseline values.

    With ``approx_accuracy``, a sketch of that accuracy finds the neighbourhood of each
    edge and only the values there are ranked; without it, all values are.  The edges
    are the same, also where many values are equal: an edge that is only roughly right
    could move all values equal to it into another bin.  Returns ``groups + ['edges']``
    with the edges sorted ascending.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    values = baseline.where(F.col(value).isNotNull())
    q = (sketched_quantiles(values, groups, value, probs, approx_accuracy) if approx_accuracy
         else exact_quantiles(values, groups, value, probs))
    return q.groupBy(*groups).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("prob", "quantile"))),
                    lambda s: s["quantile"]).alias("edges"))


def population_stability(current: DataFrame, baseline: DataFrame, groups: list[str],
                         period: str, value: str, n_bins: int = 10, eps: float = 1e-6,
                         approx_accuracy: int | None = None) -> DataFrame:
    """PSI of each (group, period) distribution of ``value`` against the group's baseline.

    Bins come from the baseline's deciles with open outer edges; a bin holds
    values from its lower edge (inclusive) to the next (exclusive), so
    repeated edges leave empty bins.  Shares get ``eps`` added, without
    renormalising; ``psi = sum((c - b) * ln(c / b))``.  Periods present in
    ``current`` with no non-NULL value get a NULL psi.  Returns
    ``groups + [period, 'psi']``.
    """
    edges = checkpointed(decile_edges(baseline, groups, value, n_bins, approx_accuracy))

    def binned(df, keys):
        return (df.where(F.col(value).isNotNull()).join(edges, groups)
                .select(*keys, bucket_of(F.col(value), F.col("edges")).alias("bin")))

    base_counts = binned(baseline, groups).groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("b_n"))
    base_total = base_counts.groupBy(*groups).agg(F.sum("b_n").alias("b_total"))
    cur_counts = (binned(current, [*groups, period]).groupBy(*groups, period, "bin")
                  .agg(F.count(F.lit(1)).alias("c_n")))
    periods = (current.select(*groups, period).distinct()
               .join(edges.select(*groups), groups))
    cur_total = cur_counts.groupBy(*groups, period).agg(F.sum("c_n").alias("c_total"))
    grid = periods.select(*groups, period, F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
                          .alias("bin"))
    shares = (grid.join(cur_counts, [*groups, period, "bin"], "left")
              .join(cur_total, [*groups, period], "left")
              .join(base_counts, [*groups, "bin"], "left")
              .join(base_total, groups, "left")
              .select(*groups, period,
                      (F.coalesce(F.col("c_n"), F.lit(0)) / F.col("c_total") + eps).alias("c"),
                      (F.coalesce(F.col("b_n"), F.lit(0)) / F.col("b_total") + eps).alias("b")))
    return (shares.groupBy(*groups, period)
            .agg(F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi")))
