"""Model inputs: category vocabulary, one-hot indicators, column alignment,
train-only imputation and standardisation, and the dense design matrix.

Fitted preprocessing is expressed as one SQL projection so that it can be
stored as a ``SQLTransformer`` stage of a stock ``PipelineModel``; training
and scoring then share one definition.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.ranking import exact_quantiles
from riskmart.schemas import ACTIVITY_COLUMNS, CATEGORICAL_FEATURES, DERIVED_FEATURES, SILVER_FINANCIAL_COLUMNS

BASE_NUMERIC = (["age"] + [c for c in SILVER_FINANCIAL_COLUMNS if c not in CATEGORICAL_FEATURES])
ACTIVITY_FEATURES = [f"{c}_{k}" for c in ACTIVITY_COLUMNS for k in ("mean", "std", "latest")]
NUMERIC_FEATURES = BASE_NUMERIC + ACTIVITY_FEATURES + ["has_clickstream"] + DERIVED_FEATURES


def numeric_expressions() -> dict[str, F.Column]:
    """Each numeric model input as a double, read from a feature-store row."""
    out = {c: F.col(c).cast("double") for c in BASE_NUMERIC + ["has_clickstream"] + DERIVED_FEATURES}
    for i, c in enumerate(ACTIVITY_COLUMNS):
        for k, arr in (("mean", "fe_mean"), ("std", "fe_std"), ("latest", "fe_latest")):
            out[f"{c}_{k}"] = F.col(arr)[i].cast("double")
    return {c: out[c] for c in NUMERIC_FEATURES}


def numeric_sql() -> dict[str, str]:
    """The same numeric inputs as SQL text over a feature-store row."""
    out = {c: f"CAST(`{c}` AS DOUBLE)" for c in BASE_NUMERIC + ["has_clickstream"] + DERIVED_FEATURES}
    for i, c in enumerate(ACTIVITY_COLUMNS):
        for k, arr in (("mean", "fe_mean"), ("std", "fe_std"), ("latest", "fe_latest")):
            out[f"{c}_{k}"] = f"CAST(`{arr}`[{i}] AS DOUBLE)"
    return {c: out[c] for c in NUMERIC_FEATURES}


def category_vocabulary(rows: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-NULL values of each categorical column plus one NULL entry per column."""
    values = rows.select(*columns).unpivot([], columns, "column_name", "value")
    present = values.where(F.col("value").isNotNull()).distinct()
    nulls = rows.sparkSession.createDataFrame([(c, None) for c in columns],
                                              "column_name string, value string")
    vocab = present.unionByName(nulls)
    return vocab.select("column_name", "value",
                        F.when(F.col("value").isNull(), F.concat(F.col("column_name"), F.lit("_nan")))
                        .otherwise(F.concat_ws("_", "column_name", "value")).alias("feature_name"))


def vocabulary_entries(vocab: DataFrame) -> list[tuple[str, str | None, str]]:
    """The vocabulary as an ordered list (column, value, feature name).

    A vocabulary holds one row per category, so it is small and becomes part
    of the fitted model.  Order: column order, then value, NULL entry last.
    """
    rows = vocab.collect()
    order = {c: i for i, c in enumerate(CATEGORICAL_FEATURES)}
    rows.sort(key=lambda r: (order.get(r["column_name"], len(order)), r["column_name"],
                             r["value"] is None, r["value"] or ""))
    return [(r["column_name"], r["value"], r["feature_name"]) for r in rows]


def indicator_expressions(entries) -> dict[str, F.Column]:
    """0/1 indicator per vocabulary entry; NULL matches only the NULL entry."""
    out = {}
    for column, value, name in entries:
        hit = F.col(column).isNull() if value is None else F.col(column).eqNullSafe(F.lit(value))
        out[name] = hit.cast("int")
    return out


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def indicator_sql(entries) -> dict[str, str]:
    out = {}
    for column, value, name in entries:
        if value is None:
            out[name] = f"CAST(`{column}` IS NULL AS DOUBLE)"
        else:
            out[name] = f"CAST(`{column}` <=> {_sql_literal(value)} AS DOUBLE)"
    return out


def one_hot_encode(rows: DataFrame, entries, keys=("customer_id", "snapshot_date")) -> DataFrame:
    """Keys plus one int indicator column per vocabulary entry."""
    ind = indicator_expressions(entries)
    return rows.select(*keys, *[e.alias(n) for n, e in ind.items()])


def model_inputs(rows: DataFrame, entries, keys) -> DataFrame:
    """Keys, the 83 numeric inputs and the indicator columns, all as double."""
    num = numeric_expressions()
    ind = indicator_expressions(entries)
    return rows.select(*keys, *[e.alias(n) for n, e in num.items()],
                       *[e.cast("double").alias(n) for n, e in ind.items()])


def align_features(inputs: DataFrame, feature_columns: list[str],
                   keys=("customer_id", "snapshot_date")) -> DataFrame:
    """Keys then exactly ``feature_columns`` in order; a missing column is 0 in every row."""
    present = set(inputs.columns)
    return inputs.select(*keys, *[(F.col(c).cast("double") if c in present else F.lit(0.0)).alias(c)
                                  for c in feature_columns])


def preprocessing_stats(train_inputs: DataFrame, columns: list[str], indicators: Collection[str] = ()) -> DataFrame:
    """Train-only median, then mean and population deviation after median imputation.

    The median is exact (the mean of the two middle values for an even
    count), computed per column with the distributed ranking helper.  Columns
    listed in ``indicators`` hold only 0 and 1; their median follows from the mean.  Means
    and deviations come from one wide aggregate over the imputed columns.
    A deviation of 0 becomes 1.  Columns with no values get no row.
    """
    # inputs go by position in the plan: category names may differ only by case, or hold dots
    places = {c: f"c{i}" for i, c in enumerate(train_inputs.columns)}
    train_inputs = train_inputs.toDF(*places.values())
    names = {places[c]: c for c in columns if c not in indicators}
    long = train_inputs.select(*names).unpivot([], list(names), "column_name", "value")
    medians = {names[r["column_name"]]: r["quantile"] for r in
               exact_quantiles(long, ["column_name"], "value", [0.5]).collect()}
    kept = [c for c in columns if c in indicators or medians.get(c) is not None]
    if not kept:
        return train_inputs.sparkSession.createDataFrame(
            [], "column_name string, median double, mean double, std_pop double")
    imputed = {c: F.coalesce(F.col(places[c]), F.lit(medians[c])) if c in medians else F.col(places[c])
               for c in kept}
    moments = train_inputs.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(imputed.values())],
                               *[F.stddev_pop(e).alias(f"s{i}") for i, e in enumerate(imputed.values())]
                               ).collect()[0]
    rows = []
    for i, c in enumerate(kept):
        mean, std = moments[f"m{i}"], moments[f"s{i}"]
        if mean is None:
            continue
        median = medians[c] if c in medians else (mean > 0.5) + (mean == 0.5) / 2
        rows.append((c, float(median), float(mean), float(std) if std not in (None, 0.0) else 1.0))
    return train_inputs.sparkSession.createDataFrame(
        rows, "column_name string, median double, mean double, std_pop double")


def _num(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


STANDARDISED_PREFIX = "z__"


def standardised_name(position: int) -> str:
    """Column of the standardised input at ``position``.

    Numbers instead of feature names, as categories may differ only by case or hold dots.
    """
    return f"{STANDARDISED_PREFIX}{position}"


def standardise_sql(entries, stats: list[tuple[str, float, float, float]]) -> str:
    """One SQL projection from a feature-store row to the standardised inputs.

    ``stats`` is (column, median, mean, std_pop) in model column order.  All
    input columns pass through; each standardised input is added as
    ``z__<position>``.  An input the row cannot provide is 0 before
    standardising.
    """
    raw = {**numeric_sql(), **indicator_sql(entries)}
    parts = ["*"]
    for position, (name, median, mean, std) in enumerate(stats):
        src = raw.get(name, "0.0D")
        parts.append(f"(COALESCE({src}, {_num(median)}) - {_num(mean)}) / {_num(std)}"
                     f" AS `{standardised_name(position)}`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def design_matrix(rows: DataFrame, entries, stats, keep: list[str]) -> DataFrame:
    """Rows with ``features``: the standardised inputs as one array, in model column order."""
    projected = SQLTransformer(statement=standardise_sql(entries, stats)).transform(rows)
    return projected.select(*keep, F.array(*[F.col(standardised_name(i)) for i in range(len(stats))])
                            .alias("features"))
