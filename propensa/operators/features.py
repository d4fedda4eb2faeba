"""Derived features and the model's 17-value input vector.

Two variants of the high-value flag exist on purpose: training compares the
largest ticket with the *population* median of mean tickets; serving compares
it with the person's *own* mean ticket, so that a single request can be scored
without population statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.dates import at_least
from propensa.schemas import FEATURE_NAMES

MEDIAN_RULE = "median"
OWN_MEAN_RULE = "own_mean"


# Values the scoring service assumes inside the derived-feature formulas when
# a profile lacks the column altogether (the vector itself still gets 0).
SERVING_FORMULA_DEFAULTS = {
    "total_ordenes": 1.0,
    "antiguedad_dias": 30.0,
    "score_promedio_historico": 3.0,
    "retrasos_promedio": 1.0,
}


def _col_or_null(df: DataFrame, name: str, serving: bool = False) -> Column:
    if name in df.columns:
        return F.col(name)
    if serving and name in SERVING_FORMULA_DEFAULTS:
        return F.lit(SERVING_FORMULA_DEFAULTS[name])
    return F.lit(None).cast("double")


def freight_ratio(df: DataFrame) -> Column:
    """Freight over the mean ticket (ticket at least 1); 0 when there is no freight column."""
    if "flete_total" not in df.columns:
        return F.lit(0.0)
    ratio = F.col("flete_total") / at_least(F.col("ticket_promedio_historico").cast("double"), 1.0)
    return F.coalesce(ratio, F.lit(0.0))


def purchase_frequency(df: DataFrame, serving: bool = False) -> Column:
    """Orders per 30-day month of tenure, tenure counted as at least one month."""
    months = at_least(_col_or_null(df, "antiguedad_dias", serving).cast("double") / 30.0, 1.0)
    return F.coalesce(_col_or_null(df, "total_ordenes", serving).cast("double") / months, F.lit(0.0))


def behavior_score(df: DataFrame, frequency: Column, serving: bool = False) -> Column:
    """0.4 * mean review + 0.3 / max(mean delay, 1) + 0.3 * frequency."""
    score = (
        F.lit(0.4) * _col_or_null(df, "score_promedio_historico", serving).cast("double")
        + F.lit(0.3) * (F.lit(1.0) / at_least(_col_or_null(df, "retrasos_promedio", serving).cast("double"), 1.0))
        + F.lit(0.3) * frequency
    )
    return F.coalesce(score, F.lit(0.0))


def repeat_customer_flag(df: DataFrame) -> Column:
    return F.when(_col_or_null(df, "total_ordenes") > 1, 1).otherwise(0)


def high_value_flag(df: DataFrame, median: float | None) -> Column:
    """Training rule: largest ticket strictly above the population median."""
    if median is None:
        return F.lit(0)
    return F.when(_col_or_null(df, "ticket_maximo") > F.lit(float(median)), 1).otherwise(0)


def own_mean_high_value_flag(df: DataFrame) -> Column:
    """Serving rule: largest ticket strictly above the person's own mean ticket."""
    return F.when(
        _col_or_null(df, "ticket_maximo") > _col_or_null(df, "ticket_promedio_historico"), 1
    ).otherwise(0)


def with_derived_features(df: DataFrame, rule: str = MEDIAN_RULE, median: float | None = None,
                          serving: bool = False) -> DataFrame:
    """Add the five derived features with the chosen high-value rule.

    ``serving`` sets the freight ratio to 0, as the scoring service has no
    freight figure for a person, and lets a missing measure column take the
    service's formula defaults.
    """
    freq = purchase_frequency(df, serving)
    flag = high_value_flag(df, median) if rule == MEDIAN_RULE else own_mean_high_value_flag(df)
    ratio = F.lit(0.0) if serving else freight_ratio(df)
    return df.withColumns({
        "ratio_flete_ticket": ratio.cast("double"),
        "frecuencia_compra": freq,
        "score_comportamiento": behavior_score(df, freq, serving),
        "es_recurrente": repeat_customer_flag(df),
        "alto_valor": flag,
    })


def feature_array(df: DataFrame) -> Column:
    """The 17 features in model order; a null or absent value is 0."""
    return F.array(*[F.coalesce(_col_or_null(df, c).cast("double"), F.lit(0.0)) for c in FEATURE_NAMES])


def with_feature_vector(df: DataFrame, rule: str = MEDIAN_RULE, median: float | None = None,
                        serving: bool = False, name: str = "features") -> DataFrame:
    d = with_derived_features(df, rule, median, serving)
    return d.withColumn(name, feature_array(d))
