"""Profile-level summaries and the profile table contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.schemas import REQUIRED_PROFILE_COLUMNS


def label_distribution(profiles: DataFrame, label: str = "propenso_credito") -> DataFrame:
    """Exactly two rows (label 0 and 1): count and share of all profiles."""
    c = profiles.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col(label) == 1).alias("c1"),
                     F.count_if(F.col(label) == 0).alias("c0"))
    pct = lambda x: F.when(F.col("total") > 0, F.lit(100.0) * F.col(x) / F.col("total")).otherwise(F.lit(0.0))
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).alias(label), F.col("c0").alias("customers"), pct("c0").alias("percentage")),
        F.struct(F.lit(1).alias(label), F.col("c1").alias("customers"), pct("c1").alias("percentage")),
    )).alias("r")).select("r.*")


def imbalance_ratio(profiles: DataFrame, label: str = "propenso_credito") -> DataFrame:
    """positives, negatives, ratio = negatives / max(positives, 1), pos_weight = max(floor(ratio), 1)."""
    c = profiles.agg(F.count_if(F.col(label) == 1).alias("positives"),
                     F.count_if(F.col(label) == 0).alias("negatives"))
    ratio = F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))
    return c.select("positives", "negatives", ratio.alias("ratio"),
                    F.greatest(F.floor(ratio), F.lit(1)).cast("bigint").alias("pos_weight"))


def profile_contract(profiles: DataFrame) -> DataFrame:
    """One row: rows, missing required columns, null ids, bad labels and whether all passed."""
    missing = sorted(c for c in REQUIRED_PROFILE_COLUMNS if c not in profiles.columns)
    null_ids = (F.count_if(F.col("customer_unique_id").isNull())
                if "customer_unique_id" in profiles.columns else F.lit(0).cast("bigint"))
    bad = (F.count_if(F.col("propenso_credito").isNull() | ~F.col("propenso_credito").isin(0, 1))
           if "propenso_credito" in profiles.columns else F.lit(0).cast("bigint"))
    agg = profiles.agg(F.count(F.lit(1)).alias("rows"), null_ids.alias("null_ids"), bad.alias("bad_labels"))
    missing_arr = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return agg.select(
        "rows", missing_arr.alias("missing_columns"), "null_ids", "bad_labels",
        ((F.size(missing_arr) == 0) & (F.col("null_ids") == 0) & (F.col("bad_labels") == 0)).alias("passed"))


class ProfileContractError(ValueError):
    pass


def assert_profile_contract(profiles: DataFrame) -> None:
    """Raise, naming the violations, when the profile table breaks its contract."""
    r = profile_contract(profiles).first()
    if not r["passed"]:
        raise ProfileContractError(
            f"profile contract failed: missing columns {r['missing_columns']}, "
            f"{r['null_ids']} null ids, {r['bad_labels']} bad labels")
