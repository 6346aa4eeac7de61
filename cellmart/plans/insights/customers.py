"""Customer insights from the silver customers table: churn drivers, revenue impact and retention targeting."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, alias_columns
from cellmart.operators.joins import join_null_safe
from cellmart.operators.ranking import with_row_number
from cellmart.plans.insights import rate_pct
from cellmart.session import materialize

CHURN_FACTORS = (
    "internet_service",
    "contract_type",
    "tenure_segment",
    "payment_method",
    "revenue_segment",
)

# Defaults for the percentage of active customers a campaign targets and for the CLV projection.
TARGET_PERCENT = 10
HORIZON_MONTHS = 24
MONTHLY_DISCOUNT_RATE = 0.01


def _explode_breakdowns(
    customers: DataFrame, breakdowns: Mapping[str, ColumnOrName], *output_cols: str
) -> DataFrame:
    """Explode each customer into one (name, value) row per breakdown, so a single aggregation covers them all."""
    breakdown_structs = (
        F.struct(*alias_columns(name=F.lit(name), value=value))
        for name, value in breakdowns.items()
    )
    return customers.select(
        "*", F.inline(F.array(*breakdown_structs)).alias(*output_cols)
    )


def churn_by_factor(customers: DataFrame) -> DataFrame:
    """Compute churn rate, lift over the overall rate, and churn without tech support for each factor level."""
    no_tech_support = ~F.col("tech_support")
    exploded_df = _explode_breakdowns(
        customers, {name: name for name in CHURN_FACTORS}, "factor", "level"
    )
    counts_df = exploded_df.groupBy("factor", "level").agg(
        *alias_columns(
            customers=F.count("*"),
            churned=F.count_if("churn"),
            churn_rate_pct=rate_pct("churn"),
            no_support_customers=F.count_if(no_tech_support),
            no_support_churned=F.count_if(no_tech_support & F.col("churn")),
        )
    )
    factor_window = Window.partitionBy("factor")
    overall_churn_pct = (
        F.sum("churned").over(factor_window)
        * 100.0
        / F.sum("customers").over(factor_window)
    )
    return counts_df.select(
        "factor",
        "level",
        "customers",
        "churned",
        "churn_rate_pct",
        F.try_divide("churn_rate_pct", overall_churn_pct).alias("lift"),
        "no_support_customers",
        F.try_divide(F.col("no_support_churned") * 100.0, "no_support_customers").alias(
            "no_support_churn_pct"
        ),
    )


def critical_cohorts(customers: DataFrame) -> DataFrame:
    """Return cohorts with a churn rate above 50%, along with their monthly revenue at risk."""
    cohorts_df = customers.groupBy(
        "contract_type", "internet_service", "tenure_segment"
    ).agg(
        *alias_columns(
            customers=F.count("*"),
            churned=F.count_if("churn"),
            churn_rate_pct=rate_pct("churn"),
            avg_monthly_charges=F.avg("monthly_charges"),
            monthly_revenue_at_risk=F.count_if("churn") * F.avg("monthly_charges"),
        )
    )
    return cohorts_df.filter(F.col("churned") * 2 > F.col("customers"))


def revenue_per_user(customers: DataFrame) -> DataFrame:
    """Compute monthly ARPU for active customers: overall, by contract type and by internet service."""
    breakdowns = {
        "all": F.lit("all"),
        "contract_type": "contract_type",
        "internet_service": "internet_service",
    }
    metrics = alias_columns(
        active_customers=F.count("*"),
        total_monthly_revenue=F.sum("monthly_charges"),
        arpu=F.sum("monthly_charges") / F.count("*"),
    )
    active_df = customers.filter(~F.col("churn"))
    return (
        _explode_breakdowns(active_df, breakdowns, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*metrics)
    )


def retention_targets(customers: DataFrame, percent: float) -> DataFrame:
    """Return the top ``percent`` of active customers, ranked by churn risk score, then monthly charges, then ID."""
    detail_cols = (
        "churn_risk_score",
        "monthly_charges",
        "clv",
        "contract_type",
        "tech_support",
    )
    active_df = customers.filter(~F.col("churn")).select("customer_id", *detail_cols)

    # The score has at most 24 distinct values. Use their counts to find the cutoff score,
    # so that only customers at or above it are sorted.
    score_counts = (
        active_df.groupBy("churn_risk_score")
        .count()
        .orderBy(F.desc("churn_risk_score"))
        .collect()
    )
    target_count = math.ceil(
        sum(count for _, count in score_counts) * Fraction(str(percent)) / 100
    )
    cumulative_count = 0
    for score, count in score_counts:
        cumulative_count += count
        if cumulative_count >= target_count and score is not None:
            active_df = active_df.filter(F.col("churn_risk_score") >= score)
            break

    order_by = [
        F.desc("churn_risk_score"),
        F.desc("monthly_charges"),
        F.asc("customer_id"),
    ]
    ranked_df = with_row_number(active_df, order_by, "target_rank")
    return ranked_df.filter(F.col("target_rank") <= target_count).select(
        "customer_id", "target_rank", *detail_cols
    )


def compute_churn_hazard_rates(customers: DataFrame) -> DataFrame:
    """Compute the hazard rate per contract type and tenure month: churned customers over all who reached that month."""
    counts_df = (
        customers.filter(F.col("tenure_months") >= 0)
        .groupBy("contract_type", "tenure_months")
        .agg(*alias_columns(customers=F.count("*"), churned=F.count_if("churn")))
    )
    at_risk_count = F.sum("customers").over(
        Window.partitionBy("contract_type").orderBy(F.desc("tenure_months"))
    )
    return counts_df.withColumn("at_risk", at_risk_count).withColumn(
        "hazard", F.col("churned") / F.col("at_risk")
    )


def projected_value(
    customers: DataFrame, horizon_months: int, monthly_discount: float
) -> DataFrame:
    """Project each active customer's expected remaining months and discounted revenue within the horizon.

    The survival curve depends only on contract type and tenure, so it is computed once per combination.
    """
    if horizon_months < 1:
        raise ValueError("the horizon must be at least one month")
    key_cols = ("contract_type", "tenure_months")
    hazards_df = compute_churn_hazard_rates(customers)
    future_months_df = hazards_df.select(
        *key_cols, F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("ahead")
    )
    future_months_df = future_months_df.withColumn(
        "month", F.col("tenure_months").cast("long") + F.col("ahead")
    )
    monthly_hazards_df = hazards_df.select(
        "contract_type", F.col("tenure_months").cast("long").alias("month"), "hazard"
    )
    survival_prob = F.product(1 - F.coalesce("hazard", F.lit(0.0))).over(
        Window.partitionBy(*key_cols).orderBy("ahead")
    )
    discounted_survival = F.col("stays") / F.pow(F.lit(1 + monthly_discount), "ahead")
    projections_df = (
        join_null_safe(
            future_months_df, monthly_hazards_df, ["contract_type", "month"], "left"
        )
        .withColumn("stays", survival_prob)
        .groupBy(*key_cols)
        .agg(
            *alias_columns(
                expected_months=F.sum("stays"),
                discounted_months=F.sum(discounted_survival),
            )
        )
    )

    future_value = F.col("monthly_charges") * F.col("discounted_months")
    active_df = customers.filter(~F.col("churn"))
    return join_null_safe(
        active_df, materialize(projections_df, "outlooks"), key_cols
    ).select(
        "customer_id",
        *key_cols,
        "expected_months",
        *alias_columns(
            future_value=future_value, projected_clv=F.col("clv") + future_value
        ),
    )
