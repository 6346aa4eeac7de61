"""Customer dashboard datasets, built from the gold customer segment and churn cohort tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import exact, alias_columns
from cellmart.functions.exact import mean
from cellmart.plans.dashboards import TOP_N, sort_descending
from cellmart.plans.gold import COHORT_KEY


def _segment_churn_metrics() -> list[Column]:
    return alias_columns(
        total_customers=F.sum("customer_count"),
        churned=F.sum("churned_customers"),
        churn_rate_pct=mean("churn_rate_pct"),
    )


def by_contract(segments: DataFrame) -> DataFrame:
    """Aggregate churn, retention and average revenue per user (ARPU) by contract type."""
    metrics = alias_columns(
        retention_rate_pct=mean("retention_rate_pct"),
        arpu=mean("avg_monthly_charges"),
        avg_clv=mean("avg_clv"),
    )
    contracts_df = segments.groupBy("contract_type").agg(
        *_segment_churn_metrics(), *metrics
    )
    return sort_descending(contracts_df, "churn_rate_pct", ["contract_type"])


def by_revenue_band(segments: DataFrame) -> DataFrame:
    """Aggregate churn, lifetime value and risk by revenue band, sorted by ascending monthly charges."""
    metrics = alias_columns(
        avg_monthly_charges=mean("avg_monthly_charges"),
        avg_clv=mean("avg_clv"),
        avg_risk_score=mean("avg_churn_risk_score"),
    )
    return (
        segments.groupBy("revenue_segment")
        .agg(*_segment_churn_metrics(), *metrics)
        .orderBy("avg_monthly_charges")
    )


def lifetime_value(segments: DataFrame) -> DataFrame:
    """Aggregate customer lifetime value (CLV) by tenure segment and contract type."""
    group_cols = ("tenure_segment", "contract_type")
    metrics = alias_columns(
        total_customers=F.sum("customer_count"),
        avg_clv=mean("avg_clv"),
        total_clv=exact.total("total_clv"),
        arpu=mean("avg_monthly_charges"),
        churn_rate_pct=mean("churn_rate_pct"),
    )
    return sort_descending(
        segments.groupBy(*group_cols).agg(*metrics), "avg_clv", group_cols
    )


def by_internet_service(segments: DataFrame) -> DataFrame:
    """Aggregate churn, ARPU and add-on adoption by internet service."""
    metrics = alias_columns(
        arpu=mean("avg_monthly_charges"),
        pct_streaming_tv=mean("pct_streaming_tv"),
        pct_with_tech_support=mean("pct_tech_support"),
    )
    services_df = segments.groupBy("internet_service").agg(
        *_segment_churn_metrics(), *metrics
    )
    return sort_descending(services_df, "churn_rate_pct", ["internet_service"])


def by_risk_tier(cohorts: DataFrame) -> DataFrame:
    """Count customers per risk tier and estimate their monthly revenue from the tier's average charges."""
    monthly_revenue = exact.product(
        F.sum("total_customers"), exact.total("avg_monthly_charges"), per=F.count("*")
    )
    metrics = alias_columns(
        cohort_count=F.count("*"),
        total_customers=F.sum("total_customers"),
        actual_churn_rate_pct=mean("churn_rate_pct"),
        avg_monthly_charges=mean("avg_monthly_charges"),
        monthly_revenue_at_risk=monthly_revenue,
    )
    tiers_df = cohorts.groupBy("churn_risk_tier").agg(*metrics)
    return sort_descending(tiers_df, "actual_churn_rate_pct", ["churn_risk_tier"])


def revenue_at_risk(cohorts: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top cohorts by monthly revenue at risk from churn."""
    at_risk_revenue = exact.product(
        "total_customers", "avg_monthly_charges", "churn_rate_pct", per=100
    )
    revenue_df = cohorts.select(
        *COHORT_KEY,
        "total_customers",
        "churned",
        "churn_rate_pct",
        at_risk_revenue.alias("monthly_revenue_at_risk"),
        "avg_clv",
        "churn_risk_tier",
    )
    return sort_descending(revenue_df, "monthly_revenue_at_risk", COHORT_KEY).limit(top)


def summary(cohorts: DataFrame) -> DataFrame:
    """Return a single row of customer, churn and revenue KPIs."""
    customer_count = F.sum("total_customers")
    churned_count = F.sum("churned")
    cohort_revenue = exact.product("total_customers", "avg_monthly_charges")
    return cohorts.withColumn("revenue", cohort_revenue).agg(
        *alias_columns(
            total_customers=customer_count,
            total_churned=churned_count,
            overall_churn_rate_pct=exact.percent(churned_count, customer_count),
            retention_rate_pct=exact.percent(
                customer_count - churned_count, customer_count
            ),
            fleet_arpu=mean("avg_monthly_charges"),
            fleet_avg_clv=mean("avg_clv"),
            total_monthly_revenue=exact.total("revenue"),
        )
    )
