"""Monthly churn rates and retention offer analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions import bands, alias_columns, scores

# Typical industry range for monthly churn, in percent.
BENCHMARK_MONTHLY_CHURN_PCT = (1.5, 2.5)

# The payment method to migrate customers away from, and a regex matching automatic payment methods.
ELECTRONIC_CHECK = "Electronic check"
AUTOMATIC_PAYMENT_PATTERN = "automatic|Direct debit|Card on file"

# Customers are compared only with peers that match on these columns.
PEER_GROUP_KEY = ("contract_type", "internet_service", "tenure_segment")


def compute_monthly_churn(customer_months: DataFrame) -> DataFrame:
    """Compute the churn rate of the previous month's active customers, per month and contract type.

    Only customers present in both monthly snapshots are counted. Contract type and charges come from the earlier one.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    snapshot = F.struct("snapshot_date", "contract_type", "monthly_charges", "churn")
    lagged = customer_months.select(
        "snapshot_date", "churn", F.lag(snapshot).over(customer_window).alias("before")
    )
    is_consecutive = F.trunc("snapshot_date", "month") == F.add_months(
        F.trunc("before.snapshot_date", "month"), 1
    )

    churn_rate, (low, high) = (
        F.count_if("churn") * 100.0 / F.count("*"),
        BENCHMARK_MONTHLY_CHURN_PCT,
    )
    metrics = alias_columns(
        active_before=F.count("*"),
        churned=F.count_if("churn"),
        monthly_churn_pct=churn_rate,
        lost_monthly_revenue=F.sum(
            F.when(F.col("churn"), F.col("before.monthly_charges")).otherwise(0.0)
        ),
        against_industry=F.when(churn_rate < low, "below")
        .when(churn_rate <= high, "within")
        .otherwise("above"),
    )
    previously_active = lagged.filter(is_consecutive & ~F.col("before.churn"))
    return previously_active.groupBy("snapshot_date", "before.contract_type").agg(
        *metrics
    )


def _offer_flags() -> dict[str, Column]:
    """Return a flag per offer: true if enrolled, false if eligible but not enrolled, null if not applicable."""
    payment = F.col("payment_method")
    support = F.col("tech_support")
    is_new = F.col("tenure_segment") == bands.tenure_segment.labels[0]
    is_top_revenue_segment = (
        F.col("revenue_segment") == bands.revenue_segment.labels[-1]
    )
    return {
        "automatic_payment": F.when(payment == ELECTRONIC_CHECK, False).when(
            payment.rlike(AUTOMATIC_PAYMENT_PATTERN), True
        ),
        "support_for_new_fiber": F.when(
            is_new & (F.col("internet_service") == scores.FIBER), support
        ),
        "support_for_high_charges": F.when(is_top_revenue_segment, support),
    }


def offers_compared(customers: DataFrame) -> DataFrame:
    """Compare churn between customers without each retention offer and their peers who have it.

    Peer churn rates are weighted by the number of customers without the offer in each peer group. Customers
    with no peers are excluded. The gap is an association and needs an experiment to confirm causality.
    ``monthly_revenue_to_keep`` estimates the revenue that closing the gap would have retained.
    """
    offers = (
        F.struct(*alias_columns(offer=F.lit(name), has_it=flag))
        for name, flag in _offer_flags().items()
    )
    has_offer, churn = F.col("has_it"), F.col("churn")
    peer_groups = (
        customers.select("*", F.inline(F.array(*offers)))
        .groupBy("offer", *PEER_GROUP_KEY)
        .agg(
            *alias_columns(
                customers=F.count_if(~has_offer),
                churned=F.count_if(~has_offer & churn),
                mean_charges=F.avg(F.when(~has_offer, F.col("monthly_charges"))),
                peers=F.count_if(has_offer),
                churned_peers=F.count_if(has_offer & churn),
            )
        )
        .filter((F.col("customers") > 0) & (F.col("peers") > 0))
    )
    expected_churned = F.col("churned_peers") / F.col("peers") * F.col("customers")
    return peer_groups.groupBy("offer").agg(
        *alias_columns(
            customers=F.sum("customers"),
            peers=F.sum("peers"),
            churn_rate_pct=F.sum("churned") * 100.0 / F.sum("customers"),
            peer_churn_rate_pct=F.sum(expected_churned) * 100.0 / F.sum("customers"),
            monthly_revenue_to_keep=F.sum(
                (F.col("churned") - expected_churned) * F.col("mean_charges")
            ),
        )
    )
