"""Network service levels at customers' homes. Sessions have no customer ID, so joins use home location and carrier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions import bands, alias_columns, scores
from cellmart.operators.dedup import greatest_per_key
from cellmart.operators.joins import salted_join
from cellmart.plans.insights import rate_pct, ratio_to_baseline
from cellmart.session import materialize

MIN_SESSIONS_PER_DAY = 5


def _service_key() -> Column:
    """Build the (location, carrier) join key, which is null if either field is null."""
    return F.when(
        F.isnotnull("location") & F.isnotnull("carrier"),
        F.struct("location", "carrier"),
    ).alias("service")


def _get_home_registrations(homes: DataFrame, as_of: date) -> DataFrame:
    valid_homes = homes.filter(
        F.isnotnull("customer_id") & (F.col("valid_from") <= as_of)
    )
    return valid_homes.select(
        F.trim("customer_id").alias("customer_id"),
        "valid_from",
        "home_id",
        _service_key(),
    )


def churn_by_network_experience(
    customers: DataFrame, sessions: DataFrame, homes: DataFrame, as_of: date
) -> DataFrame:
    """Compute churn rates by the network experience at each customer's home.

    Experience is graded on the drop rate of all sessions matching the location and carrier of the home on
    ``as_of``: 'excellent', 'acceptable' or 'poor', or 'unknown' if there is no home or no matching session.
    Returns one row per grade, including its churn rate relative to 'excellent'.
    """
    metrics = alias_columns(
        drop_rate_pct=rate_pct("dropped_connection"),
        latency_ms=F.avg("latency_ms"),
        download_mbps=F.avg("download_mbps"),
    )
    quality = materialize(
        sessions.groupBy(_service_key()).agg(*metrics).filter(F.isnotnull("service")),
        "service-quality",
    )
    current_homes = greatest_per_key(
        _get_home_registrations(homes, as_of), ["customer_id"]
    ).select("customer_id", "service")
    customer_homes = materialize(
        customers.select("customer_id", "churn").join(
            current_homes, "customer_id", "left"
        ),
        "homes",
    )
    customer_quality = salted_join(customer_homes, quality, "service", "customer_id")
    churn_stats = customer_quality.groupBy(
        bands.drop_rate_grade("drop_rate_pct").alias("experience")
    ).agg(
        *alias_columns(
            customers=F.count("*"),
            churned=F.count_if("churn"),
            churn_rate_pct=rate_pct("churn"),
            avg_drop_rate_pct=F.avg("drop_rate_pct"),
            avg_latency_ms=F.avg("latency_ms"),
            avg_download_mbps=F.avg("download_mbps"),
        )
    )
    return churn_stats.withColumn(
        "churn_vs_excellent",
        ratio_to_baseline("churn_rate_pct", F.col("experience") == "excellent"),
    )


def _compute_daily_sla_status(
    sessions: DataFrame, as_of: date, min_sessions: int
) -> DataFrame:
    """Collect SLA breach flags per service key, with one entry per calendar day that meets ``min_sessions``."""
    counts = alias_columns(
        sessions=F.count("*"), dropped=F.count_if("dropped_connection")
    )
    daily_counts = (
        sessions.filter(F.col("event_date") <= as_of.isoformat())
        .groupBy(_service_key(), "event_date")
        .agg(*counts)
    )
    measured_days = daily_counts.filter(
        F.isnotnull("service") & (F.col("sessions") >= min_sessions)
    )
    is_breached = (
        F.col("dropped") * 100 > F.col("sessions") * bands.PROBLEM_DROP_RATE_ABOVE
    )
    entry = F.struct(
        *alias_columns(day=F.unix_date(F.to_date("event_date")), breached=is_breached)
    )
    return measured_days.groupBy("service").agg(F.collect_list(entry).alias("days"))


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive integers in a sorted array."""

    def update_streak(acc: Column, day: Column) -> Column:
        run_length = F.when(day == acc["day"] + 1, acc["run"] + 1).otherwise(1)
        return F.struct(
            *alias_columns(
                day=day, run=run_length, longest=F.greatest(acc["longest"], run_length)
            )
        )

    return F.aggregate(
        days,
        F.struct(*alias_columns(day=F.lit(0), run=F.lit(0), longest=F.lit(0))),
        update_streak,
    )["longest"]


def fiber_service_levels(
    customers: DataFrame,
    sessions: DataFrame,
    homes: DataFrame,
    as_of: date,
    min_sessions: int = MIN_SESSIONS_PER_DAY,
) -> DataFrame:
    """Compute SLA compliance for each active fiber customer. A daily drop rate above 5% is a breach.

    Each day up to ``as_of`` is evaluated for the home registered on that day, provided its location and
    carrier have at least ``min_sessions`` sessions. Breach streaks continue across address changes.
    ``alert`` is true if the latest measured day was a breach.
    """
    active_fiber = customers.filter(
        ~F.col("churn") & (F.col("internet_service") == scores.FIBER)
    ).select("customer_id")
    # Deduplicate to one row per customer and day, regardless of how many registrations the account has.
    history = greatest_per_key(
        _get_home_registrations(homes, as_of), ["customer_id", "valid_from"]
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    bounds = alias_columns(
        first=F.unix_date("valid_from"),
        last=F.unix_date(F.coalesce(next_start - 1, F.lit(as_of))),
    )
    periods = materialize(
        active_fiber.join(
            history.select("customer_id", "service", *bounds), "customer_id", "left"
        ),
        "stays",
    )

    daily_sla = materialize(
        _compute_daily_sla_status(sessions, as_of, min_sessions), "measured-days"
    )
    period_days = F.filter(
        "days", lambda entry: entry["day"].between(F.col("first"), F.col("last"))
    )
    customer_sla = salted_join(periods, daily_sla, "service", "customer_id").select(
        "customer_id", period_days.alias("days")
    )
    customer_sla = customer_sla.groupBy("customer_id").agg(
        F.sort_array(F.flatten(F.collect_list("days"))).alias("days")
    )

    breach_days = F.filter("days", lambda entry: entry["breached"])["day"]
    num_days = F.size("days").cast("long")
    return customer_sla.select(
        "customer_id",
        *alias_columns(
            measured_days=num_days,
            breached_days=F.size(breach_days).cast("long"),
            compliance_pct=F.try_divide(
                (num_days - F.size(breach_days)) * 100.0, num_days
            ),
            longest_breach_days=_longest_streak(breach_days).cast("long"),
            alert=F.coalesce(
                F.try_element_at("days", F.lit(-1))["breached"], F.lit(False)
            ),
        ),
    )
