"""Tests for the more complex insight queries, using small hand-verifiable datasets."""

from __future__ import annotations

from datetime import date

import pytest

from cellmart.plans import silver
from cellmart.plans.insights import (
    coverage,
    customers,
    network,
    retention,
    service_levels,
)
from cellmart.sources.feeds import SUBSCRIBER_HOMES
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.rows import (
    frame,
    home,
    minutes_after_noon,
    reading,
    session,
    subscriber,
)


@pytest.fixture
def cleaned(spark):
    return lambda cleaning_spec, rows: cleaning_spec.clean(
        frame(spark, cleaning_spec.feed, rows)
    )


def test_coverage_holes_connect_adjacent_and_diagonal_tiles(cleaned):
    # Letters mark weak-signal tiles, labeled by coverage hole. Latitude increases down the grid.
    grid = [
        "a...a..b",
        "a...a...",
        ".a.a..cc",
        "..a....c",
    ]
    readings = [
        reading(
            minutes_after_noon(8 * y + x),
            latitude=(y - 9) / 128,
            longitude=(x - 4) / 128,
            signal_strength_dbm=strength,
        )
        for y, line in enumerate(grid)
        for x, strength in enumerate(
            -70.0 if label == "." else -120.0 for label in line
        )
    ]
    expected_holes = {"a": (-9, -4, 7), "b": (-9, 3, 1), "c": (-7, 2, 3)}
    holes_df = coverage.holes(cleaned(silver.SIGNAL, readings))
    assert collect_sorted_values(
        holes_df, "tile_y", "tile_x", "hole_y", "hole_x", "hole_tiles"
    ) == [
        (y - 9, x - 4, *expected_holes[label])
        for y, line in enumerate(grid)
        for x, label in enumerate(line)
        if label != "."
    ]


def test_coverage_goal_requires_strictly_more_than_80_percent(cleaned):
    readings = [
        reading(minutes_after_noon(n), signal_strength_dbm=-90.0 if n < 8 else -90.5)
        for n in range(10)
    ]
    goal_df = coverage.coverage_goal(cleaned(silver.SIGNAL, readings))
    assert collect_sorted_values(
        goal_df, "pct_acceptable", "meets_goal", "readings_short"
    ) == [(80.0, False, 1)]


def test_poor_drop_rate_is_significant_only_with_enough_sessions(cleaned):
    sessions = [
        session(
            minutes_after_noon(n),
            location=f"{count} sessions",
            dropped_connection=str(n % 10 == 0),
        )
        for count in (10, 200)
        for n in range(count)
    ]
    benchmark_df = network.drop_rate_benchmark(cleaned(silver.SESSIONS, sessions))
    assert collect_sorted_values(
        benchmark_df, "sessions", "grade", "at_least_pct", "surely_poor"
    ) == [
        (10, "poor", pytest.approx(1.79, abs=0.01), False),
        (200, "poor", pytest.approx(6.57, abs=0.01), True),
    ]


def test_maintenance_window_can_span_midnight(cleaned):
    sessions = [
        session(minutes_after_noon((hour - 12) * 60))
        for hour in range(24)
        if hour not in (22, 23, 0, 1)
    ]
    windows_df = network.maintenance_windows(cleaned(silver.SESSIONS, sessions))
    assert collect_sorted_values(
        windows_df, "sessions", "start_hour", "window_sessions", "usual_window_sessions"
    ) == [(20, 22, 0, 3)]


@pytest.mark.parametrize(
    ("percent", "chosen"), [(0, ""), (0.1, "d"), (50, "dbc"), (100, "dbcae")]
)
def test_retention_targets_are_ranked_by_score_then_charges_then_id(
    cleaned, percent, chosen
):
    accounts = [
        subscriber("a", monthly_charges=40.0),
        subscriber("b"),
        subscriber("c"),
        subscriber("d", contract_type="Month-to-month", monthly_charges=10.0),
        subscriber("e", tenure_months=60),
        subscriber("gone", contract_type="Month-to-month", churn="Yes"),
    ]
    targets_df = customers.retention_targets(
        cleaned(silver.CUSTOMERS, accounts), percent
    )
    assert collect_sorted_values(targets_df, "target_rank", "customer_id") == list(
        enumerate(chosen, 1)
    )


def test_projected_value_uses_future_churn_hazard_rates(cleaned):
    accounts = [
        subscriber("new", tenure_months=1),
        subscriber("left", tenure_months=3, churn="Yes"),
        subscriber("old"),
    ]
    projected_df = customers.projected_value(
        cleaned(silver.CUSTOMERS, accounts), horizon_months=3, monthly_discount=1.0
    )
    assert collect_sorted_values(
        projected_df, "customer_id", "expected_months", "future_value", "projected_clv"
    ) == [
        ("new", 1 + 0.5 + 0.5, 50 * (1 / 2 + 0.5 / 4 + 0.5 / 8), 84.375),
        ("old", 3.0, 50 * (1 / 2 + 1 / 4 + 1 / 8), 643.75),
    ]


def test_monthly_churn_counts_customers_active_in_previous_month(cleaned):
    churn_histories = {
        "stays": "No No No",
        "leaves": "No Yes Yes",
        "skips": "No - Yes",
        "joins": "- No No",
    }
    monthly_snapshots = [
        subscriber(customer_id, snapshot_date=date(2025, month, 28), churn=churn)
        for customer_id, history in churn_histories.items()
        for month, churn in enumerate(history.split(), 1)
        if churn != "-"
    ]
    churn_df = retention.compute_monthly_churn(
        cleaned(silver.CUSTOMER_MONTHS, monthly_snapshots)
    )
    metric_columns = (
        "active_before",
        "churned",
        "lost_monthly_revenue",
        "against_industry",
    )
    assert collect_sorted_values(churn_df, "snapshot_date", *metric_columns) == [
        (date(2025, 2, 28), 2, 1, 50.0, "above"),
        (date(2025, 3, 28), 2, 0, 0.0, "below"),
    ]


def test_offer_comparison_controls_for_contract_type(cleaned):
    # Within each contract type, the payment method has no effect on churn.
    groups = {
        ("Month-to-month", "Electronic check"): "Yes Yes Yes No No No",
        ("Month-to-month", "Direct debit"): "Yes No",
        ("Two year", "Electronic check"): "No No",
        ("Two year", "Direct debit"): "No No No No No No",
    }
    accounts = [
        subscriber(
            f"{contract} {payment} {n}",
            contract_type=contract,
            payment_method=payment,
            churn=churn,
        )
        for (contract, payment), outcomes in groups.items()
        for n, churn in enumerate(outcomes.split())
    ]
    (offer,) = collect_rows(
        retention.offers_compared(cleaned(silver.CUSTOMERS, accounts))
    )
    assert tuple(offer.values()) == ("automatic_payment", 8, 8, 37.5, 37.5, 0.0)


def test_churn_by_network_experience_at_home_location(spark, cleaned):
    sessions = [session(minutes_after_noon(n), location="calm") for n in range(4)]
    sessions += [
        session(minutes_after_noon(n), location="shaky", dropped_connection=str(n == 0))
        for n in range(4)
    ]
    customer_profiles = [
        ("calm", "Yes"),
        *[("calm", "No")] * 3,
        ("shaky", "Yes"),
        ("shaky", "No"),
        ("unserved", "No"),
    ]
    accounts = [
        subscriber(str(n), churn=churn)
        for n, (_, churn) in enumerate(customer_profiles)
    ] + [subscriber("homeless")]
    homes = [
        home(n, f" {n}", date(2025, 5, 28), location)
        for n, (location, _) in enumerate(customer_profiles)
    ]
    homes += [
        home(20, "0", date(2020, 1, 1), "shaky"),
        home(21, "1", date(2025, 5, 29), "shaky"),
    ]
    churn_df = service_levels.churn_by_network_experience(
        cleaned(silver.CUSTOMERS, accounts),
        cleaned(silver.SESSIONS, sessions),
        frame(spark, SUBSCRIBER_HOMES, homes),
        date(2025, 5, 28),
    )
    assert collect_sorted_values(
        churn_df, "experience", "customers", "churn_rate_pct", "churn_vs_excellent"
    ) == [
        ("excellent", 4, 25.0, 1.0),
        ("poor", 2, 50.0, 2.0),
        ("unknown", 2, 0.0, 0.0),
    ]


def test_fiber_service_levels_track_address_changes_and_skip_low_volume_days(
    spark, cleaned
):
    # Session counts by location and day in May. The first session of each is a dropped connection.
    # One drop in 20 is exactly at the threshold and is not a breach.
    session_counts = {
        "old": {22: 5, 23: 4, 24: 5, 25: 19, 26: 20},
        "new": {25: 20, 26: 5, 27: 20, 29: 5},
    }
    sessions = [
        session(
            minutes_after_noon((day - 28) * 24 * 60 + n),
            location=location,
            dropped_connection=str(n == 0),
        )
        for location, daily_counts in session_counts.items()
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    accounts = [
        subscriber(customer_id, internet_service="Fiber optic")
        for customer_id in ("mover", "vanisher", "homeless")
    ]
    accounts += [
        subscriber("copper"),
        subscriber("gone", internet_service="Fiber optic", churn="Yes"),
    ]
    homes = [
        home(n, customer_id, date(2020, 1, 1), "old")
        for n, customer_id in enumerate(["mover ", "vanisher", "copper", "gone"])
    ]
    homes += [
        home(8, "mover", date(2025, 5, 26), "mistake"),
        home(9, "mover", date(2025, 5, 26), "new"),
    ]
    homes += [home(10, "vanisher", date(2025, 5, 25), "old", carrier=None)]
    service_levels_df = service_levels.fiber_service_levels(
        cleaned(silver.CUSTOMERS, accounts),
        cleaned(silver.SESSIONS, sessions),
        frame(spark, SUBSCRIBER_HOMES, homes),
        date(2025, 5, 28),
    )
    assert collect_sorted_values(service_levels_df, *service_levels_df.columns) == [
        ("homeless", 0, 0, None, 0, False),
        ("mover", 5, 4, 20.0, 3, False),
        ("vanisher", 2, 2, 0.0, 1, True),
    ]
