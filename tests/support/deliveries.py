"""A small synthetic delivery of the three CSV feeds that passes both quality gates."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from cellmart.sources import feeds
from tests.support.rows import (
    Row,
    minutes_after_noon,
    reading,
    session,
    subscriber,
    write_csv,
)


def deliver(
    output_dir: Path,
    more_sessions: Iterable[Row] = (),
    more_subscribers: Iterable[Row] = (),
) -> str:
    """Write two readings, three sessions, four subscribers and any extra rows as CSV, and return the directory."""
    readings = [
        reading(minutes_after_noon(0)),
        reading(minutes_after_noon(60), signal_strength_dbm=-105.0),
    ]
    sessions = [
        session(minutes_after_noon(0)),
        session(minutes_after_noon(1)),
        session(minutes_after_noon(-24 * 60), network_type="4G"),
    ]
    subscribers = [
        subscriber("A", churn="Yes"),
        subscriber("B"),
        subscriber("C"),
        subscriber("D", gender="Male"),
    ]
    write_csv(output_dir / "signal_readings.csv", feeds.SIGNAL_READINGS, readings)
    write_csv(
        output_dir / "network_sessions" / "part.csv",
        feeds.NETWORK_SESSIONS,
        [*sessions, *more_sessions],
    )
    write_csv(
        output_dir / "subscribers.csv",
        feeds.SUBSCRIBERS,
        [*subscribers, *more_subscribers],
    )
    return str(output_dir)
