"""Generate small edge-case exports. All data is synthetic, and much of it is deliberately corrupted."""

from __future__ import annotations

import math
import random
from datetime import date

from cellmart.sources import feeds
from cellmart.sources.feeds import Feed
from tests.support.rows import (
    Row,
    event,
    home,
    minutes_after_noon,
    reading,
    session,
    subscriber,
    update,
)

ALL_FEEDS = (
    feeds.NETWORK_SESSIONS,
    feeds.SESSION_INCREMENTS,
    feeds.SIGNAL_READINGS,
    feeds.NETWORK_EVENTS,
    feeds.SUBSCRIBERS,
    feeds.SUBSCRIBER_SNAPSHOTS,
    feeds.SUBSCRIBER_UPDATES,
    feeds.SUBSCRIBER_HOMES,
    feeds.CELL_SITES,
    feeds.DEVICE_CATALOG,
)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " 5G ",
    "5g",
    "a/b=c%2F",
    "[x]*?",
    'it\'s \\ "so", été',
    "__HIVE_DEFAULT_PARTITION__",
)
EDGE_CASE_STRINGS += ("__OTHER__", "null", "007", "long, " * 300, "Ａ", "\U0001f4f6")
EDGE_CASE_DOUBLES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.5,
    0.005,
    1.005,
    2.675,
    99_999.99,
)
EDGE_CASE_INTEGERS = (None, 0, -1, 2, 999)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "yesterday",
    "2025-05-28 12:00:00",
    "2025-05-28 12:00:00.",
    "2025-05-28 12:00:00.0",
    "2025-05-28 12:00:00.000",
    "2025-05-28 12:00:00.0000000",
    "2025-05-28T12:00:00.000000",
    " 2025-05-28 12:00:00.000000",
    "2025-05-28 12:00:00.000Z",
    "2025-02-30 12:00:00.000000",
    "2025-05-28 24:00:00.000000",
    "2025-05-28 23:59:60.000000",
    "1969-12-31 23:59:59.999999",
    "2022-12-31 23:59:59.999999",
    "2025-03-09 02:30:00.000000",
    "2025-04-27 23:59:59.999999",
    "2025-04-28 00:00:00.000000",
    "2026-12-31 23:59:59.999999",
)
_EDGE_CASES_BY_TYPE = {
    feeds.STRING: EDGE_CASE_STRINGS,
    feeds.DOUBLE: EDGE_CASE_DOUBLES,
    feeds.INTEGER: EDGE_CASE_INTEGERS,
    feeds.BOOLEAN: (None,),
}

_LOCATIONS = ("Northgate", "Northgate", "Old Harbour", "Élysée")
_NETWORK_TYPES = ("5G", "5G", "5G NSA", "5G SA", "4G", "lte", "3G")
_CARRIERS = ("Aircall", "Beamline")
_DEVICES = ("Pebble 3", "Pebble 4", "Slate")
_BOOLEAN_STRINGS = ("True", "False", "False", " true\t", "N", "1", "0", "yes", "maybe")
_CONTRACTS = ("Month-to-month", "Month-to-month ", "One year", "Two year")
_MONTH_ENDS = (
    date(2022, 12, 31),
    date(2025, 1, 31),
    date(2025, 2, 28),
    date(2025, 3, 31),
)


class _RowGenerator(random.Random):
    def cents(self, low: int, high: int) -> float:
        return self.randrange(low * 100, high * 100) / 100

    def spoiled(self, feed: Feed, row: Row, *excluded_columns: str) -> Row:
        for field in feed.schema:
            if field.name == "timestamp_raw" and self.random() < 0.15:
                row = row | {field.name: self.choice(EDGE_CASE_TIMESTAMPS)}
            elif (
                field.dataType in _EDGE_CASES_BY_TYPE
                and field.name not in excluded_columns
                and self.random() < 0.06
            ):
                row = row | {
                    field.name: self.choice(_EDGE_CASES_BY_TYPE[field.dataType])
                }
        return row

    def exported(self, feed: Feed, rows: list[Row]) -> list[Row]:
        """Inject edge-case values, duplicate keys with conflicting values, exact duplicates and one hot key."""
        rows = [
            self.spoiled(feed, row)
            for row in [*rows, *self.sample(rows, len(rows) // 4)]
        ]
        return self.redelivered(rows)

    def redelivered(self, rows: list[Row]) -> list[Row]:
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 2),
        ]
        return self.sample(rows, len(rows))

    def link(self) -> Row:
        return dict(
            location=self.choice(_LOCATIONS),
            network_type=self.choice(_NETWORK_TYPES),
            carrier=self.choice(_CARRIERS),
            device_model=self.choice(_DEVICES),
            congestion_level=self.choice(("Low", "Medium", "High")),
            signal_strength_dbm=float(self.randrange(-120, -60, 5)),
            download_mbps=self.choice(
                (25.0, 100.0, 500.0, self.cents(1, 900), self.cents(1, 900))
            ),
            latency_ms=self.cents(1, 60),
            jitter_ms=self.cents(0, 12),
            data_usage_mb=self.cents(0, 900),
        )

    def session(self, offset_minutes: int) -> Row:
        flags = dict(
            vonr_enabled=self.choice(_BOOLEAN_STRINGS),
            dropped_connection=self.choice(_BOOLEAN_STRINGS),
        )
        timestamp = minutes_after_noon(
            offset_minutes + self.choice((-180, 0, 420, 690)) + self.random() * 60
        )
        return session(
            timestamp, **self.link(), **flags, nps_score=self.choice((None, 7.0, 12.0))
        )

    def reading(self) -> Row:
        return reading(
            minutes_after_noon(self.randrange(600, 800)),
            locality=self.choice(_LOCATIONS),
            network_type=self.choice(_NETWORK_TYPES),
            latitude=self.randrange(-12, 12) / 128,
            longitude=self.choice(
                (180.0, -180.0, *(self.randrange(-12, 12) / 128 for _ in range(8)))
            ),
            signal_strength_dbm=self.choice(
                (-140.0, -100.0, -90.0, -80.0, -40.0, *[self.cents(-145, -70)] * 6)
            ),
            throughput_mbps=self.cents(0, 90),
            bb60c_dbm=self.choice((0.0, self.cents(-120, -60))),
        )

    def subscriber(self, index: int, **changes: object) -> Row:
        return subscriber(
            self.choice(("C{}", "C{}", "C{}", " C{} ")).format(index),
            gender=("Male", " FEMALE ")[index % 2],
            tenure_months=self.choice((0, 6, 7, 12, 13, 24, 25, 48, 49)),
            internet_service=("DSL", "Fiber optic", "No")[index % 3],
            tech_support=self.choice(
                ("Yes", "yes", "No", "No", "No internet service", " Yes")
            ),
            contract_type=self.choice(_CONTRACTS),
            payment_method=self.choice(("Electronic check", "Direct debit")),
            monthly_charges=self.choice(
                (30.0, 70.0, self.cents(10, 120), self.cents(10, 120))
            ),
            total_charges=self.choice(
                ("600.50", "1 234.50", " ", "12,50", "n/a", "1e3", "NaN", "5d")
            ),
            churn=self.choice(("Yes", "No", "No")),
            **changes,
        )

    def event(self, event_id: int) -> Row:
        minute = 660 + self.randrange(0, 150, 5)
        delay = self.choice((0, 0, 0, 1, 60, 61, 3000))
        row = event(
            event_id,
            minutes_after_noon(minute),
            received_at=minutes_after_noon(minute + delay),
            **self.link(),
        )
        return self.spoiled(
            feeds.NETWORK_EVENTS, row | {"dropped_connection": self.random() < 0.1}
        )

    def update(self, update_id: int) -> Row:
        row = update(
            update_id,
            self.choice(("C0", "c1", " C2 ", *[f"C{self.randrange(0, 400, 7)}"] * 6)),
            batch_no=self.choice((2, 3, 7)),
            changed_at=minutes_after_noon(self.choice((0, 1, 5 * 24 * 60))),
            contract_type=self.choice(_CONTRACTS),
            monthly_charges=self.cents(0, 120),
            churn=self.random() < 0.3,
        )
        return self.spoiled(feeds.SUBSCRIBER_UPDATES, row, "batch_no")

    def home(self, home_id: int) -> Row:
        customer_id = self.choice(("C{}", "C{}", " C{} ", "c{}")).format(
            self.randrange(320)
        )
        valid_from = self.choice(
            (date(2019, 1, 1), date(2025, 5, 27), date(2025, 5, 28), date(2025, 6, 1))
        )
        row = home(
            home_id,
            customer_id,
            valid_from,
            self.choice(_LOCATIONS),
            self.choice(_CARRIERS),
        )
        return self.spoiled(feeds.SUBSCRIBER_HOMES, row)

    def cell(self, index: int) -> Row:
        row = dict(
            cell_id=self.choice(("Ａ", "\U0001f4f6", "a")) + str(index),
            location=self.choice(_LOCATIONS[:-1]),
            city=f"City {index}",
            country=self.choice((None, "Ruritania")),
            latitude=self.cents(-90, 90),
            network_type=self.choice(("5G", "4G/LTE")),
            carrier=self.choice((*_CARRIERS, None)),
            band=self.choice(("n78", None)),
        )
        return self.spoiled(feeds.CELL_SITES, row, "cell_id", "location")


def generate_edge_case_exports(seed: int = 0) -> dict[str, list[Row]]:
    """Generate rows for every feed, keyed by feed name."""
    gen = _RowGenerator(seed)
    sessions = [gen.session(0) for _ in range(400)]
    corrections = [
        row | {"network_type": gen.choice(_NETWORK_TYPES), "download_mbps": 77.77}
        for row in sessions[:60]
    ]
    snapshots = [
        gen.subscriber(n, snapshot_date=day)
        for n in range(60)
        for day in _MONTH_ENDS
        if gen.random() < 0.9
    ]
    rows_by_feed = {
        feeds.NETWORK_SESSIONS: sessions,
        feeds.SESSION_INCREMENTS: [
            *corrections,
            *(gen.session(24 * 60) for _ in range(60)),
        ],
        feeds.SIGNAL_READINGS: [gen.reading() for _ in range(500)],
        feeds.SUBSCRIBERS: [gen.subscriber(i) for i in range(300)],
        feeds.SUBSCRIBER_SNAPSHOTS: snapshots,
    }
    return {
        feed.name: gen.exported(feed, rows) for feed, rows in rows_by_feed.items()
    } | {
        feeds.NETWORK_EVENTS.name: gen.redelivered([gen.event(i) for i in range(400)]),
        feeds.SUBSCRIBER_UPDATES.name: gen.redelivered(
            [gen.update(i) for i in range(150)]
        ),
        feeds.CELL_SITES.name: [gen.cell(i) for i in range(40)],
        feeds.DEVICE_CATALOG.name: [
            dict(
                device_model="Pebble 3",
                manufacturer="Shingle",
                os_type="Android",
                vonr_capable=True,
            ),
            dict(device_model="Slate"),
            dict(device_model="Never sold", manufacturer="Shingle"),
        ],
        feeds.SUBSCRIBER_HOMES.name: gen.redelivered([gen.home(i) for i in range(500)]),
    }
