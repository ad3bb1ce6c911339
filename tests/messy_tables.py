"""Small input tables with the dirty data and skew that the jobs must handle.

All data is synthetic, including the corrupted lines and messages. Values cover the jobs' boundary
conditions, and in most key columns one hot key accounts for a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from typing import Any

from tests.records import event, message
from tests.support import Record

HOTELS = [
    "Harbour Inn",
    " Harbour Inn  ",
    "harbour inn",
    "Harbour Inn\t",
    "\u00a0Harbour Inn",
    'The "Old" Mill, Dale',
    "7 Seas - Hôtel d'Été",
    "宿 🏨",
    "",
    "Long " * 80,
]
COUNTRIES = [
    "Norland",
    " Norland",
    "Éastmark",
    "unknown",
    "N/A",
    "  ",
    "",
    "\uffee",
    "🌍",
]
PARTNERS = [
    ("P1", "Adwise"),
    ("P1", "Adwise Two"),
    ("P2", " Bidly "),
    ("P3", "Bidly"),
    ("", ""),
]
PLACEMENTS = [
    "results_top",
    " Results_TOP ",
    "property_page",
    "map_pin",
    "MAP_PIN\t",
    "",
    "other",
]
ROOMS = ["Standard", "Deluxe", "Suite", "Suite", "suite", " Suite", "Penthouse", ""]
PAYMENTS = ["paypal", "credit_card", "debit_card", " PayPal ", "gift_card", " "]
PRICES = [
    "60",
    "154.99",
    "155",
    "600",
    "600.01",
    "1200",
    "0",
    "-0.5",
    "10.05",
    "99999999.99",
]
BIDS = [
    "0.05",
    "5",
    "0.0499",
    "5.0001",
    "0",
    "-0.0001",
    "0.0001",
    "1.2345",
    "999999.9999",
]

# Dates around the jobs' date boundaries, plus two sentinel dates that mean "unknown".
DAYS = [
    *(datetime(2023, 12, day, tzinfo=UTC) for day in (14, 15, 31)),
    *(datetime(2024, 1, day, tzinfo=UTC) for day in (1, 14, 15, 31)),
    *(datetime(2024, 2, day, tzinfo=UTC) for day in (1, 24, 25, 29)),
    *(datetime(2024, 3, day, tzinfo=UTC) for day in (1, 2, 10, 12, 13, 15)),
]
FAR_DAYS = [datetime(1500, 1, 1, tzinfo=UTC), datetime(9999, 12, 30, tzinfo=UTC)]
SECONDS = [0, 0, 1e-6, 1800, 3599.999999, 3600, 5400, 7200, 21600, 43200, 86399.999999]

URLS = [
    "https://stay.example/h/1?utm_source=mail&utm_medium=cpc&utm_campaign=spring&ref=a#top",
    "http://user@stay.example:8080?utm_source=&utm_campaign=spring",
    "stay.example/a/b/?xref=1&utm_source=mail&utm_source=web",
    "android-app://example.stay/",
    "https://stay.example/go?to=http://other.example/x?utm_source=nested",
    "hthttp://tps://stay.example?x=/y",
    "HTTP://STAY.EXAMPLE/?UTM_SOURCE=loud",
    "utm_source=autm_source=b",
    "stay.example/line\nbreak?ref=line\nbreak",
    "stay.example",
    "",
    None,
]
TIME_TEXTS = [
    "2024-03-01T00:00:00Z",
    "2024-02-29T23:59:59.999999Z",
    "2024-03-01T00:30:00+01:00",
    "2024-02-29T23:30:00.5-01:00",
    "2024-03-02T10:00:00",
    "1500-01-01T00:00:00Z",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:60Z",
    "2024-03-01T10:00:00.1234567Z",
    "2024-03-01 10:00:00Z",
    " 2024-03-01T10:00:00Z",
    "2024-03-01",
    "",
]
BID_TEXTS = [
    "1.5",
    "-0",
    "007",
    "999999.9999",
    "1000000",
    "1.23456",
    "1.",
    ".5",
    "1e2",
    "+1",
    "",
]


def generate_messy_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate records for every input table, keyed by table name."""
    generator = _RecordGenerator(seed)
    return {
        "ad_impressions": [generator.impression(i) for i in range(400)],
        "ad_clicks": [generator.click(i) for i in range(300)],
        "bookings": [generator.stored_booking(i) for i in range(200)],
        "booking_events": [generator.message(i) for i in range(600)],
        "booking_feed": generator.with_copies(
            [generator.feed_row(i) for i in range(250)]
        ),
        "ad_feed_lines": [generator.feed_line(i) for i in range(500)],
        "landing_visits": generator.with_copies(
            [generator.visit(i) for i in range(200)]
        ),
        "partner_charges": [generator.charge(i) for i in range(100)],
        "hotels": [generator.hotel(i) for i in range(12)],
    }


class _RecordGenerator(random.Random):
    def skewed(self, values: Sequence[Any]) -> Any:
        """Return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, values: Sequence[Any]) -> Any:
        return values[0] if self.random() < 0.75 else self.choice(values)

    def or_null(self, value: Any, share: float = 0.1) -> Any:
        return None if self.random() < share else value

    def some_id(self, prefix: str, cardinality: int) -> str:
        return self.skewed([_make_id(prefix, i) for i in range(cardinality)])

    def instant(self, far_days: bool = True) -> datetime:
        day = self.skewed(DAYS + FAR_DAYS if far_days else DAYS)
        return day + timedelta(seconds=self.choice(SECONDS))

    def load_time(self) -> datetime | None:
        return self.or_null(self.instant(far_days=False))

    def with_copies(self, rows: list[Record]) -> list[Record]:
        return rows + [rows[0]] * (len(rows) // 2) + self.choices(rows, k=20)

    def impression(self, index: int) -> Record:
        partner_id, partner_name = self.skewed(PARTNERS)
        event_time = self.instant(far_days=False)
        return {
            "impression_id": _make_id("i", index),
            "event_timestamp": event_time,
            "partner_id": partner_id,
            "partner_name": partner_name,
            "placement": self.skewed(PLACEMENTS),
            "hotel_name": self.skewed(HOTELS),
            "country": self.mostly(COUNTRIES),
            "bid_amount_usd": Decimal("0" if partner_id == "P3" else self.choice(BIDS)),
            "loaded_at": self.or_null(
                event_time + timedelta(days=self.mostly([0, 1, 40, -40]))
            ),
        }

    def click(self, index: int) -> Record:
        delay = timedelta(seconds=self.choice([0, 1, 300, 300.000001, -1e-6]))
        return {
            "click_id": _make_id("c", index),
            "impression_id": self.some_id("i", 420),
            "event_timestamp": self.instant() + delay,
            "user_id": self.choice([self.some_id("u", 80), f"stranger{index}"]),
            "booking_id": self.or_null(self.some_id("b", 220), share=0.4),
            "loaded_at": self.load_time(),
        }

    def booking(self, booking_id: str) -> Record:
        check_in = date(2024, 2, 26) + timedelta(days=self.randrange(10))
        return {
            "booking_id": booking_id,
            "event_timestamp": self.instant(),
            "user_id": self.some_id("u", 80),
            "hotel_name": self.skewed(HOTELS),
            "room_type": self.choice(ROOMS),
            "check_in_date": check_in,
            "check_out_date": check_in
            + timedelta(days=self.choice([-1, 0, 1, 1, 2, 3, 400])),
            "total_price_usd": Decimal(self.choice(PRICES)),
            "payment_method": self.choice(PAYMENTS),
            "country": self.mostly(COUNTRIES),
        }

    def stored_booking(self, index: int) -> Record:
        booking_id = _make_id("b", index)
        return _RecordGenerator(booking_id).booking(booking_id) | {
            "loaded_at": self.load_time()
        }

    def feed_row(self, index: int) -> Record:
        booking_id = self.some_id("b", 300)
        record = self.choice([self, _RecordGenerator(booking_id)]).booking(booking_id)
        with_nulls = {
            name: self.or_null(value, share=0.04) for name, value in record.items()
        }
        return {"feed_id": index, "delivered_at": self.instant()} | with_nulls

    def message(self, index: int) -> Record:
        record = event(
            self.some_id("b", 240),
            timestamp=self.skewed(TIME_TEXTS),
            user_id=self.skewed(
                ["🧳 agency with a long name", *map(str, range(12)), ""]
            ),
            hotel_name=self.skewed(HOTELS),
            room_type=self.mostly(ROOMS),
            total_price_usd=float(self.choice(PRICES)),
            payment_method=self.mostly(PAYMENTS),
            country_of_user=self.skewed(COUNTRIES),
        )
        if self.random() < 0.1:
            record[self.choice([*record, "extra"])] = self.choice(
                [None, 7, "7", True, {}, [""]]
            )
        text = json.dumps(
            record, ensure_ascii=self.random() < 0.5, indent=self.or_null(1, 0.9)
        )
        payload = self.mostly(
            [text, text, text, text[:-1], f"[{text}]", text * 2, "", None]
        )
        position = {
            "topic_partition": self.skewed(range(4)),
            "topic_offset": index // 2,
        }
        return message(600 - index, self.instant(far_days=False), payload) | position

    def feed_line(self, index: int) -> Record:
        feed = self.choice(["impressions", "clicks"])
        timestamp = self.mostly(TIME_TEXTS)
        if feed == "impressions":
            attrs = [
                self.mostly(values)
                for values in (PLACEMENTS, HOTELS, COUNTRIES, BID_TEXTS)
            ]
            fields = [
                self.some_id("new", 60),
                timestamp,
                *self.mostly(PARTNERS),
                *attrs,
            ]
        else:
            impression_id = self.some_id(self.choice(["i", "new"]), 80)
            fields = [
                self.some_id("new", 200),
                impression_id,
                timestamp,
                "guest",
                self.choice(["", "b7"]),
            ]
        fields[0] = self.mostly([fields[0], _make_id(feed[0], index)])
        line = ",".join(self.csv_field(field) for field in fields)
        malformed_lines = [
            f"{line},",
            line.rpartition(",")[0],
            f'x"{line}',
            f'"{line}',
            "",
            None,
        ]
        return {
            "line_id": index,
            "feed": self.mostly([feed, feed, feed, "clicks", "other"]),
            "file_name": f"{feed}.csv",
            "delivered_at": self.instant(),
            "line": self.mostly([line, line, *malformed_lines]),
        }

    def csv_field(self, text: str) -> str:
        skip_quoting = self.random() < 0.8 and not set(text) & set('",\n')
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    def visit(self, index: int) -> Record:
        return {
            "visit_id": index,
            "visited_at": self.instant(),
            "click_id": self.or_null(self.some_id("c", 320), share=0.3),
            "hotel_no": self.or_null(self.skewed(range(14))),
            "landing_url": self.skewed(URLS),
            "referrer_url": self.choice(URLS),
        } | self.place()

    def place(self) -> Record:
        return {
            "latitude": self.choice([0.0, 48.86, -33.9, 89.5, None, math.nan]),
            "longitude": self.choice([0.0, 2.35, 179.9, -179.9, None, math.inf]),
        }

    def hotel(self, index: int) -> Record:
        attrs = {"hotel_name": self.choice(HOTELS), "country": self.choice(COUNTRIES)}
        return {"hotel_no": index} | attrs | self.place()

    def charge(self, index: int) -> Record:
        partner_id = self.or_null(self.skewed(["P1", "P2", "P9", "", "🌍", "\uffee"]))

        def random_amount(null_rate: float = 0.3) -> Decimal | None:
            return self.or_null(
                Decimal(self.choice([*PRICES, "9999999999.99"])), null_rate
            )

        return {
            "charge_id": index,
            "partner_id": partner_id,
            "charge_date": self.or_null(self.instant().date()),
            "billed_impressions": self.choice([0, 3, -1, 2**62, None]),
            "media_cost_usd": random_amount(),
            "service_fee_usd": (
                self.or_null(Decimal(5)) if partner_id == "P2" else random_amount()
            ),
            "tax_usd": random_amount(1 if partner_id == "P9" else 0.3),
            "credit_usd": random_amount(),
            "is_final": self.choice([True, False, None]),
        }


def _make_id(prefix: str, index: int) -> str:
    """Return a unique ID per index, including an empty ID, a blank ID and two near-duplicates."""
    edge_case_ids = {1: "", 2: " ", 3: f"{prefix.upper()}0", 4: f"{prefix}0 "}
    return edge_case_ids.get(index, f"{prefix}{index}")
