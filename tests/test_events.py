"""Tests for decoding, dead-lettering and publishing, checked against strict Python JSON parsing."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

from roomtally.sources.messages import stream_message_files
from roomtally.sources.schemas import PAYMENT_METHODS, ROOM_TYPES
from roomtally.streaming.consumers import (
    SERVICES,
    stream_dead_letters,
    stream_field_errors,
    stream_valid_events,
)
from roomtally.streaming.events import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    decode_messages,
    valid_events,
)
from roomtally.streaming.publishing import publish_booking_events
from roomtally.streaming.sinks import append_available
from tests.records import event, message
from tests.support import (
    NOON,
    assert_rows,
    append_records,
    create_dataframe,
    collect_sorted_rows,
    session_with,
    read_records,
)

VALID_PAYLOAD = json.dumps(event())

# Synthetic payloads; most are intentionally malformed.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        f"[{VALID_PAYLOAD}]",
        "timed out",
    ),
    *(
        f" \n{VALID_PAYLOAD}\t\r",
        f"\ufeff{VALID_PAYLOAD}",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.upper(),
        VALID_PAYLOAD * 2,
    ),
    *(
        VALID_PAYLOAD + tail
        for tail in ("x", ",", "]", "]}", f",{VALID_PAYLOAD}", ',{"seal":true}]}')
    ),
    *(
        VALID_PAYLOAD[:-1] + tail
        for tail in ("", ",}", ',"x":01}', ',"x":NaN}', ',"x":[1,]}', "/**/}")
    ),
    *(
        VALID_PAYLOAD[:-1] + tail
        for tail in (',"x":"\\q"}', ',"x":"\t"}', ',"x":{"y":tru}}', ",x:1}")
    ),
    *(
        VALID_PAYLOAD[:-1] + tail
        for tail in (',"user_id":7}', ',"user_id":null}', ',"user_id":"last"}')
    ),
    *(
        VALID_PAYLOAD[:-1] + tail
        for tail in (',"seal":"x"}', ',"x":{"user_id":1,"user_id":2}}')
    ),
    *(
        VALID_PAYLOAD[:-1] + tail
        for tail in (',"malformed":"x"}', ',"user\\u005fid":"escaped"}')
    ),
    '{"user_id":{"a":1,"a":2},' + VALID_PAYLOAD[1:],
    *(
        VALID_PAYLOAD[:-1] + tail
        for tail in (',"user_id":{"a":1,"a":2}}', ',"x":' + "7" * 1500 + "}")
    ),
    *(
        VALID_PAYLOAD.replace('"guest"', value)
        for value in ('"$"', '"a\\\\"', '"a\\"', '"' + '\\"' * 99999)
    ),
    VALID_PAYLOAD.replace("100.0", "1e400"),
    '{"user_id":7,"room_type":[1],"total_price_usd":"x",' + VALID_PAYLOAD[1:],
    *(
        VALID_PAYLOAD.replace("100.0", price)
        for price in ("0", "-0", "-0.0", "1e2", "1E-400", "9" * 50)
    ),
    *(
        VALID_PAYLOAD.replace("100.0", price)
        for price in ("-1e-2", '"5"', '"NaN"', "true", "[5]", "{}")
    ),
    *(
        VALID_PAYLOAD.replace("100.0", price)
        for price in ("NaN", "Infinity", "+5", ".5", "5.", "05")
    ),
    *(
        json.dumps(event(user_id=value))
        for value in ("7", "null", "{}", "", 7, 7.5, False, ["a"])
    ),
    *(
        json.dumps(event(hotel_name='é🏨"\\\n\0'), ensure_ascii=escape)
        for escape in (True, False)
    ),
    json.dumps(event(room_type=["Suite"], payment_method="PayPal", note="x" * 100_000)),
]


def refuse(constant):
    raise ValueError(constant)


def bad_fields(payload):
    try:
        record = json.loads(payload, parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    if not isinstance(record, dict):
        return None
    price = record.get("total_price_usd")
    is_valid = {name: isinstance(record.get(name), str) for name in EVENT_FIELDS} | {
        "room_type": record.get("room_type") in ROOM_TYPES,
        "payment_method": record.get("payment_method") in PAYMENT_METHODS,
        "total_price_usd": type(price) in (int, float) and price >= 0,
    }
    return ",".join(sorted(name for name in is_valid if not is_valid[name]))


def values(payload):
    record = json.loads(payload)
    record["total_price_usd"] = float(record["total_price_usd"])
    return [record[name] for name in EVENT_FIELDS]


def generate_mutated_payloads(count):
    rng = random.Random(0)
    payload = json.dumps(event(extra={"list": [1, None, "x"]}))
    for _ in range(count):
        position = rng.randrange(len(payload))
        char = rng.choice(["", *'"\\,:{}[] 0e-.'])
        yield payload[:position] + char + payload[position + rng.randrange(2) :]


def test_edge_case_validation_and_decoding_match_standard_json(spark):
    payloads = [*EDGE_CASE_PAYLOADS, *generate_mutated_payloads(3000)]
    decoded_df = decode_messages(
        create_dataframe(spark, "payload STRING", *zip(payloads))
    )
    assert_rows(
        decoded_df.select("payload", "bad_fields"),
        [(p, bad_fields(p)) for p in payloads],
    )
    valid_df = valid_events(decoded_df).select(*EVENT_COLUMNS)
    assert_rows(
        valid_df, [values(payload) for payload in payloads if bad_fields(payload) == ""]
    )


def test_messages_are_emitted_or_dead_lettered_exactly_once_across_restarts(
    spark, tmp_path
):
    messages = [
        message(i, NOON, payload) for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    started_at = datetime.now(UTC)
    for batch in (messages[:20], messages[20:], []):
        append_records(tmp_path, "booking_events", batch)
        valid_df = stream_valid_events(spark, str(tmp_path), str(tmp_path / "valid"))
        dlq_df = stream_dead_letters(spark, str(tmp_path), str(tmp_path / "dead"))

    results = list(enumerate(map(bad_fields, EDGE_CASE_PAYLOADS)))
    assert_rows(
        valid_df.select("message_id"),
        [(i,) for i, invalid_fields in results if invalid_fields == ""],
    )
    expected = [
        (i, service.name, EDGE_CASE_PAYLOADS[i], invalid_fields)
        for i, invalid_fields in results
        if invalid_fields != ""
        for service in SERVICES
    ]
    assert_rows(dlq_df.drop("error", "failed_at"), expected)
    for invalid_fields, error, failed_at in collect_sorted_rows(
        dlq_df.select("bad_fields", "error", "failed_at")
    ):
        pattern = r": \w+, ".join((invalid_fields or "").split(","))
        assert (
            re.fullmatch(rf"schema validation failed: {pattern}: \w+", error)
            or not invalid_fields
        )
        assert error
        assert started_at <= failed_at <= datetime.now(UTC)


def test_published_bookings_round_trip_through_stream(spark, messy_dir, tmp_path):
    payloads_by_id = {
        row["booking_id"]: json.dumps(
            row
            | {
                "timestamp": row["event_timestamp"].isoformat(timespec="microseconds"),
                "total_price_usd": float(row["total_price_usd"]),
                "country_of_user": row["country"],
            },
            default=str,
        )
        for row in read_records(messy_dir, "bookings")
    }
    results = collect_sorted_rows(
        publish_booking_events(spark, messy_dir, str(tmp_path))
    )
    assert len(results) == len(payloads_by_id)
    for booking_id, accepted, invalid_fields, payload in results:
        assert invalid_fields == bad_fields(
            payloads_by_id[booking_id]
        ) and accepted == (invalid_fields == "")
        assert (
            tuple(json.loads(payload)) == EVENT_FIELDS if accepted else payload is None
        )

    received_df = append_available(
        decode_messages(stream_message_files(spark, str(tmp_path)))
    )
    expected = [
        values(text) for text in payloads_by_id.values() if bad_fields(text) == ""
    ]
    assert expected
    assert_rows(received_df.select(*EVENT_COLUMNS), expected)


def test_reports_error_reason_for_each_invalid_field(spark, send, folders):
    invalid_event = event(
        user_id=None, hotel_name=7, room_type=None, total_price_usd=-1
    )
    del invalid_event["payment_method"]
    send(
        (NOON, invalid_event),
        (NOON, event(total_price_usd="5")),
        (NOON, "[]"),
        (NOON, event()),
    )
    expected = [
        (0, "user_id", "wrong_type"),
        (0, "hotel_name", "wrong_type"),
        (0, "room_type", "not_allowed"),
        (0, "total_price_usd", "out_of_range"),
        (0, "payment_method", "missing"),
        (1, "total_price_usd", "wrong_type"),
        (2, None, "not_an_object"),
    ]
    assert_rows(stream_field_errors(spark, *folders), expected)


def test_message_ids_preserve_line_order_across_file_partitions(spark, tmp_path):
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    lines = [str(i % 100) * (i % 3) for i in range(1000)]
    (tmp_path / "messages.txt").write_text("\n".join(lines) + "\n")
    messages_df = append_available(
        stream_message_files(
            session_with(spark, small_partition_settings), str(tmp_path)
        )
    )
    assert (
        list(
            dict(
                collect_sorted_rows(messages_df.select("message_id", "payload"))
            ).values()
        )
        == lines
    )
