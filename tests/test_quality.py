"""Rule counts against a brute-force count over made-up rows."""

import datetime as dt
from collections import Counter

from pulsecube.operators.quality import (
    event_repeats_daily,
    validate_feed_actions,
    validate_message_actions,
)

from tests.helpers import feed_frame, message_frame

T = dt.datetime(2024, 12, 31, 10, 0)

# Made-up rows: nulls in the key columns, unknown actions and sources, repeats.
FEED_ROWS = [
    (1, 10, "view", T, 1, 20, "iOS", "RU", "ads"),
    (1, 10, "view", T, 1, 20, "iOS", "RU", "ads"),
    (1, 10, "view", T, 1, 20, "iOS", "RU", "ads"),
    (None, 11, "View", T, 1, 20, "iOS", "RU", "Ads"),
    (2, None, None, None, None, None, None, None, None),
    (2, None, None, None, None, None, None, None, None),
    (3, 12, "like ", T, 0, 30, "ios", "RU", "referral"),
    (4, 13, "share", T, 0, 30, "ios", "RU", "organic"),
]
MESSAGE_ROWS = [
    (1, 2, T, 1, 20, "iOS", "RU", "ads"),
    (1, 2, T, 1, 20, "iOS", "RU", "ads"),
    (1, 1, T, 1, 20, "iOS", "RU", "organic"),
    (2, None, T, 0, 30, None, None, None),
    (None, 3, None, 0, 30, "iOS", "RU", "ads "),
]


def brute_force(rows, rules):
    counts = {name: sum(1 for r in rows if pred(r)) for name, pred in rules.items()}
    seen = Counter(rows)
    counts["repeated_row"] = sum(n - 1 for n in seen.values())
    return counts


def test_feed_rules(spark):
    v = validate_feed_actions(feed_frame(spark, FEED_ROWS))
    expected = brute_force(FEED_ROWS, {
        "null_user_id": lambda r: r[0] is None,
        "null_time": lambda r: r[3] is None,
        "unknown_action": lambda r: r[2] not in ("view", "like"),
        "null_post_id": lambda r: r[1] is None,
        "unknown_source": lambda r: r[8] not in ("ads", "organic"),
    })
    assert dict(v.counts.collect()) == expected
    assert v.accepted.count() == 5
    quarantined = v.quarantined.collect()
    assert len(quarantined) == 3
    assert all("null_user_id" in r.broken_rules or "null_time" in r.broken_rules for r in quarantined)


def test_message_rules(spark):
    v = validate_message_actions(message_frame(spark, MESSAGE_ROWS))
    expected = brute_force(MESSAGE_ROWS, {
        "null_user_id": lambda r: r[0] is None,
        "null_time": lambda r: r[2] is None,
        "null_reciever_id": lambda r: r[1] is None,
        "self_message": lambda r: r[0] is not None and r[0] == r[1],
        "unknown_source": lambda r: r[7] not in ("ads", "organic"),
    })
    assert dict(v.counts.collect()) == expected


def test_repeats_by_day(spark):
    got = event_repeats_daily(feed_frame(spark, FEED_ROWS), message_frame(spark, MESSAGE_ROWS))
    rows = {(r.table_name, r.event_date): (r.stored_rows, r.distinct_rows, r.repeated_rows) for r in got.collect()}
    assert rows[("feed_actions", T.date())] == (6, 4, 2)
    assert rows[("message_actions", T.date())] == (4, 3, 1)
