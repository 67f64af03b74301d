"""Retention and per-post figures on small built feed tables, against brute force."""

import datetime as dt
import random

from pulsecube.operators.audience import user_retention_daily
from pulsecube.operators.feed_kpis import ctr_by_post_daily

from tests.helpers import assert_same_rows, feed_frame

D0 = dt.date(2025, 1, 1)


def _row(user, post, action, day, hour=12):
    return (user, post, action, dt.datetime.combine(day, dt.time(hour)), 1, 30, "iOS", "Russia", "ads")


def _brute_retention(rows, horizons=(1, 7, 30)):
    active = {(r[0], r[3].date()) for r in rows}
    last = max(d for _, d in active)
    out = []
    for day in sorted({d for _, d in active}):
        users = {u for u, d in active if d == day}
        counts = [sum((u, day + dt.timedelta(days=k)) in active for u in users) for k in horizons]
        seen = [day + dt.timedelta(days=k) <= last for k in horizons]
        out.append(
            (day, len(users))
            + tuple(c if s else None for c, s in zip(counts, seen))
            + tuple(c / len(users) if s else None for c, s in zip(counts, seen))
        )
    return out


def test_retention_edges(spark):
    days = [D0 + dt.timedelta(days=i) for i in range(32)]
    rows = [
        # user 1: on day 0, again the next day (twice, a repeated row) and 30 days later
        _row(1, 10, "view", days[0]),
        _row(1, 10, "view", days[1]),
        _row(1, 10, "view", days[1]),
        _row(1, 11, "like", days[30]),
        # user 2: day 0 and day 7, late in the evening
        _row(2, 10, "like", days[0], 23),
        _row(2, None, "view", days[7], 0),
        # user 3: only on the latest day
        _row(3, 12, "view", days[31]),
    ]
    result = user_retention_daily(feed_frame(spark, rows))
    expected = _brute_retention(rows)
    assert_same_rows([tuple(r) for r in result.collect()], expected)
    by_day = {r.event_date: r for r in result.collect()}
    assert by_day[days[0]].retained_1d == 1 and by_day[days[0]].retained_7d == 1
    assert by_day[days[0]].retained_30d == 1
    assert by_day[days[31]].retained_1d is None


def test_retention_random_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [
        _row(rng.randrange(40), rng.randrange(5), rng.choice(["view", "like"]), D0 + dt.timedelta(days=rng.randrange(45)))
        for _ in range(600)
    ]
    result = user_retention_daily(feed_frame(spark, rows))
    assert_same_rows([tuple(r) for r in result.collect()], _brute_retention(rows))


def test_ctr_by_post_daily_brute_force(spark):
    rng = random.Random(11)
    actions = ["view", "like", "view", "comment", None]
    rows = [
        _row(rng.randrange(20), rng.choice([1, 2, 3, None]), rng.choice(actions), D0 + dt.timedelta(days=rng.randrange(3)))
        for _ in range(300)
    ]
    groups = {}
    for r in rows:
        groups.setdefault((r[3].date(), r[1]), []).append(r)
    expected = []
    for (day, post), rs in groups.items():
        views = sum(r[2] == "view" for r in rs)
        likes = sum(r[2] == "like" for r in rs)
        expected.append((day, post, len({r[0] for r in rs}), views, likes, likes / views if views else None))
    result = ctr_by_post_daily(feed_frame(spark, rows))
    assert_same_rows([tuple(r) for r in result.collect()], expected)
    bounded = ctr_by_post_daily(feed_frame(spark, rows), D0, D0)
    assert {r.event_date for r in bounded.collect()} == {D0}


def test_top_posts_daily_ties_and_brute_force(spark):
    from pulsecube.operators.feed_kpis import top_posts_daily

    rng = random.Random(5)
    rows = [
        _row(rng.randrange(30), rng.choice([1, 2, 3, 4, 5, None]), rng.choice(["view", "like"]), D0 + dt.timedelta(days=rng.randrange(2)))
        for _ in range(200)
    ]
    # posts 8 and 9 tie on views and likes on the day after; the lower id ranks first
    rows += [_row(1, 9, "view", D0 + dt.timedelta(days=2)), _row(2, 8, "view", D0 + dt.timedelta(days=2))]
    stats = {}
    for r in rows:
        if r[1] is None:
            continue
        s = stats.setdefault((r[3].date(), r[1]), [set(), 0, 0])
        s[0].add(r[0])
        s[1] += r[2] == "view"
        s[2] += r[2] == "like"
    expected = []
    for day in {d for d, _ in stats}:
        posts = sorted(((p, s) for (d, p), s in stats.items() if d == day), key=lambda x: (-x[1][1], -x[1][2], x[0]))
        for rank, (post, (users, views, likes)) in enumerate(posts[:3], start=1):
            expected.append((day, rank, post, views, likes, likes / views if views else None, len(users)))
    result = top_posts_daily(feed_frame(spark, rows), 3)
    assert_same_rows([tuple(r) for r in result.collect()], expected)
    last = [r.post_id for r in result.where("event_date = DATE'2025-01-03'").orderBy("rank").collect()]
    assert last == [8, 9]


def test_active_users_rolling_brute_force(spark):
    from pulsecube.operators.audience import active_users_rolling_daily
    from tests.helpers import message_frame

    rng = random.Random(3)
    feed_rows = [
        _row(rng.randrange(25), 1, "view", D0 + dt.timedelta(days=rng.randrange(70)))
        for _ in range(250)
    ]
    # a user back after a 40-day gap, and a repeated row
    feed_rows += [_row(99, 1, "view", D0 + dt.timedelta(days=2)), _row(99, 1, "view", D0 + dt.timedelta(days=42))]
    feed_rows += [feed_rows[0]]
    msg_rows = [
        (rng.randrange(20, 40), rng.randrange(40), dt.datetime.combine(D0 + dt.timedelta(days=rng.randrange(70)), dt.time(8)),
         0, 20, "Android", "Russia", "organic")
        for _ in range(80)
    ]
    active = {(r[0], r[3].date()) for r in feed_rows} | {(r[0], r[2].date()) for r in msg_rows}
    first = min(d for _, d in active)
    expected = []
    for day in sorted({d for _, d in active}):
        def users(width):
            return len({u for u, d in active if day - dt.timedelta(days=width - 1) <= d <= day})
        dau, wau, mau = users(1), users(7), users(30)
        wau = wau if day - dt.timedelta(days=6) >= first else None
        mau = mau if day - dt.timedelta(days=29) >= first else None
        expected.append((day, dau, wau, mau, dau / mau if mau else None))
    result = active_users_rolling_daily(feed_frame(spark, feed_rows), message_frame(spark, msg_rows))
    assert_same_rows([tuple(r) for r in result.collect()], expected)


def test_new_users_daily_brute_force(spark):
    from pulsecube.operators.audience import new_users_daily
    from tests.helpers import message_frame

    rng = random.Random(9)
    feed_rows = [_row(rng.randrange(30), 1, "view", D0 + dt.timedelta(days=rng.randrange(10))) for _ in range(120)]
    feed_rows += feed_rows[:3]
    # user 77 only sends messages; first seen on day 4
    msg_rows = [(77, 1, dt.datetime.combine(D0 + dt.timedelta(days=d), dt.time(9)), 1, 30, "iOS", "Russia", "ads") for d in (4, 6)]
    active = {(r[0], r[3].date()) for r in feed_rows} | {(r[0], r[2].date()) for r in msg_rows}
    firsts = {}
    for u, d in active:
        firsts[u] = min(firsts.get(u, d), d)
    expected = []
    for day in sorted({d for _, d in active}):
        users = {u for u, d in active if d == day}
        new = sum(firsts[u] == day for u in users)
        expected.append((day, len(users), new, len(users) - new, new / len(users)))
    result = new_users_daily(feed_frame(spark, feed_rows), message_frame(spark, msg_rows))
    assert_same_rows([tuple(r) for r in result.collect()], expected)


def test_user_survival_weekly_hand_worked(spark):
    from pulsecube.operators.audience import user_survival_weekly
    from tests.helpers import message_frame

    monday = dt.date(2024, 12, 30)
    # user: weeks active; the latest week is 3
    active = {1: [0], 2: [0, 0], 3: [0, 2], 4: [1, 3], 5: [3], 6: [0, 3]}
    rows = [_row(u, 1, "view", monday + dt.timedelta(days=7 * w + 6), 23) for u, weeks in active.items() for w in weeks]
    sent = [(7, 1, dt.datetime.combine(monday, dt.time()), 1, 30, "iOS", "Russia", "ads"),
            (7, None, dt.datetime.combine(monday + dt.timedelta(days=14), dt.time()), 1, 30, "iOS", "Russia", "ads")]
    result = user_survival_weekly(feed_frame(spark, rows), message_frame(spark, sent))
    assert_same_rows([tuple(r) for r in result.collect()], [
        (0, 7, 2, 1, 5 / 7),
        (2, 4, 2, 1, 5 / 7 * 2 / 4),
        (3, 1, 0, 1, 5 / 7 * 2 / 4),
    ])
    assert user_survival_weekly(feed_frame(spark, []), message_frame(spark, [])).collect() == []
