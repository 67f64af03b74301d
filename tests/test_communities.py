"""Message communities on small built message tables, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from pulsecube.operators.communities import message_communities
from pulsecube.schemas import MESSAGE_ANSWERS_SCHEMA

from tests.helpers import assert_same_rows, message_frame

AT = dt.datetime(2025, 1, 1, 12)


def _frames(spark, messages, answers=()):
    sent = [(a, b, AT, 1, 30, "iOS", "Russia", "ads") for a, b in messages]
    return message_frame(spark, sent), spark.createDataFrame([(a, b, AT) for a, b in answers], MESSAGE_ANSWERS_SCHEMA)


def _plain(pairs, most_rounds=30):
    strength = defaultdict(Counter)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            strength[a][b] += 1
            strength[b][a] += 1
    group = {user: user for user in strength}
    for _ in range(most_rounds):
        after = {}
        for user, links in strength.items():
            pull = Counter({group[user]: max(links.values())})
            for other, n in links.items():
                pull[group[other]] += n
            after[user] = min(pull, key=lambda g: (-pull[g], g))
        if after == group:
            break
        group = after
    sizes = Counter(group.values())
    return [(user, g, sizes[g]) for user, g in group.items()]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_messages_match_plain_python(spark, seed):
    rng = random.Random(seed)
    pairs = []
    for _ in range(400):
        circle = rng.randrange(6) * 10
        a = circle + rng.randrange(10)
        b = rng.choice([circle + rng.randrange(10), circle + rng.randrange(10), rng.randrange(60), None])
        pairs.append((a, b))
    result = message_communities(*_frames(spark, pairs[:250], pairs[250:]))
    assert_same_rows([tuple(r) for r in result.collect()], _plain(pairs))


def test_two_circles_are_found_whichever_way_messages_go(spark):
    circles = [[1, 2, 3, 4], [11, 12, 13, 14]]
    pairs = [(a, b) for c in circles for a in c for b in c if a < b] * 2 + [(4, 11)]
    expected = [(u, c[0], 4) for c in circles for u in c]
    for each in (pairs, [(b, a) for a, b in pairs]):
        assert_same_rows([tuple(r) for r in message_communities(*_frames(spark, each)).collect()], expected)


def test_users_without_links_and_empty_tables(spark):
    assert message_communities(*_frames(spark, [(1, 1), (2, None)])).collect() == []
    assert message_communities(*_frames(spark, [])).collect() == []


def test_rounds_are_limited(spark):
    pairs = [(n, n + 1) for n in range(12)]
    result = message_communities(*_frames(spark, pairs), most_rounds=2)
    assert_same_rows([tuple(r) for r in result.collect()], _plain(pairs, 2))
