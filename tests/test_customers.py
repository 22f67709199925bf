"""Customer jobs against plain loops and equivalent SQL."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from basketflow.operators.recommend import also_bought, common_buyers
from basketflow.operators.visits import visits


def test_visits_equal_a_plain_loop(spark):
    """Made-up events: pauses of exactly 30 minutes, equal times, and visits over several midnights."""
    rng = random.Random(3)
    rows = []
    for user in range(12):
        time = 1_700_000_000
        for _ in range(400):
            time += rng.choice([0, 1, 600, 1700, 1800, 1800, 1801 if user % 3 else 1800, 90_000 if user % 4 == 0 else 5])
            rows.append((user, time, rng.randrange(5), rng.choice(["view", "purchase", None]), rng.choice([1.25, None, float("nan")])))
    want, before = [], None
    for user, time, product, kind, price in rows:
        if before is None or before[0] != user or time - before[1] > 1800:
            want.append([user, time, time, 0, set(), 0, 0.0])
        visit, before = want[-1], (user, time)
        visit[2], visit[3], visit[5] = time, visit[3] + 1, visit[5] + (kind == "purchase")
        visit[4].add(product)
        visit[6] += price if kind == "purchase" and price == 1.25 else 0
    rng.shuffle(rows)
    events = spark.createDataFrame(rows, "user_id bigint, t bigint, product_id bigint, event_type string, price double")
    got = visits(events.withColumn("event_time", F.timestamp_seconds("t")))
    got = got.withColumns({c: F.unix_seconds(c) for c in ("visit_start", "visit_end")})
    assert sorted(map(tuple, got.collect())) == sorted((*v[:4], len(v[4]), *v[5:]) for v in want)


def _plain(bought, k):
    users, buyers, common = defaultdict(set), Counter(), defaultdict(Counter)
    for user, product in bought:
        users[user].add(product)
    for products in users.values():
        buyers.update(products)
        for a, b in permutations(products, 2):
            common[a][b] += 1
    return {
        (a, i + 1, b, n, n / buyers[a])
        for a, others in common.items() for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k])
    }


def test_users_with_many_products_are_split(spark):
    random.seed(5)
    bought = [(0, p) for p in range(60)] + [(random.randrange(1, 40), random.randrange(80)) for _ in range(300)]
    events = spark.createDataFrame([(u, p, "purchase") for u, p in bought] + [(None, 1, "purchase"), (2, 79, "cart")], "user_id bigint, product_id bigint, event_type string")
    assert set(map(tuple, also_bought(events, k=4, block_products=7).collect())) == _plain(bought, 4)
    baskets = events.filter("event_type = 'purchase'").select("user_id", "product_id").dropna().distinct()
    assert set(common_buyers(baskets, 7).collect()) == set(common_buyers(baskets, 1000).collect())


def _rows_scanned(df) -> int:
    """Rows that the file scan of a finished query handed on."""
    node = df._jdf.queryExecution().executedPlan()
    while node.children().size():
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()
