"""Paths, page contributions, keyword corrections, visits and forecasts on made-up logs, against plain versions."""

import datetime as dt
import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from visitflow import jobs
from visitflow.operators import ads, forecast, ingest, keywords, paths, visits
from visitflow.schemas import AD_CLICK_SCHEMA, RAW_ACTION_SCHEMA

START = dt.datetime(2026, 3, 2, 23)


def log(spark, rows):
    """Typed actions from (user, session, page, seconds since the start, keyword, ordered, paid)."""
    at = lambda s: (START + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    return ingest.typed_actions(spark.createDataFrame(
        [("2026-03-02", u, s, p, at(t), k, None, None, "1" if o else None, None, "1" if pay else None, None)
         for u, s, p, t, k, o, pay in rows], RAW_ACTION_SCHEMA))


def journeys(sessions=60, seed=1):
    rng = random.Random(seed)
    rows = []
    for s in range(sessions):
        at = rng.randrange(7200)
        for _ in range(rng.randint(1, 9)):
            rows.append((s, f"s{s}", rng.choice([1, 1, 2, 3, 4, None]), at, None, False, rng.random() < 0.1))
            at += rng.choice([0, 5, 900, 4000])
    return rows + rows[:30]


def test_frequent_paths_equal_all_subsequences(spark):
    rows, share = journeys(), 0.1
    seen = defaultdict(set)
    for _, session, page, at, *_ in rows:
        seen[session].add((at, page))
    counts = Counter()
    for steps in seen.values():
        known = sorted(x for x in steps if x[1] is not None)
        found = {tuple(p for _, p in some) for n in range(2, len(known) + 1) for some in itertools.combinations(known, n)
                 if all(a[0] < b[0] for a, b in zip(some, some[1:]))}
        counts.update(found)
    expected = {",".join(map(str, p)): n for p, n in counts.items() if n / len(seen) >= share}
    actions = log(spark, rows)
    made = paths.frequent_page_paths(paths.page_sequences(actions, len(seen), share), len(seen), share).collect()
    assert {r.path: r.session_count for r in made} == expected and len(expected) > 10
    assert all(r.session_share == r.session_count / len(seen) for r in made)
    none = actions.where("false")
    assert paths.frequent_page_paths(paths.page_sequences(none, 0, share), 0, share).count() == 0


def test_page_contributions_equal_the_chain_without_each_page(spark):
    rows = journeys()
    steps = defaultdict(dict)
    for _, session, page, at, _, _, paid in rows:
        if page is not None:
            steps[session][at, page] = steps[session].get((at, page), False) or paid
    moves, starts = defaultdict(Counter), Counter()
    for some in steps.values():
        order = sorted(some)
        last = next((i for i, x in enumerate(order) if some[x]), len(order) - 1)
        starts[order[0][1]] += 1
        for i, x in enumerate(order[:last + 1]):
            moves[x[1]]["paid" if some[x] else order[i + 1][1] if i < last else "left"] += 1
    pages = sorted(moves)

    def chances(removed=None):
        found = dict.fromkeys(pages, 0.0)
        for _ in range(3000):
            found = {p: 0.0 if p == removed else sum(n * (1.0 if to == "paid" else found.get(to, 0.0)) for to, n in moves[p].items())
                     / sum(moves[p].values()) for p in pages}
        return found, sum(n * found[p] for p, n in starts.items()) / sum(starts.values())

    chance, whole = chances()
    made = {r.page_id: r for r in paths.page_contributions(paths.page_transitions(log(spark, rows))).collect()}
    assert sorted(made) == pages
    for p in pages:
        assert made[p].visit_count == sum(moves[p].values())
        assert np.isclose(made[p].pay_chance, chance[p]) and np.isclose(made[p].contribution, 1 - chances(p)[1] / whole)
    unpaid = paths.page_contributions(paths.page_transitions(log(spark, [(*r[:6], False) for r in rows]))).collect()
    assert {(r.pay_chance, r.contribution) for r in unpaid} == {(0.0, None)}
    assert paths.page_contributions(paths.page_transitions(log(spark, rows).where("false"))).count() == 0


def test_corrections_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(120)] + ["Tea", "tea ", "TEA", "tee", " ", "日本", "日木"]
    words += [unicodedata.normalize("NFD", "café"), "café", "x" * 3000, "x" * 2999 + "y", "x" * 2998]
    counts = Counter(rng.choices(words, k=900)) + Counter(words)
    form = {w: unicodedata.normalize("NFC", w).lower().strip(" ") for w in counts}

    def alike(a, b):
        if len(a) < len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
        return len(a) - len(b) <= 1 and a[same + 1:] == b[same + (len(a) == len(b)):]

    expected = {}
    for w, n in counts.items():
        better = [(-m, o) for o, m in counts.items() if m > n and alike(form[w], form[o])]
        if better:
            expected[w] = (n, min(better)[1], -min(better)[0])
    actions = log(spark, [(1, "s", 1, i, w, False, False) for i, w in enumerate(counts.elements())])
    made = keywords.keyword_corrections(actions).collect()
    assert {r.keyword: tuple(r)[1:] for r in made} == expected and len(expected) > 30
    assert keywords.keyword_corrections(actions.where("false")).count() == 0


def test_visits_end_after_more_than_the_idle_time(spark):
    rows = [(1, "a", 1, 0, None, False, False), (1, "b", 1, 1800, None, False, False), (1, "b", 1, 3601, None, False, False),
            (1, "b", 1, 3601, None, False, False), (2, "a", 1, 5, None, False, False), (None, "a", 1, 9, None, False, False)]
    made = visits.user_visits(log(spark, rows)).collect()
    assert sorted((r.user_id, r.visit_number, r.visit_length, r.action_count, r.session_count) for r in made) == [
        (1, 1, 1800, 2, 2), (1, 2, 0, 2, 1), (2, 1, 0, 1, 1)]


def test_first_payments_count_users_still_unpaid(spark):
    day = 86400
    rows = [(1, "a", 1, 0, None, False, True), (2, "b", 1, 0, None, False, False), (2, "b", 1, 2 * day, None, False, True),
            (3, "c", 1, day, None, False, False), (4, "d", 1, 3 * day, None, False, False)]
    made = visits.time_to_first_payment(log(spark, rows)).collect()
    assert [tuple(r)[:3] for r in sorted(made)] == [(0, 4, 1), (1, 2, 0), (2, 2, 1)]
    assert np.allclose([r.paid_share for r in sorted(made)], [0.25, 0.25, 0.625])
    assert visits.time_to_first_payment(log(spark, rows).where("false")).count() == 0


def test_orders_go_to_the_last_click_of_the_day_before(spark):
    day, at = 86400, lambda s: (START + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    clicks = spark.createDataFrame([("2026-03-02", at(t), u, a) for u, a, t in [
        (1, 7, 0), (1, 7, 0), (1, 5, 100), (1, 4, 100), (2, 9, 0), (None, 9, 0), (3, None, 0), (4, 8, 50)]], AD_CLICK_SCHEMA)
    orders = [(1, "s", 1, 99, None, True, False), (1, "s", 1, 100, None, True, False), (1, "s", 1, 100, None, True, False),
              (2, "s", 1, day, None, True, False), (2, "s", 2, day + 1, None, True, False), (None, "s", 1, 5, None, True, False),
              (4, "s", 1, 49, None, True, False), (4, "s", 1, 50, None, False, False)]
    made = ads.ad_order_attribution(clicks, log(spark, orders)).collect()
    assert {r.ad_id: (r.click_count, r.order_count) for r in made} == {
        7: (1, 1), 5: (1, 0), 4: (1, 1), 9: (1, 1), 8: (1, 0), None: (0, 3)}
    nothing = ads.ad_order_attribution(clicks.where("false"), log(spark, orders).where("false")).collect()
    assert [tuple(r) for r in nothing] == [(None, 0, 0)]


def test_forecast_beats_one_share_for_all_and_reads_nothing_later(spark, sf001):
    actions, as_of = jobs.actions(spark, sf001), dt.datetime(2026, 3, 23)
    estimate = lambda rows: forecast.payment_forecast(forecast.user_behaviour(rows, as_of)).collect()
    made = {r.user_id: r.pay_chance for r in estimate(actions)}
    before = estimate(actions.where("action_time < '2026-03-23'"))
    assert {r.user_id for r in before} == set(made) and all(abs(r.pay_chance - made[r.user_id]) < 1e-6 for r in before)
    payers = {r.user_id for r in actions.where("action_time >= '2026-03-23' AND action_time < '2026-03-30' AND "
                                               "pay_category_ids IS NOT NULL").select("user_id").distinct().collect()}
    chance, paid = np.array(list(made.values())), np.array([u in payers for u in made], float)
    assert ((chance - paid) ** 2).mean() < 0.98 * paid.var() and len(made) > 1000
    assert estimate(actions.where("false")) == []


def test_forecast_is_a_formula_without_the_model_in_it(spark):
    features = lambda n: (float(n), float(n % 3), float(n % 2), float(n))
    rows = [(n, features(n), features(n + 1), n % 3 == 0) for n in range(60)]
    kind = "struct<sessions:double,recent_sessions:double,paid_sessions:double,actions:double>"
    made = forecast.payment_forecast(spark.createDataFrame(rows, f"user_id long, before {kind}, now {kind}, paid boolean"))
    assert "UDF" not in made._jdf.queryExecution().toString()
    chance = {r.user_id: r.pay_chance for r in made.collect()}
    assert len(chance) == 60 and all(0 < c < 1 for c in chance.values())
    assert min(chance[n] for n in range(60) if n % 3 == 2) > max(chance[n] for n in range(60) if n % 3 == 1)
