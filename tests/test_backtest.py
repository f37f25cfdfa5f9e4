"""The replay of live ratings against a plain version that scores every list."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from helpers import data_dir
from reelrank.operators import backtest
from reelrank.plans import online
from reelrank.sources.tables import Tables


def plain_list(event, earlier, neighbors, sims, threshold, k):
    """Movies of one event's list; ``earlier`` is the user's history, newest first."""
    recent = [(event.item_id, event.rating)] + [(i, r) for i, r in earlier[: k - 1]]
    seen, scores = {i for i, _ in earlier}, []
    for movie in neighbors[event.item_id]:
        evidence = [(sims.get((min(movie, i), max(movie, i)), 0.0), r) for i, r in recent if i != movie]
        evidence = [(s, r) for s, r in evidence if s > threshold]
        if evidence and movie not in seen:
            liked = sum(r >= 3 for _, r in evidence)
            score = sum(s * r for s, r in evidence) / len(evidence) + math.log2(max(1, liked)) - math.log2(max(1, len(evidence) - liked))
            scores.append((-score, movie))
    return [movie for _, movie in sorted(scores)]


def plain_backtest(events, history, neighbors, lookup, thresholds, recent_counts):
    near, sims = defaultdict(list), {(r.lo, r.hi): r.sim for r in lookup}
    for r in neighbors:
        near[r.item_id].append(r.neighbor_id)
    by_user = defaultdict(list)
    for r in history:
        by_user[r.user_id].append(((r.ts, 0, r.record_id), r.item_id, r.rating))
    for r in events:
        by_user[r.user_id].append(((r.ts, 1, r.event_id), r.item_id, r.rating))
    before = {}
    for e in events:
        rows = [x for x in by_user[e.user_id] if (x[0] < (e.ts, 1, e.event_id) if x[0][1] else x[0][0] < e.ts)]
        before[e.event_id] = [(i, r) for _, i, r in sorted(rows, key=lambda x: x[0], reverse=True)]
    pairs, last = [], {}
    for e in sorted(events, key=lambda e: (e.ts, e.event_id)):
        if e.user_id in last and e.item_id not in {i for i, _ in before[e.event_id]}:
            pairs.append((last[e.user_id], e))
        last[e.user_id] = e
    found = {}
    for t in thresholds:
        for k in recent_counts:
            places = []
            for a, b in pairs:
                movies = plain_list(a, before[a.event_id], near, sims, t, k)
                if b.item_id in movies:
                    places.append((movies.index(b.item_id) + 1, b.rating))
            gain = sum(1 / p for p, _ in places) / len(pairs) if pairs else None
            found[t, k] = (len(pairs), len(places), sum(r >= 3 for _, r in places), gain)
    return found


def rows_by_setting(report):
    return {(r.threshold, r.k_recent): (r.judged, r.hits, r.liked, r.mrr) for r in report.collect()}


def same(got, expected):
    assert set(got) == set(expected)
    for setting, row in expected.items():
        assert got[setting][:3] == row[:3] and got[setting][3] == pytest.approx(row[3], abs=1e-12)


def test_replay_of_the_live_topic(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plain = plain_backtest(t.events().collect(), t.history().collect(), t.neighbors().collect(), t.lookup().collect(), backtest.THRESHOLDS, backtest.RECENT_COUNTS)
    same(rows_by_setting(online.online_scorer_backtest(spark, data_dir("sf0.001"))), plain)


def made_up(spark, events):
    """A user rates along a ring of similar movies; the ratings are made up for the test."""
    at = lambda minute: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
    ring = [(i, (i + d) % 12, d) for i in range(12) for d in (1, 2, 3, 5)]
    pairs = {(min(a, b), max(a, b)): 0.55 + 0.4 * ((a * 7 + b * 7) % 11) / 10 for a, b, _ in ring}
    return (
        spark.createDataFrame([(n, u, i, r, at(m)) for n, (u, i, r, m) in enumerate(events)], "event_id long, user_id int, item_id int, rating double, ts timestamp"),
        spark.createDataFrame([("a", 1, 3, 4.0, at(2)), ("b", 1, 9, 1.0, at(0)), ("c", 2, 0, 5.0, at(90))], "record_id string, user_id int, item_id int, rating double, ts timestamp"),
        spark.createDataFrame([(i, d, n) for i, n, d in ring], "item_id int, rank int, neighbor_id int"),
        spark.createDataFrame([(a, b, s) for (a, b), s in pairs.items()], "lo int, hi int, sim double"),
    )


def test_hits_repeats_and_ties_in_time(spark):
    walk = [(u, (u + step * (1 + u % 3)) % 12, float(1 + (u + step) % 5), step // 2) for u in range(1, 8) for step in range(9)]
    tables = made_up(spark, [*walk, (1, 1, 4.0, 3), (50, 2, 4.0, 3)])
    args = ((0.6, 0.8), (2, 5))
    plain = plain_backtest(*(x.collect() for x in tables), *args)
    assert any(row[1] for row in plain.values())
    same(rows_by_setting(backtest.backtest(*tables, *args)), plain)


def test_nothing_to_judge(spark):
    tables = made_up(spark, [(1, 1, 4.0, 3), (2, 1, 4.0, 3)])
    assert rows_by_setting(backtest.backtest(*tables, (0.7,), (5,))) == {(0.7, 5): (0, 0, 0, None)}
