"""Edge histories kept by a stream, and links predicted from how a graph has grown."""

from __future__ import annotations

import datetime
import random

from graphs import edges_df
from knitgraph.operators.link_prediction import candidate_pairs, learn_links, predict_links
from knitgraph.streaming.edge_history import read_history, start_history

START = datetime.datetime(2026, 3, 1)
EVENTS = "event_id bigint, src bigint, dst bigint, op string, event_time timestamp, ingest_time timestamp, source string"


def replay(events):
    """Stretches of presence, one event after the other."""
    found, since = set(), {}
    for time, _, pair, op in sorted({(e[4], e[0], (min(e[1:3]), max(e[1:3])), e[3]) for e in events if e[1] != e[2]}):
        if op == "add":
            since.setdefault(pair, time)
        elif pair in since:
            start = since.pop(pair)
            if start != time:
                found.add((*pair, start, time))
    return found | {(*pair, start, None) for pair, start in since.items()}


def test_history_is_corrected_by_late_events(spark, tmp_path):
    rnd = random.Random(4)
    events = []
    for i in range(240):
        at = START + datetime.timedelta(seconds=rnd.randrange(60))
        events.append((i, rnd.randrange(5), rnd.randrange(5), rnd.choice(["add", "add", "remove"]), at, at, "api"))
    # A lone pair that a late remove wipes out again.
    events[0] = (0, 90, 91, "add", START, START, "api")
    events[200] = (200, 91, 90, "remove", START, START, "api")
    paths = [str(tmp_path / name) for name in ("events", "history", "pairs", "checkpoint")]
    for part in (events[:80], events[80:160] + events[:10], events[160:]):
        spark.createDataFrame(part, EVENTS).coalesce(1).write.mode("append").parquet(paths[0])
        start_history(spark, *paths, max_files_per_trigger=1, parts=8).awaitTermination()
        seen = events[:events.index(part[-1]) + 1] if part[-1] != events[9] else events[:160]
        rows = read_history(spark, paths[1]).collect()
        assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == replay(seen)


def test_predicted_links(spark):
    rnd = random.Random(8)
    groups = [range(g * 12, g * 12 + 12) for g in range(14)]
    inside = [(a, b) for g in groups for a in g for b in g if a < b]
    across = {tuple(sorted(rnd.sample(range(168), 2))) for _ in range(160)}
    old = set(rnd.sample(inside, len(inside) // 2)) | across
    new = old | set(rnd.sample(inside, len(inside) // 2))
    candidates = candidate_pairs(edges_df(spark, old)).collect()
    near = {x: {b for a, b in old if a == x} | {a for a, b in old if b == x} for x in range(168)}
    rank = {x: (len(near[x]), x) for x in near}
    expected = {(a, b): n for a in near for b in near if a < b and (a, b) not in old
                and (n := sum(rank[c] < min(rank[a], rank[b]) for c in near[a] & near[b]))}
    assert {(r.u, r.v): r.shared for r in candidates} == expected

    model = learn_links(edges_df(spark, old), edges_df(spark, new))
    rows = predict_links(edges_df(spark, new), model).collect()
    kin = [r.probability for r in rows if r.u // 12 == r.v // 12]
    strangers = [r.probability for r in rows if r.u // 12 != r.v // 12]
    assert sum(kin) / len(kin) > 2 * sum(strangers) / len(strangers)
    assert learn_links(edges_df(spark, old), edges_df(spark, old)) is None
    assert all(r.probability is None for r in predict_links(edges_df(spark, old), None).collect())
