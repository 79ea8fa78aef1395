"""Random small tables against brute-force versions of the rules."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeforge.operators.dedup import latest_by_key

SCHEMA = "k bigint, v string, ts timestamp"
keys = st.one_of(st.none(), st.integers(0, 4))
values = st.one_of(st.none(), st.sampled_from(["", "a", "B", "b", "ä"]))
stamps = st.one_of(st.none(), st.integers(0, 3).map(lambda n: datetime(2021, 1, 1, 0, 0, n)))
rows = st.lists(st.tuples(keys, values, stamps), max_size=12)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def desc_nulls_last(value):
    # Sorts values descending (by code point for text) and NULLs after them.
    if value is None:
        return (1, ())
    if isinstance(value, str):
        return (0, tuple(-ord(ch) for ch in value) + (1,))
    return (0, (-value.timestamp(),) if isinstance(value, datetime) else (-value,))


def brute_latest(data):
    best = {}
    for row in data:
        rank = (desc_nulls_last(row[2]), desc_nulls_last(row[1]))
        if row[0] not in best or rank < best[row[0]][0]:
            best[row[0]] = (rank, row)
    return sorted((r for _, r in best.values()), key=repr)


def brute_upsert(target, source):
    latest = {r[0]: r for r in brute_latest([r for r in source if r[0] is not None])}
    out = []
    for t in target:
        s = latest.get(t[0]) if t[0] is not None else None
        newer = s is not None and s[2] is not None and t[2] is not None and s[2] >= t[2]
        out.append(s if newer else t)
    target_keys = {t[0] for t in target if t[0] is not None}
    out += [s for k, s in latest.items() if k not in target_keys]
    out += [s for s in source if s[0] is None]
    return sorted(out, key=repr)


@SETTINGS
@given(data=rows)
def test_latest_by_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted((tuple(r) for r in latest_by_key(df, ["k"], "ts").collect()), key=repr)
    assert got == brute_latest(data)


def brute_walk(parents):
    out = {}
    for start in parents:
        path, at, broken, cycle = [start], start, False, False
        while True:
            nxt = parents[at]
            if nxt is None:
                break
            if nxt not in parents:
                broken = True
                break
            if nxt in path:
                cycle = True
                break
            path.append(nxt)
            at = nxt
        out[start] = (len(path) - 1, at, broken, cycle, path)
    return out


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.one_of(st.none(), st.integers(0, 11)), min_size=1, max_size=9))
def test_walk_chains_matches_brute_force(spark, data):
    from lakeforge.operators.hierarchy import walk_chains
    parents = dict(enumerate(data))
    df = spark.createDataFrame([(k, v) for k, v in parents.items()],
                               "staff_id bigint, manager_id bigint")
    got = {r.staff_id: (r.depth, r.top_id, r.broken, r.in_cycle, list(r.path))
           for r in walk_chains(df).collect()}
    assert got == brute_walk(parents)
