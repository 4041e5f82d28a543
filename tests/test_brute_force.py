"""Jobs without reference SQL, checked against direct Python simulations on random inputs."""

import random
import tempfile
from collections import defaultdict

import pytest

from eventflow.plans import orders
from tests.helpers import write_tables


def simulate_reconciliation(app, prov, wait=5000):
    """The reconciliation state machine, one event at a time."""
    events = sorted([(ts, 0, seq, oid) for seq, oid, ts in app] + [(ts, 1, seq, oid) for seq, oid, ts in prov],
                    key=lambda e: (e[3], e[0], e[1], e[2]))
    out = []
    waiting = {}
    for ts, side, seq, oid in events:
        w = waiting.get(oid)
        if w is not None and w[0] + wait < ts:
            out.append((oid, "third_missing" if w[1] == 0 else "app_missing", *(
                (w[2], None) if w[1] == 0 else (None, w[2]))))
            w = None
            waiting.pop(oid)
        if w is not None and w[1] != side:
            outcome = "matched_app_first" if w[1] == 0 else "matched_third_first"
            a, p = (w[2], seq) if w[1] == 0 else (seq, w[2])
            out.append((oid, outcome, a, p))
            waiting.pop(oid)
        else:
            waiting[oid] = (ts, side, seq)
    for oid, w in waiting.items():
        out.append((oid, "third_missing" if w[1] == 0 else "app_missing", *((w[2], None) if w[1] == 0 else
                                                                             (None, w[2]))))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconciliation_matches_state_machine(spark, seed):
    rnd = random.Random(seed)
    app, prov = [], []
    seq = 0
    for o in range(40):
        oid = f"o{o % 13}"
        base = rnd.randrange(0, 60_000)
        for side in (app, prov):
            for _ in range(rnd.choice([0, 1, 1, 2, 3])):
                seq += 1
                side.append((seq, oid, base + rnd.choice([0, 1000, 4999, 5000, 5001, -3000, 9000])))
    folder = tempfile.mkdtemp(prefix="eventflow-recon-")
    rows_app = [(s, o, "pay", t) for s, o, t in app]
    rows_app += rows_app[:3]  # redelivered copies
    write_tables(spark, folder, {"app_payments": rows_app,
                                 "provider_payments": [(s, o, "pay", "qpay", t) for s, o, t in prov]})
    want = simulate_reconciliation(app, prov)
    for chunk in (None, 7):
        got = orders.payment_reconciliation(spark, folder, rows_per_chunk=chunk).collect()
        got = sorted(((r.order_id, r.outcome, r.app_seq, r.provider_seq) for r in got), key=str)
        assert got == want


def simulate_lists(cmds):
    lists = defaultdict(list)
    for seq, cmd, key, value in sorted(cmds):
        items = lists[key]
        if cmd == "lpush":
            items.insert(0, value)
        elif cmd == "rpush":
            items.append(value)
        elif value in items:
            items.remove(value)
    return {k: v for k, v in lists.items() if v}


def test_match_delays_agree_with_matched_pairs(spark):
    from pyspark.sql import functions as F

    from tests.helpers import scale_dir

    base = scale_dir("sf0.001")
    hourly = orders.payment_match_delays_hourly(spark, base).collect()
    matched = orders.payment_reconciliation(spark, base).where(F.col("outcome").startswith("matched")).count()
    assert sum(r.matches for r in hourly) == matched
    assert all(0 <= r.mean_gap_ms <= r.max_gap_ms <= 5000 for r in hourly)
