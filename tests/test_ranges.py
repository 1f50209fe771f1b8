"""Conflicts of serial number ranges against a count at every number."""

import random

from fleetwise.operators.ranges import effectivity_range_conflicts
from tests.golden import frame

LOW, HIGH = 0, 14  # beyond all bounds below


def plain_conflicts(rules):
    out = set()
    for doc, kind, code in {r[1:4] for r in rules}:
        mine = [r for r in rules if r[1:3] == (doc, kind) and r[3] in (None, code)]
        covers = {n: {r[0] for r in mine if (r[4] is None or r[4] <= n) and (r[5] is None or r[5] >= n)
                      and not (r[4] is not None and r[5] is not None and r[4] > r[5])} for n in range(LOW, HIGH + 1)}
        covered = [n for n, c in covers.items() if c]
        kinds = ["overlap" if len(covers[n]) > 1 else "gap" if covered and not covers[n] and covered[0] < n < covered[-1] else None for n in covers]
        start = LOW
        for n in range(LOW, HIGH + 1):
            if n == HIGH or kinds[n + 1] != kinds[n]:
                if kinds[n]:
                    ids = set().union(*(covers[i] for i in range(start, n + 1)))
                    out.add((doc, kind, code, kinds[n], start if start > LOW else None, n if n < HIGH else None, tuple(sorted(ids))))
                start = n + 1
    return out


def test_conflicts_equal_a_count_at_every_number(spark):
    random.seed(5)
    rules = []
    for i in range(300):
        bounds = [random.choice([None, *range(2, 13)]) for _ in range(2)]
        rules.append((i, random.randint(1, 60), random.choice(["AC", "ROTABLE"]), random.choice([None, "A", "A ", "B"]), *bounds))
    columns = "effectivity_id docno_i asset_kind type_code serial_from serial_to"
    found = effectivity_range_conflicts(frame(spark, "effectivity", columns, rules)).collect()
    assert len(found) == len(set(map(str, found)))
    assert {(*r[:-1], tuple(r[-1])) for r in found} == plain_conflicts(rules)
    top = (1 << 63) - 1
    edge = [(1, 1, "AC", None, -top - 1, top), (2, 1, "AC", None, top, None)]
    row = effectivity_range_conflicts(frame(spark, "effectivity", columns, edge)).collect()
    assert [tuple(r[3:]) for r in row] == [("overlap", top, top, [1, 2])]
