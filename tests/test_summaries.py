"""Totals at every level, and counts as they were known, against plain counts."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from reportlake.operators import silver
from reportlake.plans import jobs
from reportlake.session import read_table


def test_totals_at_every_level(spark, odd):
    records = jobs.build_silver_records(spark, odd).collect()
    n, projects = Counter(), defaultdict(set)
    for r in records:
        for levels in product([False, True], repeat=3):
            key = *(None if every else r[c] for c, every in zip(("form", "basin_id", "species"), levels)), *levels
            n[key] += 1
            projects[key] |= {r["project"]} - {None}
    got = jobs.totals_at_every_level(spark, odd).collect()
    assert len(got) == len(n) and {tuple(r)[:6]: tuple(r)[6:] for r in got} == {k: (n[k], len(projects[k])) for k in n}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_as_known(spark, odd, name):
    root = odd.replace("odd", name)
    rows = silver.valid_rows(silver.clean_rows(read_table(spark, root, "sheet_rows"), read_table(spark, root, "taxa"))).select(
        "form", "record_id", "observed_on", "landed_at", "object_key", "row_number"
    ).collect()
    by_landing = defaultdict(list)
    for r in rows:
        by_landing[r["landed_at"]].append(r)
    current, counts, expected = {}, Counter(), {}
    for landed_at in sorted(by_landing):
        before = counts.copy()
        for r in sorted(by_landing[landed_at], key=lambda r: (r["object_key"], -r["row_number"])):
            key = r["form"], r["record_id"]
            if key in current:
                counts[current[key]] -= 1
            current[key] = r["form"], r["observed_on"].replace(day=1)
            counts[current[key]] += 1
        for month in before | counts:
            if counts[month] != before[month]:
                expected[*month, landed_at] = counts[month], counts[month] - before[month]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.monthly_counts_as_known(spark, root).collect()}
    assert got == expected and got
