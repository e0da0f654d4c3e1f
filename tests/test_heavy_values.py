"""Heavy values of one partition. All addresses are made up."""

from __future__ import annotations

import tracemalloc

import pandas as pd

from acctguard.operators import approximate


def test_memory_does_not_grow_with_distinct_values():
    def batches():
        for k in range(60):
            rare = [f"10.{k}.{i}" for i in range(9_850)]
            yield pd.DataFrame({"ip": pd.Series(rare + ["hot"] * 110 + [None] * 40, dtype="object")})

    tracemalloc.start()
    try:
        found = pd.concat(approximate._local_heavy(0.01, "ip")(batches()))["ip"].tolist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert "hot" in found and len(found) <= 200
    assert peak < 15_000_000
