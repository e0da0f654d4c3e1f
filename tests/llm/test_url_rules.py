"""Mined URL rules against enumerating every combination of tokens."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from acctguard.llm.url_rules import Rule, judge_urls, token_groups

GIVEN = [Rule("allow", "good", "/"), Rule("block", "bad", "/")]


def _expected(urls: list[str]) -> list[str]:
    """Verdicts by the most confident of all rules that 0.2% of the given examples support."""
    tokens = [{f"h{t}" for t in u.split("/")[2].split(".")} | {f"p{t}" for t in u.split("/")[3:] if t} for u in urls]
    given = [next((r.verdict for r in GIVEN if u.split("/")[2].endswith("." + r.host)), None) for u in urls]
    seen, with_verdict = Counter(), Counter()
    for has, verdict in zip(tokens, given):
        if verdict:
            for n in range(1, len(has) + 1):
                for some in itertools.combinations(sorted(has), n):
                    seen[some] += 1
                    with_verdict[some, verdict] += 1
    total = sum(v is not None for v in given)
    rules = [(n / seen[some], n / total, verdict, set(some)) for (some, verdict), n in with_verdict.items() if n / seen[some] >= 0.8]
    return [v or max((r[:3] for r in rules if r[3] <= has), default=(0, 0, "allow"))[2] for v, has in zip(given, tokens)]


def test_verdicts_match_enumerated_rules(spark):
    rng = random.Random(4)  # made-up addresses
    # x1 and x2 always come together under a given rule, elsewhere alone too
    parts = ["a", "b", "c", "d", "x1/x2"]
    urls = [f"http://{rng.choice('uvw')}.{rng.choice(['good', 'bad'])}/{'/'.join(rng.sample(parts, rng.randint(0, 3)))}" for _ in range(150)]
    urls += [f"http://{rng.choice('uvwz')}.new/{'/'.join(rng.sample(['a', 'b', 'c', 'd', 'x1', 'x2', 'y'], rng.randint(0, 4)))}" for _ in range(150)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), GIVEN).collect()
    assert [r.verdict for r in sorted(found, key=lambda r: r.page_id)] == _expected(urls)
    assert len({r.verdict for r in found if r.rule is None}) == 2


def test_a_common_address_of_many_tokens_gives_few_rules(spark):
    long = "http://www.good/" + "/".join(f"part{i}" for i in range(40))
    urls = [long] * 50 + ["http://www.bad/x"] * 50 + ["http://other/part7", None, ""]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), GIVEN).collect()
    assert {(r.page_id, r.verdict) for r in found if r.page_id >= 100} == {(100, "allow"), (101, "allow"), (102, "allow")}
    examples = spark.createDataFrame([(["a", "b", "c"],)] * 3 + [(["c"],)], "tokens array<string>")
    assert {(r.token, r.group) for r in token_groups(examples).collect()} == {("a", "a"), ("b", "a"), ("c", "c")}
