"""The filter audit against filters run one after another, on made-up texts."""

from __future__ import annotations

import itertools
import random
import re

from acctguard.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, part string, filter string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(rows: list[tuple]) -> list[set[str]]:
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j is not None and (i is None or j < i) and (other or "") == text for j, other, _ in rows),
        }
        out.append({f for f, failed in tests.items() if failed})
    return out


def test_every_step_of_every_order_matches_filters_run_in_turn(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \t", "a\x0b b\x0cc\xa0d", "X" * 300]
    for n in (3, 199, 200, 450):
        for end in ("", "#", " LOUD" * 40, " same" * 300, " A$" * 200):
            texts.append(" ".join(rng.sample(words, n)) + end)
    rows = [(i, x, rng.choice([None, "", "de", "en"])) for i, x in enumerate(texts + rng.choices(texts, k=60))]
    rows += [rows[7], rows[7], (None, texts[6], "en"), (None, "only here", "en")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 80)] + [(4, 1, None), (4, 1, None)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails, expected, shapley = _fails(rows), {}, {}
    for part in {lang or "" for *_, lang in rows}:
        mine = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, x in enumerate(order, 1):
                gone = [i for i, f in left if x in f]
                left = [(i, f) for i, f in left if x not in f]
                total = sum(x in f for _, f in mine)
                shapley[part, x] = shapley.get((part, x), 0) + len(gone)
                done = sum(x in f and bool(f & set(order[: step - 1])) for _, f in mine)
                assert done == total - len(gone)
                only = sum(f == {x} for _, f in mine)
                expected[part, "".join(order), step] = (len(left), len(gone), done, only, len([i for i in gone if i in good]), len([i for i in gone if i in toxic]))
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS).repartition(7)
    found = audit_filters(table, spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in found} == expected
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert len(found) == len(expected)


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    one = audit_filters(spark.createDataFrame([(1, "short", "en", "", "")], DOCS), labels)
    assert one.count() == 600 and one.where("removed = 1").count() == 120
