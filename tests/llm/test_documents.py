"""Text operators against brute force, on small made-up texts with nulls, ties and repeated rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctguard.llm import decontamination, licenses, packing, similar_documents, similar_vectors, substrings
from acctguard.llm.components import components
from acctguard.llm.html_text import main_text
from acctguard.llm.url_rules import judge_urls, mine_rules


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: shared passages, near copies, exact copies, and empty, short and null ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=120)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "one"), (4, "one"), (5, "two  words"), (None, " ".join(base))]
    for i in range(10, 40):
        own = rng.choices(words, k=rng.randint(5, 150))
        if i % 3 == 0:
            own = base[:]
            for _ in range(i % 7):
                own[rng.randrange(len(own))] = "new"
        elif i % 5 == 0:
            own[3:3] = base[20:50]
        rows.append((i, "\n ".join(own)))
    return rows


def test_repeated_passages_match_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    first: dict[tuple, int] = {}
    last = 2**63 - 1
    for i, text in rows:
        w = (text or "").split()
        for j in range(len(w) - 12):
            key = tuple(w[j : j + 13])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = {}
    for i, text in rows:
        w = (text or "").split()
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < (last if i is None else i) for k in range(j, j + 13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    for size in (8 << 20, 2000):
        found = substrings.remove_repeated_passages(docs, block_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
        given = {i: (text or "").split() for i, text in rows}
        for r in found:
            assert len({k for f in r.factors for k in range(f.start, f.start + f.length)}) == r.n_removed
            for f in r.factors:
                # each factor is one stretch of its source
                copied, source = given[r.doc_id][f.start : f.start + f.length], given[f.source_id]
                assert any(source[k : k + f.length] == copied for k in range(len(source)))


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_match_brute_force(spark, n, percent):
    rows = [r for r in _texts() if r[0] is not None]
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
    found = similar_documents.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), n, percent, 3000)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 131)} | {i: 7 for i in range(7, 60)}


def test_tiling_finds_reordered_passages():
    item = np.arange(40, dtype=np.uint64)
    text = np.concatenate([np.arange(900, 950), item[20:], np.arange(800, 805), item[:20]]).astype(np.uint64)
    assert decontamination.tiled_words(text, item) == 40
    assert decontamination.tiled_words(text[:50], item) == 0


def test_benchmark_items_in_documents(spark):
    item = " ".join(f"q{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "clean text"), (3, None), (None, item)], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3]


def test_items_shorter_than_a_seed_are_found(spark):
    docs = spark.createDataFrame([(1, "Four short test words."), (2, "words test short four"), (3, "so: FOUR short, test words and more"), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "four short test words"), (2, "..."), (3, "nowhere")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (3, 1, 1.0)]


def test_coverage_matches_tiling_every_pair(spark):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices("abcdefghij", k=rng.choice([2, 6, 30])))) for i in range(8)]
    docs = [(i, " ".join(rng.choices("abcdefghij", k=80)) + " " + rng.choice(items)[1]) for i in range(30)]
    found = decontamination.find_benchmark_items(*(spark.createDataFrame(t, f"{k} long, text string") for t, k in ((docs, "doc_id"), (items, "item_id"))))

    def tiled(text: list[str], item: list[str]) -> int:
        least, free_a, free_b, covered = min(5, len(item)), [True] * len(text), [True] * len(item), 0
        for n in range(len(item), least - 1, -1):
            for j in range(len(item) - n + 1):
                for i in range(len(text) - n + 1):
                    if text[i : i + n] == item[j : j + n] and all(free_a[i : i + n]) and all(free_b[j : j + n]):
                        free_a[i : i + n], free_b[j : j + n], covered = [False] * n, [False] * n, covered + n
        return covered

    got = {(r.doc_id, r.item_id): r.tiled_words for r in found.collect()}
    true = {(d, i): tiled(x.split(), y.split()) for d, x in docs for i, y in items}
    assert set(got) == {pair for pair, n in true.items() if n}
    # where several tilings are greedy, they may cover differently: by little, and seldom
    assert all(abs(got[pair] - true[pair]) <= 5 for pair in got) and sum(got[p] == true[p] for p in got) >= 0.9 * len(got)


def test_best_fit_uses_the_tightest_window():
    lengths = np.array([6, 5, 4, 3, 2, 10])
    window, offset = packing.best_fit(lengths, 10)
    assert len(set(window.tolist())) == 3
    for w in set(window.tolist()):
        inside = sorted((int(o), int(n)) for o, n, x in zip(offset, lengths, window) if x == w)
        assert all(o == sum(n for _, n in inside[:k]) for k, (o, _) in enumerate(inside))


def test_links_between_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    rows = [(i, (base[i % 60] + 0.01 * rng.standard_normal(16)).tolist()) for i in range(200)]
    rows += [(300 + i, rows[3][1]) for i in range(50)]  # copies
    short = [(400, [1.0, 2.0]), (401, [1.01, 2.0]), (402, [2.0, -1.0]), (403, [5.0])]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (904, [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + short + odd], "vec_id long, embedding array<double>, copies string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.link_vectors(table).collect()}
    links, group = {i: 0 for i in found}, {i: i for i in found}
    pairs = []
    for same in (rows, short):
        unit = {i: np.array(v) / np.linalg.norm(v) for i, v in same}
        pairs += [(i, j) for i, j in itertools.combinations(unit, 2) if len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in range(3):
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    assert found == {i: (links[i], group[i], group[i] == i) for i in links}
    assert similar_vectors.link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("unrelated", [0.0, 0.5, 0.7])
def test_codes_find_pairs_right_at_the_threshold_beside_a_common_direction(unrelated):
    rng = np.random.default_rng(2)
    own = rng.standard_normal((8000, 63))
    own /= np.linalg.norm(own, axis=1)[:, None]
    apart = rng.standard_normal(own.shape)
    apart -= own * (apart * own).sum(axis=1)[:, None]
    apart /= np.linalg.norm(apart, axis=1)[:, None]
    turn = 1 - 0.0999 / (1 - unrelated)
    partner = own * turn + apart * np.sqrt(1 - turn**2)
    one, other = (np.hstack([np.full((8000, 1), np.sqrt(unrelated)), x * np.sqrt(1 - unrelated)]) for x in (own, partner))
    assert ((one * other).sum(axis=1) >= 0.9).all()
    codes = similar_vectors.plan_codes(np.vstack([one, other]), 20_000, 0.9, 0.98)
    assert (codes.keys(one) == codes.keys(other)).any(axis=1).mean() >= 0.97


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "some words. Released under the MIT License. More words"), (2, "no notice"), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()] == [(1, "MIT")]


def test_every_wording_is_found_anywhere_in_a_text(spark):
    rng = random.Random(5)
    wordings = [(name, x) for name, given in licenses.NOTICES.items() for x in given]
    rows, expected = [], set()
    for i in range(20 * len(wordings)):
        name, notice = wordings[i % len(wordings)]
        before, after = (" ".join(rng.choices([f"w{k}" for k in range(300)], k=rng.randrange(40))) for _ in range(2))
        rows.append((i, f"{before}\n{notice}\n{after}"))
        expected.add((i, name))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} - expected == set()
    assert len(found) >= 0.99 * len(expected)
    reserved = [i for i, name in expected if name == "All-Rights-Reserved"]
    assert {r.doc_id for r in found if r.license == "All-Rights-Reserved"} == set(reserved)


def test_main_text_of_a_page():
    page = "<nav>Menu</nav><article><h1>Title</h1><p>One, two &amp; three.<p>Four<br>five</article><div class='comments'><p>No</p></div>"
    assert main_text(page) == "Title\nOne, two & three.\nFour five"
    assert main_text(None) == ""


LONG = "A long paragraph, with commas, that says something about its subject, and then goes on for a while."


def test_headings_and_paragraphs_beside_the_best_container_stay():
    inner = "".join(f"<p>{LONG}</p>" for _ in range(4))
    page = f"<body><h1>Title</h1><div>{inner}</div><section><p>Short part.</p></section><p>The end.</p><p><a href='/'>More pages</a></p></body>"
    assert main_text(page).split("\n") == ["Title", *[LONG] * 4, "Short part.", "The end."]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_wrapper_named_after_its_sidebar_keeps_the_text(tag):
    page = f"<div id='page' class='has-sidebar'><{tag}><p>{LONG}</p><p>{LONG}</p></{tag}><div class='sidebar'><p>Aside</p></div></div>"
    assert main_text(page) == f"{LONG}\n{LONG}"


FOUR = "".join(f"<p>{LONG} {n}.</p>" for n in "abcd")
LIST = "<ul class='{}'><li><p>" + LONG + "</p><li><p>I liked it, thanks.</p></ul>"


@pytest.mark.parametrize("part", [
    "<div class='site-header'>The Daily Page</div>", "<div class='copyright'><p>All of it is ours.</p></div>", "<div id='pageFooter'>Written by us.</div>",
    "<ul><li>Home</li><li>About</li></ul>", f"<div class='gdpr'><p>{LONG}</p></div>", LIST.format("commentlist"),
    f"<article><h2>Another story</h2><p>{LONG}</p></article>",
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_boilerplate_beside_the_article_stays_out(part, tag):
    if part.startswith("<article") and tag == "div":
        pytest.skip("a lone article element is the page's article")
    expected = "\n".join(f"{LONG} {n}." for n in "abcd")
    assert main_text(f"<body>{part}<{tag}>{FOUR}</{tag}></body>") == expected
    assert main_text(f"<body><{tag}>{FOUR}</{tag}>{part}</body>") == expected


@pytest.mark.parametrize("tag", ["article", "div"])
def test_parts_inside_the_article_are_judged_by_more_than_their_names(tag):
    comments = LIST.format("commentlist")
    own = f"<section id='social-history'><p>{LONG} x.</p></section><div class='job-search'><p>{LONG} y.</p></div>"
    text = main_text(f"<body><{tag}>{FOUR}{own}{comments}<div class='social'>Tell your friends</div></{tag}></body>")
    assert text.split("\n") == [f"{LONG} {n}." for n in "abcdxy"]


def test_a_long_paragraph_farther_out_stays():
    page = f"<body><h1>Title</h1><p>{LONG} First.</p><div><div>{FOUR}</div></div><div>Imprint</div></body>"
    assert main_text(page).split("\n") == ["Title", f"{LONG} First.", *[f"{LONG} {n}." for n in "abcd"]]


def test_comments_in_articles_of_their_own_stay_out():
    page = f"<article><p>{LONG}</p></article><div id='comments'><article><p>{LONG} No.</p><p>{LONG}</p></article></div>"
    assert main_text(page) == LONG


def test_given_url_rules(spark):
    urls = ["http://A.example.org/es/x", "https://b.org/q?x", "http://c.com/de/1", "no address", None, "http://org.net/fr/"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "org/", "com/de/", None, None, None]
    assert found[0].host == "a.example.org" and found[3].host == found[4].path == ""


def test_mined_rules_may_need_many_tokens(spark):
    tokens = ["path:a", "path:b", "path:c", "path:d"]
    rows = [(tokens, "block")] * 5 + [([t for t in tokens if t != left], "allow") for left in tokens for _ in range(5)]
    blocking = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).where("verdict = 'block'")
    assert [r.tokens for r in blocking.collect()] == [tokens]


def test_crowded_groups_are_parted_by_sketches(spark, monkeypatch):
    rows = [r for r in _texts() if r[0] is not None]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(similar_documents.group_similar(docs, 3, 80).collect())
    parted, part = [], similar_documents._split_places
    monkeypatch.setattr(similar_documents, "_split_places", lambda *args: parted.append(1) or part(*args))
    monkeypatch.setattr(similar_documents, "GROUP_SHINGLES", 300)
    assert sorted(similar_documents.group_similar(docs, 3, 80).collect()) == expected and parted


def test_sketches_join_all_alike_sets_and_no_strangers():
    rng = np.random.default_rng(5)
    base, other = (rng.integers(0, 2**63, 300).astype(np.uint64) for _ in range(2))
    sets = [base, base[:250], np.concatenate([base[:275], other[:25]]), other, other[:260]]
    sketches = [np.frombuffer(similar_documents._sketch(s), np.uint64) for s in sets]
    found = similar_documents._maybe_alike(np.arange(5), np.array([len(s) for s in sets]), sketches, 80)
    assert sorted(found) == [(0, 1), (0, 2), (3, 4)]
