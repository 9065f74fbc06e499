"""URL rules, vector codes and spelling variants against plain loops over small, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from pulpline.llm import spelling, url_filters, vector_codes

#: `host`, `key`, `stack` and the like clash with names that the operators use inside.
EXTRA = "host string, key string, stack string, page string, code string"
MORE = ("h", "k", "s", "p", None)


# ---------------------------------------------------------------- URL rules

RULES = [
    ("org", "/", "allow"), ("shop.org", "/a", "block"), ("shop.org", "/a/b", "allow"), ("shop.org", "/a/b", "block"),
    ("org", "/a/b/c/d/e/f", "allow"), ("Net", "", "block"), ("x.net", "/q", "allow"), ("", "", "block"), (None, "/", "block"), ("org", None, "block"),
]
#: Made up: rules within rules, hosts that only look alike, odd and missing parts, a very long path.
URLS = [
    "http://shop.org/a/b/c", "http://shop.org/a", "https://www.SHOP.org/a/x?y=/a/b", "http://shop.org", "http://workshop.org/a/b", "http://org/",
    "http://shop.org/a/b/c/d/e/f", "http://a.net?x", "http://x.net/q#1", "http://net.", "http://..org/", "http:///a", "shop.org/a/b", "", None,
    "http://shop.org/é/a b", "x://y://shop.org/a", "http://shop.org/a" + "/b" * 5000, "http://shop.org/a\n/b",
]


def expected_verdict(url, rules):
    parts = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fitting = [
        (len(h) + len(p), len(h), v, h.lower() + p) for h, p, v in rules
        if None not in (h, p) and (host == h.lower() or (h and host.endswith("." + h.lower()))) and path.startswith(p)
    ]
    return (host, path, max(fitting)[3], max(fitting)[2]) if fitting else (host, path, None, "allow")


@pytest.mark.parametrize("room", [1, 1000])
def test_urls_follow_their_longest_rule(spark, monkeypatch, room):
    monkeypatch.setattr(url_filters, "URLS_A_PASS", room)
    pages = spark.createDataFrame([(i % 17, u, *MORE) for i, u in enumerate([*URLS, *URLS[:3]])], f"page_id long, url string, {EXTRA}")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_filters.judge_urls(pages, rules).collect()
    assert Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in rows) == Counter((u, *expected_verdict(u, RULES)) for u in [*URLS, *URLS[:3]])
    assert {(r.key, r.stack, r.page) for r in rows} == {("k", "s", "p")}


def test_urls_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_filters.judge_urls(pages, none, otherwise="block").collect()] == [(1, "http://a.b/c", "a.b", "/c", None, "block")]
    assert url_filters.judge_urls(pages.limit(0), url_filters.rule_table(spark, [("b", "/", "allow")])).count() == 0


# ---------------------------------------------------------------- vector codes


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    usable = [(i, np.floor(np.array(v) * 4096).astype(int)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    first = dict(sorted(((i, tuple(v)) for i, v in usable), reverse=True))  # of equal ids the smallest vector
    cut = np.array([v for _, v in usable]).reshape(len(usable), parts, -1)
    start = np.array([first[i] for i in sorted(first)[:entries]]).reshape(-1, parts, cut.shape[2])
    codes, errors = np.zeros((len(usable), parts), int), np.zeros(len(usable), int)
    for p in range(parts):
        book = start[:, p].copy()
        for step in range(rounds + 1):
            away = ((cut[:, p, None] - book) ** 2).sum(-1)
            nearest = away.argmin(1)
            for e in set(nearest) if step < rounds else ():
                book[e] = cut[nearest == e, p].sum(0) // (nearest == e).sum()
        codes[:, p], errors = nearest, errors + away.min(1)
    return Counter((i, "".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(usable, codes, errors, strict=True))


@pytest.mark.parametrize(("spread", "copies"), [(1.0, 1), (0.0005, 3)])
def test_codes_equal_comparing_all_parts(spark, monkeypatch, spread, copies):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(5)
    near = rng.normal(0, 1, (5, 12))
    rows = [(i, [float(np.float32(x)) for x in near[i % 5] + rng.normal(0, spread, 12)]) for i in range(300)] * copies
    odd = [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("inf")] + [0.0] * 11), (7, [0.0] * 12)]
    table = spark.createDataFrame([(i, v, *MORE) for i, v in rows + odd], f"vec_id long, embedding array<float>, {EXTRA}")
    coded, books = vector_codes.compress(table, parts=4, entries=6, rounds=3)
    found = coded.collect()
    assert Counter((r.vec_id, r.code, r.error) for r in found) == plain_codes(rows + odd, 4, 6, 3)
    assert len(books) == 4 and {(r.host, r.key) for r in found} == {("h", "k")}


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None)], schema))
    assert coded.columns == ["vec_id", "code", "error"] and coded.count() == 0 and books == []
    assert vector_codes.compress(spark.createDataFrame([(None, [1.0] * 8)], schema))[0].collect()[0].code == "00" * 8
    for vectors in ([[1.0] * 8, [1.0] * 16], [[1.0] * 9], [[1e30] * 8]):
        with pytest.raises(Exception, match="vectors"):
            vector_codes.compress(spark.createDataFrame([(1, v) for v in vectors], schema))


# ---------------------------------------------------------------- spelling variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


@pytest.mark.parametrize("at_once", [3, 100_000])
def test_variants_equal_comparing_all_words(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(spelling, "ASKED_AT_ONCE", at_once)
    rng = random.Random(3)
    words = {"".join(rng.choice("abÿ") for _ in range(rng.randint(1, 8))) for _ in range(700)} | {"a" * 3000, "a" * 3001, "a" * 2999 + "b"}
    counts = {w: rng.choice([3, 4, 6, 12, 24, 50]) for w in words}
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in words}
    forms = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    assert len(found) == len(words)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w] == (counts[w], len(near[w]), forms[w], counts.get(forms[w]), root), w


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 2)
    texts = ["Orange orange ORANGE-peel", None, "", "ÉTÉÉÉ étééé", "peels " * 300, "peels x1peels2", "tiny tiny tiny"]
    docs = spark.createDataFrame([(i if i != 5 else None, t, *MORE) for i, t in enumerate(texts * 40)], f"doc_id long, text string, {EXTRA}")
    expected = Counter()
    for i, text in enumerate(texts * 40):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected[spelling.damaged(re.sub("[A-Z]", lambda m: m[0].lower(), word), i if i != 5 else None)] += 1
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert any(spelling.damaged("orange", i) != "orange" for i in range(1000))
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
