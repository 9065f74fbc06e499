"""Text operators against brute-force versions and labels, on small rows with odd values."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulpline.llm import decontamination, fingerprints, hashing, language, lm_scoring, minhash, mixing, pii, quality, repeats, toxicity

#: `size`, `words` and the like clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, size string, words string, spans string, node string, id string"
RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choice("abcdeéß") for _ in range(RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice([*WORDS, "the", "of", "and"]) for _ in range(n))


LEAK = prose(25, 99)
#: Made up: copies, near copies, a shared passage, NULL and empty texts, a very long one, a repeated row.
TEXTS = {
    1: prose(120, 1), 2: prose(120, 1), 3: prose(120, 1) + " extra", 4: prose(60, 2) + " " + LEAK + " " + prose(60, 3),
    5: None, 6: "", 7: " \t\n", 8: "one", 9: "One", 10: "!!! ###", 11: prose(20000, 5), 12: prose(60, 6) + "\n" + prose(60, 2),
    13: "é" * 70, 14: "é" * 75, 15: "mail jo.x@ex.example.com, 10.0.0.256 10.0.0.25 +44 20 7946 0958, 4111 1111 1111 1111",
}
ROWS = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", "1", "2", "3", "4", "5") for i, t in TEXTS.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_leaks_equal_a_scan_of_all_windows(spark, docs):
    items = [(7, LEAK), (70, LEAK.upper().replace("É", "é")), (8, "one"), (9, None), (None, "###"), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    found = by_id(decontamination.find_leaks(docs, benchmark))
    assert len(found) == len(TEXTS)
    for i, text in TEXTS.items():
        words, hit, held = split(text), set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= own
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert tuple(found[i])[:6] == (i, len(words), len(hit), len(held), digest, bool(hit)), i


def test_leaks_are_removed(spark, docs):
    benchmark = spark.createDataFrame([(7, LEAK)], "item_id long, text string")
    clean = decontamination.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns and set(by_id(clean)) == set(TEXTS) - {4}
    cut = by_id(decontamination.remove_leaks(docs, benchmark, remove="spans"))
    assert cut[4]["text"] == prose(60, 2) + " " + prose(60, 3) and cut[1]["text"] == TEXTS[1]


def test_base_spans_and_redaction(docs):
    found = by_id(pii.spans_digest(docs))[15]
    assert (found["n_email"], found["n_ip"], found["n_card"], found["n_phone"]) == (1, 1, 1, 1)
    text = TEXTS[15]
    assert [text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in found["spans"].split(",")][0] == "jo.x@ex.example.com"
    redacted = by_id(pii.redact_personal_data(docs))
    assert "jo.x" not in redacted[15]["text"] and redacted[5]["text"] is None and redacted[1]["text"] == TEXTS[1]
    assert pii.mod97_valid("GB82WEST12345698765432") and not pii.mod97_valid("GB82WEST12345698765431")
    # the number and its bank are a published example
    assert [s[0] for s in pii.spans_of("account GB82 WEST 1234 5698 7654 32 OK")] == ["iban"]


def shingle_set(text, n=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    n = min(n, len(words))
    return frozenset(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else frozenset()


def near_copies(spark):
    """Made up: three originals with copies that lose more and more words, so that many pairs lie near the threshold."""
    rng, rows = random.Random(8), []
    for base in range(3):
        words = prose(150, 50 + base).split()
        for copy in range(40):
            rows.append((len(rows), " ".join(w if rng.random() > copy / 700 else rng.choice(WORDS) for w in words)))
    rows += [(1000, None), (1001, ""), (1002, "one"), (1003, "ONE"), (None, rows[0][1]), (5, rows[5][1])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows, docs = near_copies(spark)
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = minhash.near_duplicate_groups(docs, 3, 85)
    assert Counter(tuple(r)[:4] for r in found.collect()) == expected
    kept = minhash.drop_near_duplicates(docs, 3, 85)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({k[0]: 1 for k in expected if k[3]})


def test_signatures_estimate_similarity(spark):
    a, b = minhash.shingles(prose(900, 60), 1), minhash.shingles(prose(900, 61), 1)
    exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    row = [(minhash.packed(minhash.minima(a)).tolist(), minhash.packed(minhash.minima(b)).tolist())]
    df = spark.createDataFrame(row, "a array<long>, b array<long>")
    assert abs(df.select(minhash.estimated_similarity(F.col("a"), F.col("b"))).first()[0] - exact) < minhash.ESTIMATE_MARGIN


def test_half_alike_documents_are_found(spark):
    """Made up: pairs that share just over half of their words."""
    word = lambda pair, k: f"p{pair}w{k}"
    rows = [(2 * pair + side, " ".join(word(pair, k) for k in range(100 * side, 100 * side + 305))) for pair in range(40) for side in (0, 1)]
    found = by_id(minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50))
    assert all(found[i]["component_id"] == i - i % 2 for i, _ in rows)


def test_edited_fingerprints(docs):
    found, ids = by_id(fingerprints.compare_with_edits(docs)), sorted(TEXTS, reverse=True)
    for k, i in enumerate(ids):
        text, after = TEXTS[i] or "", TEXTS[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[1]["fingerprint"] == found[2]["fingerprint"] and found[2]["near_next"] == 1 and found[3]["near_next"] > 0.9
    assert 0.2 < found[4]["near_edited"] < 0.8 and found[12]["near_next"] < 0.1 and found[5]["fingerprint"] == ""


def test_near_copies_are_grouped_wherever_they_stand(spark):
    rows, docs = near_copies(spark)
    sets = [set(r["c"]) for r in docs.select(fingerprints.chains(F.col("text")).alias("c")).collect()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = fingerprints.add_groups(fingerprints.compare_with_edits(docs), docs)
    assert Counter((r["doc_id"], r["group_id"]) for r in found.collect()) == Counter((r[0], smallest[g]) for r, g in zip(rows, group, strict=True))
    assert 3 < len(set(smallest.values())) < len(rows) / 2


@pytest.mark.parametrize("least", [0.8, 0.6, 0.4])
def test_near_sets_of_chains_share_a_key(spark, least):
    """Made up: sets with random chains left out and added."""
    rng, rows = random.Random(11), []
    for i in range(400):
        a = set(rng.sample(range(10**6), rng.randint(1, 120)))
        b = set(rng.sample(sorted(a), max(1, len(a) - rng.randint(0, len(a) // 3)))) | set(rng.sample(range(10**6), rng.randint(0, len(a) // 4)))
        rows.append((i, sorted(a), sorted(b), len(a & b) / len(a | b) >= least))
    df = spark.createDataFrame(rows, "i int, a array<int>, b array<int>, near boolean")
    keys = df.select("near", F.arrays_overlap(fingerprints._keys(F.col("a"), least), fingerprints._keys(F.col("b"), least)).alias("meet")).collect()
    assert sum(r["near"] for r in keys) > 100
    assert all(r["meet"] for r in keys if r["near"])


def test_texts_that_share_a_passage_hardly_share_keys(spark):
    """Made up: all sets hold the same 20 of their 120 chains, each of which would bring all of them together."""
    rng = random.Random(12)
    passage = rng.sample(range(10**6), 20)
    rows = [(i, sorted({*passage, *rng.sample(range(10**6), 100)})) for i in range(200)]
    keys = spark.createDataFrame(rows, "node long, chains array<int>").select("node", F.explode(fingerprints._keys(F.col("chains"), 0.8)).alias("key"))
    assert keys.groupBy("key").count().where("count > 20").agg(F.sum("count")).first()[0] < 3 * len(rows)


def test_parities_rule_out_edits_that_are_not_near(spark):
    """Made up: edits of one set that differ from each other by more than a link allows, and some that don't."""
    rng = random.Random(13)
    centre = rng.sample(range(-(10**9), 10**9), 60)
    sets = [{*rng.sample(centre, 60 - k), *rng.sample(range(-(10**9), 10**9), k)} for k in [2] * 20 + [12] * 60]
    df = spark.createDataFrame([(i, len(x), sorted(x)) for i, x in enumerate(sets)], "node int, n int, chains array<int>")
    df = df.select("node", "n", fingerprints._parities(F.col("chains")).alias("parities"))
    pairs = df.alias("a").join(df.alias("b"), (F.col("a.node") < F.col("b.node")) & fingerprints._may_link("a", "b", 0.8))
    found = {tuple(r) for r in pairs.select("a.node", "b.node").collect()}
    near = {(i, j) for j in range(80) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert near <= found and len(near) > 100 and len(found - near) < 100


def test_unchanged_passages_keep_their_chains(spark):
    plain = " ".join(random.Random(7).choices(WORDS, k=200))
    after = "the " + prose(100, 8)
    df = spark.createDataFrame([(plain, plain + " " + after)], "a string, b string")
    a, b = (set(x) for x in df.select(fingerprints.chains(F.col("a")), fingerprints.chains(F.col("b"))).first())
    assert len(a) > 180 and len(a - b) <= fingerprints.CHAIN_WORDS


def test_repeats_equal_a_scan_of_all_passages(spark, docs):
    rows = docs.unionAll(docs.where("doc_id = 12"))
    first, found = {}, by_id(repeats.remove_repeats(rows))
    assert rows.count() == repeats.remove_repeats(rows).count()
    for i in sorted(TEXTS):
        data = (TEXTS[i] or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone |= set(range(k, k + 50))
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == (len(data), len(gone), spans, kept)


def test_mix_meets_the_targets(spark):
    rng = random.Random(2)
    sizes = [(i, " ".join("w" * 1 for _ in range(int(rng.paretovariate(1.2) * 5))), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*sizes, (9000, None, "a"), (9001, " ", "d")], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, [5, 2, 1]).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 2
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    # the same shares, found by handing excess on again and again
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    full, left = {}, 1.5 * sum(size.values())
    while over := [s for s in weights if s not in full and (left - sum(full.values())) * weights[s] / sum(w for x, w in weights.items() if x not in full) > 2 * size[s]]:
        full |= {s: 2 * size[s] for s in over}
    rest = sum(w for s, w in weights.items() if s not in full)
    for s, w in weights.items():
        assert target[s] == pytest.approx(full.get(s, (left - sum(full.values())) * w / max(rest, 1)))
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 5
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(7), [5, 2, 1]).collect()))


def test_few_very_long_texts_leave_the_target_in_reach(spark):
    """Made up: five texts hold most words of one source."""
    rows = [(i, "w " * (60_000 if i < 5 else 20), "a") for i in range(10_005)] + [(i, "w " * 50, "b") for i in range(20_000, 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    taken = mixing.mix_sources(docs, [5, 2], keep=["doc_id"]).groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(taken) == 2 and all(abs(r["taken"] - r["target"]) <= 0.001 * r["target"] for r in taken)


def test_prose_share(spark):
    texts = [("plain words",), ("a1b2c3d4",), ("12345678",), ("",), (None,)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(mixing.prose_share(F.col("t"))).collect()] == [1, 0.5, 1 / 16, 1, 1]


def test_base_rates_are_tilted_to_the_target(spark):
    docs = spark.createDataFrame([(i, "w w w", "a" if i % 2 else "b") for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, [1], share=0.5, base_rate=F.when(F.col("doc_id") < 2000, 1.0).otherwise(0.25))
    low, high = (mixed.where(c).agg(F.avg("copies")).first()[0] for c in ("doc_id >= 2000", "doc_id < 2000"))
    assert low + high == pytest.approx(1, abs=0.02) and high / low == pytest.approx(4, rel=0.15)


@pytest.fixture(scope="module")
def labelled(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    return docs, labels, labels.where(~held), labels.where(held)


def test_quality_of_held_out_documents(labelled):
    docs, _, train, held = labelled
    scored = quality.score(docs, quality.train(docs, train)).join(held, "doc_id")
    assert scored.select(F.avg(((F.col("quality_score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_toxic_held_out_documents(labelled):
    docs, _, train, held = labelled
    rows = toxicity.grade(docs, toxicity.train(docs, train)).join(held.withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert sum(r["toxic"] for r in rows if r["label"]) > 0.6 * sum(r["label"] for r in rows)
    assert sum(r["toxic"] for r in rows if not r["label"]) <= 0.03 * len(rows)


def test_language_of_held_out_documents(labelled):
    docs = labelled[0]
    held = F.col("doc_id") % 3 == 0
    found = language.identify(docs.where(held), language.train(docs.where(~held)))
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_good_documents_are_likelier_under_their_own_model(labelled):
    docs, labels, *_ = labelled
    targets = lm_scoring.pick_targets(labels.where("quality = 1"))
    scored = lm_scoring.score(docs, lm_scoring.train(docs, targets), targets).join(labels, "doc_id")
    means = {r["quality"]: r["m"] for r in scored.groupBy("quality").agg(F.avg("loss_difference").alias("m")).collect()}
    assert means[1] < means[0]


def test_losses_equal_exact_counts(spark, docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 20_000)
    split = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", lower(t)) if w]
    # made up: so many different words that hashes of few bits would meet
    texts = TEXTS | {100 + i: " ".join(f"w{i}x{k}" for k in range(20000)) for i in range(20)}
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(i, t) for i, t in texts.items() if i >= 100], "doc_id long, text string"))
    good = {1, 4, 11, 12, 100, 101}
    targets = lm_scoring.pick_targets(spark.createDataFrame([(i,) for i in good], "doc_id long"))
    found = by_id(lm_scoring.score(rows, lm_scoring.train(rows, targets), targets))
    tokens = {i: [(b, w) for b, w in zip(["", *split(t)], split(t))] for i, t in texts.items()}
    own = {i: Counter(ts) + Counter(w for _, w in ts) + Counter([""] * bool(ts)) for i, ts in tokens.items()}
    count = lambda ids: sum((own[i] for i in ids), Counter())
    words = lambda ids: sum(len(tokens[i]) for i in ids)
    vocabulary = len({w for ts in tokens.values() for _, w in ts})
    for ids, column, scale in ((good, "target_loss", 1), (set(texts), "corpus_loss", words(good) / words(texts))):
        total = count(ids)
        for i, ts in tokens.items():
            n = lambda key: scale * (total[key] - (own[i][key] if i in ids else 0))
            by_word = lambda w: (n(w) + 0.05) / (words(good) + 0.05 * (vocabulary + 1))
            losses = [-np.log((n((b, w)) + 2 * by_word(w)) / (n(b) + 2)) for b, w in ts]
            assert found[i][column] == pytest.approx(np.mean(losses) if ts else 0), (i, column)


def test_all_good_documents_are_targets(spark):
    ids = spark.range(50_000).select(F.col("id").alias("doc_id"))
    assert lm_scoring.pick_targets(ids.unionAll(ids)).count() == 50_000


def test_odd_rows_and_empty_tables(spark, docs):
    """Classifiers score NULL, empty and very long texts, untrained models answer, empty tables stay empty."""
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 1), (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    nobody = labels.where("false")
    repeated = docs.unionAll(docs)
    for known in (labels, nobody):
        targets = lm_scoring.pick_targets(known)
        for rows in (repeated, docs.where("false")):
            results = [
                quality.score(rows, quality.train(docs, known)),
                toxicity.grade(rows, toxicity.train(docs, known)),
                lm_scoring.score(rows, lm_scoring.train(docs, targets), targets),
                language.identify(rows, language.train(docs.where("doc_id < 4"))),
            ]
            assert [len(r.collect()) for r in results] == [rows.count()] * 4
    empty, benchmark = docs.where("false"), spark.createDataFrame([], "item_id long, text string")
    for result in (
        decontamination.find_leaks(empty, benchmark), pii.spans_digest(empty), minhash.near_duplicate_groups(empty), fingerprints.compare_with_edits(empty),
        mixing.mix_sources(empty, [5, 2, 1]), repeats.remove_repeats(empty),
    ):
        assert result.count() == 0
    found = by_id(language.identify(docs, None))
    assert found[5]["lang_pred"] == found[10]["lang_pred"] == "und"


def test_word_hashes_follow_words(monkeypatch):
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 16)
    text = "".join(random.Random(1).choice("abAB é \n\t\x0b\xa0") for _ in range(3000))
    words = text.encode().lower().split()
    known: dict[bytes, int] = {}
    hashes = hashing.word_hashes(text).tolist()
    assert len(hashes) == len(words) and all(known.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(hashes)) == len(set(words))
