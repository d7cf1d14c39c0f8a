"""Deduplication operators against brute force, on invented rows."""

import random
import re

import pytest

from metaloom.llm import components, exact_dedup, line_dedup, near_dedup

WORDS = [a + b for a in ("ra", "te", "mi", "so", "lu") for b in ("n", "l", "r", "st", "nd", "ck")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Originals, edited copies in chains, exact copies, a shared passage and odd rows."""
    rng = random.Random(3)
    texts = [None, "", "  \n", "One", "one", "a b c", " ", "Älter ä"]
    passage = sentence(rng, 60)
    for _ in range(12):
        words = sentence(rng, rng.choice([6, 40, 120])).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
        texts += [texts[-1].upper(), texts[-1].replace(" ", "\n", 3), passage + "\n" + sentence(rng, 30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", i, "y") for i, t in rows],
                                 "doc_id bigint, text string, digest string, rank bigint, component string")


def test_exact_copies_equal_brute_force(spark, corpus):
    groups = {}
    for i, t in corpus:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((i, t or ""))
    expected = {}
    for members in groups.values():
        keep = min(members, key=lambda m: (-len(m[1]), m[0]))[0]
        expected |= {i: (keep, len(members), i == keep) for i, _ in members}
    rows = exact_dedup.deduplicate(frame(spark, corpus), salts=3).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected
    kept = exact_dedup.drop_copies(frame(spark, corpus))
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if e[2]}
    assert kept.columns == ["doc_id", "text", "digest", "rank", "component"]


def test_rows_with_null_and_repeated_ids_stay_once_per_text(spark):
    a, b, c, d = (sentence(random.Random(i), 40) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (3, d + " "), (8, None), (8, "")]
    kept = exact_dedup.drop_copies(frame(spark, rows)).collect()
    assert (sorted((r.doc_id or 0, r.text or "") for r in kept)
            == sorted([(0, a), (0, b), (7, c), (3, d + " "), (8, "")]))


def test_near_copies_with_null_and_repeated_ids_are_judged_by_their_text(spark):
    a, b, c, d = (sentence(random.Random(i), 80) for i in range(4))
    rows = [(None, a), (None, b), (None, b + " x"), (7, c), (7, c), (7, d), (3, d + " x"), (9, a + " x"), (8, None), (8, "")]
    kept = near_dedup.drop_near_duplicates(frame(spark, rows)).collect()
    found = sorted((r.doc_id or 0, (r.text or "").removesuffix(" x")) for r in kept)
    assert found == sorted([(0, b), (7, c), (3, d), (9, a), (8, ""), (8, "")])


def near_expected(corpus, length, percent):
    sets = {}
    for i, t in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j:j + length]) for j in range(max(1, len(words) - length + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("block", [256, 2])
def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = near_dedup.find_near_duplicates(frame(spark, corpus), length=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == near_expected(corpus, 4, 80)


MEMBERS = ("band bigint, size bigint, largest bigint, n_strays bigint, doc_id bigint, component bigint, "
           "n_shingles bigint, prints binary, parity binary")


def test_a_large_bucket_with_few_strays_is_not_copied(spark):
    n = 10 * near_dedup.BLOCK
    members = spark.range(n).selectExpr(
        "1L band", f"{n}L size", "0L largest", "2L n_strays", "id doc_id", "if(id < 2, id + 1, 0L) component",
        "10L n_shingles", "X'00' prints", "X'00' parity")
    crossed = near_dedup._crossed(members)
    assert crossed.count() == n + 2 * 10
    assert crossed.groupBy("x", "y").count().agg({"count": "max"}).first()[0] < 2 * near_dedup.BLOCK


def test_members_of_a_bucket_that_only_meet_each_other_are_compared(spark):
    """Two similar documents whose bucket has a smaller, unlike leader."""
    same, other = bytes(160), bytes(range(160))
    rows = [(1, 3, 1, 2, i, i, 10, other if i == 1 else same, bytes(256)) for i in (1, 2, 3)]
    members = spark.createDataFrame(rows, MEMBERS)
    assert [tuple(r) for r in near_dedup._still_apart(members, 80).collect()] == [(3, 2)]


def test_sketch_estimates_similarity_and_fills():
    import numpy as np
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1400, dtype=np.uint64)
    a, b = near_dedup.sketch(pool[:1200], 160), near_dedup.sketch(pool[200:], 160)
    assert abs((a == b).mean() - 1000 / 1400) < 0.15
    assert len(np.unique(near_dedup.sketch(pool[:1], 160) >> np.uint64(32))) > 1
    assert (near_dedup.sketch(pool[:1], 160) < np.iinfo(np.uint64).max).all()


def test_parity_maps_rule_out_no_similar_pair():
    import numpy as np
    rng = np.random.default_rng(2)
    for n in (1, 9, 90, 900, 9000):
        pool = rng.integers(0, 2**63, n + n // 8, dtype=np.uint64)
        near, far = (pool[:n], pool[n // 8:]), (pool[:n], np.append(pool[n // 2:], pool[:1] ^ np.uint64(1)))
        for (a, b), linked in ((near, True), (far, False)):
            sides = [(np.array([len(x)]), np.zeros((1, 8), np.uint8),
                      np.frombuffer(near_dedup.parity(x), np.uint64)[None]) for x in (a, b)]
            found = near_dedup._may_link(*sides, len(np.intersect1d(a, b)) * 100 // len(np.union1d(a, b))
                                         if linked else 80)[0]
            assert found if linked else not found or n in (1, 9000)


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = {r.node: r.component for r in components.connected(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 120)}


def test_repeated_line_runs_equal_brute_force(spark):
    rng = random.Random(5)
    pool = [sentence(rng, rng.choice([1, 3, 6, 12])) for _ in range(8)]
    texts = ["\n".join(rng.choice([*pool, "", sentence(rng, 4)]) for _ in range(rng.randrange(14)))
             for _ in range(40)] + [None, ""]
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        own, gone = [x for x in (t or "").split("\n") if x], set()
        for s in range(len(own)):
            runs = [tuple(own[s:e]) for e in range(s + 1, len(own) + 1)
                    if sum(len(x.split()) for x in own[s:e]) >= 10]
            longest = max((len(run) for run in runs if run in seen), default=0)
            gone |= set(range(s, s + longest))
            seen.update(runs)
        expected[i] = (len(gone), [x for j, x in enumerate(own) if j not in gone])
    rows = line_dedup.delete_repeated_runs(frame(spark, list(enumerate(texts))), min_words=10).collect()
    assert {r.doc_id: (r.n_deleted, [x for x in (r.text or "").split("\n") if x]) for r in rows} == expected


def test_repeated_run_follows_the_earlier_text_it_agrees_with_longest(spark):
    a, b, x, y, z = (sentence(random.Random(i), n) for i, n in enumerate([12, 4, 5, 5, 5]))
    texts = [f"{a}\n{x}", f"{a}\n{b}\n{y}", f"{a}\n{b}\n{z}", f"{z}\n{b}\n{a}"]
    rows = line_dedup.delete_repeated_runs(frame(spark, list(enumerate(texts))), min_words=10).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: f"{b}\n{y}", 2: z, 3: f"{z}\n{b}"}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.deduplicate(none).count() == 0
    assert near_dedup.find_near_duplicates(none).count() == 0
    assert line_dedup.delete_repeated_runs(none).count() == 0
