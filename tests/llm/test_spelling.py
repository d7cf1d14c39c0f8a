"""Spelling variants against comparing all words, on invented words."""

import random
import re
from collections import Counter

import pytest

from metaloom.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, factor=2):
    found, forms = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= factor * n else None
        found[word] = n, len(others), forms[word], counts.get(forms[word])
    for word in found:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] += (root,)
    return found


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randrange(2, 9))) for _ in range(700)}
    words |= {w + "ÿ𐐷" for w in list(words)[:40]} | {"a" * n for n in range(2, 12)}
    return {w: rng.choice([1, 3, 3, 7, 20, 60, 500]) for w in sorted(words)}


@pytest.mark.parametrize("indexed, searched", [(50_000, 10_000), (60, 7)])
def test_variants_equal_comparing_all_words(spark, monkeypatch, counts, indexed, searched):
    monkeypatch.setattr(spelling, "INDEXED", indexed)  # halves of more words are dealt out
    monkeypatch.setattr(spelling, "SEARCHED", searched)
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == expected(counts)


def test_words_of_documents(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["letter", "Lettér", "LETTER", "leter", "later", "tiny", " ", "-", "1", "×", "\n"], k=40))
             for _ in range(60)]
    docs = [(i, t, "extra") for i, t in enumerate([*texts, texts[0], None, ""])]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, word string")
    small = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
    counts = Counter(w for _, t, _ in docs for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(small)) if len(w) >= 5)
    rows = spelling.group_spellings(table).collect()
    assert ({r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
            == expected({w: n for w, n in counts.items() if n >= 3}))
    assert spelling.group_spellings(table.limit(0)).collect() == []
