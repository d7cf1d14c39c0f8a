"""Manifests against a plain construction of the same trees, on invented rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from metaloom.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and for each leaf its proof as (before, after) per level."""
    proofs, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for at in run:
                for i in members[at]:
                    proofs[i].append(("".join(level[x] for x in run if x < at), "".join(level[x] for x in run if x > at)))
        level, members = ([digest("".join(level[x] for x in run)) for run in runs],
                          [[i for x in run for i in members[x]] for run in runs])
    return level[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots, found = [], []
    for lang in langs:
        members = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3])))
        subroot, proofs = tree([leaf(r[:3]) for r in members])
        subroots.append(subroot)
        found.append((members, proofs))
    root, above = tree(subroots)
    return sorted((str(r[0]), leaf(r[:3]), subroot, root, str(proof + top), r[2] == r[3])
                  for (members, proofs), subroot, top in zip(found, subroots, above)
                  for r, proof in zip(members, proofs))


@pytest.mark.parametrize("block_levels", [2, 12])
def test_audit_equals_plain_trees(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rng = random.Random(5)
    rows = [(i, rng.choice(["en", "en", "en", "de", "Ä", "fr", None]), rng.choice(["a", "é" * 9, "", None])) for i in range(70)]
    rows += [(None, "en", "x"), (None, "en", "y"), (500, "de", "same"), (500, "de", "same"), (-3, "alone", "-")]
    rows = [(*r, r[2] + "!" if r[2] and i % 5 == 0 else r[2]) for i, r in enumerate(rows)]
    table = (spark.createDataFrame(rows, "doc_id bigint, lang string, text string, received string").repartition(5)
             .withColumns({c: F.lit("extra") for c in ("digest", "tree", "place", "leaf")}))
    got = manifest.audit(table, ["doc_id", "lang", "text"], {"text": "received"}, "lang", "doc_id").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, str([tuple(p) for p in r.proof]), r.verified)
                  for r in got) == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_some_leaves_are_proven_without_the_others(spark):
    rows = spark.range(1000).select("id", F.lit("g").alias("group"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    built = manifest.build_manifest(rows, "group", "id")
    proven = manifest.prove(built, built.leaves.where("id IN (3, 2, 999)"))
    found = proven.select("id", manifest.fold(F.col("digest"), F.col("proof")).alias("root")).collect()
    assert {(r.id, r.root) for r in found} == {(i, built.root) for i in (2, 3, 999)}


def test_an_empty_table_has_no_root(spark):
    rows = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    assert manifest.audit(rows, ["doc_id", "text"], {}, "lang", "doc_id").collect() == []
