"""A Merkle manifest of a dataset, and proofs that rows still belong to it.

Every row is a leaf: the digest of its values. The leaves of each group form a tree
in which two neighbours become their common digest, level by level (a last one
without a neighbour becomes the digest of itself). The groups' roots, in order,
are the leaves of one more tree, whose root stands for the whole dataset.

A node is found by its coordinates: tree, level, and place in that level. Trees
are built and proven in blocks of neighbouring leaves. To prove its leaves, a
block lists the nodes that it can neither hold nor derive, each once however many
proofs need it, fetches them in one join, derives all inner nodes that its proofs
share, and writes out one proof per leaf. So a proof costs no lookup of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaloom.llm.ordering import running_total
from metaloom.llm.tables import keep

# Levels of a tree within one block: up to 4096 leaves.
BLOCK_LEVELS = 12
# The tree of the groups' roots; the groups' own trees count from 0.
TOP = -1

NODE = "tree bigint, level int, place bigint, digest string"
PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of values, each framed by its length in bytes; null is a lone hyphen."""
    framed = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                         F.lit("-")) for c in columns]
    return F.sha2(F.concat(*framed), 256)


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _raise_blocks(nodes: DataFrame) -> DataFrame:
    """The nodes above ``nodes`` within blocks, up to ``BLOCK_LEVELS`` levels.

    ``nodes`` (tree, level, place, digest, width) are whole levels; ``width`` is how
    many nodes the tree has there.
    """
    names = ["tree", "level", "place", "digest", "width"]

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, level, place, width = (block[c][0].as_py() for c in ("tree", "level", "place", "width"))
        digests, found = block["digest"].to_pylist(), []
        for _ in range(BLOCK_LEVELS):
            if width == 1:
                break
            digests, level, place, width = _parents(digests), level + 1, place >> 1, width + 1 >> 1
            found += [(tree, level, place + i, d, width) for i, d in enumerate(digests)]
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*found) if found else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64()))],
            names=names)

    return (nodes.select(*names).groupBy("tree", F.shiftright("place", BLOCK_LEVELS))
            .applyInArrow(climb, NODE + ", width bigint"))


def _build(leaves: DataFrame, widest: int) -> DataFrame:
    """All nodes above ``leaves``, of which a tree has ``widest`` at most."""
    found, level = leaves.where("false"), 0
    while widest > 1:
        raised = keep(_raise_blocks(leaves), "nodes")
        found, level = found.union(raised), level + BLOCK_LEVELS
        leaves, widest = raised.where((F.col("level") == level) & (F.col("width") > 1)), -(-widest >> BLOCK_LEVELS)
    return found


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has the dataset's rows with tree, place and digest; ``nodes`` every node of every tree.

    ``root`` is null for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """Build the trees over ``rows``, which have a column ``digest``.

    There is a tree for each value of ``group``, in ascending order, null first. Its
    leaves ascend by ``order``, null first; of ties, by digest. Equal rows are
    leaves of their own. Other columns of ``rows`` stay with the leaves; keep them
    few and small.
    """
    # Written first: dealing rows out by ranges reads them twice.
    ranked = keep(running_total(keep(rows, "digests"), [group, order, "digest"], F.lit(1), "_rank"), "ranked")
    trees = ranked.groupBy(group).agg(F.min("_rank").alias("_first"), F.count("*").alias("tree_size"))
    trees = keep(running_total(trees, [group], F.lit(1), "tree"), "trees").withColumnRenamed(group, "_group")
    count, largest = trees.agg(F.count("*"), F.max("tree_size")).first()
    leaves = keep(ranked.join(trees, F.col(group).eqNullSafe(F.col("_group")))
                  .withColumn("place", F.col("_rank") - F.col("_first"))
                  .withColumn("trees", F.lit(count)).drop("_rank", "_first", "_group"), "leaves")

    def level_0(df: DataFrame, tree: Column, place: str, width: str) -> DataFrame:
        return df.select(tree.cast("bigint").alias("tree"), F.lit(0).alias("level"),
                         F.col(place).cast("bigint").alias("place"), "digest",
                         F.col(width).cast("bigint").alias("width"))

    grown = level_0(leaves, F.col("tree"), "place", "tree_size")
    grown = grown.union(_build(grown, largest or 0))
    roots = level_0(grown.where("width = 1").withColumn("trees", F.lit(count)), F.lit(TOP), "tree", "trees")
    top = roots.union(_build(roots, count))
    root = top.where("width = 1").first()
    return Manifest(leaves, grown.union(top).drop("width"), root and root["digest"])


def _missing(places: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Level by level, the neighbours of ``places`` and their ancestors that are not among these."""
    known, level = np.unique(places), 0
    while width > 1:
        beside = known ^ 1
        yield level, beside[(beside < width) & ~np.isin(beside, known)]
        known, level, width = np.unique(known >> 1), level + 1, width + 1 >> 1


def _proofs(places: np.ndarray, digests: list[str], width: int,
            fetched: dict[tuple[int, int], str]) -> tuple[list[list[str]], list[list[str]], str]:
    """Per level, what stands before and after each leaf's ancestor; and the root so derived."""
    before, after, level = [], [], 0
    known = dict(zip(places.tolist(), digests))
    while width > 1:
        known |= {place: digest for (at, place), digest in fetched.items() if at == level}
        at = (places >> level).tolist()
        before.append([known[p - 1] if p & 1 else "" for p in at])
        after.append(["" if p & 1 else known.get(p + 1, "") for p in at])
        known = {p >> 1: sha256((known[p] + known.get(p + 1, "")).encode()).hexdigest()
                 for p in {p & ~1 for p in known}}
        level, width = level + 1, width + 1 >> 1
    return before, after, next(iter(known.values()))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``leaves`` with ``group_root`` and ``proof``.

    ``leaves`` are rows of the manifest's own (default: all of them). A proof has one
    entry per level, from the leaf to the dataset's root: the digests ``before`` and
    ``after`` the leaf's ancestor there, empty if there is none. ``fold`` turns a
    digest and its proof into a root.
    """
    leaves = manifest.leaves if leaves is None else leaves
    block = ["tree", "_block"]
    placed = leaves.withColumn("_block", F.shiftright("place", BLOCK_LEVELS))

    def request(rows: pa.Table) -> pa.Table:
        tree, number, size, trees = (rows[c][0].as_py() for c in (*block, "tree_size", "trees"))
        wanted = [(tree, number, of, level, int(place))
                  for of, places, width in ((tree, rows["place"].to_numpy(), size), (TOP, np.array([tree]), trees))
                  for level, found in _missing(places, width) for place in found]
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*wanted) if wanted else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
            names=[*block, "of", "level", "at"])

    requests = (placed.select(*block, "place", "tree_size", "trees").groupBy(*block)
                .applyInArrow(request, "tree bigint, _block bigint, of bigint, level int, at bigint"))
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", F.col("place").alias("at"),
                                  F.col("digest").alias("fetched"))
    answers = requests.join(nodes, ["of", "level", "at"])
    link = pa.struct([("before", pa.string()), ("after", pa.string())])

    def expand(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.append_column("group_root", pa.array([], pa.string())).append_column(
                "proof", pa.array([], pa.list_(link)))
        tree, size, trees = (rows[c][0].as_py() for c in ("tree", "tree_size", "trees"))
        fetched: dict[bool, dict] = {True: {}, False: {}}
        for of, level, at, digest in zip(*(answers[c].to_pylist() for c in ("of", "level", "at", "fetched"))):
            fetched[of == TOP][level, at] = digest
        before, after, root = _proofs(rows["place"].to_numpy(), rows["digest"].to_pylist(), size, fetched[False])
        for own, shared in zip((before, after), _proofs(np.array([tree]), [root], trees, fetched[True])):
            own += [level * len(rows) for level in shared]
        levels = len(before)
        # One column per level becomes one list per leaf.
        flat = [pa.array([side[k][i] for i in range(len(rows)) for k in range(levels)], pa.string())
                for side in (before, after)]
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * levels),
                                         pa.StructArray.from_arrays(flat, fields=list(link)))
        return (rows.append_column("group_root", pa.array([root] * len(rows), pa.string()))
                .append_column("proof", proof))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    return (placed.groupBy(*block).cogroup(answers.groupBy(*block))
            .applyInArrow(expand, f"{schema}, group_root string, proof {PROOF}").drop("_block"))


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda root, at: F.sha2(F.concat(at["before"], root, at["after"]), 256))


def audit(rows: DataFrame, columns: list[str], received: dict[str, str], group: str, order: str) -> DataFrame:
    """Check rows as received against the manifest of the rows as published.

    ``columns`` are the values that a leaf stands for, in this order. ``received``
    names, for some of them, the column of ``rows`` that holds the value as received;
    the others are taken as unchanged. Returns one row per row: ``order``, leaf,
    subroot (of its group), root, proof, folded_root (from the received values and the
    published proof) and verified. Nulls are values like others; repeated rows are
    leaves of their own; other columns are ignored; an empty table gives no rows.
    """
    published = row_digest([F.col(c) for c in columns])
    changed = [~F.col(c).eqNullSafe(F.col(r)) for c, r in received.items()]
    is_changed = changed[0] if changed else F.lit(False)
    for c in changed[1:]:
        is_changed = is_changed | c
    # Only rows that changed are digested twice.
    arrived = F.when(is_changed, row_digest([F.col(received.get(c, c)) for c in columns]))
    manifest = build_manifest(rows.select(F.col(group).alias("group"), F.col(order).alias("order"),
                                          published.alias("digest"), arrived.alias("arrived")), "group", "order")
    root = F.lit(manifest.root)
    folded = fold(F.coalesce("arrived", "digest"), F.col("proof"))
    return (prove(manifest).select(F.col("order").alias(order), F.col("digest").alias("leaf"),
                                   F.col("group_root").alias("subroot"), root.alias("root"), "proof",
                                   folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == root))
