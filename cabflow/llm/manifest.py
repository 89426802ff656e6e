"""A Merkle manifest: one digest for a whole dataset, and for each row the proof that it is part of it.

The rows of each source are the leaves of a tree, and the roots of these trees
are the leaves of one more. A node hashes its up to three children in order. It
keeps a copy of the hash state before each of them, so when one child changes,
hashing resumes at its slot: only the new child and those to its right are read.

Trees are built in blocks of neighbouring nodes, each a whole subtree of a fixed
height that one task handles. The tops of the blocks are the nodes of the next round,
so a source of any size takes a few rounds, and no task holds more than blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.workers import prepare_workers

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
BLOCK_HEIGHT = 6
_NODES = "tree long, at long, n long, digest string"
_ABOVE = "tree long, at long, subroot string, steps array<struct<slot:int,children:array<string>>>"
_PROVEN = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


class Parent:
    """A node over up to ``FANOUT`` digests, with the hash state before each of them."""

    __slots__ = ("children", "states", "digest")

    def __init__(self, children: Sequence[str]):
        state = hashlib.sha256()
        self.children, self.states = [c.encode() for c in children], []
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """The digest if another child stood in ``slot``."""
        state = self.states[slot].copy()
        state.update(digest.encode())
        for child in self.children[slot + 1:]:
            state.update(child)
        return state.hexdigest()


def grow(digests: Sequence[str], height: int | None = None) -> list[list[Parent]]:
    """The parents above some nodes, level by level: until one is left, or exactly ``height`` levels."""
    levels: list[list[Parent]] = []
    while len(digests) > 1 if height is None else len(levels) < height:
        levels.append([Parent(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _steps(levels: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """The parents above one node, lowest first, each with the slot that leads to it."""
    steps = []
    for level in levels:
        place, slot = divmod(place, FANOUT)
        steps.append((level[place], slot))
    return steps


def _blocks(nodes: pd.DataFrame, height: int) -> Iterator[tuple[tuple[int, int], pd.DataFrame, list[list[Parent]]]]:
    nodes = nodes.sort_values(["tree", "at"])
    for key, part in nodes.groupby(["tree", nodes["at"] // FANOUT ** height]):
        yield key, part, grow(part["digest"].tolist(), height if part["n"].iloc[0] > FANOUT ** height else None)


def _dealt(nodes: DataFrame, block: Column, tasks: int) -> DataFrame:
    # New names, as both sides of a cogroup can stem from the same table.
    return nodes.toDF(*nodes.columns).withColumn("task", F.pmod(F.xxhash64("tree", block), F.lit(tasks)))


def _tasks(nodes: DataFrame, height: int) -> int:
    return 4 * math.ceil(nodes.count() / FANOUT ** height) or 1


def _block(height: int) -> Column:
    return F.floor(F.col("at") / FANOUT ** height)


def _rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of the blocks of these, until each tree has one node."""
    def tops(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(tree, block, -(-held["n"].iloc[0] // FANOUT ** height), levels[-1][0].digest)
                             for (tree, block), held, levels in _blocks(part, height)], columns=["tree", "at", "n", "digest"])

    rounds = [nodes]
    while not (growing := rounds[-1].where("n > 1").select("tree", "at", "n", "digest")).isEmpty():
        dealt = _dealt(growing, _block(height), _tasks(growing, height))
        rounds.append(stored(dealt.groupBy("task").applyInPandas(tops, _NODES), "tree-tops"))
    return rounds


def _ways(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The steps from every node to the root, where ``above`` has what lies above each block of them."""
    def place(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        known = {(row.tree, row.at): row for row in above.itertuples()}
        found = []
        for key, part, levels in _blocks(nodes, height):
            for i, at in enumerate(part["at"]):
                own = [{"slot": slot, "children": [c.decode() for c in parent.children]} for parent, slot in _steps(levels, i)]
                found.append((key[0], at, known[key].subroot, own + list(known[key].steps)))
        return pd.DataFrame(found, columns=["tree", "at", "subroot", "steps"])

    tasks = _tasks(nodes, height)
    return stored(_dealt(nodes.select("tree", "at", "n", "digest"), _block(height), tasks).groupBy("task").cogroup(
        _dealt(above, F.col("at"), tasks).groupBy("task")).applyInPandas(place, _ABOVE), "tree-steps")


def _above(rounds: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """What lies above each block of the first round's nodes, where ``roots`` has what lies above each tree."""
    above = None
    for k, nodes in reversed(list(enumerate(rounds))):
        whole = nodes.where("n = 1").select("tree", "at").join(roots, "tree").select("tree", "at", "subroot", "steps")
        above = whole if above is None else whole.union(_ways(rounds[k + 1], above, height))
    return above


def _numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """The nodes with their ``tree``'s number, their place ``at`` in it and its size ``n``.

    Nodes are sorted across tasks. Each task's part of a tree is counted, and only these counts are summed up.
    """
    placed = stored(nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("place", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("place", 33)
    runs = placed.groupBy(F.col(tree).alias("t"), part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("t")
    runs = runs.select("t", "part", "first", F.min("first").over(whole).alias("tree"), F.sum("held").over(whole).alias("n"),
                       (F.sum("held").over(whole.orderBy("part")) - F.col("held")).alias("before"))
    same = F.col(tree).eqNullSafe(F.col("t")) & (part == F.col("part"))
    return (placed.join(runs, same).withColumn("at", F.col("before") + F.col("place") - F.col("first"))
            .select("tree", "at", "n", *(c for c in nodes.columns if c != "tree")))


def _leaf(values: Sequence[Column]) -> Column:
    """Digest of a row: each value with its length in bytes, so no two rows read the same."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def prove_rows(docs: DataFrame, found: Mapping[str, Column] | None = None, columns: Sequence[str] = COLUMNS,
               height: int = BLOCK_HEIGHT) -> DataFrame:
    """The manifest of a table, and whether each row still leads to its root.

    Rows ``doc_id``, ``leaf``, ``subroot`` (of the row's source), ``root``,
    ``proof_sha256`` (a digest of all siblings on the way up), ``folded_root``,
    ``verified``. ``found`` has, for some ``columns``, the values as they are met
    now; ``folded_root`` is the root they lead to, which is ``root`` if nothing changed.

    The rows of a source stand in the order of ``doc_id``, null first; where it
    repeats, in the order of their digests. A null source is a source of its own
    and comes first. Each row of the table has one row here; an empty table has none.
    ``height`` sets how much one task handles at once, not the result.
    """
    prepare_workers(docs.sparkSession)
    now = {name: (found or {}).get(name, F.col(name)) for name in columns}
    leaves = stored(docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"),
        _leaf([F.col(c) for c in columns]).alias("digest"), _leaf(list(now.values())).alias("now")), "row-digests")
    nodes = stored(_numbered(leaves, "source", "id", "digest").drop("source"), "leaves")
    rounds = _rounds(nodes, height)
    subroots = [r.where("n = 1").select("tree", "digest") for r in rounds]
    sources = subroots[0]
    for more in subroots[1:]:
        sources = sources.union(more)
    # Numbers of trees rise with their sources, so they give the order here.
    sources = stored(_numbered(sources.select(F.lit(0).alias("all"), F.col("tree").alias("own"), "digest"), "all", "own"), "subroots")
    source_rounds = _rounds(sources, height)
    top = source_rounds[-1].select("digest").first()
    root = F.lit(top["digest"] if top else None).cast("string")
    none = F.array().cast("array<struct<slot:int,children:array<string>>>")
    ends = sources.select("tree").distinct().select("tree", F.lit("").alias("subroot"), none.alias("steps"))
    ways = _ways(sources, _above(source_rounds, ends, height), height).select("tree", "at", "steps")
    roots = sources.join(ways, ["tree", "at"]).select(F.col("own").alias("tree"), F.col("digest").alias("subroot"), "steps")
    above = _above(rounds, roots, height)

    def prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        known = {(row.tree, row.at): row for row in above.itertuples()}
        result = []
        for key, part, levels in _blocks(rows, height):
            top = known[key]
            shared = [(Parent(step["children"]), step["slot"]) for step in top.steps]
            for i, (id_, leaf, digest) in enumerate(zip(part["id"], part["digest"], part["now"])):
                proof = hashlib.sha256()
                for parent, slot in _steps(levels, i) + shared:
                    for sibling in parent.children[:slot] + parent.children[slot + 1:]:
                        proof.update(sibling)
                    digest = parent.with_child(slot, digest)
                result.append((id_, leaf, top.subroot, proof.hexdigest(), digest))
        made = pd.DataFrame(result, columns=["id", "leaf", "subroot", "proof_sha256", "folded_root"])
        return made.astype({"id": "Int64"})

    tasks = _tasks(nodes, height)
    proven = _dealt(nodes, _block(height), tasks).groupBy("task").cogroup(
        _dealt(above, F.col("at"), tasks).groupBy("task")).applyInPandas(prove, _PROVEN)
    return proven.select(F.col("id").alias("doc_id"), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
