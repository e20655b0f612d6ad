"""A trie of conversations: which beginnings they share, and what storing each once saves.

The trie is a burst trie (Heinz, Zobel and Williams, 2002) dealt over the
cluster. Under each trie head lies a container with the rest of every
conversation that begins like it. A container with too many turns bursts by its
next turn into smaller ones, and the place where it was becomes part of the
head. What is left fits into a task: it is sorted, and one pass from each
conversation to the next turns it into nodes.

Beginnings are told apart by 128-bit hashes, so a container can burst at every
level in one aggregation, however long the conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.source_mixing import word_count
from recordflow.llm.storage import stored
from recordflow.operators.ordered import bucketed_scan, number_bucket
from recordflow.operators.sizing import broadcast_if_small

_NODE = "struct<a: long, b: long>"
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SLICE = 10_000


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words) of every turn: its place from 1, the hash of what was said and its words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"), word_count("text").alias("words"),
    )
    first = F.lit(-(1 << 62))
    bucket = F.coalesce(number_bucket(F.col("turn"), _SLICE), first)
    return bucketed_scan(stored(told, "turn-hashes"), ["conv_id"], ["turn", "a", "b"], bucket, rank="depth").drop("turn")


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and beginning, the empty one included: (conv_id, depth, node, up, words, under).

    ``node`` is the hash of the first ``depth`` turns and ``up`` that of one turn
    less; ``words`` are those of the last turn and ``under`` is the number of
    beginnings from this one to the whole conversation. A hash combines those of
    single turns and their places, so long conversations are cut into slices.
    """
    placed = _numbered(turns).select(
        "conv_id", "depth", "words", F.floor((F.col("depth") - 1) / _SLICE).alias("slice"),
        F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"),
    )
    placed = stored(placed, "placed-turns")
    across = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("conv_id", "slice").agg(
        F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"), F.count("*").alias("turns")
    ).select(
        "conv_id", "slice", F.sum("turns").over(Window.partitionBy("conv_id")).alias("length"),
        *(F.coalesce(F.bit_xor(f"all_{c}").over(across), F.lit(0)).alias(f"before_{c}") for c in "ab"),
    )
    within = Window.partitionBy("conv_id", "slice").orderBy("depth")
    running = placed.select("*", *(F.bit_xor(c).over(within).alias(f"run_{c}") for c in "ab")).join(slices, ["conv_id", "slice"])
    node = [F.col(f"run_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"]
    said = running.select(
        "conv_id", "depth", F.struct(*(n.alias(c) for n, c in zip(node, "ab"))).alias("node"),
        F.struct(*(n.bitwiseXOR(F.col(c)).alias(c) for n, c in zip(node, "ab"))).alias("up"),
        "words", (F.col("length") - F.col("depth") + 1).alias("under"),
    )
    everyone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    nothing = everyone.join(slices.where("slice = 0").select("conv_id", "length"), "conv_id", "left").selectExpr(
        "conv_id", "0L AS depth", "struct(0L AS a, 0L AS b) AS node", f"CAST(NULL AS {_NODE}) AS up",
        "0L AS words", "coalesce(length, 0L) + 1 AS under",
    )
    return stored(said.union(nothing), "beginnings")


def sweep(members: Iterator[tuple[list[int], list[int], int]]) -> dict[str, list]:
    """The nodes of one container, from its sorted (hashes, words, conversation): a list for each column.

    Nodes follow their parents; ``parent`` is the place of a node's parent, -1 for the top.
    """
    parent, words, ends = [], [], []
    trail: list[int] = []
    last: list[int] = []
    for path, spoken, conversation in members:
        shared = next((i for i, (x, y) in enumerate(zip(path, last)) if x != y), min(len(path), len(last)))
        del trail[shared:]
        for size in spoken[shared:]:
            parent.append(trail[-1] if trail else -1)
            trail.append(len(words))
            words.append(size)
            ends.append([])
        ends[trail[-1]].append(conversation)
        last = path
    count = len(words)
    members_of, lowest = [len(e) for e in ends], [e[0] if e else None for e in ends]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in reversed(range(count)):
        leaves[node] += not children[node]
        saved[node] += (members_of[node] - 1) * words[node]
        if (above := parent[node]) >= 0:
            members_of[above] += members_of[node]
            lowest[above] = lowest[node] if lowest[above] is None else min(lowest[node], lowest[above])
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    digests = [hashlib.sha256(",".join(map(str, e)).encode()).hexdigest() for e in ends]
    return {
        "parent": parent, "conv_id": lowest, "n_convs": members_of, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends_sha256": digests,
    }


def _container_nodes(rests: DataFrame) -> DataFrame:
    """All nodes of containers: rows of (top, head, head_conv, depth, path, words, conv_id), one per member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for i in range(0, batch.num_rows, 512) for r in batch.slice(i, 512).to_pylist())
        out: dict[str, list] = {name: [] for name in schema.names}
        for _, members in groupby(rows, key=lambda r: r["top"]):
            held = list(members)
            first = held[0]
            found = sweep((r["path"], r["words"], r["conv_id"]) for r in held)
            depths: list[int] = []
            for parent in found["parent"]:
                depths.append(depths[parent] + 1 if parent >= 0 else first["depth"])
            lowest = found["conv_id"]
            out["depth"] += depths
            out["parent_conv_id"] += [lowest[p] if p >= 0 else first["head_conv"] for p in found["parent"]]
            out["head"] += [None if p >= 0 else first["head"] for p in found.pop("parent")]
            for name, values in found.items():
                out[name] += values
            if len(out["depth"]) >= 4096:
                yield pa.RecordBatch.from_pydict(out, schema)
                out = {name: [] for name in schema.names}
        yield pa.RecordBatch.from_pydict(out, schema)

    numbers = ["conv_id", "depth", "parent_conv_id", *_COUNTS]
    head = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    schema = pa.schema([*((n, pa.int64()) for n in numbers), ("ends_sha256", pa.string()), ("head", head)])
    dealt = rests.repartition("top").sortWithinPartitions("top", "path", "conv_id")
    return dealt.mapInArrow(run, ", ".join(f"{n} long" for n in numbers) + f", ends_sha256 string, head {_NODE}")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) over the ascending conversations of (node, conv_id) rows, which are read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            ids = batch.column(1).to_pylist()
            at = 0
            for name, rows in groupby(batch.column(0).to_pylist()):
                upto = at + sum(1 for _ in rows)
                part = ",".join(map(str, ids[at:upto]))
                if name == node:
                    digest.update(f",{part}".encode())
                else:
                    if node is not None:
                        out.append({"node": node, "ends_sha256": digest.hexdigest()})
                    node, digest = name, hashlib.sha256(part.encode())
                at = upto
            yield pa.RecordBatch.from_pylist(out, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    dealt = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return dealt.mapInArrow(run, f"node {_NODE}, ends_sha256 string")


def _subtree_sums(heads: DataFrame) -> DataFrame:
    """``heads`` (node, up, n_leaves, saved_tokens) with both figures summed over each node's subtree.

    Every round doubles how far down a node has summed, so a long chain takes few.
    """
    sums = heads.select("node", "up", "n_leaves", "saved_tokens")
    while not sums.where("up IS NOT NULL").isEmpty():
        below = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")
        )
        further = sums.select(F.col("node").alias("up"), F.col("up").alias("further"))
        sums = stored(sums.join(below, "node", "left").join(further, "up", "left").select(
            "node", F.col("further").alias("up"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        ), "head-sums")
    return sums.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, limit: int = 2000) -> DataFrame:
    """The nodes of the trie over the turns (conv_id, turn, role, text) of all conversations.

    A node stands for a distinct beginning of ``depth`` turns; the root, of
    depth 0, is the beginning of all. Columns: ``conv_id``, the smallest member
    (conversation that begins so); ``depth``; ``parent_conv_id``; ``n_convs``,
    the members; ``n_children``; ``n_leaves``, the nodes without children in the
    subtree; ``saved_tokens``, the words saved in the subtree if each beginning is
    stored once; ``ends_sha256``, over the ascending ids of the members that end there.

    Turns follow each other by ``turn``, null first; those that share a number
    by a hash of role and text. Null roles and texts are empty. Turns without
    conv_id are left out. ``conversations`` (conv_id) adds conversations without
    turns, which end at the root. No conversations give no nodes.

    Containers of more than ``limit`` turns burst. The ids of conversations that
    are equal as a whole pass through one task as a stream, as their digest requires.
    """
    paths = beginnings(turns, turns if conversations is None else conversations)
    heads = paths.groupBy("node").agg(
        F.sum("under").alias("size"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"), F.max("words").alias("words"), F.max("up").alias("up"),
    )
    heads = stored(heads.where(F.col("size") > limit), "trie-heads")
    known = heads.select("node", F.col("conv_id").alias("head_conv"))
    marked = paths.join(broadcast_if_small(known), "node", "left")
    inside, rest = (F.when(F.col("head_conv").isNull() == outside, F.col("depth")) for outside in (False, True))
    members = marked.groupBy("conv_id").agg(
        F.max_by(F.struct("node", "head_conv"), inside).alias("last"), F.min_by("node", rest).alias("top"),
        F.sort_array(F.collect_list(F.when(rest.isNotNull(), F.struct("depth", "node.a", "words")))).alias("rest"),
    )
    members = stored(members, "trie-members")
    rests = members.where("top IS NOT NULL").select(
        "top", F.col("last.node").alias("head"), "last.head_conv", F.col("rest")[0]["depth"].alias("depth"),
        F.col("rest.a").alias("path"), F.col("rest.words").alias("words"), "conv_id",
    )
    nodes = _container_nodes(rests)
    if heads.isEmpty():
        return nodes.drop("head")
    nodes = stored(nodes, "container-nodes")
    under = nodes.where("head IS NOT NULL").select(F.col("head").alias("node"), "n_leaves", "saved_tokens")
    under = under.union(heads.where("up IS NOT NULL").select("up", F.lit(0), F.lit(0)))
    under = under.groupBy("node").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
    )
    own = (F.col("n_convs") - 1) * F.col("words") + F.coalesce("saved", F.lit(0))
    own_sums = heads.join(under, "node", "left").select(
        "node", "up", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), own.alias("saved_tokens"),
    )
    own_sums = stored(own_sums, "head-sums")
    ends = _end_digests(members.where("top IS NULL").select(F.col("last.node").alias("node"), "conv_id"))
    above = heads.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    top = own_sums.drop("n_leaves", "saved_tokens").join(_subtree_sums(own_sums), "node").join(above, "up", "left")
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    top = top.join(ends, "node", "left").select("conv_id", "depth", "parent_conv_id", *_COUNTS, digest)
    return nodes.drop("head").unionByName(top)
