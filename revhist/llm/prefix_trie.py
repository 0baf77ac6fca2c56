"""The trie of conversations that begin alike, with totals over every subtree.

Conversations that share their first turns share the nodes of those turns. A node is known
by a digest of all turns up to it. Digests of whole prefixes are put together from those of
single turns, so a conversation of any length can be spread over many tasks.

Totals over subtrees are rolled up by centroid decomposition of the edges between nodes and
their parents. In each component the centroid is the deepest node that still has half of
the component's weight under it. What lies under it is added up once and credited to every
node from the centroid to the component's top; then the centroid goes, and what is left of
the component falls apart into parts of at most half its weight. So a chain as long as the
table takes no more than a logarithmic number of rounds. Components of at most
:data:`SMALL` nodes are finished where they lie, many in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage

#: Most nodes of a component that one task finishes.
SMALL = 256

_BASES = (0xD1342543DE82EF95, 0x9E3779B97F4A7C15)  # odd, so each has an inverse modulo 2**64
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in _BASES)
_ROOT = bytes(16)  # digest of no turns
_BLOCK_BITS = 12  # at most 4096 conversation ids are gathered in one value

_PREFIXES = "conv bigint, part int, depth bigint, node binary, digest binary, bytes bigint"


def _powers(bases: tuple[int, ...], exponents: np.ndarray) -> np.ndarray:
    """Each base to each exponent, modulo 2**64: one row for each exponent."""
    result, step, left = np.ones((len(exponents), len(bases)), np.uint64), np.array(bases, np.uint64), exponents.copy()
    while left.any():
        result[left & 1 == 1] *= step
        step, left = step * step, left >> 1
    return result


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def _binary(digests: np.ndarray) -> pa.Array:
    offsets = np.arange(0, 16 * len(digests) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(digests), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(digests))])


def _own_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each turn and digest of its prefix, as far as the conversation lies in this task.

    The digest of turns t1 ... tn is the sum of ti * B**(n - i).
    """
    part, last, count, total = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        conv, turns = batch.column(0).to_numpy(), _digests(batch.column(1))
        new = np.append(True, conv[1:] != conv[:-1])
        group = np.cumsum(new) - 1
        start = np.flatnonzero(new)[group]
        place = np.arange(len(conv)) - start
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(turns * _powers(_INVERSES, place), axis=0, dtype=np.uint64)])
        nodes, number = (sums[1:] - sums[start]) * _powers(_BASES, place), place + 1
        if conv[0] == last:
            first = group == 0
            nodes[first] += total * _powers(_BASES, number[first])
            number[first] += count
        last, count, total = conv[-1], int(number[-1]), nodes[-1].copy()
        columns = [batch.column(0), pa.array(np.full(len(conv), part), pa.int32()), pa.array(number, pa.int64()), _binary(nodes), batch.column(1), batch.column(2)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv", "part", "depth", "node", "digest", "bytes"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its number ``depth``, the digests ``node`` of the turns up to it and ``parent`` of those before."""
    ordered = turns.repartitionByRange("conv", "turn", "digest").sortWithinPartitions("conv", "turn", "digest")
    own = stage(ordered.select("conv", "digest", "bytes").mapInArrow(_own_prefixes, _PREFIXES), "trie-turns")
    # One row for each task. A conversation that goes on in a later task needs its digest so far there.
    ends = own.groupBy("part").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "depth", "node")).alias("last")).orderBy("part")
    carried, conv, count, total = {}, None, 0, np.zeros(2, np.uint64)
    for row in ends.collect():
        last, nodes = row["last"], np.frombuffer(row["last"]["node"], np.uint64)
        if row["first"] == conv:
            carried[row["part"]] = conv, count, total
        if last["conv"] == conv:
            total = nodes + total * _powers(_BASES, np.array([last["depth"]]))[0]
            count += last["depth"]
        else:
            conv, count, total = last["conv"], last["depth"], nodes

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, depth = (batch.column(k).to_numpy().copy() for k in range(3))
            nodes, digests = _digests(batch.column(3)).copy(), _digests(batch.column(4))
            for task in np.unique(part):
                if int(task) in carried:
                    which, before, so_far = carried[int(task)]
                    at = np.flatnonzero((part == task) & (conv == which))
                    nodes[at] += so_far * _powers(_BASES, depth[at])
                    depth[at] += before
            parents = (nodes - digests) * np.array(_INVERSES, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(depth, pa.int64()), _binary(nodes), _binary(parents), batch.column(5)], names=["conv", "depth", "node", "parent", "bytes"])

    return own.mapInArrow(join, "conv bigint, depth bigint, node binary, parent binary, bytes bigint")


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals under each node of whole small components, which arrive one after another."""
    waiting: list[pd.DataFrame] = []

    def add_up(df: pd.DataFrame) -> pa.RecordBatch:
        component = pd.factorize(df["component"])[0]
        parent = pd.Index(df["node"]).get_indexer(df["parent"])
        parent[component[parent] != component] = -1
        depth = df["depth"].to_numpy()
        level = depth - pd.Series(depth).groupby(component).transform("min").to_numpy()
        own = df[["leaves", "saved"]].to_numpy(dtype=np.int64)
        order = np.argsort(-level, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            at = at[parent[at] >= 0]
            np.add.at(own, parent[at], own[at])
        own += df[["more_leaves", "more_saved"]].to_numpy(dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(df["node"], pa.binary()), pa.array(own[:, 0]), pa.array(own[:, 1])], names=["node", "n_leaves", "saved_tokens"])

    for batch in batches:
        df = batch.to_pandas()
        if len(df):
            waiting.append(df)
            df = pd.concat(waiting)
            whole = (df["component"] != df["component"].iloc[-1]).to_numpy()
            if whole.any():
                yield add_up(df[whole])
            waiting = [df[~whole]]
    if waiting:
        yield add_up(pd.concat(waiting))


def _subtree_totals(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of every node."""
    zero = F.lit(0).cast("bigint")
    columns = ["node", "parent", "conv", "depth", "weight", "leaves", "saved"]
    state = nodes.select(*columns, F.lit(_ROOT).alias("component"), zero.alias("more_leaves"), zero.alias("more_saved"))
    found, small = [], []
    while True:
        sizes = state.groupBy("component").agg(F.count("*").alias("nodes"), F.max("weight").alias("total"))
        large = stage(sizes.where(F.col("nodes") > SMALL).drop("nodes"), "trie-components")
        small.append(state.join(large, "component", "left_anti"))
        if large.isEmpty():
            break
        state = state.join(large, "component").withColumn("above", 2 * F.col("weight") >= F.col("total")).drop("total")
        centroid = F.max(F.struct("depth", "node", "weight")).alias("centroid")
        centroids = stage(state.where("above").groupBy("component").agg(centroid), "trie-centroids")
        # Conversations that go on after a centroid, with the node that they take there.
        beyond = prefixes.select("conv", F.col("node").alias("child"), F.col("parent").alias("at"))
        beyond = beyond.join(centroids.select("component", F.col("centroid.node").alias("at")), "at").drop("at")
        state = state.join(centroids, "component").join(beyond, ["component", "conv"], "left")
        under = F.col("depth") > F.col("centroid.depth")
        state = stage(state.withColumn("child", F.when(under, F.col("child"))), "trie-nodes")
        is_centroid = F.col("node") == F.col("centroid.node")
        below = state.where(F.col("child").isNotNull() | is_centroid).groupBy("component")
        state = state.join(below.agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved")), "component")
        state = state.withColumns({
            "more_leaves": F.col("more_leaves") + F.when(F.col("above"), F.col("_leaves")).otherwise(0),
            "more_saved": F.col("more_saved") + F.when(F.col("above"), F.col("_saved")).otherwise(0),
            "weight": F.col("weight") - F.when(F.col("above"), F.col("centroid.weight")).otherwise(0),
            "component": F.coalesce("child", "component"),
        })
        found.append(state.where(is_centroid).select("node", F.col("more_leaves").alias("n_leaves"), F.col("more_saved").alias("saved_tokens")))
        state = state.where(~is_centroid).select(*columns, "component", "more_leaves", "more_saved")
    rest = small[0]
    for part in small[1:]:
        rest = rest.unionByName(part)
    rest = rest.select("component", "node", "parent", "depth", "leaves", "saved", "more_leaves", "more_saved")
    totals = rest.repartition("component").sortWithinPartitions("component").mapInArrow(_finish, "node binary, n_leaves bigint, saved_tokens bigint")
    for part in found:
        totals = totals.unionByName(part)
    return totals


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's blocks of ids, joined by commas, which arrive in order."""
    current, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                nodes.append(current)
                hashes.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, in numeric order."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy("node", F.shiftright("conv", _BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_hash_blocks, "node binary, ends_sha256 string")


def _text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of ``turns``' conversations, the empty one (the root) included.

    Turns are ordered by ``turn``, null first; those that share a number stand in an order
    fixed by what they say. A null role or text counts as empty; rows without a conversation
    are left out. ``conversations`` may name, in its column ``conv``, further conversations,
    which have no turns. Without any conversation there is no row. Other columns are ignored.

    A node is known by ``conv_id``, the smallest conversation that begins with it, and
    ``depth``, its number of turns; ``parent_conv_id`` is that of the node a turn shorter.
    ``n_convs`` conversations begin with it, ``n_children`` nodes follow it, and ``n_leaves``
    nodes of its subtree have none. ``saved_tokens`` sums, over its subtree, the bytes of each
    last text times the conversations that need not store it again. ``ends_sha256`` is the
    digest of the ids of those that end there.
    """
    said = F.concat(F.length(_text(turns[role])).cast("string"), F.lit(":"), _text(turns[role]), _text(turns[text]))
    rows = turns.select(
        turns[conv].cast("bigint").alias("conv"), turns[turn].alias("turn"), F.unhex(F.md5(said)).alias("digest"),
        F.octet_length(_text(turns[text])).cast("bigint").alias("bytes"),
    ).where("conv is not null")
    prefixes = stage(_prefixes(rows), "trie-prefixes")

    lengths = prefixes.groupBy("conv").agg(F.max("depth").alias("length"))
    if conversations is not None:
        more = conversations.select(conversations[conv].cast("bigint").alias("conv"), F.lit(0).cast("bigint").alias("length")).where("conv is not null")
        lengths = lengths.unionByName(more).groupBy("conv").agg(F.max("length").alias("length"))
    lengths = stage(lengths, "trie-lengths")
    members = prefixes.join(lengths, "conv").select("*", (F.col("length") - F.col("depth") + 1).alias("left"))
    root = lengths.select(
        "conv", F.lit(0).cast("bigint").alias("depth"), F.lit(_ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("bigint").alias("bytes"), "length", (F.col("length") + 1).alias("left"),
    )
    members = members.select(root.columns).unionByName(root)
    nodes = members.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("bytes").alias("bytes"), F.count("*").alias("n_convs"), F.sum("left").alias("weight"),
    )
    nodes = stage(nodes, "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(above, "parent", "left").join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = stage(nodes, "trie-nodes")
    ends = _ends(members.where("depth = length").select("node", "conv"))
    found = nodes.join(_subtree_totals(nodes, prefixes), "node").join(ends, "node", "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
