"""The prefix tree of conversations: what share of their opening turns conversations have in common.

Conversations are range-partitioned by their turns, so that those with a
common opening lie side by side.  Each shard of neighbours is packed into a
double-array trie over the shard's own dense turn numbers.  Only prefixes of a
shard's first and last conversation can go on in another shard; their figures
are merged by a grouping, all other nodes are final within their shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuelink.llm.texts import stored, text_slices

TURN = 20  # bytes of a turn in a path: 16 identify role and text, 4 hold the text's size
SALTS = 16  # parts into which the children of one node are spread when they look up their parent


def conversations_of(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns are ordered by turn, nulls first, then by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _path(turns: Column) -> Column:
    """All turns as one binary value; it begins with the path of every prefix."""

    def turn(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        size = F.lpad(F.hex(F.octet_length(text)), 8, "0")
        return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), size)

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), turn), ""))


class DoubleArrayTrie:
    """Sequences of small numbers, in order, packed into BASE and CHECK arrays.

    The child of slot s by number c is slot BASE[s] + c if CHECK of that slot
    is s.  Slot 0 is the root.
    """

    def __init__(self, numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, -2, np.int64)
        self.depth = np.zeros(1, np.int64)
        slots = np.zeros(len(sizes), np.int64)
        for depth in range(int(sizes.max(initial=0))):
            deeper = np.flatnonzero(sizes > depth)
            parents, arcs = slots[deeper], numbers[starts[deeper] + depth]
            new = np.ones(len(deeper), bool)
            new[1:] = (parents[1:] != parents[:-1]) | (arcs[1:] != arcs[:-1])
            self._place(parents[new], arcs[new], depth + 1)
            slots[deeper] = self.step(parents, arcs)

    def step(self, slots: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The children of ``slots`` by ``numbers``; -1 where there is none."""
        to = self.base[slots] + numbers
        inside = (to >= 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)

    def _grow(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check)
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
        self.depth = np.concatenate([self.depth, np.zeros(more, np.int64)])

    def _place(self, parents: np.ndarray, arcs: np.ndarray, depth: int) -> None:
        """Find a base for every parent such that its arcs meet only free slots."""
        firsts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(firsts, append=len(parents))
        for first, count in zip(firsts[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = np.sort(arcs[first : first + count])
            offsets = own - own[0]
            if len(self.check) <= offsets[-1] + 1:
                self._grow(int(offsets[-1]) + 2)
            free = np.flatnonzero(self.check[: len(self.check) - offsets[-1]] == -1)[:64]
            fits = np.flatnonzero((self.check[free[:, None] + offsets] == -1).all(axis=1)) if len(free) else free
            if len(fits):
                start = int(free[fits[0]])
            else:
                start = len(self.check)
                self._grow(start + int(offsets[-1]) + 1)
            self._take(parents[first], start + offsets, start - own[0], depth)
        single = firsts[counts == 1]
        free = np.flatnonzero(self.check == -1)
        if len(free) < len(single):
            self._grow(len(self.check) + len(single) - len(free))
            free = np.flatnonzero(self.check == -1)
        free = free[: len(single)]
        self._take(parents[single], free, free - arcs[single], depth)

    def _take(self, parents: np.ndarray, slots: np.ndarray, bases: np.ndarray, depth: int) -> None:
        self.base[parents] = bases
        self.check[slots] = parents
        self.depth[slots] = depth


def _dense(units: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers of the distinct units in order of their least place, so that siblings get close numbers."""
    _, numbers = np.unique(units, return_inverse=True)
    least = np.full(numbers.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, numbers, places)
    rank = np.empty(len(least), np.int64)
    rank[np.argsort(least, kind="stable")] = np.arange(len(least))
    return rank[numbers]


_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_bytes bigint, ends_sha256 string"
)
# A node that other shards may share also has its key, its open ancestors'
# keys, its text's bytes and the ids that end at it; others have their
# parent's key if the parent is open.
_SHARD = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("ends_sha256", pa.string()),
    ("node", pa.binary()), ("parent", pa.binary()), ("above", pa.list_(pa.binary())), ("bytes", pa.int64()),
    ("first_end", pa.int64()), ("ends", pa.binary()),
])
_SHARD_DDL = _NODE + (
    ", node binary, parent binary, above array<binary>, bytes bigint, first_end bigint, ends binary"
)


def _id_list(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def shard_nodes(paths: list[bytes], ids: np.ndarray) -> pa.RecordBatch:
    """The nodes of one shard's trie; ``paths`` is sorted, and ``ids`` within equal paths."""
    sizes = np.array([len(p) // TURN for p in paths], np.int64)
    starts = np.cumsum(sizes) - sizes
    units = np.frombuffer(b"".join(paths), f"S{TURN}")
    depths = np.arange(len(units)) - np.repeat(starts, sizes)
    numbers = _dense(units, depths * len(paths) + np.repeat(np.arange(len(paths)), sizes))
    text_bytes = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN)[:, 16:].copy().view(">u4").ravel().astype(np.int64)
    trie = DoubleArrayTrie(numbers, starts, sizes)

    slots_of = len(trie.check)
    members = np.zeros(slots_of, np.int64)
    least = np.full(slots_of, np.iinfo(np.int64).max)
    last_text = np.zeros(slots_of, np.int64)
    open_keys: dict[int, list[bytes]] = {}
    at = np.zeros(len(paths), np.int64)
    for depth in range(int(sizes.max(initial=0)) + 1):
        here = np.flatnonzero(sizes >= depth)
        if depth:
            at[here] = trie.step(at[here], numbers[starts[here] + depth - 1])
            last_text[at[here]] = text_bytes[starts[here] + depth - 1]
        np.add.at(members, at[here], 1)
        np.minimum.at(least, at[here], ids[here])

    is_open = np.zeros(slots_of, bool)
    for edge in {0, len(paths) - 1}:
        slot, key, keys = 0, blake2b(digest_size=16), []
        for depth in range(int(sizes[edge]) + 1):
            if depth:
                slot = int(trie.step(np.array([slot]), numbers[starts[edge] + depth - 1 : starts[edge] + depth])[0])
                key.update(paths[edge][(depth - 1) * TURN : depth * TURN])
            keys = [*keys, key.digest()]
            open_keys[slot] = keys
            is_open[slot] = True

    # Sums over subtrees, deepest nodes first; open nodes pass nothing on.
    nodes = np.flatnonzero(members)
    nodes = nodes[np.argsort(-trie.depth[nodes], kind="stable")]
    children = np.zeros(slots_of, np.int64)
    closed = nodes[~is_open[nodes]]
    np.add.at(children, trie.check[closed], 1)
    leaves = ((children == 0) & ~is_open).astype(np.int64)
    saved = np.where(is_open, 0, (members - 1) * last_text)
    levels = np.split(closed, np.flatnonzero(np.diff(trie.depth[closed])) + 1) if len(closed) else []
    for level in levels:
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    # Equal paths lie side by side: the ids that end at each node.
    runs = np.flatnonzero(np.diff(at, prepend=-1))
    ends = {int(at[a]): (a, b) for a, b in zip(runs, [*runs[1:], len(at)])}
    none = sha256().hexdigest()
    columns: list[list] = [[] for _ in _SHARD]
    parents = np.where(nodes == 0, 0, trie.check[nodes])
    for slot, parent in zip(nodes.tolist(), parents.tolist()):
        first, last = ends.get(slot, (0, 0))
        if is_open[slot]:
            listed = _id_list(ids[first:last]) if last else None
            keys = open_keys[slot]
            extra = (None, keys[-1], keys[-2] if len(keys) > 1 else None, keys, int(last_text[slot]), int(ids[first]) if last else None, listed)
            parent_id = None
        else:
            digest = sha256(_id_list(ids[first:last])).hexdigest() if last else none
            extra = (digest, None, open_keys[parent][-1] if is_open[parent] else None, None, None, None, None)
            parent_id = None if is_open[parent] else int(least[parent])
        row = (int(least[slot]), int(trie.depth[slot]), parent_id, int(members[slot]), int(children[slot]), int(leaves[slot]), int(saved[slot]), *extra)
        for column, value in zip(columns, row):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SHARD)], schema=_SHARD)


def _digests(parts: DataFrame) -> DataFrame:
    """(node, ends_sha256) of open nodes at which conversations end, from sorted pieces of their id lists.

    The pieces stream through the hash in order; they are never held together.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = key, sha256()
                state.update(piece)
            yield _digest_rows(done)
        yield _digest_rows([(node, state.hexdigest())] if state else [])

    pieces = parts.where(F.col("ends").isNotNull()).select("node", "first_end", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(
        digest, "node binary, ends_sha256 string"
    )


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"]
    )


def _merged(parts: DataFrame) -> DataFrame:
    """The open nodes, each once, with the figures of all their shards and of the open nodes below them."""
    one = stored(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("closed_children"), F.sum("n_leaves").alias("closed_leaves"),
        F.sum("saved_bytes").alias("closed_saved"), F.max("bytes").alias("bytes"), F.max("above").alias("above"),
    ))
    below = one.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("open_children"))
    counted = one.join(below, "node", "left").withColumn(
        "n_children", F.col("closed_children") + F.coalesce("open_children", F.lit(0))
    )
    sums = counted.select(
        F.explode("above").alias("node"),
        (F.col("closed_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("closed_saved") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    ).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    names = one.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(sums, "node").join(names, "parent", "left").join(_digests(parts), "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening (the first turns, by role and text) of the conversations, as a tree.

    ``conversations`` has conv_id (whole numbers, not null) and turns, an array of (role,
    text); see :func:`conversations_of`.  A null role or text counts as empty,
    a null or empty array as a conversation without turns, which belongs to
    the root.  Rows that repeat a conv_id count as conversations of their own.
    Without conversations there is no node, not even the root.

    Per node: conv_id, the least member; depth, its number of turns;
    parent_conv_id; n_convs, its members; n_children; n_leaves, nodes without
    children at or below it; saved_bytes, the text bytes that storing each
    turn of its subtree once would save; ends_sha256, a digest of the sorted ids
    of the conversations that end there, by which two trees can be compared.

    Shard edges cost memory with the square of one conversation's turns.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "path"):
            yield shard_nodes(batch.column("path").to_pylist(), batch.column("conv_id").to_numpy(zero_copy_only=False))

    paths = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), _path(F.col("turns")).alias("path"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(ordered.mapInArrow(build, _SHARD_DDL))
    merged = stored(_merged(nodes.where(F.col("node").isNotNull())))

    own = [name.split()[0] for name in _NODE.split(", ")]
    closed = nodes.where(F.col("node").isNull())
    # Many nodes can have one open parent, which is repeated so that they spread.
    salted = merged.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    under = closed.where(F.col("parent").isNotNull()).withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
    under = under.join(salted, ["parent", "salt"]).withColumn("parent_conv_id", F.col("open_parent"))
    return closed.where(F.col("parent").isNull()).select(own).unionByName(under.select(own)).unionByName(merged.select(own))
