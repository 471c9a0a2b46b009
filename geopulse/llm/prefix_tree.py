"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node; conversations that start alike
share nodes, so the tree shows how many tokens a cache of prefixes would save.

A conversation becomes a path of chained 128-bit hashes, one for each depth. Every
task inserts its conversations in batches into a z-fast trie: only nodes where
paths part or end are stored, under the hash of their prefix at the two-fattest
depth of their edge, so a binary search over depths finds the node where a new
conversation leaves the trie. A full batch is expanded again to one row for each
depth and merged with those of the other tasks by hash. A beginning that a third
of all conversations share costs one row in each batch.

Sums over subtrees need no walk through the tree: every conversation adds its part
to each node on its own path. Of the conversations through a node the smallest
``conv_id`` owns it, and each owner counts its nodes once.

Turns are ordered by ``turn`` (null first), then role and text. Null roles and
texts are empty, repeated rows are turns of their own, a null ``conv_id`` is one more
conversation that comes before all others but is in no digest, other columns are ignored, and an empty
table has no tree. A task holds the hashes of one batch and never a conversation's
texts together.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.tables import stored

#: A task's trie is expanded and emptied when its paths have this many turns.
BATCH_TURNS = 500_000
#: Conversation ids that agree but for this many low bits are joined to one text before they are hashed.
ID_BITS = 12

PATH = "conv_id long, keys array<binary>, words_left array<long>"
NODE = "key binary, parent binary, depth long, conv_id long, n_convs long, n_ends long, words_read long"


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in ddl.split(", "))])


def _hash_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted turns into one path for each conversation, starting at the root."""
    now, keys, words = None, None, None

    def done():
        left = [0] * (len(words) + 1)
        for depth in range(len(words) - 1, -1, -1):
            left[depth] = left[depth + 1] + words[depth]
        return {"conv_id": now, "keys": keys, "words_left": left}

    schema = _arrow(PATH)
    for batch in batches:
        out = []
        for conv, said, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "role", "text")), strict=True):
            if keys is None or conv != now:
                if keys is not None:
                    out.append(done())
                now, keys, words = conv, [b""], [0]
            if said:
                role, text = (role or "").encode(), (text or "").encode()
                keys.append(hashlib.blake2b(b"%b%d:%b%b" % (keys[-1], len(role), role, text), digest_size=16).digest())
                words.append(len(text.split()))
        yield pa.RecordBatch.from_pylist(out, schema)
    if keys is not None:
        yield pa.RecordBatch.from_pylist([done()], schema)


def hash_paths(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's prefix hashes, root first, and the words from each depth on.

    ``ids`` may name conversations (``conv_id``) that have no turns.
    """
    turns = conversations.select("conv_id", F.lit(True).alias("said"), "turn", "role", "text")
    if ids is not None:
        nothing = [F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text")]
        turns = turns.union(ids.select("conv_id", F.lit(False).alias("said"), *nothing))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "role", "text").mapInArrow(_hash_paths, PATH)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """A place where paths part or end, with the edge that leads to it.

    The edge covers the depths above ``start`` up to ``end`` of ``keys``.
    """

    __slots__ = ("children", "end", "ends", "keys", "least", "members", "parent", "read", "start", "words_left")

    def __init__(self, parent: Node | None, start: int, end: int, keys: list[bytes], words_left: list[int]):
        self.parent, self.start, self.end, self.keys, self.words_left = parent, start, end, keys, words_left
        self.children: dict[bytes, Node] = {}
        self.ends, self.members, self.read, self.least = 0, 0, 0, None

    @property
    def handle(self) -> bytes:
        return self.keys[two_fattest(self.start, self.end)]


def _smaller(a: int | None, b: int | None) -> int | None:
    """The smaller id; null comes first."""
    return None if a is None or b is None else min(a, b)


class Trie:
    """A z-fast trie over paths of prefix hashes."""

    def __init__(self):
        self.root = Node(None, -1, 0, [b""], [0, 0])
        self.nodes = [self.root]
        self.by_handle: dict[bytes, Node] = {}

    def exit_node(self, keys: list[bytes]) -> Node:
        """The node on whose edge, or at whose end, a path leaves the trie."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.by_handle.get(keys[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(keys) and keys[found.end] == found.keys[found.end]:
                node, low = found, found.end
            else:
                return found
        if node.end + 1 < len(keys):
            return node.children.get(keys[node.end + 1], node)
        return node

    def insert(self, conv: int | None, keys: list[bytes], words_left: list[int]) -> None:
        node, last = self.exit_node(keys), len(keys) - 1
        most = min(node.end, last)
        shared = bisect_right(range(node.start + 1, most + 1), False, key=lambda d: keys[d] != node.keys[d]) + node.start
        if shared < node.end:
            node = self._split(node, shared)
        if shared < last:
            node = self._add(Node(node, shared, last, keys, words_left))
        node.least = _smaller(node.least, conv) if node.ends else conv
        node.ends += 1

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self.by_handle[node.handle] = node
        node.parent.children[node.keys[node.start + 1]] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Put a new node on an edge; the old one keeps the lower part."""
        del self.by_handle[node.handle]
        upper = self._add(Node(node.parent, node.start, depth, node.keys, node.words_left))
        node.parent, node.start = upper, depth
        upper.children[node.keys[depth + 1]] = node
        self.by_handle[node.handle] = node
        return upper

    def expand(self) -> Iterator[tuple]:
        """One row of ``NODE`` for every depth of every edge, deepest nodes first."""
        for node in sorted(self.nodes, key=lambda n: -n.end):
            node.members += node.ends
            for depth in range(node.end, node.start, -1):
                node.read += node.members * (node.words_left[depth] - node.words_left[depth + 1])
                parent = node.keys[depth - 1] if depth else None
                yield node.keys[depth], parent, depth, node.least, node.members, node.ends if depth == node.end else 0, node.read
            above = node.parent
            if above is not None:
                above.least = _smaller(above.least, node.least) if above.members or above.ends else node.least
                above.members += node.members
                above.read += node.read


def _insert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow(NODE)

    def expanded(trie):
        rows = []
        for row in trie.expand():
            rows.append(row)
            if len(rows) == 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    trie, turns = Trie(), 0
    for batch in batches:
        for conv, keys, words_left in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "words_left")), strict=True):
            trie.insert(conv, keys, words_left)
            turns += len(keys)
            if turns >= BATCH_TURNS:
                yield from expanded(trie)
                trie, turns = Trie(), 0
    if turns:
        yield from expanded(trie)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids that end at each node; their parts arrive in order."""
    schema = _arrow("end_key binary, ends_sha256 string")
    now = digest = None
    for batch in batches:
        out = []
        for key, part in zip(batch.column("end_key").to_pylist(), batch.column("part").to_pylist(), strict=True):
            if digest is None or key != now:
                if digest is not None:
                    out.append({"end_key": now, "ends_sha256": digest.hexdigest()})
                now, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.encode())
        yield pa.RecordBatch.from_pylist(out, schema)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"end_key": now, "ends_sha256": digest.hexdigest()}], schema)


def _ends(paths: DataFrame) -> DataFrame:
    """A digest of the ids that end at each node, in numeric order.

    Ids of one span are joined first, so a node where very many conversations end
    sends few rows to the task that hashes them.
    """
    span = F.shiftright("conv_id", ID_BITS)
    parts = paths.groupBy(F.element_at("keys", -1).alias("end_key"), span.alias("span")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("part")
    )
    parts = parts.filter(F.col("span").isNotNull())
    return parts.repartition("end_key").sortWithinPartitions("end_key", "span").mapInArrow(_hash_ends, "end_key binary, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the ``conv_id`` of each node's parent.

    Parents with over a thousandth of all nodes as children are fewer than a thousand, so
    they are sent to every task; the others meet their children by key.
    """
    many = nodes.count() // 1000
    parents = nodes.filter("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    frequent = F.broadcast(parents.filter(F.col("n_children") > many).drop("n_children"))
    others = parents.filter(F.col("n_children") <= many).drop("n_children")
    below = nodes.filter("depth > 0")
    return (
        nodes.filter("depth = 0")
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
        .unionByName(below.join(frequent, "parent"))
        .unionByName(below.join(F.broadcast(frequent.select("parent")), "parent", "left_anti").join(others, "parent"))
    )


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``conv_id`` is the smallest conversation that starts so, ``n_convs`` counts them all;
    ``n_leaves`` are the ends in the subtree, and ``saved_tokens`` the words there that a
    prefix cache would not read again. ``ends_sha256`` is the digest of the ids of the
    conversations that end here. ``ids`` may name conversations without turns.
    """
    paths = stored(hash_paths(conversations, ids), "paths")
    local = paths.mapInArrow(_insert_all, NODE)
    nodes = stored(
        local.groupBy("key").agg(
            F.first("parent").alias("parent"),
            F.first("depth").alias("depth"),
            F.when(F.count("conv_id") == F.count("*"), F.min("conv_id")).alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_ends", "words_read")),
        ),
        "nodes",
    )

    # An owner's nodes reach from depth `top` to the end of its path; there it may own a leaf.
    owners = nodes.groupBy(F.col("conv_id").alias("owner")).agg(
        F.min("depth").alias("top"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf")
    )
    owned = paths.join(owners, F.col("conv_id").eqNullSafe(F.col("owner"))).select("top", "leaf", "words_left", F.posexplode("keys").alias("at", "node"))
    parts = owned.select("node", F.element_at("words_left", (F.greatest("at", "top") + 1).cast("int")).alias("words"), "leaf", F.lit(0).alias("child"))
    children = nodes.filter("depth > 0").select(F.col("parent").alias("node"), F.lit(0).alias("words"), F.lit(0).alias("leaf"), F.lit(1).alias("child"))
    sums = parts.union(children).groupBy("node").agg(F.sum("words").alias("words"), F.sum("leaf").alias("n_leaves"), F.sum("child").alias("n_children"))

    ends = _ends(paths)
    summed = nodes.join(sums, F.col("key") == F.col("node")).join(ends, F.col("key") == F.col("end_key"), "left")
    return _with_parents(stored(summed, "summed")).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("words_read") - F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
