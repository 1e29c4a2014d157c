"""Which conversations start alike: a trie of all their turns, with what sharing prefixes saves.

Turns are numbered through a dictionary, so a conversation is a short list of
numbers.  Equal lists are counted first; the distinct ones are dealt to shards
by range, and each shard builds a ternary search tree.  Neighbouring shards
share only the nodes on their first and last path, and each node and leaf is
counted by one shard alone, so the shards' sums simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch

SHARD_TURNS = 200_000
ID_RANGE = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = (
    "place binary, parent_place binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class TernaryTree:
    """Sequences of turn numbers; a node is one prefix, node 0 the empty one.

    ``low`` and ``high`` lead to a node's siblings with smaller and larger
    turns, ``inside`` to its continuations.
    """

    def __init__(self):
        self.turn, self.low, self.high, self.inside = [0], [0], [0], [0]
        self.parent, self.depth, self.chars = [-1], [0], [0]

    def add(self, turns, chars) -> list[int]:
        """The nodes of all prefixes of a sequence, the empty one first."""
        path, at = [0], 0
        for turn, size in zip(turns, chars):
            branch, above = self.inside, at
            node = branch[above]
            while node and self.turn[node] != turn:
                branch, above = (self.low if turn < self.turn[node] else self.high), node
                node = branch[above]
            if not node:
                node = branch[above] = len(self.turn)
                for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.inside, 0), (self.parent, at), (self.depth, len(path)), (self.chars, size)):
                    column.append(value)
            at = node
            path.append(at)
        return path


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves, which balances a search tree."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def _shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one shard with its part of their counts.

    ``shared`` is the depth down to which an earlier shard has the first
    sequence's nodes; ``continued`` says that the last sequence goes on in the
    next shard.
    """
    rows = rows.assign(key=[tuple(t) for t in rows["turns"]]).sort_values("key").reset_index(drop=True)
    tree, shared, continued = TernaryTree(), int(rows["shared"][0]), bool(rows["continued"][0])
    paths: dict[int, list[int]] = {}
    counts, first, ends = {}, {}, {}
    for i in median_order(len(rows)):
        path = tree.add(rows["key"][i], rows["chars"][i])
        if i in (0, len(rows) - 1):
            paths[i] = path
        counts[path[-1]], first[path[-1]], ends[path[-1]] = int(rows["n"][i]), int(rows["conv_id"][i]), rows["ends_sha256"][i]

    size = len(tree.turn)
    members, smallest = [counts.get(k, 0) for k in range(size)], [first.get(k) for k in range(size)]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    earlier = set(paths[0][: shared + 1])
    last = paths[len(rows) - 1][-1]
    for k in range(size - 1, -1, -1):  # continuations come after their node
        if not tree.inside[k] and not (k == last and continued):
            leaves[k] = 1
        saved[k] += (members[k] - (k not in earlier)) * tree.chars[k]
        up = tree.parent[k]
        if up >= 0:
            members[up] += members[k]
            leaves[up] += leaves[k]
            saved[up] += saved[k]
            children[up] += k not in earlier
            smallest[up] = smallest[k] if smallest[up] is None else min(smallest[up], smallest[k])

    edge: dict[int, bytes] = {}
    for path in paths.values():
        name = b""
        for k, turn in zip(path, [None, *(tree.turn[k] for k in path[1:])]):
            name = hashlib.sha256(name + repr(turn).encode()).digest()
            edge[k] = name
    up = tree.parent
    return pd.DataFrame({
        "place": [edge.get(k) for k in range(size)],
        "parent_place": [edge.get(p) for p in up],
        "conv_id": smallest, "depth": tree.depth,
        "parent_conv_id": pd.array([smallest[p] if p >= 0 else None for p in up], "Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [ends.get(k, NO_ENDS) for k in range(size)],
    })


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash a key over its id texts, which come in order; only the running hash is kept."""
    key, state = None, None
    for batch in batches:
        keys, done = [], []
        for k, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k != key:
                if state is not None:
                    keys.append(key)
                    done.append(state.hexdigest())
                key, state = k, hashlib.sha256()
                state.update(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(done, pa.string())], ["key", "ends_sha256"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])


def _sequences(turns: DataFrame, conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """Every distinct sequence of turns: turns, chars, n, smallest conv_id and the hash of its conv_ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), content.alias("content"), F.length(text).alias("chars"))
    rows = scratch.save(rows, "turns")
    words = rows.groupBy("content").agg(F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"))
    words = scratch.save(words.withColumn("number", F.monotonically_increasing_id()), "dictionary")
    numbered = join_groups(rows.drop("chars"), words, ["content"], "n", rows.count())
    order = F.sort_array(F.collect_list(F.struct("turn", "role", "number", "chars")))
    known = numbered.groupBy("conv_id").agg(order.alias("s")).select("conv_id", F.col("s.number").alias("turns"), F.col("s.chars").alias("chars"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    known = ids.join(known, "conv_id", "full").select("conv_id", *[F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (("turns", "array<bigint>"), ("chars", "array<int>"))])
    known = scratch.save(known.withColumn("key", F.unhex(F.sha2(F.array_join(F.col("turns").cast("array<string>"), ",").cast("binary"), 256))), "conversations")

    # A range of ids becomes one text, so that the hash of a large group reads few rows.
    texts = known.groupBy("key", F.floor(F.col("conv_id") / F.lit(ID_RANGE).cast("decimal(20,0)")).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = texts.select("key", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    hashes = texts.repartition("key").sortWithinPartitions("key", "range").select("key", "ids").mapInArrow(_hash_ids, "key binary, ends_sha256 string")
    groups = known.groupBy("key", "turns", "chars").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    return groups.join(hashes, "key").drop("key")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every distinct start of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists conv_ids,
    and those without turns count at the empty start only.  Turns go by their
    number, NULL first, then by role and a fixed order of the texts; NULL role
    and text count as ''; repeated rows are turns of their own; rows with a
    NULL conv_id and other columns are ignored.  No conversations, no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (ends without continuation at or below), saved_tokens
    (characters that storing each start once saves, at or below) and ends_sha256
    (SHA-256 of the comma-joined ids of the conversations that end here).
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "prefixes")
    found = _sequences(turns, conversations, scratch)
    found = scratch.save(found, "distinct")
    total = found.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(1, -(-total // SHARD_TURNS))
    found = scratch.save(found.repartitionByRange(shards, "turns").withColumn("shard", F.spark_partition_id()), "shards")

    # One row a shard: how far its first sequence follows the last one before, and whether its last goes on.
    edges = found.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    order = Window.orderBy("shard")
    edges = edges.select("shard", "low", "high", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    same = F.zip_with("low", "before", lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    shared = F.coalesce(F.array_position(same, False).cast("int") - 1, F.lit(-1))
    shared = F.when(F.col("before").isNull(), -1).when(shared < 0, F.size("low")).otherwise(shared)
    continued = F.coalesce((F.size("after") > F.size("high")) & (F.slice("after", F.lit(1), F.size("high")) == F.col("high")), F.lit(False))
    edges = edges.select("shard", shared.alias("shared"), continued.alias("continued"))
    nodes = scratch.save(found.join(edges, "shard").groupBy("shard").applyInPandas(_shard_nodes, NODE), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    own_end = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
    merged = nodes.where("place is not null").groupBy("place", "parent_place", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, own_end.alias("ends_sha256"))
    merged = scratch.save(merged, "edges")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("place is null").select("parent_place", *columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_place", *columns))
    parents = merged.select(F.col("place").alias("parent_place"), F.col("conv_id").alias("above"), F.col("n_children").alias("size"))
    every = join_groups(every, parents, ["parent_place"], "size", every.count(), "left")
    return every.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
