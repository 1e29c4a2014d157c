"""Place documents in equally large shards while linked documents stay together.

Balanced label propagation: every document starts in a shard drawn from its id.
In each round the documents of a group look up where most of their neighbours
are and propose to move there; a shard takes in whole groups, the largest
first, while they fit its quota, and who is turned away proposes to a shard
that still has room.  Groups that fit no shard are cut into as few parts as
possible, and rows that are linked to nothing fill the gaps, so that row counts
differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch


def number_rows(rows: DataFrame, key: str, order: Column, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``key``.

    ``order`` (0 to 9999, small first) splits a key into runs that are numbered
    on their own; the runs' sizes, a table of at most 10,000 rows a key, shift
    them.  No task sorts a whole key.
    """
    rows = rows.withColumn("_run", order)
    sizes = rows.groupBy(key, "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(key).orderBy("_run").rowsBetween(W.unboundedPreceding, -1)
    sizes = sizes.select(key, "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(W.partitionBy(key, "_run").orderBy("id")) - 1
    return rows.withColumn("_own", own).join(sizes, [key, "_run"]).withColumn(name, (F.col("_own") + F.col("_before")).cast("long")).drop("_run", "_own", "_before")


def place_groups(sizes: list[tuple[int, int]], room: list[int], even: bool) -> tuple[list[tuple], list[tuple], list[int]]:
    """Plan the shards of all groups from (size, number of groups) and the shards' room.

    Groups are numbered from 0 within their size.  Returns whole groups as
    (size, first, end, shard), the parts of cut ones as (size, number, first
    row, end row, shard), and the room left.  ``even`` keeps the shards' room
    alike; otherwise the fullest shard that takes a group gets it.
    """
    room, whole, parts = list(room), [], []
    for size, count in sorted(sizes, reverse=True):
        # the most room that every shard can keep while all groups of this size are placed
        level, high = 0, max(room) if even else 0
        while level < high:
            middle = (level + high + 1) // 2
            if sum(max(0, r - middle) // size for r in room) >= count:
                level = middle
            else:
                high = middle - 1
        at = 0
        for s in sorted(range(len(room)), key=lambda s: -room[s] if even else room[s]):
            n = min(count - at, max(0, room[s] - level) // size)
            if n:
                whole.append((size, at, at + n, s))
                room[s] -= n * size
                at += n
        for number in range(at, count):  # fewer than there are shards
            row = 0
            while row < size:
                fitting = [s for s, r in enumerate(room) if r >= size - row]
                s = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
                n = min(room[s], size - row)
                parts.append((size, number, row, row + n, s))
                room[s] -= n
                row += n
    return whole, parts, room


def _plan(groups: DataFrame, room: list[int]) -> tuple[list[tuple], list[tuple], list[int]]:
    """``place_groups`` for a table of groups, in the way that cuts fewer of them."""
    sizes = [(r["size"], r["n"]) for r in groups.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()]
    return min((place_groups(sizes, room, even) for even in (True, False)), key=lambda plan: len(plan[1]))


def admitted(offers: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, int]]:
    """(shard, size, number of groups) that every shard takes in of those offered; reduces ``room``."""
    taken = []
    for (shard, size), count in sorted(offers.items(), key=lambda offer: (-offer[0][1], offer[0][0])):
        n = min(count, room[shard] // size)
        if n:
            taken.append((shard, size, n))
            room[shard] -= n * size
    return taken


def propagate(groups: DataFrame, room: list[int], scratch: Scratch, rounds: int) -> tuple[DataFrame | None, DataFrame]:
    """Let groups (id, size, wish) move into shards under quotas; (id, size, shard) of those that did, and the rest.

    Large groups move before small ones take their room.  ``room`` is reduced.
    """
    spark, done, waiting, step = groups.sparkSession, None, groups, 0
    for share in (2, 16, None):
        least = 0 if share is None else max(room) // share
        for _ in range(rounds):
            counts = waiting.where(F.col("size") > least).groupBy("wish", "size").agg(F.count(F.lit(1)).alias("n")).collect()
            taken = admitted({(r["wish"], r["size"]): r["n"] for r in counts}, room)
            if not taken:
                break
            step += 1
            offer = F.struct("wish", "size")
            numbered = number_rows(waiting.withColumn("offer", offer), "offer", F.pmod(F.xxhash64("id"), F.lit(10_000)), "number")
            places = spark.createDataFrame(taken, "wish int, size long, places long")
            judged = scratch.save(numbered.drop("offer").join(F.broadcast(places), ["wish", "size"], "left"), f"round-{step}")
            moved = judged.where("number < places").select("id", "size", F.col("wish").alias("shard"))
            done = moved if done is None else done.unionAll(moved)
            # Shards by room, so that those with room for a group come first.
            order = sorted(range(len(room)), key=lambda s: -room[s])
            fitting = sum(((F.lit(room[s]) >= F.col("size")).cast("int") for s in order), F.lit(0))
            draw = F.pmod(F.xxhash64("id", F.lit(step)), F.greatest(fitting, F.lit(1)))
            wish = F.element_at(F.array(*map(F.lit, order)), (draw + 1).cast("int"))
            waiting = judged.where("places is null or number >= places").select("id", "size", wish.alias("wish"))
    return done, waiting.select("id", "size")


def balanced_shards(docs: DataFrame, link: str, n_shards: int, rounds: int = 4) -> DataFrame:
    """All rows of ``docs`` with shard (0 to n_shards - 1) and slot (gapless from 0 in its shard).

    Rows with the same value of the column ``link`` are linked; NULL links
    nothing.  Shard sizes differ by at most one row.  Linked rows share a shard
    unless no shard has room for them all; then they are cut into as few parts
    as fit.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sharding")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"), F.col(link).alias("link"))
    rows = scratch.save(rows.withColumn("id", F.monotonically_increasing_id()), "rows")
    total = rows.count()
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]

    groups = rows.filter("link is not null").groupBy(F.col("link").alias("id")).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    groups = scratch.save(groups, "groups")
    # What is larger than a shard can't move as one, so it is cut while all shards are empty.
    largest = max(1, total // n_shards)
    whole, parts, room = _plan(groups.where(F.col("size") > largest), quota)
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_shards)).cast("int")
    members = rows.where("link is not null").select("link", start.alias("shard"))
    votes = members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    # Ties go to a shard drawn from the group.
    wish = votes.groupBy(F.col("link").alias("id")).agg(F.sum("n").alias("size"), F.max(F.struct("n", F.xxhash64("link", "shard"), "shard"))["shard"].alias("wish"))
    moving = scratch.save(wish.where((F.col("size") > 1) & (F.col("size") <= largest)), "wishes")
    moved, rest = propagate(moving, room, scratch, rounds)
    late, late_parts, room = _plan(rest, room)
    leftover = groups.where(F.col("size") > largest).unionByName(rest) if late or late_parts else groups.where(F.col("size") > largest)

    # shard -1: the group is cut
    whole, parts = whole + late, parts + late_parts
    cut = sorted({(size, number, number + 1, -1) for size, number, *_ in parts})
    plan = spark.createDataFrame(whole + cut, "size long, first long, end long, shard int")
    numbered = number_rows(leftover, "size", F.pmod(F.xxhash64("id"), F.lit(10_000)), "number")
    target = numbered.join(F.broadcast(plan), "size").filter("number >= first and number < end").select(F.col("id").alias("link"), "size", "number", "shard")
    if moved is not None:
        target = target.unionByName(moved.select(F.col("id").alias("link"), "size", F.lit(0).cast("long").alias("number"), "shard"))
    target = scratch.save(target, "target")
    state = scratch.save(join_groups(rows.select("id", "link"), target, ["link"], "size", total, "left"), "state")

    slices = spark.createDataFrame(parts, "size long, number long, first long, end long, part_shard int")
    pieces = number_rows(state.filter("shard = -1"), "link", F.pmod(F.xxhash64("id"), F.lit(10_000)), "place")
    pieces = pieces.join(F.broadcast(slices), ["size", "number"]).filter("place >= first and place < end")
    linked = state.filter("shard >= 0").select("id", "link", "shard").unionAll(pieces.select("id", "link", "part_shard"))
    # A group's rows take 16 runs, so that a large one isn't numbered by one task.
    order = F.pmod(F.xxhash64("link"), F.lit(625)) * 16 + F.pmod(F.xxhash64("id"), F.lit(16))
    linked = number_rows(linked, "shard", order, "slot")

    single = number_rows(state.filter("shard is null").select("id", F.lit(0).alias("all")), "all", F.pmod(F.xxhash64("id"), F.lit(10_000)), "number")
    shard, slot, at = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s, free in enumerate(room):
        inside = (F.col("number") >= at) & (F.col("number") < at + free)
        shard = F.when(inside, F.lit(s)).otherwise(shard)
        slot = F.when(inside, F.col("number") - at + quota[s] - free).otherwise(slot)
        at += free
    result = linked.select("id", "shard", "slot").unionAll(single.select("id", shard.alias("shard"), slot.alias("slot")))
    return rows.join(result, "id").select("row.*", "shard", "slot")
