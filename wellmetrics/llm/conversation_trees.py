"""The tree of all conversations' beginnings, built as a compacted trie with fast searches.

A node stands for a sequence of turns with which at least one conversation begins. Each distinct conversation adds one
branch: its turns from the point where it leaves those added before it. Branches are added in batches. A batch finds
where its conversations leave the trie by fat binary search: an edge from depth ``low`` to ``high`` is filed under the
hash of its turns down to its handle, the depth in between that most powers of two divide, so a conversation of n turns
needs about log2(n) look-ups, each a join for the whole batch.

Sequences are compared by 128-bit hashes; everything after the first step works on rows of a few numbers. Conversations of any
length are searched in pieces of ``PIECE`` turns, and edges end where pieces do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellmetrics.llm.components import gathered, sized_for_join
from wellmetrics.sources.storage import saved

#: Turns that one row of a search goes through.
PIECE = 1024
#: Sevenths of the conversations in each batch: every batch but the first at most doubles what it searches.
BATCHES = ((0,), (1, 2), (3, 4, 5, 6))

_ROW_BITS = 33  # monotonically_increasing_id keeps the place in the partition in its low 33 bits
_BEFORE = (Window.unboundedPreceding, -1)


def _root() -> Column:
    """The hash of no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _hash(*columns: Column | str) -> Column:
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def _piece(depth: Column | str) -> Column:
    return F.floor((F.col(depth) - 1) / PIECE).alias("piece")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, code, length)``: each turn's place in its conversation from 1, the hash of its role and text, and the text's
    length.

    The order is by ``turn``, nulls first, then by role and text; repeated rows are turns of their own. A null role or text is an empty
    one, and turns without a ``conv_id`` are left out. Turns are sorted in ranges, so a conversation with a large share
    of all turns spreads over many tasks.
    """
    order = ["conv_id", "turn", F.substring("role", 1, 32), F.substring("text", 1, 32)]
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
    row = F.monotonically_increasing_id()
    coded = ordered.select("conv_id", row.alias("row"), _hash("role", "text").alias("code"), F.length("text").alias("length"))
    coded = saved(coded.withColumn("part", F.shiftright("row", _ROW_BITS)))
    # One row for each conversation and range.
    slices = coded.groupBy("conv_id", "part").agg(F.min("row").alias("start"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(*_BEFORE))
    slices = slices.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    depth = (F.col("row") - F.col("start") + F.col("earlier") + 1).alias("depth")
    return coded.join(slices, ["conv_id", "part"]).select("conv_id", depth, "code", "length")


def beginnings(numbered: DataFrame) -> DataFrame:
    """``(conv_id, depth, piece, key, length, total)``: for every turn the hash of the conversation down to it, and the length of all
    texts down to it."""
    placed = _hash("depth", "code.a", "code.b")
    turns = numbered.select("conv_id", "depth", _piece("depth"), placed.alias("at"), F.col("length").cast("long").alias("length"))
    inside = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    mixed = {n: F.expr(f"bit_xor(at.{n})") for n in ("a", "b")}
    pieces = turns.groupBy("conv_id", "piece").agg(*[c.alias(n) for n, c in mixed.items()], F.sum("length").alias("total"))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(*_BEFORE)
    earlier = pieces.select(
        "conv_id", "piece", *[F.expr(f"bit_xor({n})").over(before).alias(f"{n}0") for n in "ab"], F.sum("total").over(before).alias("total0")
    ).where("piece > 0")
    running = turns.select("*", *[c.over(inside).alias(n) for n, c in mixed.items()], F.sum("length").over(inside).alias("total"))
    joined = running.join(earlier, ["conv_id", "piece"], "left").fillna(0, ["a0", "b0", "total0"])
    key = F.struct(*[F.col(n).bitwiseXOR(F.col(f"{n}0")).alias(n) for n in "ab"]).alias("key")
    return joined.select("conv_id", "depth", "piece", key, "length", (F.col("total") + F.col("total0")).alias("total"))


def fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    highest_change = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), highest_change))


def trie_edges(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """The compacted trie's edges: ``(low, high, keys, branch, first, handle, last)``, depths counted from the start of the piece.

    Edges end where a branch forks, where a conversation ends and where a piece does.
    """
    own = nodes.groupBy("branch", "piece").agg(F.array_sort(F.collect_list(F.struct("depth", "key"))).alias("own"))
    forks = branches.select(F.col("parent").alias("branch"), F.col("at").alias("depth"))
    cuts = forks.unionByName(branches.select("branch", "depth")).where("depth > 0").distinct()
    cuts = cuts.groupBy("branch", _piece("depth")).agg(F.collect_set("depth").alias("cuts"))
    last = F.array(F.element_at("own", -1)["depth"])
    cuts = own.join(cuts, ["branch", "piece"], "left").withColumn(
        "cuts", F.array_sort(F.array_union(F.coalesce("cuts", F.array().cast("array<long>")), last))
    )
    cuts = cuts.withColumn("start", F.element_at("own", 1)["depth"] - 1)
    # A conversation that is the beginning of another branch has its end there, not among its own turns.
    cuts = cuts.withColumn("cuts", F.filter("cuts", lambda c: (c > F.col("start")) & (c <= last[0])))
    edges = cuts.select("*", F.posexplode("cuts").alias("place", "high"))
    edges = edges.withColumn("low", F.when(F.col("place") == 0, F.col("start")).otherwise(F.get("cuts", F.col("place") - 1)))
    part = F.slice("own", (F.col("low") - F.col("start") + 1).cast("int"), (F.col("high") - F.col("low")).cast("int"))
    shift = F.col("piece") * PIECE
    edges = edges.select(
        "branch", F.transform(part, lambda t: t["key"]).alias("keys"), (F.col("low") - shift).alias("low"), (F.col("high") - shift).alias("high")
    )
    handle = F.get("keys", (fattest(F.col("low"), F.col("high")) - F.col("low") - 1).cast("int"))
    return edges.select("*", F.get("keys", F.lit(0)).alias("first"), handle.alias("handle"), F.element_at("keys", -1).alias("last"))


def find_exits(beginnings: DataFrame, edges: DataFrame) -> DataFrame:
    """``(branch, piece, matched, exit)``: the depth down to which the trie holds each piece of the conversations, and the branch that
    holds it there (null if it holds nothing of the piece)."""
    pieces = beginnings.groupBy("branch", "piece").agg(F.array_sort(F.collect_list(F.struct("depth", "key"))).alias("turns"))
    pieces = saved(pieces.select("branch", "piece", F.transform("turns", lambda t: t["key"]).alias("keys")))
    longest = pieces.agg(F.max(F.size("keys"))).first()[0] or 0
    size = F.size("keys").cast("long")
    state = pieces.select("*", F.lit(0).cast("long").alias("from"), size.alias("to"), F.lit(None).cast("struct<a:long,b:long>").alias("exit"))
    edges = saved(edges)
    handles = sized_for_join(edges.select(*[F.col(c).alias(f"edge_{c}") for c in ("handle", "last", "low", "high", "branch")]))
    lower, upper = F.col("from"), F.col("to")
    for _ in range(longest.bit_length()):
        probe = fattest(lower, upper)
        searching = lower < upper
        # Finished pieces look for a hash of their own, which no edge has, so that they do not meet in one task.
        key = F.when(searching, F.get("keys", (probe - 1).cast("int"))).otherwise(_hash("branch.a", "branch.b", "piece"))
        found = state.withColumn("probe", key).join(handles, F.col("probe") == F.col("edge_handle"), "left")
        hit = F.col("edge_handle").isNotNull()
        whole = hit & F.get("keys", (F.col("edge_high") - 1).cast("int")).eqNullSafe(F.col("edge_last"))
        state = found.select(
            "branch",
            "piece",
            "keys",
            F.when(whole, F.col("edge_high")).when(hit, F.col("edge_low")).otherwise(lower).alias("from"),
            F.when(whole, upper).when(hit, F.col("edge_low")).when(searching, probe - 1).otherwise(upper).alias("to"),
            F.when(whole, F.col("edge_branch")).otherwise(F.col("exit")).alias("exit"),
        )
    firsts = sized_for_join(edges.select(F.col("first"), F.col("keys").alias("edge_keys"), F.col("branch").alias("edge_branch")))
    following = F.coalesce(F.get("keys", lower.cast("int")), _hash("branch.a", "branch.b", "piece"))
    state = state.withColumn("following", following).join(firsts, F.col("following") == F.col("first"), "left")
    rest = F.slice("keys", (lower + 1).cast("int"), F.size("edge_keys"))
    equal = F.filter(F.zip_with(rest, "edge_keys", lambda x, y: x == y), lambda same: same)
    inside = F.when(F.col("first").isNotNull(), F.size(equal)).otherwise(0)
    matched = (F.col("piece") * PIECE + lower + inside).alias("matched")
    return state.select("branch", "piece", matched, F.coalesce("edge_branch", "exit").alias("exit"))


def add_batch(paths: DataFrame, nodes: DataFrame | None, branches: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(key, branch, depth, piece, length, total)`` and branches ``(branch, parent, at, depth)`` that the conversations
    ``paths`` add to a trie; ``branch`` is the hash of the whole conversation.

    Conversations of the batch that share turns new to the trie would overlap; the one with the smallest hash gets them, and the
    others fork from it. A conversation that adds nothing is a branch that ends where it begins.
    """
    ends = paths.groupBy("branch").agg(F.max("depth").alias("depth"))
    if nodes is None:
        new, ends = paths, ends.withColumn("exit", F.lit(None).cast("struct<a:long,b:long>"))
    else:
        exits = saved(find_exits(paths, trie_edges(nodes, branches)))
        new = paths.join(exits.select("branch", "piece", "matched"), ["branch", "piece"]).where("depth > matched")
        deepest = exits.where("exit is not null").groupBy("branch").agg(F.max(F.struct("matched", "exit"))["exit"].alias("exit"))
        ends = ends.join(deepest, "branch", "left")
    same = [F.max(c).alias(c) for c in ("depth", "piece", "length", "total")]
    added = gathered(new.groupBy("key").agg(F.min("branch").alias("branch"), *same))
    starts = added.groupBy("branch").agg((F.min("depth") - 1).alias("at"))
    placed = ends.join(starts, "branch", "left").withColumn("at", F.coalesce("at", "depth"))
    forks = paths.select("branch", F.col("depth").alias("at"), "key")
    owners = sized_for_join(added.select("key", F.col("branch").alias("owner")))
    placed = placed.join(forks, ["branch", "at"], "left").join(owners, "key", "left")
    parent = F.when(F.col("at") == 0, _root()).otherwise(F.coalesce("owner", "exit")).alias("parent")
    return added, gathered(placed.select("branch", parent, "at", "depth"))


_SUMS = ("n_convs", "weight", "n_leaves", "texts")


def _merged() -> list[Column]:
    return [F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]]


def arrivals(values: DataFrame, branches: DataFrame) -> DataFrame:
    """What each node ``(branch, depth)`` gets from its own branch's end and from all branches above it.

    Values move from branch to parent until they reach the root. A branch belongs to the smallest hash, so a path crosses few
    branches however long it is: about the logarithm of their number.
    """
    links = sized_for_join(branches.where("parent is not null").select("branch", "parent", "at"))
    ends = values.join(branches.where("depth > at").select("branch", "depth"), "branch").withColumn("texts", F.lit(0).cast("long"))
    found, moving = [ends.select("branch", "depth", "conv_id", *_SUMS)], values
    while True:
        step = moving.join(links, "branch").groupBy("parent", "at").agg(*_merged())
        step = gathered(step.select(F.col("parent").alias("branch"), F.col("at").alias("depth"), "conv_id", *_SUMS))
        if step.isEmpty():
            return reduce(DataFrame.unionByName, found).groupBy("branch", "depth").agg(*_merged())
        found.append(step)
        moving = step.groupBy("branch").agg(*_merged())


def member_digests(ends: DataFrame) -> DataFrame:
    """``(key, ends_sha256)``: the SHA-256 hash of the ids of all conversations that end at a node, in rising order, joined by commas.

    Such a hash has to read its ids one after the other; they stream through one task, which keeps none of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, conv_id in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (a, b) == current:
                    state.update(b",%d" % conv_id)
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(b"%d" % conv_id)
            yield _digests(done)
        yield _digests([(*current, state.hexdigest())] if current else [])

    ordered = ends.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    found = ordered.mapInArrow(digest, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("key"), "ends_sha256")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(("a", "b", "ends_sha256"), (pa.int64(), pa.int64(), pa.string()), range(3), strict=True)
    return pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], kind) for name, kind, i in columns})


def conversation_tree(numbered: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included, from the turns of ``numbered_turns``.

    ``conversations`` may name more ids in ``conv_id``, of conversations without turns; repeated ids count once. Returns ``conv_id``
    (the smallest id of a conversation that begins so), ``depth`` (its turns), ``parent_conv_id`` (the same for one turn less; null at
    depth 0), ``n_convs`` (conversations that begin so), ``n_children`` (ways to go on), ``n_leaves`` (beginnings from here on that nothing
    continues), ``saved_tokens`` (characters that need not be processed again if each beginning from here on is processed once) and
    ``ends_sha256`` (the hash of the sorted ids of conversations that end here). Without conversations the result is empty.
    """
    turns = gathered(beginnings(numbered))
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "total")).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        ends = ends.unionByName(silent.select("conv_id", zero.alias("depth"), _root().alias("key"), zero.alias("total")))
    ends = gathered(ends)
    distinct = gathered(ends.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("total").alias("total")))

    first = sized_for_join(distinct.where(F.col("key") != _root()).select("conv_id", F.col("key").alias("branch")))
    paths = turns.join(first, "conv_id").drop("conv_id")
    nodes = branches = None
    for shares in BATCHES:
        batch = paths.where(F.pmod("branch.a", F.lit(7)).isin(*shares))
        more_nodes, more_branches = add_batch(batch, nodes, branches)
        nodes = more_nodes if nodes is None else nodes.unionByName(more_nodes)
        branches = more_branches if branches is None else branches.unionByName(more_branches)
    return _expanded(ends, distinct, nodes, branches)


def _expanded(ends: DataFrame, distinct: DataFrame, nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """Every node of the trie, those inside its edges included, with what its subtree holds."""
    spark = ends.sparkSession
    zero, nothing = F.lit(0).cast("long"), F.lit(None).cast("struct<a:long,b:long>")
    root = spark.range(1).select(_root().alias("branch"), zero.alias("depth"))
    branches = branches.unionByName(root.select("branch", nothing.alias("parent"), (zero - 1).alias("at"), "depth"))
    nodes = nodes.unionByName(
        root.select(F.col("branch").alias("key"), "branch", "depth", _piece("depth"), zero.alias("length"), zero.alias("total"))
    )
    forks = branches.where("depth > at and parent is not null").groupBy("parent", "at").agg(F.count("*").alias("forks"))
    forks = gathered(forks.select(F.col("parent").alias("branch"), F.col("at").alias("depth"), "forks"))

    own = nodes.groupBy("branch").agg(F.sum("length").alias("texts"))
    values = branches.join(forks, ["branch", "depth"], "left").join(own, "branch", "left")
    values = values.join(distinct.withColumnRenamed("key", "branch"), "branch", "left").select(
        "branch",
        "conv_id",
        F.coalesce("n_convs", zero).alias("n_convs"),
        F.coalesce(F.col("n_convs") * F.col("total"), zero).alias("weight"),
        ((F.col("depth") > F.col("at")) & F.col("forks").isNull()).cast("long").alias("n_leaves"),
        F.coalesce("texts", zero).alias("texts"),
    )
    found = arrivals(gathered(values), branches)

    # From each node's share to sums over the rest of its branch: inside the piece, then over later pieces.
    rows = nodes.join(found, ["branch", "depth"], "left").fillna(0, list(_SUMS)).withColumn("texts", F.col("texts") + F.col("length"))
    later = Window.partitionBy("branch").orderBy(F.desc("piece")).rowsBetween(*_BEFORE)
    onward = Window.partitionBy("branch", "piece").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    pieces = rows.groupBy("branch", "piece").agg(*_merged())
    pieces = pieces.select("branch", "piece", F.min("conv_id").over(later).alias("conv_id0"), *[F.sum(c).over(later).alias(f"{c}0") for c in _SUMS])
    rows = rows.select(
        "key", "branch", "depth", "piece", "length", F.col("total"), F.min("conv_id").over(onward).alias("conv_id"), *[F.sum(c).over(onward).alias(c) for c in _SUMS]
    )
    rows = rows.join(pieces.where("n_convs0 is not null"), ["branch", "piece"], "left").fillna(0, [f"{c}0" for c in _SUMS])
    rows = rows.select(
        "key", "branch", "depth", "length", "total", F.least("conv_id", "conv_id0").alias("conv_id"), *[(F.col(c) + F.col(f"{c}0")).alias(c) for c in _SUMS]
    )
    rows = gathered(rows.where("n_convs > 0"))

    # A node's parent is the node before it on its branch or, for the first one, the node that the branch forks from.
    inner = rows.select("branch", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    points = sized_for_join(rows.select(F.col("branch").alias("parent"), F.col("depth").alias("at"), F.col("conv_id").alias("parent_conv_id")))
    outer = branches.where("depth > at").join(points, ["parent", "at"]).select("branch", (F.col("at") + 1).alias("depth"), "parent_conv_id")
    rows = rows.join(inner.unionByName(outer), ["branch", "depth"], "left").join(forks, ["branch", "depth"], "left")
    rows = rows.join(branches.select("branch", F.col("depth").alias("end")), "branch").join(member_digests(ends), "key", "left")
    goes_on = (F.col("depth") < F.col("end")).cast("long")
    return rows.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        (F.coalesce("forks", zero) + goes_on).alias("n_children"),
        "n_leaves",
        (F.col("weight") - F.col("n_convs") * (F.col("total") - F.col("length")) - F.col("texts")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
