"""The trie of conversation prefixes: which openings conversations share and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening stand
together.  Each range of them (a shard) is written down as balanced parentheses,
one pair per distinct prefix.  A pair encloses its subtree, so every total over a
subtree is a difference of two cumulative sums.  Prefixes that reach over the
border of a shard, its spines, are then added up.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep

TURN_BYTES = 16
BLOCK = 32
NODES = (
    "shard int, shared string, above string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved bigint, ends string"
)


class Parentheses:
    """Balanced parentheses with the least excess of each block, block of blocks and so on.

    The excess at a place is the number of pairs open after it.
    """

    def __init__(self, opens: np.ndarray):
        self._excess = np.cumsum(np.where(opens, 1, -1))
        self._least, level = [], self._excess
        while not self._least or len(self._least[-1]) > 1:
            rows = np.full((len(level) // BLOCK + 1, BLOCK), np.iinfo(np.int64).max)
            rows.ravel()[: len(level)] = level
            self._least.append(rows)
            level = rows.min(axis=1)

    def closing(self, opening: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each of these opening ones."""
        parts = [self._closing(opening[i : i + (1 << 16)]) for i in range(0, len(opening), 1 << 16)]
        return np.concatenate(parts) if parts else opening

    def _closing(self, opening: np.ndarray) -> np.ndarray:
        target, at = self._excess[opening] - 1, opening + 1
        found, height = np.full(len(at), -1), np.zeros(len(at), np.int64)
        for level, least in enumerate(self._least):
            left = np.flatnonzero(found < 0)
            block, inside = np.divmod(at[left], BLOCK)
            fits = (least[block] <= target[left, None]) & (np.arange(BLOCK) >= inside[:, None])
            hit = fits.any(axis=1)
            found[left[hit]] = block[hit] * BLOCK + fits[hit].argmax(axis=1)
            height[left[hit]] = level
            at[left[~hit]] = block[~hit] + 1
            if hit.all():
                break
        for level in range(int(height.max(initial=0)), 0, -1):
            down = np.flatnonzero(height >= level)
            fits = self._least[level - 1][found[down]] <= target[down, None]
            found[down] = found[down] * BLOCK + fits.argmax(axis=1)
        return found


def common_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before it."""
    common = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differ = (turns[starts[1:][pair] + step] != turns[starts[:-1][pair] + step]).any(axis=1)
    np.minimum.at(common, pair[differ], step[differ])
    return common


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The prefixes of one shard's paths.

    Rows whose ``side`` is not 0 are the last path of the shard before and the
    first of the one after.  A prefix shared with them gets a name in ``shared``,
    and its numbers cover this shard's part only: all but ``conv_id`` add up.
    """
    shard = shard.take(pc.sort_indices(shard, [("path", "ascending")])).combine_chunks()
    paths = shard["path"].combine_chunks() if shard.num_rows else pa.array([], pa.binary())
    raw = np.frombuffer(b"".join(paths.to_pylist()), ">u8").reshape(-1, 2)
    sizes = pc.binary_length(paths).to_numpy(zero_copy_only=False).astype(np.int64) // TURN_BYTES
    starts = np.cumsum(sizes) - sizes
    own = shard["side"].to_numpy() == 0
    common = common_turns(raw, starts, sizes)
    before = int(common[0]) if not own[0] else -1
    after = int(common[-1]) if not own[-1] else -1
    starts, sizes = starts[own], sizes[own]
    common = np.concatenate([[-1], common[own[1:] & own[:-1]]])
    ids, members = (shard[name].to_numpy()[own] for name in ("conv_id", "n_convs"))

    opened, closed = sizes - common, np.append(sizes[:-1] - common[1:], sizes[-1] + 1)
    opens = np.repeat(np.tile([True, False], len(sizes)), np.stack([opened, closed], axis=1).ravel())
    opening = np.flatnonzero(opens)
    node, last = np.arange(len(opening)), np.cumsum(opened) - 1
    path = np.repeat(np.arange(len(sizes)), opened)
    depth = common[path] + 1 + node - (last - opened + 1)[path]
    closing = Parentheses(opens).closing(opening)
    end = node + (closing - opening + 1) // 2

    left, right = (path == 0) & (depth <= before), (end == len(node)) & (depth <= after)
    leaf = opens & ~np.append(opens[1:], True)
    leaf[opening[-1]] &= after < sizes[-1]
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    length = np.where(depth > 0, raw[np.minimum(starts[path] + depth - 1, len(raw) - 1), 1] & 0xFFFFFFFF, 0) if len(raw) else 0
    weight = np.zeros(len(node) + 1, np.int64)
    weight[last + 1] = members
    weight = np.cumsum(weight)
    n_convs = weight[end] - weight[node]
    saved = np.concatenate([[0], np.cumsum((n_convs - ~left) * length)]).astype(np.int64)
    by_depth = np.lexsort((node, depth))
    ranked = (depth * len(node) + node)[by_depth]
    parent = by_depth[np.maximum(np.searchsorted(ranked, (depth - 1) * len(node) + node) - 1, 0)]
    children = np.bincount(parent[~left & (depth > 0)], minlength=len(node))
    ranges = np.stack([path, np.searchsorted(last, end)], axis=1).ravel()
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), ranges)[::2]

    names = np.full(len(node), None, object)
    for spine, at in ((left, 0), (right, -1)):
        name, first = md5(), int(starts[at])
        for i in np.flatnonzero(spine):
            if depth[i]:
                name.update(raw[first + depth[i] - 1].tobytes())
            names[i] = name.hexdigest()
    ends = np.full(len(node), None, object)
    ends[last] = np.array(shard["ends"].to_pylist(), object)[own]
    top = depth == 0
    columns = {
        "shard": np.full(len(node), shard["shard"][0].as_py(), np.int32),
        "shared": names,
        "above": np.where(top, None, names[parent]),
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=top),
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": leaves[closing] - leaves[opening],
        "saved": saved[end] - saved[node],
        "ends": ends,
    }
    texts = ("shared", "above", "ends")
    return pa.table({k: pa.array(v, pa.string()) if k in texts else pa.array(v) for k, v in columns.items()})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, ends``: each conversation's turns as 16 bytes a turn, and a name for the whole.

    The bytes are a hash of role and text, then the text's length in code points,
    so no text moves.  Turns follow in order of ``turn``, NULL first, then by hash.
    ``conversations`` may list further ``conv_id``s, which need not have turns.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    said = F.concat(F.substring(said, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", said.alias("said")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join("turns.said", "")).alias("path")
    return listed.select("conv_id", path).withColumn("ends", F.md5("path"))


def prefix_trie(paths: DataFrame, shard_paths: int = 32768) -> DataFrame:
    """A row for every distinct prefix of the conversations of ``conversation_paths``.

    A prefix is named by its smallest conversation, ``conv_id``, and its number of
    turns, ``depth``; the empty one has depth 0 and no ``parent_conv_id``.  Further
    columns: ``n_convs`` that begin with it, ``n_children``, ``n_leaves`` in its
    subtree, ``saved`` characters when every prefix of its subtree is kept once,
    and ``ends``, the name of the conversations that end here.  Without
    conversations there are no rows.

    Equal conversations are counted before anything is sorted, and a very common
    opening is cut into as many shards as it needs.
    """
    distinct = keep(
        paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("ends").alias("ends")),
        "distinct-conversations",
    )
    ranges = distinct.repartitionByRange(max(1, -(-distinct.count() // shard_paths)), "path")
    sharded = keep(ranges.withColumn("shard", F.spark_partition_id()), "conversation-shards").withColumn("side", F.lit(0))
    borders = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row per shard.
    order = Window.orderBy("shard")
    around = F.array(
        F.struct(F.lag("last").over(order).alias("path"), F.lit(-1).alias("side")),
        F.struct(F.lead("first").over(order).alias("path"), F.lit(1).alias("side")),
    )
    borders = borders.select("shard", around.alias("around")).selectExpr("shard", "inline(around)").where("path IS NOT NULL")
    rows = sharded.unionByName(borders, allowMissingColumns=True).fillna(0, ["conv_id", "n_convs"])
    nodes = keep(rows.groupBy("shard").applyInArrow(shard_nodes, NODES), "prefixes")

    spines = nodes.where("shared IS NOT NULL")
    totals = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]
    place = F.min(F.struct("shard", "above")).alias("place")
    whole = spines.groupBy("shared").agg(
        place, F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *totals, F.max("ends").alias("ends")
    )
    # By shard, so that the many children of a common prefix do not meet in one task.
    parents = spines.select("shard", F.col("shared").alias("above")).distinct()
    parents = parents.join(whole.select(F.col("shared").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    inner = nodes.where("shared IS NULL")
    below = inner.where("above IS NOT NULL").drop("shared", "parent_conv_id")
    below = below.unionByName(whole.select("place.*", *[name for name in below.columns if name not in ("shard", "above")]))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    named = below.join(parents, ["shard", "above"], "left").select(columns)
    return inner.where("above IS NULL").select(columns).unionByName(named)


def ends_digests(paths: DataFrame, together: int = 512) -> DataFrame:
    """``ends, ends_sha256``: the digest of the conversations that end alike, their ids in ascending order.

    Ids are joined in blocks of ``together`` first; a digest then reads its blocks
    one after the other, so equal conversations may be of any number.
    """
    block = F.floor(F.col("conv_id") / together).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = paths.groupBy("ends", block).agg(ids)

    def run(batches):
        from hashlib import sha256

        name = digest = None
        for batch in batches:
            done = []
            for ends, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ends != name:
                    if digest:
                        done.append((name, digest.hexdigest()))
                    name, digest = ends, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["ends", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["ends", "ends_sha256"])

    dealt = blocks.repartition("ends").sortWithinPartitions("ends", "block").select("ends", "ids")
    return dealt.mapInArrow(run, "ends string, ends_sha256 string")


def prefix_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of some conversations, with a digest of the conversations that consist of it alone."""
    paths = keep(conversation_paths(turns, conversations), "conversation-paths")
    found = prefix_trie(paths).join(ends_digests(paths), "ends", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
