"""The prefix trie of conversations: which openings are shared, by whom, and
how much text a cache of them saves.

A node is a distinct sequence of first turns. Equal conversations are one
sequence; sequences are dealt out by an opening that few of them share, so that a
common first turn is spread over many tasks. Each task packs its sequences into
a double array (BASE and CHECK over dense turn ids) and walks them through it.
Nodes below the dealing depth lie whole in one task; the shared nodes above it
are merged over all tasks, and their subtree figures passed up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.arrow import whole_groups
from wxframe.session import checkpoint_root

# Openings with more distinct sequences than this are dealt out at twice the depth.
SEQUENCES = 200
MAX_BROADCAST_ROWS = 200_000
# Conversation ids written into one piece of text before hashing.
PIECE = 50_000
NOBODY = hashlib.sha256(b"").hexdigest()

_STEP = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _after(digest: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Digest of a sequence from that of its start and its last turn's key (n x 2 words)."""
    x = digest * _STEP + turn + np.uint64(1)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _binary(words: np.ndarray) -> pa.Array:
    """16-byte values from rows of two words."""
    data = np.ascontiguousarray(words, np.uint64)
    return pa.Array.from_buffers(pa.binary(16), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def _sequences(rows: DataFrame) -> DataFrame:
    """``rows`` (id, turn, key, chars) as (id, path, keys, chars, marks), one per
    conversation. ``marks`` are the digests of its first 1, 2, 4, ... turns, the
    last two those of all turns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "id"):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            real = batch.column("key").is_valid().to_numpy(zero_copy_only=False)
            sizes = np.add.reduceat(real.astype(np.int64), first)
            keys = np.frombuffer(b"".join(batch.column("key").drop_null().to_pylist()), "<u8").reshape(-1, 2)
            chars = batch.column("chars").drop_null().to_numpy(zero_copy_only=False).astype("<i8")
            starts = np.cumsum(sizes) - sizes
            digest, marks = np.zeros((len(first), 2), np.uint64), [[] for _ in first]
            for depth in range(int(sizes.max()) + 1):
                if depth:
                    longer = np.flatnonzero(sizes >= depth)
                    digest[longer] = _after(digest[longer], keys[starts[longer] + depth - 1])
                if depth & (depth - 1) == 0 and depth:
                    for k in longer:
                        marks[k].append(digest[k].tobytes())
            ends = [d.tobytes() for d in digest]
            for mark, end in zip(marks, ends, strict=True):
                mark.append(end)
            cut = lambda data, width: [data[a * width : (a + n) * width] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first]), pa.array(ends, pa.binary()), pa.array(cut(keys.tobytes(), 16), pa.binary()), pa.array(cut(chars.tobytes(), 8), pa.binary()), pa.array(marks, pa.list_(pa.binary()))],
                names=["id", "path", "keys", "chars", "marks"],
            )

    ordered = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "key")
    return ordered.select("id", "key", "chars").mapInArrow(run, "id long, path binary, keys binary, chars binary, marks array<binary>")


def _members(sequences: DataFrame) -> DataFrame:
    """(path, conv_id, n, ends) per distinct sequence: its smallest conversation,
    how many there are, and the hash of all their ids.

    Ranges of ids become pieces of text side by side; the hash itself has to
    read the pieces of one sequence in turn, but holds one at a time.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            path, ids = batch.column("path").to_pylist(), batch.column("id").to_pylist()
            change = [0, *(k for k in range(1, len(ids)) if path[k] != path[k - 1]), len(ids)]
            cuts = [(s, min(s + PIECE, b)) for a, b in zip(change[:-1], change[1:], strict=True) for s in range(a, b, PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path[a] for a, _ in cuts], pa.binary()), pa.array([ids[a] for a, _ in cuts], pa.int64()), pa.array([b - a for a, b in cuts], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in cuts], pa.string())],
                names=["path", "first", "n", "text"],
            )

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, first, n, digest = None, None, 0, None
        names = ["path", "conv_id", "n", "ends"]
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != path:
                    if path is not None:
                        done.append((path, first, n, digest.hexdigest()))
                    path, first, n, digest = row[0], row[1], 0, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row[3].encode())
                n += row[2]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names=names)
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((path, first, n, digest.hexdigest()), kinds, strict=True)], names=names)

    ranges = sequences.select("path", "id").repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    parts = ranges.mapInArrow(pieces, "path binary, first long, n long, text string")
    return parts.repartition("path").sortWithinPartitions("path", "first").mapInArrow(hashed, "path binary, conv_id long, n long, ends string")


def double_array(parent: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BASE, CHECK and the slot of every node of a trie.

    ``parent`` and ``code`` describe nodes 1, 2, ... (0 is the root), children of
    one node side by side. A node's child by turn id c lies in slot
    BASE[slot] + c, and CHECK there holds the node's own slot.
    """
    n = len(parent)
    slot = np.zeros(n + 1, np.int64)
    check = np.full(2 * n + int(code.max(initial=0)) + 2, -1, np.int64)
    check[0] = 0
    starts = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]]) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, n])
    start_of = {}
    low = 1
    for k in np.argsort(-sizes, kind="stable"):
        if sizes[k] < 2:
            break
        codes = code[starts[k] : starts[k] + sizes[k]]
        while low < len(check) and check[low] >= 0:
            low += 1
        at, tried = low - int(codes.min()), 64
        while True:
            reach = at + tried + int(codes.max()) + 1
            if reach > len(check):
                check = np.r_[check, np.full(max(reach - len(check), len(check)), -1, np.int64)]
            fits = (check[(at + np.arange(tried))[:, None] + codes] < 0).all(1)
            if fits.any():
                break
            at, tried = at + tried, min(2 * tried, 4096)
        start_of[k] = at + int(fits.argmax())
        check[start_of[k] + codes] = n + 1  # taken; its parent's slot follows below
    free = np.flatnonzero(check < 0)
    single = np.flatnonzero(sizes == 1)
    if len(free) < len(single):
        free = np.r_[free, len(check) + np.arange(len(single))]
        check = np.r_[check, np.full(len(single), -1, np.int64)]
    base = np.zeros(len(starts), np.int64)
    base[single] = free[: len(single)] - code[starts[single]]
    for k, b in start_of.items():
        base[k] = b
    slot[1:] = np.repeat(base, sizes) + code
    check[slot[1:]] = slot[parent]
    bases = np.zeros(len(check), np.int64)
    bases[slot[parent[starts]]] = base
    return bases, check, slot


class Trie:
    """Double array over a batch of sequences. ``keys`` holds their turns' keys end to end."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        wide = np.ascontiguousarray(keys).view("V16").reshape(-1)
        _, turn = np.unique(wide, return_inverse=True) if len(wide) else (None, np.zeros(0, np.int64))
        node, parents, turns, made = np.zeros(len(sizes), np.int64), [], [], 1
        for depth in range(int(sizes.max(initial=0))):
            longer = np.flatnonzero(sizes > depth)
            pair = np.stack([node[longer], turn[self.starts[longer] + depth]], axis=1)
            found, which = np.unique(pair, axis=0, return_inverse=True)
            parents.append(found[:, 0])
            turns.append(found[:, 1])
            node[longer] = made + which.reshape(-1)
            made += len(found)
        none = [np.zeros(0, np.int64)]
        parents, turns = np.concatenate(parents or none), np.concatenate(turns or none)
        # Dense ids in order of first use keep the children of a node close together.
        used, first = np.unique(turns, return_index=True)
        dense = np.zeros(int(used.max(initial=-1)) + 1, np.int64)
        dense[used[np.argsort(first)]] = np.arange(len(used))
        self.code = dense[turn]
        self.base, self.check, _ = double_array(parents, dense[turns])

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(depth, sequences that long, their slots), from the root down."""
        at = np.zeros(len(self.sizes), np.int64)
        yield 0, np.arange(len(at)), at.copy()
        for depth in range(1, int(self.sizes.max(initial=0)) + 1):
            longer = np.flatnonzero(self.sizes >= depth)
            to = self.base[at[longer]] + self.code[self.starts[longer] + depth - 1]
            if (self.check[to] != at[longer]).any():
                raise RuntimeError("a sequence left its trie")
            at[longer] = to
            yield depth, longer, to


_NODE = "node binary, above binary, shared boolean, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, chars long, ends string"


def _nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes of the sequences in ``batch``. ``above`` lists the digests of a
    shared node's ancestors; of others only the parent's, and only if it is shared.
    Of a shared node, children, leaves and saved text count what lies below the
    dealing depth."""
    plain = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    joined = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
    keys, chars = joined("keys", "<u8").reshape(-1, 2), joined("chars", "<i8")
    sizes = np.array([len(k) // 16 for k in batch.column("keys").to_pylist()], np.int64)
    trie = Trie(keys, sizes)
    n = len(trie.check)
    people, smallest = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    shared, depths, length, digest = np.zeros(n, bool), np.full(n, -1), np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
    dealt, levels, final = plain("dealt"), [], np.zeros(len(sizes), np.int64)
    for depth, rows, slots in trie.walk():
        levels.append(np.unique(slots))
        np.add.at(people, slots, plain("n")[rows])
        np.minimum.at(smallest, slots, plain("conv_id")[rows])
        shared[slots], depths[slots] = depth < dealt[rows], depth
        if depth:
            turn = trie.starts[rows] + depth - 1
            length[slots], digest[slots] = chars[turn], _after(digest[trie.check[slots]], keys[turn])
        final[rows] = slots
    hashes = np.full(n, None, object)
    hashes[final] = batch.column("ends").to_pylist()

    children, leaves = np.zeros(n, np.int64), np.zeros(n, np.int64)
    saved = np.where(shared, 0, (people - 1) * length)
    for slots in reversed(levels[1:]):
        leaves[slots] += (children[slots] == 0) & ~shared[slots]
        up = trie.check[slots]
        np.add.at(children, up, (~shared[slots]).astype(np.int64))
        np.add.at(leaves, up, np.where(shared[slots], 0, leaves[slots]))
        np.add.at(saved, up, np.where(shared[slots], 0, saved[slots]))
    slots = np.concatenate(levels)
    up = trie.check[slots]
    names, lines = [d.tobytes() for d in digest[slots]], {0: b""}
    above = []
    for k, (slot, parent) in enumerate(zip(slots.tolist(), up.tolist(), strict=True)):
        if shared[slot]:
            if slot:
                lines[slot] = lines[parent] + digest[parent].tobytes()
            above.append(lines[slot])
        else:
            above.append(digest[parent].tobytes() if shared[parent] else None)
    inside = ~shared[slots] & ~shared[up]
    arrays = [
        pa.array(names, pa.binary()), pa.array(above, pa.binary()), pa.array(shared[slots]), pa.array(depths[slots]), pa.array(smallest[slots]),
        pa.array(smallest[up], mask=~inside), pa.array(people[slots]), pa.array(children[slots]), pa.array(leaves[slots]), pa.array(saved[slots]),
        pa.array(length[slots]), pa.array(hashes[slots].tolist(), pa.string()),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in _NODE.split(", ")])


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when it was counted to be small; else Spark shuffles."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def _dealt(sequences: DataFrame, most: int) -> DataFrame:
    """``sequences`` with the opening they are dealt out by and its nominal
    length ``dealt``: the shortest of 1, 2, 4, ... turns that at most ``most`` share."""
    marks = sequences.select(F.posexplode("marks").alias("level", "mark"))
    common = marks.groupBy("level", "mark").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("level", "mark").checkpoint()
    per_level = {r["level"]: r["count"] for r in common.groupBy("level").count().collect()}
    out = sequences.withColumn("at", F.lit(0))
    for level in sorted(per_level):
        hot = common.where(F.col("level") == level).select(F.col("mark").alias("hot"))
        here = F.when(F.col("at") == level, F.get("marks", F.lit(level)))
        out = out.withColumn("here", here).join(_small(hot, per_level[level]), F.col("here") == F.col("hot"), "left")
        out = out.withColumn("at", F.col("at") + F.col("hot").isNotNull().cast("int")).drop("here", "hot")
    return out.withColumn("opening", F.get("marks", F.col("at"))).withColumn("dealt", F.pow(F.lit(2), F.col("at")).cast("long")).drop("marks", "at")


def prefix_nodes(
    turns: DataFrame, others: DataFrame | None = None, most: int = SEQUENCES, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_chars, ends_sha256) per distinct sequence of first turns.

    ``conv_id`` is the smallest conversation that starts so (ids are whole
    numbers), ``n_convs`` their number, ``n_leaves`` the childless nodes from this
    one down, ``saved_chars`` the characters that needn't be read again when every
    shared turn from here down is read once. ``ends_sha256`` hashes the ids of the
    conversations that end here, ascending and joined by commas.

    The root has depth 0. ``others`` holds ids of further conversations that may
    have no turns at all. Turns are ordered by ``turn_col`` (NULL first), ties by a
    digest of role and text; repeated rows are turns of their own. NULL roles and
    texts count as empty, rows with a NULL id are left out, without conversations
    the result is empty, other columns are ignored.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), key.alias("key"), F.length(text).cast("long").alias("chars"))
    if others is not None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "key", "chars")]
        rows = rows.unionByName(others.select(F.col(id_col).cast("long").alias("id"), *nothing))
    conversations = _sequences(rows.where("id is not null")).checkpoint()
    distinct = conversations.select("path", "keys", "chars", "marks").dropDuplicates(["path"])
    sequences = _dealt(distinct.join(_members(conversations), "path").checkpoint(), most)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "opening"):
            yield _nodes(batch)

    nodes = sequences.repartition("opening").sortWithinPartitions("opening").mapInArrow(run, _NODE).checkpoint()
    same = lambda *names: [F.first(c).alias(c) for c in names]
    added = lambda *names: [F.sum(c).alias(c) for c in names]
    upper = nodes.where("shared").groupBy("node").agg(*same("above", "depth", "chars"), F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *added("n_convs", "n_children", "n_leaves", "saved"))
    upper = upper.withColumn("parent", F.when(F.col("depth") > 0, F.expr("substring(above, length(above) - 15, 16)"))).checkpoint()
    size = upper.count()
    inner = upper.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    upper = upper.join(_small(inner, size), "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What a shared node adds to itself and to every node above it.
    lines = F.transform(F.sequence(F.lit(0), F.col("depth")), lambda k: F.when(k == F.col("depth"), F.col("node")).otherwise(F.substring(F.col("above"), (k * 16 + 1).cast("int"), F.lit(16))))
    leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("long")
    given = upper.select(F.explode(lines).alias("node"), leaves.alias("all_leaves"), (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("all_saved"))
    sums = given.groupBy("node").agg(*added("all_leaves", "all_saved"))
    upper = upper.join(_small(sums, size), "node").checkpoint()
    parents = _small(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("of")), size)

    def result(df: DataFrame, parent: Column, n_leaves: str, saved: str) -> DataFrame:
        return df.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", F.col(n_leaves).alias("n_leaves"), F.col(saved).alias("saved_chars"), F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"))

    lower = nodes.where("not shared").withColumnRenamed("above", "parent").join(parents, "parent", "left")
    return result(upper.join(parents, "parent", "left"), F.col("of"), "all_leaves", "all_saved").unionByName(result(lower, F.coalesce("parent_conv_id", "of"), "n_leaves", "saved"))
