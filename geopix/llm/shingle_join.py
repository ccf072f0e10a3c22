"""Documents whose sets of word shingles nearly agree: an exact Jaccard self-join.

The join is a grouped prefix join.  Documents with equal sets are one class
from the start.  To find who can be similar, every set is cut by hash range into
as many parts as the similarity allows differing shingles, and some more.  Two similar
sets then agree in so many whole parts that, with parts in one common order, their
first few (their prefixes) have one in common.  A part holds several
shingles, so a phrase or passage which many documents quote rarely brings them
together.

Classes that share a prefix part, directly or through others, form a candidate
cluster, and only their whole sets are sent to meet in a task.  There, classes with
equal prefix and size form one group, prefixes are indexed by group, pairs of
groups are filtered by size, and only then are the members of the remaining
groups verified on their whole sets.  A pair that earlier links already connect
needs no check, so a large group of near copies costs about one check per
member, not one per pair.

A cluster too large for one task is cut by size class and dealt into blocks.  A few
representatives visit every block, which connects most members across blocks.
Only what is then still outside the largest component visits the other blocks.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopix.llm.components import connected_components
from geopix.llm.words import BLANK_SEPARATED, hash_words, mix, row_slices, text_bytes
from geopix.operators.sizing import broadcast_if_small
from geopix.session import materialize

_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63, 0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

#: Prefix parts that a task compares with each other before it sends them on.
HELD_PARTS = 1 << 20

#: Bytes of a prefix part and of a node that are sent to meet others.  Should two ever agree
#: in these by chance, their sets are compared once more than needed.
PART_BYTES, NODE_BYTES = 5, 6
NODE_MASK = (1 << 8 * NODE_BYTES) - 1

#: Shingles of all sets for each bucket in which prefix parts meet.
SHINGLES_PER_BUCKET = 1 << 20

#: Members of each part of a large cluster that visit all of its blocks.
REPRESENTATIVES = 16

#: Shingles of other sets that one set is compared with at a time.
VERIFIED_AT_ONCE = 1 << 18


def shingle_sets(column, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow column.

    A shingle is ``width`` (at most 8) successive words.  A text with fewer
    words has its whole word sequence as its only shingle; one without words none.
    """
    for part in row_slices(column):
        yield from _slice_sets(part, width)


def _slice_sets(column, width: int) -> Iterator[np.ndarray]:
    words, rows = hash_words(*text_bytes(column), BLANK_SEPARATED)
    sums = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        sums += words[k : k + len(sums)] * _STEPS[k]
    shingles = mix(sums)
    for begin, end in zip(rows[:-1], rows[1:]):
        if end - begin >= width:
            yield np.unique(shingles[begin : end - width + 1])
        elif end > begin:
            n = end - begin
            yield mix(np.array([(words[begin:end] * _STEPS[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


class SizeClasses:
    """Set sizes cut into classes so that similar sets lie in the same class or in neighbours."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lowest = [1]

    def of(self, size: int) -> int:
        while self.lowest[-1] <= size:
            self.lowest.append(max(self.lowest[-1] * 3 // 2, self.lowest[-1] * 100 // self.percent + 1))
        return bisect.bisect_right(self.lowest, size) - 1

    def range_of(self, size: int) -> tuple[int, int]:
        """The class of a set and that of the largest set similar to it."""
        return self.of(size), self.of(size * 100 // self.percent)

    def largest(self, size_class: int) -> int:
        while len(self.lowest) < size_class + 2:
            self.of(self.lowest[-1])
        return self.lowest[size_class + 1] - 1


def most_differing(total_size: int, percent: int) -> int:
    """How many shingles at most are in only one of two similar sets with ``total_size`` shingles together."""
    return total_size * (100 - percent) // (100 + percent)


def prefix_parts(shingles: np.ndarray, classes: SizeClasses) -> np.ndarray:
    """Hashes of the first parts of a set; different sets that are similar share at least one.

    Parts with many shingles come first.  A set has a prefix for its own size class
    and, if larger sets of the next class can be similar, one for that.
    """
    size, percent, found = len(shingles), classes.percent, [np.empty(0, np.uint64)]
    own, last = classes.range_of(size)
    hashes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ _STEPS[2]), dtype=np.uint64)])
    for size_class in range(own, last + 1):
        largest = classes.largest(size_class)
        differing = most_differing(size + min(size * 100 // percent, largest), percent)
        if differing == 0:
            continue
        parts = most_differing(2 * largest, percent) * 5 // 4 + 3
        numbers = np.arange(parts + 1, dtype=np.uint64)
        bounds = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), numbers)
        place = numbers[:-1] * _STEPS[3] + np.array([size_class], np.uint64) * _STEPS[4]
        content = mix(hashes[bounds[1:]] - hashes[bounds[:-1]] + place)
        found.append(content[np.lexsort((content, -np.diff(bounds)))[: differing + 1]])
    return np.concatenate(found)


def prefix_length(size, percent: int):
    """How many shingles of a set, in any common order, hold one of each set similar to it."""
    return size - -(-size * percent // 100) + 1


def set_identity(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that equal sets share."""
    return tuple(int(mix(shingles ^ s).sum(dtype=np.uint64).astype(np.int64)) for s in _STEPS[:2])


def _identify(width: int, percent: int):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            sets = shingle_sets(batch.column("text"), width)
            found = [(len(s), *classes.range_of(len(s)), *set_identity(s)) for s in sets]
            numbers = [pa.array([f[k] for f in found], pa.int64()) for k in range(5)]
            names = ["doc_id", "n_shingles", "size_class", "last_class", "set_a", "set_b"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers], names=names)

    return identify


def _packed(numbers: np.ndarray, width: int) -> np.ndarray:
    """One row for each number, of its ``width`` lowest bytes."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _unpacked(contents: Iterable[bytes], width: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(contents), np.uint8).reshape(-1, width)
    return np.pad(packed, ((0, 0), (0, 8 - width))).view("<u8").ravel()


def _links_by_part(parts: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different parts, the first node that has each, and the pairs of other nodes with that first one."""
    part, first, number = np.unique(parts, return_index=True, return_inverse=True)
    other = nodes[first][number]
    return part, nodes[first], np.unique(np.stack([nodes, other])[:, nodes != other], axis=1)


def _meetings(nodes: list[int], prefixes: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Packed by bucket, each different prefix part with the first node that has it; nodes that met here share a part of their own."""
    part, first, met = _links_by_part(np.concatenate(prefixes), np.repeat(np.array(nodes, np.uint64), [len(p) for p in prefixes]))
    own = mix(met[0] * _STEPS[5] + met[1] * _STEPS[6])
    part, node = np.concatenate([part, own, own]), np.concatenate([first, met[0], met[1]])
    bucket = part % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    packed = [_packed(part[order] >> np.uint64(64 - 8 * PART_BYTES), PART_BYTES), _packed(node[order], NODE_BYTES)]
    contents = [pa.array([x.tobytes() for x in np.split(column, starts[1:])], pa.binary()) for column in packed]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *contents], names=["bucket", "parts", "nodes"])


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    met = _links_by_part(_unpacked(rows["parts"], PART_BYTES), _unpacked(rows["nodes"], NODE_BYTES))[2].astype(np.int64)
    return pd.DataFrame({"a": met[0], "b": met[1]})


def _prefixes(width: int, percent: int, buckets: int):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, classes = set(), SizeClasses(percent)
        nodes, found, held = [], [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), width):
                identity = set_identity(shingles)
                if len(shingles) and identity not in seen:  # exact copies need no prefix of their own
                    seen.add(identity)
                    nodes.append(identity[0] & NODE_MASK)
                    found.append(prefix_parts(shingles, classes))
                    held += len(found[-1])
                if held >= HELD_PARTS:
                    yield _meetings(nodes, found, buckets)
                    nodes, found, held = [], [], 0
        if held:
            yield _meetings(nodes, found, buckets)

    return prefixes


def _member_sets(width: int):
    def member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())
            sets = list(shingle_sets(batch.column("text"), width))
            # A doc_id may stand for several texts; only the one that was asked for counts.
            keep = [set_identity(s) == w for s, w in zip(sets, wanted)]
            table = batch.select(["node", "places"]).filter(pa.array(keep, pa.bool_()))
            content = pa.array([s.tobytes() for s, k in zip(sets, keep) if k], pa.binary())
            yield pa.RecordBatch.from_arrays([*table.columns, content], names=["node", "places", "content"])

    return member_sets


def prefix_join(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that links connect it with.

    Two sets are linked when ``100 * |intersection| >= percent * |union|``.
    """
    n = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(n)])
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    codes = np.concatenate([rank[np.searchsorted(values, s)] for s in sets])
    unshared = np.count_nonzero(counts == 1)  # codes below this one stand in a single set

    groups: dict[tuple[int, bytes], int] = {}
    members: list[list[int]] = []
    prefixes: list[np.ndarray] = []
    for i in np.argsort(n, kind="stable"):
        ordered = np.sort(codes[starts[i] : starts[i + 1]])
        prefix = ordered[: prefix_length(n[i], percent)]
        group = groups.setdefault((int(n[i]), prefix.tobytes()), len(members))
        if group == len(members):
            members.append([])
            prefixes.append(prefix)
        members[group].append(int(i))

    root = np.arange(len(sets))
    marked = np.zeros(len(counts), bool)
    index: dict[int, list[int]] = {}

    def verify(i: int, others: np.ndarray) -> None:
        pieces = np.cumsum(n[others]) // VERIFIED_AT_ONCE
        for piece in np.split(others, np.flatnonzero(np.diff(pieces)) + 1):
            verify_piece(i, piece)

    def verify_piece(i: int, others: np.ndarray) -> None:
        others = others[root[others] != root[i]]
        if not len(others):
            return
        lengths = n[others]
        ends = np.cumsum(lengths)
        flat = np.arange(ends[-1]) + np.repeat(starts[others] - ends + lengths, lengths)
        marked[codes[starts[i] : starts[i + 1]]] = True
        common = np.add.reduceat(marked[codes[flat]].astype(np.int64), ends - lengths)
        marked[codes[starts[i] : starts[i + 1]]] = False
        linked = others[100 * common >= percent * (n[i] + lengths - common)]
        if len(linked):
            joined = np.append(root[linked], root[i])
            root[np.isin(root, joined)] = joined.min()

    for group, prefix in enumerate(prefixes):  # from small sets to large ones
        size = n[members[group][0]]
        near: set[int] = set()
        for token in prefix[prefix >= unshared].tolist():
            entries = index.setdefault(token, [])
            near.update(entries)
            entries.append(group)
        near = {g for g in near if 100 * n[members[g][0]] >= percent * size}
        others = np.array([i for g in near for i in members[g]], np.int64)
        for place, i in enumerate(members[group]):
            verify(i, np.append(others, np.array(members[group][:place], np.int64)))
    return root


def _join_block(percent: int):
    def join_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        root = prefix_join([np.frombuffer(x, np.uint64) for x in rows["content"]], percent)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes, "b": nodes[root]})

    return join_block


def _in_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Each member with the parts of its cluster where it meets others, its block there and the part's number of blocks.

    A cluster of one block is a single part.  A larger one has a part for each size class.
    """
    members = materialize(members, "shingle-members")
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("cluster_size"))
    parts = F.when(F.col("cluster_size") <= block_shingles, F.array(F.lit(-1).cast("long"))).otherwise(
        F.sequence("size_class", "last_class")
    )
    placed = members.join(broadcast_if_small(sizes), "cluster").withColumn("part", F.explode(parts))
    blocks = placed.groupBy("cluster", "part").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("long").alias("blocks"))
    placed = placed.join(broadcast_if_small(blocks), ["cluster", "part"])
    return materialize(placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))), "shingle-blocks")


def _all(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _first_visits(members: DataFrame) -> DataFrame:
    """Every member in its own block, and the representatives of a part in all of them."""
    draw = F.xxhash64("node", F.lit(1))
    chosen = (
        members.where("blocks > 1").groupBy("cluster", "part", F.pmod(draw, F.lit(REPRESENTATIVES)))
        .agg(F.min("node").alias("node")).select("cluster", "part", "node", F.lit(True).alias("chosen"))
    )
    visited = F.when(F.col("chosen"), _all(F.col("blocks"))).otherwise(F.array("block"))
    visits = F.transform(visited, lambda block: F.struct(block.alias("block"), F.lit(0).cast("long").alias("guests")))
    return members.join(broadcast_if_small(chosen), ["cluster", "part", "node"], "left").withColumn("visits", visits)


def _second_visits(members: DataFrame, components: DataFrame, block_shingles: int) -> DataFrame:
    """Members outside the largest component of their part as guests in all of its blocks."""
    members = members.where("blocks > 1").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = members.groupBy("cluster", "part", "component").agg(F.sum("n_shingles").alias("size"))
    parts = sizes.groupBy("cluster", "part").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / block_shingles).cast("long").alias("guest_blocks"),
    )
    guests = F.pmod(F.xxhash64("node", F.lit(2)), F.col("guest_blocks"))
    at_home = F.transform(_all(F.col("guest_blocks")), lambda g: F.struct(F.col("block").alias("block"), g.alias("guests")))
    as_guest = F.transform(_all(F.col("blocks")), lambda b: F.struct(b.alias("block"), guests.alias("guests")))
    visits = F.when(F.col("component") == F.col("largest"), at_home).otherwise(F.array_union(at_home, as_guest))
    return members.join(broadcast_if_small(parts.where("guest_blocks > 0")), ["cluster", "part"]).withColumn("visits", visits)


def _links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all similar members that visit the same block."""
    place = F.struct("cluster", "part", "visits")
    members = materialize(members.groupBy("node", "id", "set_a", "set_b").agg(F.collect_list(place).alias("places")), "shingle-visits")
    found = (
        texts.join(broadcast_if_small(members), F.col("doc_id").eqNullSafe(F.col("id")))
        .select("text", "node", "places", "set_a", "set_b")
        .mapInArrow(_member_sets(width), f"node long, places {members.schema['places'].dataType.simpleString()}, content binary")
        .select("node", "content", F.inline("places")).select("node", "content", "cluster", "part", F.explode("visits").alias("visit"))
        .groupBy("cluster", "part", "visit").applyInPandas(_join_block(percent), "a long, b long")
    )
    return materialize(found.where("a <> b"), "shingle-links")


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = 250_000) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    Words are blank-separated, with A-Z as a-z.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, itself included.  Texts without words and null texts have
    no shingles and no links.  Other columns are ignored.  Repeated rows are
    copies of each other; a null ``doc_id`` never names a group that has another.
    ``block_shingles`` bounds the memory of a task: it holds a block of about that size and as many guests.
    """
    texts = documents.select("doc_id", "text")
    rows = materialize(
        texts.mapInArrow(
            _identify(width, percent), "doc_id long, n_shingles long, size_class long, last_class long, set_a long, set_b long"
        ),
        "shingle-sets",
    )
    key = ["n_shingles", "set_a", "set_b"]
    classes = rows.where("n_shingles > 0").groupBy(*key, "size_class", "last_class").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    buckets = max(64, (rows.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_BUCKET)
    meeting = (
        texts.select("text").mapInArrow(_prefixes(width, percent, buckets), "bucket long, parts binary, nodes binary")
        .groupBy("bucket").applyInPandas(_meet, "a long, b long")
    )
    clusters = connected_components(meeting).select(F.col("node").alias("met"), F.col("component").alias("cluster"))
    candidates = classes.withColumns({"node": F.col("set_a"), "met": F.col("set_a").bitwiseAND(F.lit(NODE_MASK))})
    members = _in_blocks(clusters.join(candidates, "met").drop("met"), block_shingles)
    linked = _links(texts, _first_visits(members), width, percent)
    if not members.where("blocks > 1").isEmpty():
        guests = _second_visits(members, connected_components(linked), block_shingles)
        linked = linked.unionByName(_links(texts, guests, width, percent))
    components = connected_components(linked)
    named = (
        classes.join(components.withColumnRenamed("node", "set_a"), "set_a", "left").where("copies > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "set_a"))
    )
    named = materialize(named, "shingle-classes")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select(*key, "component_id")
    return rows.join(broadcast_if_small(named), key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
