"""Exact Jaccard similarity join on word n-grams (shingles).

Two sets are linked when their Jaccard similarity reaches a threshold, so sets
of about equal size may differ in a known number H of shingles. For each band of
sizes, hashing deals the universe of shingles out to segments. With over H
segments, linked sets agree in one of them; with over H / 2, they differ in at
most one shingle of one, so they share that segment or one of its one-deletion
neighbours. A cost model picks the cheaper way for each band. Spare segments
make up for segments too small to tell sets apart.

Sketches first tell which sets look much alike, and these gather around one of them.
Signatures then only have to tell who else joins a gathering, so that what is kept
grows with the sets and not with all that they share. Each gathering is verified
exactly, in blocks of bounded size. Equal sets count as one throughout, and links
become components.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from listsync.llm.components import smallest_reachable
from listsync.llm.staging import attach_groups, staged

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
# Shingles of a passage that many unrelated documents share, for the cost model.
PASSAGE = 40
# Sets and shingles that meet at most in one task of the verification.
BLOCK_SETS, BLOCK_SHINGLES = 1_000, 1_000_000
REMEMBERED = 200_000
# Signatures are looked at so many at a time; one that holds over a COMMON-th of
# them is spread over up to PARTS tasks. The low bits of a signature name the part.
LOOKED_AT, COMMON, PARTS = 1_000_000, 5_000, 1 << 10
PART = np.uint64(PARTS - 1)
# Signatures keep 48 bits, which still tell those of billions of sets apart.
KEPT = ~np.uint64((1 << 16) - 1)
MAP_BITS = 1 << 20
# Sets look alike when most of the 2 ** SKETCH_BITS values of their sketches agree.
# So many sets at most are known to have a gathering when signatures are made.
SKETCH_BITS, KNOWN = 4, 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * ODD[0]
    values = (values ^ (values >> np.uint64(29))) * ODD[1]
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes. Words are
    what ASCII white space separates, A-Z lower-cased; a text with fewer words
    than a shingle has its whole sequence as one."""
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    hashed = np.array([xxh3_64_intdigest(w) for w in split], np.uint64)
    size = min(words, len(hashed))
    joined = np.full(len(hashed) - size + 1, size, np.uint64)
    for i in range(size):
        joined = mix(joined + hashed[i:len(hashed) - size + 1 + i])
    return np.unique(joined)


@dataclass(frozen=True)
class Band:
    """How sets whose smaller one has from ``low`` to ``high`` shingles are
    compared. At most ``spare`` of the segments can be too small to count."""

    number: int
    high: int
    segments: int
    spare: int
    deletions: bool


def plan_bands(sizes: dict[int, int], percent: int) -> list[Band]:
    """The bands for sets of the given sizes (size: number of sets) and a
    similarity of ``percent``. A linked set lies in the same band or the next."""
    found, low = [], 1
    while low <= max(sizes, default=0):
        high = low * 100 // percent
        differ = (100 - percent) * high // percent
        near = sum(n for size, n in sizes.items() if low <= size <= high * 100 // percent)
        options = []
        for deletions in (False, True):
            least, spare = (differ // 2 if deletions else differ) + 1, 0
            while True:
                each = low / (least + spare)
                small = (least + spare) * exp(-each) * (1 + each * deletions)
                if small + 4 * sqrt(small) < spare + 0.5 or spare > least:
                    break
                spare += 1
            strangers = near * min(0.9, PASSAGE / high) ** each
            cost = (least + spare) * (1 + strangers) + low * deletions
            options.append((cost, Band(len(found), high, least + spare, spare, deletions)))
        # Sets that may not differ at all are equal, which needs no signature.
        found.append(min(options, key=lambda x: x[0])[1] if differ else Band(len(found), high, 0, 0, False))
        low = high + 1
    return found


def signatures(items: np.ndarray, band: Band) -> np.ndarray:
    """Hashes of the set's segments in a band, and of their one-deletion
    neighbours where the band asks for them."""
    if not band.segments:
        return np.zeros(0, np.uint64)
    segment = ((items >> np.uint64(20)) % np.uint64(band.segments)).astype(np.int64)
    order = np.argsort(segment)
    segment, weight = segment[order], mix(items[order] + ODD[2])
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    sizes = np.diff(starts, append=len(items))
    total, own = np.add.reduceat(weight, starts), segment[starts]
    small = band.segments - len(own)
    if band.deletions:
        small += int((sizes == 1).sum())
        fewer = np.repeat(total, sizes) - weight
        keep = np.repeat(sizes, sizes) > 1
        total, own = np.concatenate([total, fewer[keep]]), np.concatenate([own, segment[keep]])
    if small > band.spare:  # empty segments count after all
        empty = np.setdiff1d(np.arange(band.segments), segment[starts][sizes > band.deletions])
        total, own = np.concatenate([total, np.zeros(len(empty), np.uint64)]), np.concatenate([own, empty])
    return mix(total * ODD[0] + (own + (band.number << 32)).astype(np.uint64))


def sketch(items: np.ndarray) -> np.ndarray:
    """The least hash in each of equal ranges: of two sets, about as many agree as
    the sets are similar."""
    return items[np.flatnonzero(np.diff((items >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), prepend=-1))]


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``id``, size, 128-bit fingerprint and sketch of each document's set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), words) for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                                   "set": pa.array([xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                                   "sketch": pa.array([sketch(s).view(np.int64) for s in found], pa.list_(pa.int64()))})

    return docs.mapInArrow(measure, "id bigint, n_shingles bigint, set binary, sketch array<bigint>")


def _alike(nodes: DataFrame) -> DataFrame:
    """``centre`` and ``id`` of sets that look much like the centre. Most values of
    a sketch agree with one centre at most."""
    values = nodes.where("id = first").select("id", F.explode("sketch").alias("value"))
    centres = staged(values.groupBy("value").agg(F.min("id").alias("centre"), F.count("*").alias("rows")).where("rows > 1"),
                     "sketch-values")
    return (attach_groups(values, centres, ["value"], "rows").where("id != centre")
            .groupBy("centre", "id").count().where(F.col("count") > (1 << SKETCH_BITS) // 2).select("centre", "id"))


def _known_groups(nodes: DataFrame, alike: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and the centre that each gathers around, or the first of its
    equal sets. At most ``KNOWN``: the others count as alone until signatures meet."""
    group = F.coalesce("centre", "first")
    cell = F.pmod(F.xxhash64("id"), F.lit(KNOWN))
    found = (nodes.groupBy("id").agg(F.min("first").alias("first"), F.max("first").alias("last")).where("first = last")
             .join(alike.withColumnRenamed("id", "first"), "first", "left").where(group != F.col("id"))
             .groupBy(cell).agg(F.max(F.struct("id", group.alias("group"))).alias("known")).select("known.*").toArrow())
    ids, groups = found["id"].to_numpy(), found["group"].to_numpy()
    order = np.argsort(ids)
    return ids[order], groups[order]


def spread(signature: np.ndarray, ids: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """``signature``, ``id`` and ``group`` with the low bits of signatures set to 0,
    or to a part by the id where a signature is common. A row without an id then
    tells those who meet the signature elsewhere that it is common."""
    signature = signature & KEPT
    ordered, least = np.sort(signature), max(16, len(signature) // COMMON)
    common = np.unique(ordered[least:][ordered[least:] == ordered[:-least]])
    if len(common):
        part = mix(ids.view(np.uint64)) % PART + np.uint64(1)
        signature = np.where(np.isin(signature, common), signature | part, signature)
    no_id, rest = np.repeat([False, True], [len(ids), len(common)]), np.zeros(len(common), np.int64)
    return pa.record_batch({"signature": np.concatenate([signature, common]).view(np.int64),
                            "id": pa.array(np.concatenate([ids, rest]), mask=no_id),
                            # Without a repeated id, the rows of a set take far less room in a shuffle.
                            "group": pa.array(np.concatenate([groups, rest]), mask=no_id | np.concatenate([groups == ids, rest == 0]))})


def _signature_rows(docs: DataFrame, words: int, bands: list[Band],
                    known: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``signature``, ``id`` and ``group`` (the ``known`` one, null for sets alone),
    common signatures spread over parts; of equal sets that a task meets, only one."""
    highs = [b.high for b in bands]
    shared = docs.sparkSession.sparkContext.broadcast(known or (np.zeros(0, np.int64),) * 2)

    def signed(found: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        names, groups = np.array(ids, np.int64), np.array(ids, np.int64)
        known_ids, known_groups = shared.value
        place = np.searchsorted(known_ids, names)
        listed = np.flatnonzero(place < len(known_ids))
        listed = listed[known_ids[place[listed]] == names[listed]]
        groups[listed] = known_groups[place[listed]]
        sizes = [len(x) for x in found]
        return spread(np.concatenate(found), np.repeat(names, sizes), np.repeat(groups, sizes))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        ids, found, rows = [], [], 0
        for batch in batches:
            for name, text in zip(batch["id"].to_pylist(), batch["text"]):
                items = shingles(text.as_py(), words)
                mark = xxh3_128_digest(items.tobytes())
                if not len(items) or mark in seen:
                    continue
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(mark)
                own = bisect_left(highs, len(items))
                for band in bands[max(0, own - 1):own + 1]:
                    found.append(signatures(items, band))
                    ids.append(name)
                    rows += len(found[-1])
                if rows >= LOOKED_AT:
                    yield signed(found, ids)
                    ids, found, rows = [], [], 0
        if found:
            yield signed(found, ids)

    return docs.mapInArrow(sign, "signature bigint, id bigint, group bigint")


def gather(signature: np.ndarray, ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct signatures, a centre for each among the groups that have it, and
    the distinct pairs of a centre and an id that joins it from another group.

    Groups that meet more others come first, by order of magnitude, and then by hash:
    tasks that see different signatures of the same sets choose the same few."""
    order = np.argsort(signature)
    signature, ids, groups = signature[order], ids[order], groups[order]
    starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
    sizes = np.diff(starts, append=len(ids))
    names, place = np.unique(groups, return_inverse=True)
    met = np.log2(np.bincount(place, np.repeat(sizes, sizes))).astype(np.int64)
    ranked = np.lexsort((mix(names.view(np.uint64) + ODD[2]), met))
    rank = np.empty_like(ranked)
    rank[ranked] = np.arange(len(names))
    centre = names[ranked[np.maximum.reduceat(rank[place], starts)]]
    around = np.repeat(centre, sizes)
    joins = (groups != around) | (ids == around)
    pairs = np.unique(np.stack([around[joins], ids[joins]]), axis=1)
    return signature[starts], centre, pairs[0], pairs[1]


def _centres(signed: DataFrame) -> DataFrame:
    """``centre`` and ``id`` of sets that share a signature with a centre's group and
    are not in it. The members of a common ``signature`` meet in many tasks; a row
    without an id then names the centre of each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, dealt, waiting = [], [], 0
        marked = np.zeros(0, np.uint64)
        for batch in batches:
            signature, known = batch["signature"].to_numpy().view(np.uint64), batch["id"].is_valid().to_numpy(False)
            ids = batch["id"].fill_null(0).to_numpy()
            groups = np.where(batch["group"].is_valid().to_numpy(False), batch["group"].fill_null(0).to_numpy(), ids)
            marked = np.union1d(marked, signature[~known])
            common = (signature & PART) > 0
            own = known & ~common
            rare.append((signature[own], ids[own], groups[own]))
            if common.any():
                dealt.append((signature[common] & ~PART, ids[common], groups[common]))
                waiting += len(dealt[-1][1])
            if waiting >= LOOKED_AT:
                yield from met(*map(np.concatenate, zip(*dealt)), True)
                dealt, waiting = [], 0
        if dealt:
            yield from met(*map(np.concatenate, zip(*dealt)), True)
        if rare:
            signature, ids, groups = map(np.concatenate, zip(*rare))
            rare.clear()
            if len(marked):
                own = np.isin(signature, marked)
                yield from met(signature[own], ids[own], groups[own], True)
                signature, ids, groups = signature[~own], ids[~own], groups[~own]
            order = np.argsort(signature)
            again = np.flatnonzero(signature[order[1:]] == signature[order[:-1]])
            order = order[np.union1d(again, again + 1)]
            signature, ids, groups = signature[order], ids[order], groups[order]
            if len(order):  # those of one group meet anyway
                starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
                mixed = np.repeat(np.minimum.reduceat(groups, starts) != np.maximum.reduceat(groups, starts),
                                  np.diff(starts, append=len(ids)))
                yield from met(signature[mixed], ids[mixed], groups[mixed], False)

    def met(signature: np.ndarray, ids: np.ndarray, groups: np.ndarray, common: bool) -> Iterator[pa.RecordBatch]:
        if not len(ids):
            return
        names, of_name, centre, member = gather(signature, ids, groups)
        yield pa.record_batch({"signature": pa.nulls(len(centre), pa.int64()), "centre": centre, "id": member})
        if common:
            yield pa.record_batch({"signature": names.view(np.int64), "centre": of_name, "id": pa.nulls(len(names), pa.int64())})

    # Of a common signature, the sets of one part meet, with all that they share.
    part = F.col("signature").bitwiseAND(PARTS - 1)
    return (signed.repartition(F.when(part > 0, part).otherwise(F.col("signature")))
            .mapInArrow(find, "signature bigint, centre bigint, id bigint"))


def _gatherings(found: DataFrame, alike: DataFrame, nodes: DataFrame) -> DataFrame:
    """``centre`` and ``id`` of the sets to compare with each other: those that look
    ``alike`` and those ``found`` to join them. Of the centres that a common signature
    has, all move to the one with most such signatures, and their members with them."""
    joined = found.where("signature is null").select("centre", "id").unionByName(alike)
    centres = found.select("centre").unionByName(alike.select("centre")).distinct().withColumn("id", F.col("centre"))
    members = staged(joined.unionByName(centres).join(nodes.select("id", "first"), "id")
                     .select("centre", F.col("first").alias("id")).distinct(), "gatherings")
    common = staged(found.where("signature is not null").select("signature", "centre").distinct(), "common-signatures")
    leading = common.groupBy("centre").agg(F.count("*").alias("leads"))
    best = F.max(F.struct("leads", F.xxhash64("centre"), "centre"))["centre"]
    moves = (common.join(common.join(leading, "centre").groupBy("signature").agg(best.alias("to")), "signature")
             .select("centre", "to").distinct())
    places = (members.groupBy("centre").agg(F.count("*").alias("rows")).join(moves, "centre", "left")
              .withColumn("to", F.coalesce("to", "centre")))
    moved = staged(attach_groups(members, staged(places, "gatherings"), ["centre"], "rows")
                   .select(F.col("to").alias("centre"), "id").distinct(), "gatherings")
    sizes = moved.groupBy("centre").agg(F.count("*").alias("rows")).where("rows > 1")
    return attach_groups(moved, sizes, ["centre"], "rows").select("centre", "id")


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect the linked ones among ``sets``: every link lies
    within a component of them."""
    sizes = np.array([len(s) for s in sets])
    items, place = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(place) > 1  # the others are in no intersection
    column = np.cumsum(often) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[often[place]]
    column = column[place[often[place]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(often.sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = np.add.outer(sizes, sizes) - common
    near = 100 * common >= percent * union
    np.fill_diagonal(near, False)
    waiting = set(range(len(sets)))
    while waiting:
        reached = [waiting.pop()]
        for i in reached:
            fresh = waiting.intersection(np.flatnonzero(near[i]).tolist())
            waiting -= fresh
            reached += fresh
            yield from ((i, j) for j in fresh)


def _parts() -> Column:
    """How many parts a group of sets needs for two parts to fit in a block."""
    return F.ceil(F.greatest(2 * F.count("*") / BLOCK_SETS, 2 * F.sum("bytes") / 8 / BLOCK_SHINGLES)).cast("int")


def _with_first_part(sized: DataFrame) -> DataFrame:
    """``centre``, ``id``, ``own`` part and the block ``p``, ``q``: the first part of a
    gathering meets every part, which takes two rows a set at most."""
    parts = sized.groupBy("centre").agg(F.count("*").alias("rows"), _parts().alias("parts"))
    dealt = (attach_groups(sized, parts.where("rows > 1"), ["centre"], "rows")
             .withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int")))
    met = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    return dealt.select("centre", "id", "bytes", "own", F.lit(0).alias("p"), F.explode(met).alias("q"))


def _still_apart(later: DataFrame, reached: DataFrame) -> DataFrame:
    """``centre``, ``id`` and the blocks ``p``, ``q`` in which sets of the ``later`` parts
    meet unless links connect them already: those outside a gathering's largest
    component meet each other and all within it."""
    component = F.coalesce("least_id", "id").alias("component")
    known = staged(later.join(reached.withColumnRenamed("node", "id"), "id", "left").select("centre", "id", "bytes", component),
                   "later-parts")
    largest = (known.groupBy("centre", "component").agg(F.count("*").alias("rows"))
               .groupBy("centre").agg(F.max(F.struct("rows", "component"))["component"].alias("largest")))
    # Only gatherings of more than half a block are here, so they are few.
    sides = known.join(F.broadcast(largest), "centre").withColumn("inside", F.col("component") == F.col("largest"))
    parts = (sides.groupBy("centre", "inside").agg(_parts().alias("parts")).groupBy("centre")
             .agg(F.sum(F.when(~F.col("inside"), F.col("parts"))).cast("int").alias("outer"),
                  F.sum(F.when(F.col("inside"), F.col("parts"))).cast("int").alias("inner")).where("outer > 0"))
    name = F.xxhash64("id", F.lit(1))
    own = F.when(F.col("inside"), F.col("outer") + F.pmod(name, "inner")).otherwise(F.pmod(name, "outer")).cast("int")
    last = F.col("outer") + F.when(F.col("inside"), 0).otherwise(F.col("inner")) - 1
    return (sides.join(F.broadcast(parts), "centre").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .select("centre", "id", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``: links that connect all linked sets of each gathering.

    A gathering too large for one task is dealt out to parts, and two parts at most
    meet in a task. Most near copies are connected once all have met the first part;
    only what is still apart then meets."""

    def verify(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        found = list(linked([np.frombuffer(x.as_py(), np.uint64) for x in block["items"]], percent))
        return pa.table({"a": ids[[i for i, _ in found]].astype(np.int64), "b": ids[[j for _, j in found]].astype(np.int64)})

    def verified(blocks: DataFrame) -> DataFrame:
        return staged(blocks.select("centre", "id", "p", "q").join(sets, "id").groupBy("centre", "p", "q")
                      .applyInArrow(verify, "a bigint, b bigint"), "set-links")

    sized = staged(members.join(sets.select("id", F.length("items").alias("bytes")), "id"), "sized-sets")
    blocks = staged(_with_first_part(sized), "set-blocks")
    links = verified(blocks)
    later = blocks.where("own > 0").select("centre", "id", "bytes")
    if later.isEmpty():
        return links
    return links.unionByName(verified(_still_apart(later, smallest_reachable(links))))


def _sets_of(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``id`` and shingles of the members, and of a few more. A bit map of fixed
    size tells members apart, so that no text has to be shuffled; when there are
    very many members it only lets more sets through."""
    cell = F.pmod(F.xxhash64("id"), F.lit(MAP_BITS)).cast("int")
    bits = np.zeros(MAP_BITS, bool)
    bits[members.select(cell.alias("cell")).distinct().toArrow()["cell"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch["cell"].to_numpy()]))
            items = [shingles(t.as_py(), words).tobytes() for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "items": pa.array(items, pa.binary())})

    return docs.withColumn("cell", cell).mapInArrow(collect, "id bigint, items binary").dropDuplicates(["id"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, itself included. Two
    documents are linked when 100 * |intersection| >= percent * |union|.

    Ids are whole numbers. A null or empty text has an empty set and no links.
    Rows without an id have a null component and link nothing; rows that share
    an id are one node.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id is not null")
    sets = staged(_sets(rows, words), "shingle-sets")
    filled = sets.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = staged(attach_groups(filled, classes, ["set"], "copies").select("id", "n_shingles", "first", "sketch"), "set-classes")
    sizes = {r["n_shingles"]: r["count"] for r in nodes.where("id = first").groupBy("n_shingles").count().collect()}
    bands = plan_bands(sizes, percent)

    alike = staged(_alike(nodes), "sets-alike")
    found = staged(_centres(_signature_rows(known, words, bands, _known_groups(nodes, alike))), "shared-signatures")
    members = staged(_gatherings(found, alike, nodes), "gatherings")
    items = staged(_sets_of(known, members, words), "candidate-sets")
    reached = smallest_reachable(_links(members, items, percent))
    component = F.coalesce("least_id", "first")
    labelled = (nodes.join(reached.withColumnRenamed("node", "first"), "first", "left")
                .select("id", "n_shingles", component.alias("component_id")))
    rest = sets.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return labelled.unionByName(rest).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates;
    documents without text or id all stay."""
    found = near_duplicates(docs, id_col, text_col, words, percent)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
