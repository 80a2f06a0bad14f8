"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function orders all shingles; a document's sketch is its K smallest.
   Documents with the same shingle set form one class from here on.
2. Inverted lists of retained values find classes that overlap. Two sketches of
   similar documents nearly always keep runs of values that are neighbours in both,
   so a list's key is a pair of neighbouring values; texts that merely share a
   passage rarely meet there. Each list links its members to one of them.
3. The union of two sketches estimates their similarity and drops weak links.
   Where a list holds texts without that link, as on a frequent line, its members
   that are not close to the linked one form lists among texts of similar size. A short list is compared within one task. A crowded one
   links its members to another first member and deals the rest to lists by the
   next value of their sketches, until all are short: similar texts share many
   runs, long ones too, and texts that share a passage part ways.
   What stays connected is a cell, which holds all texts similar to one of its own.
4. Within a cell the full shingle sets are compared exactly, in blocks that each
   hold the cell's first member too. Only texts that this leaves apart from that
   member are compared with the cell's other blocks. Only links that connect
   documents leave a task.
5. Documents connected by exact links form a group, named by its smallest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import chunks, mix, shingle_hashes, utf8, word_hashes
from .components import connected_components
from .stored import store

# Values kept per sketch.
SKETCH_VALUES = 32

# Estimated similarity below which two classes of a list are not put into one cell; far
# below any threshold in use, because estimates from a sketch vary and cells must hold all links.
CELL_SIMILARITY = 0.3

# Estimated similarity from which a member's near copies are linked to the same text as it is:
# distances (one less similarity) add up at most, and estimates vary.
PLACED_SIMILARITY = 0.65

# Documents per block of a cell or list.
BLOCK_DOCUMENTS = 512


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lowered."""
    data, bounds = utf8(column)
    for first, last in chunks(bounds):
        part = bounds[first : last + 1]
        hashes, starts = word_hashes(data[part[0] : part[-1]], part - part[0])
        shingles, starts = shingle_hashes(hashes, starts, words)
        for a, b in zip(starts, starts[1:], strict=False):
            yield np.unique(shingles[a:b])


def set_name(shingles: np.ndarray) -> bytes:
    """16 bytes that name a shingle set."""
    total = np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)], ">u8")
    return total.tobytes()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its connected group; links are exact Jaccard similarities.

    Intersections of all pairs are counted by multiplying the sets' incidence
    matrix with itself, a slice of shingles at a time.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        slab = np.zeros((len(sets), min(4096, int(shared.sum()) - first)), np.float32)
        slab[owner[a:b], column[a:b] - first] = 1
        common += slab @ slab.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(links, labels[None, :], len(sets)).min(1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _compared(listed: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per text and first member of its lists: the ``estimate`` of their similarity and the ``lists`` where they meet.

    Each list tells the ``following`` value of the text's sketch, after the last one in the list's key.
    """
    pairs = listed.groupBy("name", "first").agg(F.collect_list(F.struct("key", "size", "at")).alias("lists"))
    ours, theirs = (classes.select(F.col("name").alias(c), F.col("sketch").alias(s)) for c, s in (("name", "ours"), ("first", "theirs")))
    smallest = f"slice(array_sort(array_union(ours, theirs)), 1, {SKETCH_VALUES})"
    estimate = F.expr(f"size(array_intersect(array_intersect(ours, theirs), {smallest})) / size({smallest})")
    lists = F.expr("transform(lists, x -> named_struct('key', x.key, 'size', x.size, 'at', x.at, 'following', get(ours, x.at + 1)))")
    return store(
        pairs.join(ours, "name").join(theirs, "first").select("name", "first", lists.alias("lists"), estimate.alias("estimate")), "estimates"
    )


def _linked_to_first(compared: DataFrame) -> DataFrame:
    return compared.filter(F.col("estimate") >= CELL_SIMILARITY).select(F.col("name").alias("a"), F.col("first").alias("b"))


def _unsettled(compared: DataFrame, lists: tuple[str, ...] = ("key",)) -> DataFrame:
    """The members that are not close to the first one, of lists (told apart by the columns ``lists``) that hold a text not linked to it.

    Where every text of a list is linked to the first one, all are in one cell already.
    """
    def members(below: float) -> DataFrame:
        return compared.filter(F.col("estimate") < below).select("name", F.explode("lists").alias("list")).select("name", "list.*")

    return store(members(PLACED_SIMILARITY).join(members(CELL_SIMILARITY).select(*lists).distinct(), [*lists], "left_semi"), "unsettled")


def _alike(table: pa.Table) -> pa.Table:
    """Links that connect the texts of a short list whose sketches are alike."""
    names = table.column("name").to_pylist()
    groups = linked([np.array(x, np.int64) for x in table.column("sketch").to_pylist()], round(100 * CELL_SIMILARITY))
    moved = np.flatnonzero(groups != np.arange(len(groups)))
    return pa.table({
        "a": pa.array([names[i] for i in moved], pa.binary()),
        "b": pa.array([names[groups[i]] for i in moved], pa.binary()),
    })


def _size_step(percent: int) -> Column:
    """The step of a text's size: those of texts similar by ``percent`` percent are equal or neighbours."""
    return F.floor(F.log("n_shingles") / math.log(100 / (min(percent, 99) - 0.5)))


def _sketch_links(apart: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the members (``key``, ``size``, ``at``, ``name``) of each list whose sketches are alike.

    ``at`` is the place in the sketch of the last value in the list's key. Similar
    texts differ in size by less than one step (see ``_size_step``), so each
    member is in the lists of its own step and the next.
    """
    members = apart.select("key", "at", "name", F.explode(F.array("size", F.col("size") + 1)).alias("size"))
    links = classes.select(F.col("name").alias("a"), F.col("name").alias("b")).limit(0)
    while True:
        lists = members.groupBy("key", "size").agg(F.count("*").alias("n"), F.min("name").alias("first")).filter("n > 1")
        members = store(members.join(lists, ["key", "size"]), "lists")
        # a text meets its sketch once, however many lists it is in
        short = (
            members.filter(F.col("n") <= BLOCK_DOCUMENTS).groupBy("name").agg(F.collect_list(F.struct("key", "size")).alias("lists"))
            .join(classes.select("name", "sketch"), "name")
            .select("name", "sketch", F.explode("lists").alias("list")).select("name", "sketch", "list.*")
        )
        links = links.unionByName(short.groupBy("key", "size").applyInArrow(_alike, "a binary, b binary"))
        crowded = members.filter((F.col("n") > BLOCK_DOCUMENTS) & (F.col("name") != F.col("first")))
        if crowded.isEmpty():
            return links
        compared = _compared(crowded.select("key", "size", "at", "name", "first"), classes)
        links = links.unionByName(_linked_to_first(compared))
        members = (
            _unsettled(compared, ("key", "size"))
            .filter("following IS NOT NULL")
            .select(F.xxhash64("key", "following").alias("key"), (F.col("at") + 1).alias("at"), "name", "size")
        )


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when the distinct ``words``-word shingles they share are at
    least ``percent`` percent of those either has; a text with fewer words is one
    shingle. ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document with that id. A text that is null or has no word
    has no shingle and is linked with nothing. A document without an id is left
    alone: its ``component_id`` is null and it is kept. Repeated rows give
    repeated results.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches = [], [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                names.append(set_name(found) if len(found) else None)
                # 31 bits keep the order when signed, tell the values of two texts apart and halve what is shuffled
                sketches.append((found[:SKETCH_VALUES] >> np.uint64(33)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int32()))],
                ["id", "n_shingles", "name", "sketch"],
            )

    rows = store(source.mapInArrow(sketched, f"id {id_type}, n_shingles long, name binary, sketch array<int>"), "sketches")
    known = rows.filter("id IS NOT NULL AND name IS NOT NULL")
    classes = store(
        known.groupBy("name").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "shingle-classes"
    )

    keys = classes.select(
        "name", _size_step(percent).alias("size"),
        F.posexplode(F.expr("transform(slice(sketch, 2, size(sketch)), (x, i) -> xxhash64(x, sketch[i]))")).alias("before", "key"),
    ).select("key", "size", (F.col("before") + 1).alias("at"), "name")
    lists = keys.groupBy("key").agg(F.min("name").alias("first"), F.count("*").alias("members")).filter("members > 1")
    listed = keys.join(lists.select("key", "first"), "key").filter("name <> first")
    compared = _compared(listed, classes)
    cells = connected_components(_linked_to_first(compared).unionByName(_sketch_links(_unsettled(compared), classes)))
    cells = cells.unionByName(cells.select(F.col("component").alias("node"), "component").distinct())

    sizes = cells.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    members = store(
        cells.join(sizes, "component")
        .join(classes.select(F.col("name").alias("node"), "id"), "node")
        .join(source, "id")
        .select(F.col("node").alias("name"), F.col("component").alias("cell"), "blocks",
                F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own"), "text"),
        "cells",
    )

    def exact_links(table: pa.Table) -> pa.Table:
        names, sets = [], []
        for batch in table.to_batches():
            for name, found in zip(batch.column("name").to_pylist(), shingle_sets(batch.column("text"), words), strict=True):
                if len(found) and set_name(found) == name:  # else another text under the same id
                    names.append(name)
                    sets.append(found)
        groups = linked(sets, percent) if len(sets) > 1 else np.arange(len(sets))
        apart = np.flatnonzero(groups != np.arange(len(groups)))
        return pa.table({
            "a": pa.array([names[i] for i in apart], pa.binary()),
            "b": pa.array([names[groups[i]] for i in apart], pa.binary()),
        })

    def compare(tasks: DataFrame) -> DataFrame:
        # dealt by all three, else the blocks of a large cell stay in the task where an earlier step gathered it
        return tasks.repartition("cell", "low", "high").groupBy("cell", "low", "high").applyInArrow(exact_links, "a binary, b binary")

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("name") == F.col("cell"), every).otherwise(F.array("own"))
    links = store(compare(members.select("name", "cell", F.explode(blocks).alias("low"), F.lit(-1).alias("high"), "text")), "exact-links")
    joined = connected_components(links)

    # of cells with several blocks, the texts not yet connected with the first member
    parted = members.filter("blocks > 1").join(joined.withColumnRenamed("node", "name"), "name", "left")
    parted = parted.withColumn("group", F.coalesce("component", "name"))
    firsts = parted.filter("name = cell").select("cell", F.col("group").alias("first_group"))
    left = store(parted.join(firsts.distinct(), "cell").filter("group <> first_group").select("name", "cell", "blocks", "text"), "apart-in-cells")
    if not left.isEmpty():
        counts = left.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
        ours = left.join(counts, "cell").select("name", "cell", part.alias("low"), F.explode(every).alias("high"), "text")
        theirs = members.join(counts, "cell").select(
            "name", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("low"), F.col("own").alias("high"), "text"
        )
        joined = connected_components(links.unionByName(compare(ours.unionByName(theirs))))
    groups = classes.select("name", "id").join(joined.withColumnRenamed("node", "name"), "name", "left").select(
        "name", "id", F.coalesce("component", "name").alias("group")
    )
    lowest = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.join(lowest, "group").select("name", "component_id")
    return (
        rows.drop("sketch").join(named, "name", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(
            F.col("id").alias(id_column), "n_shingles", "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Rows that repeat both id and text count as one document; documents without
    an id stay.
    """
    groups = near_duplicate_groups(docs, words, percent, id_column, text_column)
    dropped = groups.groupBy(id_column).agg(F.max("kept").alias("any_kept")).filter("NOT any_kept").select(id_column)
    left = docs.join(dropped, id_column, "left_anti").select(*docs.columns)
    with_id = left.filter(F.col(id_column).isNotNull()).dropDuplicates([id_column, text_column])
    return with_id.unionByName(left.filter(F.col(id_column).isNull()))
