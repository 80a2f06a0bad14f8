"""Packing tokenized documents into training sequences of a fixed length with little padding.

Documents are dealt at random into groups of bounded size; each group is packed
on its own by first-fit decreasing. A tournament tree over the open sequences'
free space finds the first one that fits in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizing import encoder, share_tokenizer

# Ids per sequence.
SEQUENCE_LENGTH = 2048

# Documents per group, on average: many enough to fill the gaps, few enough for one task.
GROUP_DOCUMENTS = 4096


class FirstFit:
    """Sequences in the order they were opened; finds the first with enough free space.

    The tree's leaves are the free space of each sequence and every inner node
    is the larger of its two children, so a search follows one path down.
    """

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, (max(bins, 1) - 1).bit_length())
        self.free = [capacity] * (2 * self.leaves)
        self.capacity = capacity

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first sequence it fits: (sequence, offset in it)."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        offset = self.capacity - free[node]
        free[node] -= size
        sequence = node - self.leaves
        node //= 2
        while node:
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
            node //= 2
        return sequence, offset


def pack(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """First-fit decreasing: (sequence, offset) of each item; no item may exceed ``capacity``.

    Items of equal size keep their order.
    """
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    tree = FirstFit(len(sizes), capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        places[item] = tree.place(sizes[item])
    return places


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    length: int = SEQUENCE_LENGTH,
    group_documents: int = GROUP_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in the packed sequences.

    Columns: the document's id, ``start`` and ``length`` in its ids, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``. A document is its ids followed by ``end_id``, so a null or empty
    text is one id. Documents longer than a sequence are cut into whole
    sequences and a rest. Rows with equal ids are packed as separate documents.

    A group depends only on the document's id and text: a repeated task gives
    the same sequences.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    groups = max(1, -(-docs.count() // group_documents))
    id_type = docs.schema[id_column].dataType.simpleString()

    def packed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, starts, pieces, totals = [], [], [], []
        for batch in batches:
            for owner, ids in zip(batch.column("id").to_pylist(), encoder(shared).encode(batch.column("text")), strict=True):
                ids += end
                for start in range(0, len(ids), 4 * length):
                    owners.append(owner)
                    starts.append(start // 4)
                    pieces.append(ids[start : start + 4 * length])
                    totals.append(len(ids) // 4)
        sizes = [len(p) // 4 for p in pieces]
        places = pack(sizes, length)
        first = key[0].as_py() << 32
        id_column_type = batch.schema.field("id").type
        for at in range(0, len(pieces), 1024):
            part = slice(at, at + 1024)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners[part], id_column_type), pa.array(starts[part], pa.int64()), pa.array(sizes[part], pa.int64()),
                 pa.array(pieces[part], pa.binary()), pa.array(totals[part], pa.int64()),
                 pa.array([first + s for s, _ in places[part]], pa.int64()), pa.array([o for _, o in places[part]], pa.int64())],
                [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return (
        docs.select(
            F.pmod(F.xxhash64(F.col(id_column), F.col(text_column)), F.lit(groups)).alias("group"),
            F.col(id_column).alias("id"),
            F.col(text_column).cast("string").alias("text"),
        )
        .groupBy("group")
        .applyInArrow(
            packed,
            f"{id_column} {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )
