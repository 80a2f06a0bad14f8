"""Token ids of a corpus as grammar-compressed shards that can be read document by document.

Documents are encoded, ended by an id of their own and laid out in ascending id
order. Each shard is compressed by pair replacement (Re-Pair): the most frequent
pairs of neighbouring symbols become new symbols, again and again; the shard
stores the rules, how many ids each new symbol expands to, and the remaining
symbols. Pairs never span two documents, so any document can be decoded from its
own symbols alone.

A shard is one row of a Parquet table: Spark commits whole files, so a lost
executor or a repeated task never leaves a half-written shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import HashIndex
from .tokenizing import encoder, share_tokenizer

# Ids a shard holds at least before it is closed (a longer document is a shard of its own).
SHARD_IDS = 1 << 21

# Pair replacement stops after this many passes, or when no pair is this frequent.
PASSES = 6
LEAST_USES = 16

SHARD_SCHEMA = (
    "part int, ids_before long, n_ids long, symbols binary, width int, "
    "left binary, right binary, expansion binary, pass_starts array<int>, "
    "doc_ids array<{id}>, doc_symbols array<long>, doc_lengths array<long>"
)


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray]:
    """Replace frequent pairs: (symbols, rules, first symbol of each pass, symbol start of each document).

    ``starts`` are the documents' first positions. Rule ``i`` stands for the two
    symbols in row ``i`` and has the number ``first pass start + i``. Each pass
    counts the neighbouring pairs, replaces all that are frequent from left to
    right and leaves overlaps to the next pass.
    """
    symbols = ids.astype(np.uint32)
    starts = starts.astype(np.int64)
    next_symbol = int(symbols.max()) + 1 if len(symbols) else 0
    rules, passes = [], []
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        apart = np.zeros(len(pairs), bool)
        apart[starts[(starts > 0) & (starts <= len(pairs))] - 1] = True
        # count in hashed cells first: only pairs in a frequent cell can be frequent
        cells = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)
        often = np.bincount(cells[~apart], minlength=1 << 20) >= LEAST_USES
        likely = often[cells] & ~apart
        found, counts = np.unique(pairs[likely], return_counts=True)
        found = found[counts >= LEAST_USES]
        if len(found) == 0:
            break
        rows = np.full(len(pairs), -1, np.int32)
        rows[likely] = HashIndex(found).find(pairs[likely])
        # of pairs that overlap in a run, take every other one from the left
        hit = rows >= 0
        at = np.flatnonzero(hit)
        first_of_run = np.concatenate([[True], np.diff(at) > 1])
        run_start = at[np.maximum.accumulate(np.where(first_of_run, np.arange(len(at)), 0))]
        at = at[(at - run_start) % 2 == 0]
        used, renumbered = np.unique(rows[at], return_inverse=True)
        rules.append(np.stack([found[used] >> np.uint64(32), found[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        passes.append(next_symbol)
        symbols[at] = next_symbol + renumbered
        next_symbol += len(used)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        symbols = symbols[keep]
    return symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), passes, starts


def expand(symbols: np.ndarray, rules: np.ndarray, passes: list[int]) -> np.ndarray:
    """The ids that a run of symbols stands for; undoes the passes from the last to the first."""
    for first in reversed(passes):
        pair = symbols >= first
        if not pair.any():
            continue
        ends = np.cumsum(pair + 1)
        out = np.repeat(symbols, pair + 1)
        rows = symbols[pair] - passes[0]
        out[ends[pair] - 2] = rules[rows, 0]
        out[ends[pair] - 1] = rules[rows, 1]
        symbols = out
    return symbols


def expansion_lengths(rules: np.ndarray, passes: list[int]) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), np.uint32)
    bounds = [*passes, passes[0] + len(rules)] if passes else []
    for first, last in zip(bounds, bounds[1:], strict=False):
        own = slice(first - passes[0], last - passes[0])
        sides = [np.where(s >= passes[0], lengths[np.maximum(s, passes[0]) - passes[0]], 1) for s in rules[own].T]
        lengths[own] = sides[0] + sides[1]
    return lengths


def pack_symbols(symbols: np.ndarray) -> tuple[bytes, int]:
    """Symbols as fixed-width bit fields: (bytes, bits per symbol)."""
    width = max(1, int(symbols.max()).bit_length()) if len(symbols) else 1
    out = []
    for at in range(0, len(symbols), 1 << 16):  # 2**16 symbols of any width end on a byte
        part = symbols[at : at + (1 << 16)]
        bits = (part[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        out.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes())
    return b"".join(out), width


def unpack_symbols(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """Symbols ``first`` to ``last`` (exclusive), read from their own bytes only."""
    start, stop = first * width, last * width
    raw = np.frombuffer(packed, np.uint8)[start // 8 : -(-stop // 8)]
    bits = np.unpackbits(raw, bitorder="little")[start % 8 : start % 8 + stop - start]
    weights = np.left_shift(np.uint32(1), np.arange(width, dtype=np.uint32))
    return bits.reshape(-1, width).astype(np.uint32) @ weights


def write_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every document and write the shards to ``path`` in ascending id order.

    A null or empty text has only the end id. Rows with equal ids follow each
    other; null ids come first. ``part`` numbers the writing tasks in order and
    ``ids_before`` counts the ids of the part's earlier shards.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_column].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        owners: list = []
        size = written = 0
        schema = None

        def closed() -> pa.RecordBatch:
            nonlocal held, owners, size, written
            lengths = np.array([len(x) // 4 for x in held], np.int64)
            ids = np.frombuffer(b"".join(held), "<u4")
            symbols, rules, passes, starts = compress(ids, np.cumsum(lengths) - lengths)
            packed, width = pack_symbols(symbols)
            row = {
                "part": part, "ids_before": written, "n_ids": len(ids), "symbols": packed, "width": width,
                "left": rules[:, 0].astype("<u4").tobytes(), "right": rules[:, 1].astype("<u4").tobytes(),
                "expansion": expansion_lengths(rules, passes).astype("<u4").tobytes(), "pass_starts": passes,
                "doc_ids": owners, "doc_symbols": [*starts.tolist(), len(symbols)], "doc_lengths": lengths.tolist(),
            }
            held, owners, size, written = [], [], 0, written + size
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            part = batch.column(0)[0].as_py() if len(batch) else None
            schema = pa.schema([
                ("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("symbols", pa.binary()),
                ("width", pa.int32()), ("left", pa.binary()), ("right", pa.binary()), ("expansion", pa.binary()),
                ("pass_starts", pa.list_(pa.int32())), ("doc_ids", pa.list_(batch.schema.field(1).type)),
                ("doc_symbols", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
            ])
            for owner, ids in zip(batch.column(1).to_pylist(), encoder(shared).encode(batch.column(2)), strict=True):
                held.append(ids + end)
                owners.append(owner)
                size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield closed()
        if held:
            yield closed()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange(parts, "id")
        .sortWithinPartitions("id")
        .select(F.spark_partition_id().alias("part"), "id", "text")
        .mapInArrow(shards, SHARD_SCHEMA.format(id=id_type))
        .write.option("compression", "none").parquet(path)
    )


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of the shards at ``path``: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit), decoded from its own symbols."""
    shards = spark.read.parquet(path)
    # one number per part reaches the driver, as many as the writing job had partitions
    sizes = {r.part: r.n for r in shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, offsets = 0, {}
    for part in sorted(sizes):
        offsets[part] = before
        before += sizes[part]
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                rules = np.stack([np.frombuffer(row[side].as_py(), "<u4") for side in ("left", "right")], 1)
                passes, width, packed = row["pass_starts"].as_py(), row["width"].as_py(), row["symbols"].as_py()
                bounds, lengths = row["doc_symbols"].values.to_numpy(), row["doc_lengths"].values.to_numpy()
                start = offsets[row["part"].as_py()] + row["ids_before"].as_py() + np.cumsum(lengths) - lengths
                owners = row["doc_ids"].values
                for first in range(0, len(lengths), 512):
                    last = min(first + 512, len(lengths))
                    ids = expand(unpack_symbols(packed, width, bounds[first], bounds[last]), rules, passes)
                    cuts = np.cumsum(lengths[first:last])[:-1]
                    yield pa.RecordBatch.from_arrays(
                        [owners[first:last], pa.array(start[first:last]), pa.array(lengths[first:last]),
                         pa.array([x.astype("<u4").tobytes() for x in np.split(ids, cuts)], pa.binary())],
                        [id_column, "start", "n_tokens", "ids"],
                    )

    return shards.mapInArrow(
        decoded, f"{id_column} {id_type}, start long, n_tokens long, ids binary"
    )
