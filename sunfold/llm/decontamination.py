"""Finding benchmark items inside documents, small edits included.

A passage within ``k`` edits of an item must contain at least one of the item's
``k + 1`` pieces unchanged. All pieces are searched at once; around each hit the
whole item is compared by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits allowed per character of an item.
ERROR_RATE = 0.05

# Shorter items (in normalized characters) must occur unchanged and between word boundaries.
LEAST_CHARS = 32
# Still shorter ones are single words that any text may hold, and are not searched.
WORD_CHARS = 8

# Benchmark characters searched at once; a larger benchmark takes several passes over the documents.
BLOCK_CHARS = 4_000_000

_NO_WORD = regex.compile(r"[^\p{L}\p{M}\p{N}]+")


def normalized(text: str) -> str:
    """Lower case, with every run of other characters than letters and digits as one blank."""
    return _NO_WORD.sub(" ", text.lower()).strip()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item cut into ``errors + 1`` pieces of nearly equal length, each with its start."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers' bit vectors, one step per character)."""
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for char in text:
        same = places.get(char, 0)
        flat = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(flat | up) & full, up & flat
        if more & last:
            score += 1
        elif less & last:
            score -= 1
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~((same | down) | more) & full, more & (same | down)
        if score < best:
            best = score
    return best


class ItemSearch:
    """Searches texts for a fixed set of items."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self.items = [
            (key, text, int(len(text) * error_rate)) if len(text) >= LEAST_CHARS else (key, f" {text} ", 0) for key, text in items
        ]
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(self.items):
            for start, piece in pieces(text, errors):
                owners.setdefault(piece, []).append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in owners.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items within their error budget somewhere in the normalized text: number -> fewest edits."""
        text = f" {text} "
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, owners) in self.pieces.iter(text):
            for number, start in owners:
                if found.get(number) == 0:
                    continue
                _, item, errors = self.items[number]
                begin = end - length + 1 - start
                # hits whose alignments differ by less than the budget see the same window
                band = begin // (errors + 1)
                if (number, band) in tried:
                    continue
                tried.add((number, band))
                first = band * (errors + 1)
                window = text[max(0, first - errors) : first + len(item) + 2 * errors + 1]
                edits = 0 if item in window else best_distance(item, window)
                if edits <= errors and edits < found.get(number, errors + 1):
                    found[number] = edits
        return found


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``edits`` and ``item_chars``.

    Case, punctuation and spacing are ignored. Items under LEAST_CHARS characters
    are found as whole words and without edits. Null texts contain nothing; null
    items and those under WORD_CHARS characters are not searched; repeated rows on
    either side give repeated results. The benchmark is the query set: it is
    read in blocks of BLOCK_CHARS characters, and every block is searched in all
    documents.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = benchmark.schema[item_id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def searched(items: list[tuple[object, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, error_rate) if shared.value else None
            for batch in batches:
                owners, numbers, edits = [], [], []
                for at, text in enumerate(batch.column(1) if search else []):
                    for number, n in search.find(normalized(text.as_py() or "")).items():
                        owners.append(at)
                        numbers.append(number)
                        edits.append(n)
                known = search.items if search else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owners, pa.int32())), pa.array([known[n][0] for n in numbers]).cast(item_kind),
                     pa.array(edits, pa.int32()), pa.array([len(known[n][1].strip()) for n in numbers], pa.int32())],
                    [id_column, item_id_column, "edits", "item_chars"],
                )

        return source.mapInArrow(found, f"{id_column} {id_type}, {item_id_column} {item_type}, edits int, item_chars int")

    item_kind = benchmark.select(item_id_column).limit(0).toArrow().schema.field(0).type
    result, block, size = None, [], 0
    for row in benchmark.select(F.col(item_id_column).alias("key"), F.col(item_text_column).alias("text")).toLocalIterator():
        text = normalized(row.text or "")
        if len(text) < WORD_CHARS:
            continue
        block.append((row.key, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            part = searched(block)
            result, block, size = result.unionByName(part) if result is not None else part, [], 0
    if block or result is None:
        part = searched(block)
        result = result.unionByName(part) if result is not None else part
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; documents without an id stay."""
    leaks = find_benchmark_items(docs, benchmark, id_column=id_column, **options).select(id_column).distinct()
    return docs.join(leaks, id_column, "left_anti").select(*docs.columns)
