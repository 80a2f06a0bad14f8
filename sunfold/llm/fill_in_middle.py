"""Fill-in-the-middle training texts: documents cut in three, with the middle moved to the end.

A document is cut between lines. Finding the cuts needs its line ends, counted
in characters, and corpora repeat many passages. So texts are first cut into
chunks where a rolling hash of the last bytes says so: the same passage gives the
same chunks wherever it occurs. The line ends of a chunk are worked out once per
task and remembered under the chunk's bytes; adding up the chunks' counts tells
in which chunk a cut lies and where.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import chunks, mix, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Bytes hashed to decide on a chunk's end (a power of two), and chunk lengths: least, usual beyond that, most.
WINDOW_BYTES = 16
LEAST_CHUNK, USUAL_CHUNK, MOST_CHUNK = 256, 1024, 16384
# Bytes of chunks remembered by a task before it starts anew.
MEMORY_BYTES = 32 << 20

_CODES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_FACTOR = 0x9E3779B1


def possible_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk may end: those where the hash of the last bytes is small."""
    rolled, step = _CODES[data], 1
    while step < WINDOW_BYTES:  # the hash of twice as many bytes, from two of the former ones
        rolled[step:] = rolled[step:] + rolled[:-step] * np.uint32(pow(_FACTOR, step, 1 << 32))
        step *= 2
    return np.flatnonzero(rolled < np.uint32((1 << 32) // USUAL_CHUNK)) + 1


def chunk_bounds(ends: np.ndarray, first: int, last: int) -> list[int]:
    """Bounds of the chunks of the text from byte ``first`` to ``last``, given all possible ends."""
    bounds, at = [first], int(np.searchsorted(ends, first + LEAST_CHUNK))
    while last - bounds[-1] > LEAST_CHUNK:
        while at < len(ends) and ends[at] < bounds[-1] + LEAST_CHUNK:
            at += 1
        wanted = int(ends[at]) if at < len(ends) else last
        bounds.append(min(wanted, bounds[-1] + MOST_CHUNK, last))
    if bounds[-1] < last:
        bounds.append(last)
    return bounds


class LineCounts:
    """Characters and line ends of chunks, remembered by the chunks' bytes."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, np.ndarray]] = {}
        self.held = 0

    def of(self, chunk: bytes) -> tuple[int, np.ndarray]:
        """How many characters start in the chunk, and how many of them up to each line end."""
        found = self.known.get(chunk)
        if found is None:
            if self.held > MEMORY_BYTES:
                self.known.clear()
                self.held = 0
            data = np.frombuffer(chunk, np.uint8)
            characters = np.cumsum((data & 0xC0) != 0x80)
            found = (int(characters[-1]), characters[data == 10])
            self.known[chunk] = found
            self.held += len(chunk) + found[1].nbytes
        return found


def locate_cuts(column: pa.Array, draws: list[np.ndarray], counts: LineCounts) -> tuple[list[int], list[list[int]]]:
    """The number of lines of each text and, for each of the draws, the characters before its cut.

    A text of n lines is cut after ``draw % (n + 1)`` of them.
    """
    data, bounds = utf8(column)
    lines, places = [], [[] for _ in draws]
    for low, high in chunks(bounds):
        start = int(bounds[low])
        part = data[start : bounds[high]]
        ends, raw = possible_ends(part), part.tobytes()
        for row in range(low, high):
            cuts = chunk_bounds(ends, int(bounds[row]) - start, int(bounds[row + 1]) - start)
            found = [counts.of(raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            line_ends = [0, *accumulate(len(at) for _, at in found)]
            characters = [0, *accumulate(size for size, _ in found)]
            n = line_ends[-1] + (cuts[-1] > cuts[0] and raw[cuts[-1] - 1] != 10)
            lines.append(n)
            for place, draw in zip(places, draws, strict=True):
                wanted = int(draw[row]) % (n + 1)
                if wanted > line_ends[-1]:
                    place.append(characters[-1])
                elif wanted == 0:
                    place.append(0)
                else:
                    chunk = bisect_left(line_ends, wanted) - 1
                    place.append(characters[chunk] + int(found[chunk][1][wanted - line_ends[chunk] - 1]))
    return lines, places


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """Lines of a text and the characters before its two cuts, as a struct (n, low, high)."""

    @F.arrow_udf("struct<n: long, low: long, high: long>")
    def located(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counts = LineCounts()
        for texts, *draws in batches:
            lines, (one, other) = locate_cuts(texts, [d.to_numpy(zero_copy_only=False) for d in draws], counts)
            yield pa.StructArray.from_arrays(
                [pa.array(lines, pa.int64()), pa.array(np.minimum(one, other), pa.int64()),
                 pa.array(np.maximum(one, other), pa.int64())],
                ["n", "low", "high"],
            )

    return located(text, first, second)


def fill_in_middle(
    docs: DataFrame,
    moved_percent: int = 100,
    suffix_first_percent: int = 50,
    seed: str = "7",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One training text per document.

    Columns: the id, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. Cuts and forms are drawn
    from a hash of ``seed`` and the id, so reruns agree and documents without an
    id share one draw.

    Of all documents, ``moved_percent`` percent are rearranged: as prefix, suffix,
    middle (``psm``) or, in ``suffix_first_percent`` percent of these, suffix,
    prefix, middle (``spm``), each part after its marker. The others stay
    ``plain``, as do texts that are empty or null and texts that contain a marker.
    ``restored`` gives the text back.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    drawn = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        *(draw.alias(f"draw{i}") for i, draw in enumerate(draws)),
    )
    text = F.col("text")
    unfit = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when(unfit | (F.col("draw2") % 100 >= moved_percent), PLAIN)
        .when(F.col("draw3") % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cut = drawn.select("id", "text", form.alias("form"), _cuts(text, F.col("draw0"), F.col("draw1")).alias("cut"))
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, high + 1, F.length(text)))
    moved = F.col("form") != PLAIN
    return cut.select(
        F.col("id").alias(id_column),
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.low")).alias("prefix_chars"),
        F.when(moved, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from its training text and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
        .when(form == SUFFIX_FIRST, F.concat(second, middle, first))
        .otherwise(output)
    )
