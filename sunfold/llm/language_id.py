"""Language identification by prediction by partial matching (PPM) on bytes.

For each language a context tree of up to ORDER preceding bytes is counted on
labelled texts and then frozen. A text's code length under a language is the sum
over its bytes of -log2 P(byte | longest known context), paying an escape for
each context that has not seen the byte. The language that codes the text
shortest is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .arrays import HashIndex, chunks, utf8

# Preceding bytes in the deepest contexts.
ORDER = 4

# Labelled texts that a language learns from: at most so many, until so many characters are reached.
TRAINING_TEXTS = 600
TRAINING_CHARS = 1_500_000

# Contexts with fewer occurrences than this in all languages together are left out beyond order 2.
LEAST_USES = 2

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def _contexts(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte, the ``order`` bytes before it and itself as one number; earlier than the start: zeros."""
    codes = data.astype(np.uint64)
    for back in range(1, order + 1):
        codes[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return codes


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


class LanguageModel:
    """Frozen context trees of several languages, held as one table of code lengths.

    ``costs[k]`` has, for each known context of ``k`` bytes and following byte,
    the bits under each language, escapes to shorter contexts included;
    ``escapes[k]`` has the bits for leaving a known context that never saw the byte.
    """

    def __init__(self, counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]):
        """``counts``: per language and order, the packed contexts with their byte, and how often each occurred."""
        self.languages = sorted(counts)
        self.costs: list[tuple[HashIndex, np.ndarray]] = []
        self.escapes: list[tuple[HashIndex, np.ndarray]] = []
        for order in range(ORDER + 1 if counts else 0):
            grams = [counts[name][order] for name in self.languages]
            keys, owner = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True)
            seen = np.zeros((len(keys), len(grams)), np.float64)
            at = 0
            for language, (g, n) in enumerate(grams):
                seen[owner[at : at + len(g)], language] = n
                at += len(g)
            if order > 2:
                common = seen.sum(1) >= LEAST_USES
                keys, seen = keys[common], seen[common]
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((len(contexts), len(grams))), np.zeros((len(contexts), len(grams)))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            known = total > 0
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(known, -np.log2(distinct / (total + distinct)), 0.0)
                direct = -np.log2(seen / (total + distinct)[of])
            shorter = self._bits(keys, order - 1)
            bits = np.where(seen > 0, direct, escape[of] + shorter)
            self.costs.append((HashIndex(keys), bits.astype(np.float32)))
            self.escapes.append((HashIndex(contexts), escape.astype(np.float32)))

    def _bits(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Bits of each (context, byte) under each language, starting at contexts of ``order`` bytes."""
        bits = np.zeros((len(keys), len(self.languages)), np.float32)
        left = np.arange(len(keys))
        for k in range(order, -1, -1):
            grams = keys[left] & np.uint64((1 << (8 * (k + 1))) - 1)
            index, costs = self.costs[k]
            rows = index.find(grams)
            hit = rows >= 0
            bits[left[hit]] += costs[rows[hit]]
            left, grams = left[~hit], grams[~hit]
            if len(left) == 0:
                return bits
            index, escapes = self.escapes[k]
            rows = index.find(grams >> np.uint64(8))
            hit = rows >= 0
            bits[left[hit]] += escapes[rows[hit]]
        bits[left] += 8.0  # a byte that no training text has
        return bits

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each whole text under each language."""
        rows = len(bounds) - 1
        out = np.zeros((rows, len(self.languages)))
        for first, last in chunks(bounds):
            # long texts go through in windows that overlap by one context
            begin, stop = int(bounds[first]), int(bounds[last])
            for at in range(begin, stop, 1 << 21):
                lead = min(ORDER, at - begin)
                part = _lowered(data[at - lead : min(at + (1 << 21), stop)])
                keys = _contexts(part, ORDER)
                inner = bounds[first:last] - (at - lead)
                for k in range(ORDER):  # contexts do not reach into the text before
                    here = inner[(inner >= 0) & (inner + k < len(part))] + k
                    keys[here] &= np.uint64((1 << (8 * (k + 1))) - 1)
                bits = self._bits(keys, ORDER)[lead:]
                sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, 0, dtype=np.float64)])
                cuts = np.clip(bounds[first : last + 1] - at, 0, len(bits))
                out[first:last] += np.diff(sums[cuts], axis=0)
        return out


def _count_contexts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    data, bounds = utf8(texts)
    lowered = _lowered(data)
    found = []
    for order in range(ORDER + 1):
        keys = _contexts(lowered, order)
        for k in range(order):
            here = bounds[:-1][bounds[:-1] + k < len(keys)] + k
            keys[here] &= np.uint64((1 << (8 * (k + 1))) - 1)
        found.append(np.unique(keys, return_counts=True))
    return found


def train_languages(labelled: DataFrame, language_column: str = "lang", text_column: str = "text", id_column: str = "doc_id") -> LanguageModel:
    """Learn one context tree per language from whole labelled texts.

    Rows with a null language or text are ignored. Each language uses texts in a
    fixed pseudo-random order up to TRAINING_TEXTS and TRAINING_CHARS. Texts are
    counted first, so that only about twice as many as wanted are put in order,
    however large a language is. The trees are counted on the executors, one
    language per task.
    """
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    texts = labelled.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(id_column).cast("string").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").isNotNull())
    # the share of hash values, from the lowest up, that holds enough texts of each language
    sizes = texts.groupBy("language").count().collect()  # the model itself has a tree for each
    shares = [F.lit(v) for r in sizes for v in (r["language"], min(1.0, 2.0 * TRAINING_TEXTS / r["count"]))]
    share = F.create_map(*shares)[F.col("language")] if sizes else F.lit(0.0)
    sample = (
        texts.filter(F.xxhash64("id") / F.lit(2.0**64) + 0.5 <= share)
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= TRAINING_TEXTS)
        .withColumn("before", F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.coalesce("before", F.lit(0)) < TRAINING_CHARS)
    )

    def trees(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = _count_contexts(table.column("text").combine_chunks())
        return pa.table({
            "language": pa.array([key[0].as_py()] * len(found)),
            "order": pa.array(range(len(found)), pa.int32()),
            "contexts": pa.array([k.tobytes() for k, _ in found], pa.binary()),
            "uses": pa.array([n.astype(np.int64).tobytes() for _, n in found], pa.binary()),
        })

    rows = sample.select("language", "text").groupBy("language").applyInArrow(
        trees, "language string, order int, contexts binary, uses binary"
    ).collect()
    counts: dict[str, list] = {r.language: [None] * (ORDER + 1) for r in rows}
    for r in rows:
        counts[r.language][r.order] = (np.frombuffer(r.contexts, np.uint64), np.frombuffer(r.uses, np.int64))
    return LanguageModel(counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` added.

    ``score`` is the probability of the predicted language if all were equally
    likely before; ``bits_per_byte`` is the text's code length under it. A text
    that is null or has no letter is UNDETERMINED with score 0, as is every text
    when nothing could be learned. Ties go to the first language by name.
    Existing columns of these names are replaced.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    added = {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
    kept = [c for c in docs.columns if c not in added]
    docs = docs.select(*kept)
    at = docs.columns.index(text_column)
    schema = StructType([
        *docs.schema.fields,
        StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType()),
    ])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(at).cast(pa.string())
            data, bounds = utf8(texts)
            if known.languages:
                bits = known.code_lengths(data, bounds)
                best = bits.argmin(1)
                least = bits[np.arange(len(bits)), best]
                scores = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                rates = least / np.maximum(np.diff(bounds), 1)
                names = [
                    known.languages[b] if t.is_valid and _LETTER.search(t.as_py()) else None
                    for b, t in zip(best, texts, strict=True)
                ]
            else:
                scores = rates = np.zeros(len(batch))
                names = [None] * len(batch)
            decided = np.array([n is not None for n in names], bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n or UNDETERMINED for n in names], pa.string()),
                 pa.array(np.where(decided, scores, 0.0)), pa.array(np.where(decided, rates, 0.0))],
                [*batch.schema.names, *added],
            )

    return docs.mapInArrow(predicted, schema)
