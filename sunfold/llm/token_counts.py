"""Token counts of documents without building their token ids.

A tokenizer never merges across pre-tokens, so a text's token count is the sum
of its pre-tokens' piece counts. Each distinct pre-token of the corpus is
encoded once; documents only contribute how often they use each of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import store
from .tokenizing import encoder, share_tokenizer

# A pre-token making up at least 1/FREQUENT_SHARE of all occurrences is looked up
# in a broadcast table, which therefore never exceeds this many rows.
FREQUENT_SHARE = 2_000_000

# Distinct pre-tokens a task holds before it passes its counts on.
HELD_PRE_TOKENS = 400_000


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal those of encoding each whole text without special tokens; a
    null or empty text has none. Rows with equal or null ids stay separate rows.

    Frequent pre-tokens are summed where the document is read; the others,
    spread over many keys, are joined to the table of piece counts.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = encoder(shared).pre_tokens
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(split(text.as_py() or ""))
                if len(seen) > HELD_PRE_TOKENS:
                    yield pa.RecordBatch.from_pydict({"pre_token": list(seen), "uses": list(seen.values())})
                    seen = Counter()
        yield pa.RecordBatch.from_pydict(
            {"pre_token": pa.array(list(seen), pa.string()), "uses": pa.array(list(seen.values()), pa.int64())}
        )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = encoder(shared).count_pieces(batch.column("pre_token").to_pylist())
            yield batch.append_column("pieces", pa.array(pieces, pa.int32()))

    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    pre_tokens = store(
        texts.mapInArrow(occurrences, "pre_token string, uses long")
        .groupBy("pre_token").agg(F.sum("uses").alias("uses"))
        .mapInArrow(measured, "pre_token string, uses long, pieces int"),
        "pre-tokens",
    )
    total = pre_tokens.agg(F.sum("uses")).first()[0] or 0
    is_frequent = F.col("uses") * FREQUENT_SHARE >= F.lit(total)
    frequent = spark.sparkContext.broadcast(
        {r.pre_token: r.pieces for r in pre_tokens.filter(is_frequent).select("pre_token", "pieces").toLocalIterator()}
    )

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces_of = encoder(shared).pre_tokens, frequent.value
        for batch in batches:
            rows, keys, uses, known, sizes, owners = [], [], [], [], [], []
            for at, (row, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
                text = text.as_py() or ""
                tokens = 0
                for pre_token, n in Counter(split(text)).items():
                    pieces = pieces_of.get(pre_token)
                    if pieces is None:
                        rows.append(row)
                        keys.append(pre_token)
                        uses.append(n)
                        known.append(None)
                        sizes.append(None)
                        owners.append(None)
                    else:
                        tokens += n * pieces
                rows.append(row)
                keys.append(f"<|{row}|>")  # no pre-token; spreads these rows over the join's partitions
                uses.append(1)
                known.append(tokens)
                sizes.append(len(text.encode()))
                owners.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(keys, pa.string()), pa.array(uses, pa.int32()),
                 pa.array(known, pa.int64()), pa.array(sizes, pa.int64()), batch.column(2).take(pa.array(owners, pa.int32()))],
                ["row", "pre_token", "uses", "known", "n_bytes", "id"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    used = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(text_column).cast("string").alias("text"),
        F.col(id_column).alias("id"),
    ).mapInArrow(per_document, f"row long, pre_token string, uses int, known long, n_bytes long, id {id_type}")
    rare = pre_tokens.filter(~is_frequent).select("pre_token", "pieces")
    return (
        used.join(rare, "pre_token", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.coalesce("known", F.col("uses") * F.col("pieces"))).alias("n_tokens"),
        )
        .drop("row")
    )
