"""The corpus operators applied to a folder of tables, each with its production parameters.

Every function takes (spark, tables_dir), reads whole tables and returns one
row per document, piece or pair. Tokenizer files are found in the folder named
by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_root
from ..sources.tables import read_table
from .decontamination import find_benchmark_items
from .fill_in_middle import fill_in_middle, restored
from .language_id import identify_languages, train_languages
from .language_model import score_documents
from .licences import scan_licences
from .mixing import document_copies
from .near_duplicates import near_duplicate_groups
from .packing import pack_documents
from .personal_data import find_personal_data, train_span_field
from .quality import judge_quality
from .stored import store
from .token_counts import count_tokens
from .token_shards import read_documents, write_shards
from .whitening import fit_whitening, identity_error, usable, whitened

TOKEN_LIMIT = 512

# Embeddings are whitened as whole numbers, in steps of 1/1024 and moved above 0, so that their sums are exact.
EMBEDDING_STEPS = 1024
EMBEDDING_OFFSET = 100_000
WHITENED_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than TOKEN_LIMIT."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), byte_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_read_from_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token shards (end id 0) and read every document back from them."""
    path = f"{new_run_root(spark, 'token-shards')}/shards"
    write_shards(read_table(spark, tables_dir, "documents"), path, byte_tokenizer(), end_id=0)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 2048 ids (end id 1)."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), byte_tokenizer(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside a fixed quarter.

    The quarter (crc32 of the id's text, modulo 4, equal to 2) is held out so
    that accuracy can be measured on it.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document (5-word shingles, similarity of 75 % or more)."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=5, percent=75)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits between them."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name in their text."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document, learned from the documents outside a fixed seventh.

    The seventh (crc32 of the id's text, modulo 7, equal to 2) is held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_span_field(docs))

    def counted(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text: its form, cuts and digests of that text and of the text restored from it."""
    texts = fill_in_middle(read_table(spark, tables_dir, "documents"), moved_percent=100, suffix_first_percent=50)
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn, with at most 3 copies each."""
    copies = document_copies(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most_repeats=3)
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one row each.

    ``deviation`` is the squared distance from the mean times the squared count,
    exact, and null where that exceeds a long.
    """
    given = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    steps = F.transform("vector", lambda c: F.floor(c * EMBEDDING_STEPS) + EMBEDDING_OFFSET)
    rows = given.filter(usable(F.col("vector"))).select("vec_id", steps.alias("vector"))
    model = fit_whitening(rows, components=8)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    sums = F.array(*(F.lit(int(total)) for total in model.sums))
    apart = F.zip_with("vector", sums, lambda x, total: F.try_subtract(F.try_multiply(F.lit(model.n), x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = store(
        rows.select("vec_id", deviation.alias("deviation"), whitened(F.col("vector"), model).alias("whitened")), "whitened"
    )
    explained = F.array(*(F.lit(float(e)) for e in model.eigenvalues / model.trace)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(found)).cast("double").alias("identity_error"),
    )
