"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before kept; ``run`` writes every stage's result to the shared work folder
and reads it back. All stages but the last return the columns they were given.
Every stage accepts an empty table, null values, repeated rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfold.llm.decontamination import drop_contaminated
from sunfold.llm.language_id import UNDETERMINED, identify_languages, train_languages
from sunfold.llm.near_duplicates import drop_near_duplicates
from sunfold.llm.packing import pack_documents
from sunfold.llm.personal_data import mask_personal_data, train_span_field
from sunfold.llm.queries import byte_tokenizer
from sunfold.llm.stored import store
from sunfold.sources.tables import read_table

# A text that takes more bits per byte than this is in none of the learned languages.
MOST_BITS_PER_BYTE = 7.0


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages of ``lang``; texts without letters and foreign texts go."""
    given = {c: f"given {i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in given.items()))
    found = identify_languages(renamed, train_languages(docs), text_column=given["text"])
    kept = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= MOST_BITS_PER_BYTE))
    return kept.select(*(F.col(f"`{n}`").alias(c) for c, n in given.items()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and secrets in their texts replaced by the kind of data."""
    return mask_personal_data(docs, train_span_field(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
