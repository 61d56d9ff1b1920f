"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: quality rules, removal of
near-duplicates, surrogates for personal data, mixing of the sources, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.llm.jobs import MIX_WEIGHTS, surrogate_secret, tokenizer_json
from hearthlog.llm.mixing import mixed_documents
from hearthlog.llm.near_duplicates import without_near_duplicates
from hearthlog.llm.packing import pack_documents
from hearthlog.llm.quality import good_documents
from hearthlog.llm.staging import staged
from hearthlog.llm.surrogates import replace_personal_data
from hearthlog.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what isn't running text."""
    return good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def hide_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    changed = replace_personal_data(docs, surrogate_secret(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks."""
    return mixed_documents(docs, MIX_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, and pack into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", hide_people),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; returns the pieces of the sequences. What a
    stage keeps is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
