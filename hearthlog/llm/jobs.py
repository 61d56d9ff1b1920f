"""Jobs over the text tables, each `fn(spark, data_dir) -> DataFrame`.

They apply one operator each to a whole table (`documents`, `pages` or
`embeddings`) with the settings of the training-data pipeline.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.llm.lexical import best_documents
from hearthlog.llm.licenses import scan_licenses
from hearthlog.llm.main_text import extract_main_text
from hearthlog.llm.mixing import draw_mix
from hearthlog.llm.near_duplicates import near_duplicates
from hearthlog.llm.neighbours import nearest
from hearthlog.llm.packing import pack_documents
from hearthlog.llm.quality import assess
from hearthlog.llm.sharding import place
from hearthlog.llm.surrogates import replace_personal_data
from hearthlog.llm.top_scores import top_scores
from hearthlog.llm.url_filter import judge
from hearthlog.tables import read_table

#: Weights that the sources of a mix take in turn.
MIX_WEIGHTS = (5, 2, 1)
SHARDS = tuple(f"shard-{i:03}" for i in range(64))
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer that sequences are packed with, read on the driver; the folder
    defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def surrogate_secret(spark: SparkSession) -> str:
    """Key of the surrogates, from the setting spark.hearthlog.surrogateSecret. Set
    it to a secret of your own, or surrogates can be traced by trying entities."""
    return spark.conf.get("spark.hearthlog.surrogateSecret", "unset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each page say, without its menus, adverts and comments?"""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other, with small changes or none?"""
    found = near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are running text, and by what figures?"""
    judged = assess(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document does a mix of one and a half times all words take?"""
    drawn = draw_mix(read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return drawn.select("doc_id", "source", "size", "source_size", "target", "taken")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences does each document name or quote?"""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five vectors are nearest to every fiftieth one?"""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which shard does each document lie?"""
    return place(read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars"), SHARDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document stands where in the training sequences? A
    checksum of its token ids stands for each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with surrogates for personal data."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), surrogate_secret(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their URLs?"""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten documents answer each benchmark item best, by the words they share?"""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten vectors have the highest inner product with every hundredth one?"""
    return top_scores(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
