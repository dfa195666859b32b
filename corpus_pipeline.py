"""Prepare a document corpus for training: language, quality, duplicates, mixture, pieces.

Each stage takes the documents that its predecessor kept.  Its result is written as Parquet
and read again as the next stage's documents, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import language_id, mixing, near_duplicates, pieces, quality
from curbside.llm.jobs import tokenizer_path
from curbside.operators.materialize import stage
from curbside.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str, certainty: float = 0.4
) -> DataFrame:
    """Drop documents without a letter and those whose language stays uncertain."""
    model = language_id.fit(docs)
    found = model.predict(F.col("text"))
    return docs.filter((found["lang"] != language_id.UNDETERMINED) & (found["score"] >= certainty))


def keep_good_texts(
    spark: SparkSession, docs: DataFrame, tables_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Drop documents that are unlikely to be rated good."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= threshold)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target share."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    vocabulary = pieces.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "source", pieces.encode(F.col("text"), vocabulary).alias("piece_ids"))
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), f"corpus-{name}")
    return docs
