"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    context_tree,
    importance,
    language_id,
    mixing,
    near_duplicates,
    pieces,
    quality,
    syncmers,
    token_counts,
    top_k,
    url_filter,
    warc,
    whitening,
)
from curbside.sources.tables import read_table
from curbside.workspace import new_run_dir


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 512
) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    with open(vocabulary or tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out(5, 0))
    model = quality.fit(docs, labels)
    scored = docs.select(
        "doc_id", _held_out(5, 0).alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.filter(~_held_out(4, 2)))
    found = docs.select(
        "doc_id", _held_out(4, 2).alias("held_out"), model.predict(F.col("text")).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


#: Verdicts by site: a rule fits its host, all subdomains, and every path that starts with its own.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def page_verdicts(spark: SparkSession, tables_dir: str, default: str = "allow") -> DataFrame:
    """Host, path, longest fitting site rule and verdict of every page; pages that no rule
    fits get ``default``."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path")
    )
    judged = pages.withColumn("rule", url_filter.site_rule(F.col("host"), F.col("path"), list(SITE_RULES)))
    verdicts = F.create_map(*(F.lit(x) for rule in SITE_RULES.items() for x in rule))
    return judged.withColumn("verdict", F.coalesce(F.element_at(verdicts, F.col("rule")), F.lit(default)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1, ... takes."""
    sizes, plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    planned = mixing.join_plan(sizes, plan)
    return planned.select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (mixing.copies(F.col("key")) * F.col("size")).alias("taken"),
    )


def document_pieces(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = pieces.read_vocabulary(vocabulary or tokenizer_path("piece_bpe_32k.model"))
    coded = read_table(spark, tables_dir, "documents").select(
        "doc_id", pieces.encode_and_check(F.col("text"), model).alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_pieces"),
        F.col("coded.ids").alias("piece_ids"),
        "coded.round_trip",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products for every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", top_k.quantized(F.col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, normalise the archives and describe what is read back from them."""
    run = new_run_dir(spark, "archives")
    records = warc.page_records(read_table(spark, tables_dir, "pages"))
    warc.write_archives(records, os.path.join(run, "streams"))
    index = warc.normalize_archives(spark, os.path.join(run, "streams"), os.path.join(run, "records"))
    return warc.read_records(index).select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited text whose second half comes from the
    next document, with their likeness and that of the next document."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    paired = syncmers.with_next(
        docs.withColumn("anchors", syncmers.anchors(F.col("text"))), "doc_id", ["text", "anchors"]
    )
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = paired.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
        "anchors",
        "next_anchors",
    )
    return edited.withColumn("edited_anchors", syncmers.anchors(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint(F.col("anchors")).alias("fingerprint"),
        syncmers.fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        syncmers.likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it is the one
    to keep."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("is_kept", F.col("doc_id") == F.col("cluster_id"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector in steps of 1/64."""
    offset = 1_000_000
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", whitening.steps(F.col("embedding"), 64, offset).alias("x")
    )
    # a deviation beyond 64 bits, as millions of vectors may have, is NULL
    deviation = F.expr("try_cast(deviation AS long)")
    return whitening.whiten(vectors, fill=offset).withColumn("deviation", deviation)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents so that their words resemble ``benchmark``."""
    docs = read_table(spark, tables_dir, "documents")
    return importance.resample(docs, read_table(spark, tables_dir, "benchmark"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document by a model fitted on four fifths of them."""
    return context_tree.score_texts(read_table(spark, tables_dir, "documents"), ~_held_out(5, 1))
