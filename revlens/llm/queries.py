"""The operators of this subpackage applied to whole tables, with production settings.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.mixing import content_topic, mixed_documents
from revlens.llm.near_dedup import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.pii import with_surrogates
from revlens.llm.quality_rules import judged_documents
from revlens.llm.repeated_bytes import without_repeats
from revlens.llm.source_audit import source_audit
from revlens.llm.token_counts import section_tokens
from revlens.llm.toxicity import fit_toxicity, with_toxicity
from revlens.llm.url_rules import ALLOW, BLOCK, USELESS_PAGES, judged_urls, pattern_rules, place_rules

#: Shares between the corpus's own and equal ones, for each column that is mixed.
MIX = {"source": 0.7, "lang": 0.7, "topic": 0.7}
#: Surrogates of published samples; a data team sets its own secret.
SAMPLE_KEY = "surrogates of the sample tables"
TOXIC_FROM = 0.7
#: Parts of the web that the page collection takes in or leaves out.
PLACES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix with tempered sources, languages and topics keeps."""
    documents = table(spark, tables_dir, "documents")
    return mixed_documents(documents.withColumn("topic", content_topic(F.col("text"))), MIX)


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of each document, as the whole document's encoding has them."""
    return section_tokens(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def surrogate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their personal data replaced, and how many places that changed."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_surrogates(documents, SAMPLE_KEY, count="n_replaced")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the learned quality verdict of each document."""
    return judged_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model fitted on labels outside the held-out third."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return with_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), 4).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    return without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the collection takes in each page, by its address."""
    rules = place_rules(spark, PLACES).unionByName(pattern_rules(spark, USELESS_PAGES))
    return judged_urls(table(spark, tables_dir, "pages"), rules)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's vocabulary differs from other sources and from its language."""
    return source_audit(table(spark, tables_dir, "documents"))
