"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
the tables. Its result is written as Parquet and read again for the next stage.

Documents need doc_id, text, lang and source; all other columns stay as they are,
whatever their names, up to packing. Null texts count as empty. Rows that share a doc_id are
copies of one document, of which one stays; rows without doc_id are documents of their
own. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.batches import saved
from revlens.llm.mixing import content_topic, mixing_rates, sampled, token_totals
from revlens.llm.near_dedup import without_near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.pii import with_surrogates
from revlens.llm.queries import MIX, SAMPLE_KEY, TOXIC_FROM, held_out, table
from revlens.llm.toxicity import fit_toxicity, with_toxicity


def unused(documents: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    while name in documents.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    score = unused(documents, "toxicity")
    scored = with_toxicity(documents, fit_toxicity(documents, labels), score)
    return scored.where(F.col(score) < TOXIC_FROM).drop(score)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(documents)


def replace_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; texts keep their length."""
    return with_surrogates(documents, SAMPLE_KEY)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    topic = unused(documents, "topic")
    targets = {topic if column == "topic" else column: goal for column, goal in MIX.items()}
    described = documents.withColumn(topic, content_topic(F.col("text")))
    counted = saved(token_totals(described, list(targets)), "token-totals")
    return sampled(described, mixing_rates(counted, targets)).drop(topic)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result holds the packed pieces."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return documents
