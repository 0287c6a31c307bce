"""All three reports straight from the platform's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import classifier, reports
from revlens.sources import sinks, tables

STAGED = {"reviews": tables.reviews, "businesses": tables.businesses,
          "cuisine_keywords": tables.cuisine_keywords, "stop_words": tables.stop_words}


def run_exported_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the full and the sample report and train the cuisine classifier on exports in ``tables_dir``.

    A quoted record may span lines, so only one task can read a file. The exports are
    therefore parsed once and staged as Parquet in ``out_dir/tables``, from which all jobs read. Each
    publishes its outputs in a folder of its own: ``full``, ``sample`` and ``classifier``.
    Returns the top words of both reports, with their ``profile``.
    """
    staged = f"{out_dir}/tables"
    for name, read in STAGED.items():
        sinks.write_table(read(spark, tables_dir), tables.table_path(staged, name))
    full = reports.run_full_report(spark, staged, f"{out_dir}/full")
    sample = reports.run_sample_report(spark, staged, f"{out_dir}/sample")
    predictions = classifier.run_cuisine_classifier(spark, staged, f"{out_dir}/classifier")
    sinks.write_table(predictions, f"{out_dir}/classifier/predictions")
    return (full.select(F.lit("full").alias("profile"), "*")
            .unionByName(sample.select(F.lit("sample").alias("profile"), "*")))
