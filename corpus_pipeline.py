"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept, and its decision takes
effect: low-quality and toxic documents go, one document of each group of near duplicates
stays, and what remains is packed into windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundreel.llm.near_dedup import drop_near_duplicates
from soundreel.llm.quality import keep_good_documents
from soundreel.llm.retrieval_packing import packed_pieces
from soundreel.llm.toxicity import drop_toxic_documents
from soundreel.sources.sinks import new_run_dir, write_new_table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_new_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
