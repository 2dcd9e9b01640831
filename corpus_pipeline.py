"""From raw documents to packed training sequences, one stored table for each stage.

Every stage takes the documents that the one before it kept, as it wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import queries
from fleetspark.llm.line_templates import drop_repeated_lines
from fleetspark.llm.near_duplicates import drop_near_duplicates
from fleetspark.llm.personal_data import mask_personal_data
from fleetspark.llm.quality import score_quality
from fleetspark.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length that a text now has."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose lines read like junk."""
    scored = score_quality(docs, queries.quality_model(spark, sf_dir), out="quality_score")
    return scored.filter(F.col("quality_score") >= queries.GOOD_FROM).select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line in the first document that has it."""
    return _documents(drop_repeated_lines(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, radius=3).select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _documents(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and place them in training sequences."""
    return queries.packed(docs, queries.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the placed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
