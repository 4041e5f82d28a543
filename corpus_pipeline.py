"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on all documents that its
predecessor kept; between stages the documents are written and read again.
Null and empty texts are documents like others (near duplicates of each other), rows
that share an id but not their text are all kept, and extra columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import decontamination, packing, pii, simhash, toxicity
from eventflow.llm.textops import free_name, read_table
from eventflow.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the score is learned from the labelled ones."""
    model, score = toxicity.fit_on_tables(docs, read_table(spark, tables_dir, "labels")), free_name(docs, "toxicity")
    return model.add_score(docs, into=score).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in the benchmark."""
    found = free_name(docs, "contamination")
    marked = decontamination.add_contamination(docs, read_table(spark, tables_dir, "benchmark"), into=found)
    return marked.where(~decontamination.is_contaminated(found)).drop(found)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data; ``n_chars``, where given, is the length that follows."""
    redacted = pii.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, placed in sequences of one training window."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        out = new_output_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
