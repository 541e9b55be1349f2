"""Clean a corpus and pack it into training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` has the tables labels and benchmark, and returns
documents with the same columns; the last returns training sequences. Every stage's result is
written and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.llm import decontamination, packing, secrets, simhash, toxicity
from finplan.llm.queries import TOXIC_SCORE, read_table
from finplan.plans.storage import run_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity below the threshold; empty and NULL texts stay."""
    model = toxicity.learn_from_labels(docs, read_table(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model, score="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Texts without words are one group. Rows without an id stay, as do repeated rows of a document that stays.
    """
    groups = simhash.near_duplicates(docs)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    # Columns of documents can have the names of what is found, so they are numbered meanwhile.
    numbered = docs.toDF(*(f"__{i}" for i in range(len(docs.columns))))
    text = f"__{docs.columns.index('text')}"
    found = decontamination.find_benchmark_passages(numbered, read_table(spark, root, "benchmark"), text)
    return decontamination.contamination(found).where(~F.col("contaminated")).select(numbered.columns).toDF(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    redacted = secrets.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of whole documents or parts of one, in buckets of equal length."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table documents under ``root``."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), f"{folder}/{number}")
    return docs
