"""Prepares the documents for training: filter, deduplicate, decontaminate, mask secrets, pack.

Each stage takes (spark, docs, tables) and returns a DataFrame. It is written as Parquet and read again
before the next stage, so a stage never runs twice and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inundata.llm.decontamination import drop_contaminated
from inundata.llm.packing import pack_corpus
from inundata.llm.quality_rules import drop_poor_documents
from inundata.llm.secret_scan import mask_secrets
from inundata.llm.simhash import keep_one_of_each_group
from inundata.llm.storage import new_folder, read_table

STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_corpus),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the result is the packed pieces with their token ids."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
