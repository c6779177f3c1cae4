"""From raw documents to packed training sequences, one written table after another.

Documents of poor quality go, one document of each group of near duplicates stays, sources are
mixed to their target weights, and the result is packed into sequences. Each stage takes
``(spark, docs, folder)``, and all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerwatch.config import fresh_checkpoint_dir
from offerwatch.llm import mixing, near_duplicates, packing, quality


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return quality.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return near_duplicates.first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources get their weights, in random order."""
    rates = mixing.repetition_rates(mixing.tempered_weights(docs))
    return mixing.mix(docs, rates).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of packed sequences, token ids included."""
    return packing.pack(docs, packing.vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of `folder`, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_checkpoint_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
