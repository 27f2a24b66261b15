"""Turns raw documents into a sharded training mix, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_leaks
from quarry.llm.mixing import mix_corpus
from quarry.llm.sharding import shard_corpus
from quarry.llm.simhash import keep_one_of_each
from quarry.llm.toxicity import drop_toxic
from quarry.runtime import cut, release

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mixing", mix_corpus),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it wrote.

    Returns the documents of the mix, texts included, each with its shard and its slot there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        done = cut(stage(spark, docs, sf_dir))
        release(docs)
        docs = done
    return docs
