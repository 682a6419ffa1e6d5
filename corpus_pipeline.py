"""The corpus pipeline: documents in, filtered, cleaned and tokenized documents out.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from churnlake.llm.jobs import read
from churnlake.session import fresh_location


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_first(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.remove_benchmark(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stages are kept in the shared checkpoint folder."""
    docs = read(spark, data_dir, "documents")
    place = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
