"""The corpus jobs: each reads tables of a data folder and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm import (
    bpe,
    decontamination,
    kneser_ney,
    language,
    lexical_search,
    line_dedup,
    mixing,
    periodic_runs,
    quality_rules,
    secrets,
    simhash,
    substring_dedup,
    token_counts,
)
from churnlake.session import fresh_location


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram-model tokens of every document, to size a training run."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).drop("text")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    found = substring_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents never enters the fit."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.where(~held_out))
    found = language.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line, exactly or but for one word."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in every document."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}")
        for k, kind in enumerate(secrets.PATTERNS)
    ]
    everything = F.array_sort(F.concat("known", "random"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_text(F.col("known")), 256).alias("base_sha256"),
        secrets.span_text(everything).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def score_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of texts labelled as good, and whether it passes."""
    good = read(spark, data_dir, "labels").where("quality = 1")
    return kneser_ney.score_documents(read(spark, data_dir, "documents"), good)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's BPE ids and of the text they decode to."""
    found = bpe.encode_documents(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes that has half as many words again as all documents.

    Sources in order weigh 3, 1 and 2 in turn, and no text is taken more than twice.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), number % 3 + 1).alias("weight"))
    drawn = mixing.draw_mix(docs, weights, repeats=1.5, most=2)
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda n, d: n + d["words"])
    return drawn.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents whose words best match each benchmark item, from an index of all documents."""
    place = fresh_location(spark, "lexical_index")
    lexical_search.build_index(read(spark, data_dir, "documents")).write.parquet(place)
    return lexical_search.search_index(spark.read.parquet(place), read(spark, data_dir, "benchmark"))


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Where the words of each document repeat in a row: its longest such run, and digests of all and of what is left."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.expr("transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period))"))
    length, period = longest["length"], -longest["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-longest["start"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
