"""From raw documents to a training mix: five stages, each of which reads what
the one before it kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.decontamination import benchmark_leaks
from cartlens.llm.language import identify_language, learn_profiles
from cartlens.llm.line_chunks import remove_repeated_chunks
from cartlens.llm.mixing import mix_sources
from cartlens.llm.near_duplicates import near_duplicate_groups
from cartlens.session import materialize


def row_name() -> Column:
    """What tells a document from others.  Ids may be missing or stand for several texts, so
    the text is part of it; names without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus itself labels.  A text
    goes if it is null, has no letter, or is like none of the languages."""
    judged = identify_language(docs, learn_profiles(docs), lang_col="_language", score_col="_likeness")
    return judged.where("_language != 'und' and _likeness >= 0.1").drop("_language", "_likeness")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds.
    A document of which nothing is left goes."""
    cleaned = remove_repeated_chunks(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.where(~((F.col("n_removed") > 0) & (F.trim("text") == ""))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one
    without an id only if the group has no other.  Rows that repeat an id and
    text are one document, of which one row stays."""
    name = row_name()
    groups = materialize(near_duplicate_groups(docs.select(name.alias("doc_id"), "text")), "near-duplicates")
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("_first")).agg(F.count(F.lit(1)).alias("_rows"))
    kept = docs.withColumn("_name", name).join(first, F.col("_name") == F.col("_first"))
    repeated = kept.where("_rows > 1").dropDuplicates(["_name"]).select(docs.columns)
    return kept.where("_rows = 1").select(docs.columns).unionByName(repeated)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    named = docs.select(row_name().alias("doc_id"), "text")
    leaks = benchmark_leaks(named, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = materialize(leaks.select(F.col("doc_id").alias("_leaking")).distinct(), "leaks")
    return docs.join(leaking, row_name() == F.col("_leaking"), "left_anti")


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words it takes of each."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
