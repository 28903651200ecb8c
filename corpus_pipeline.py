"""From raw documents to training tokens.

Each stage takes the documents that the stage before it kept and returns those that it keeps,
with the same columns; the last returns the index of the token files it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_items, find_leaks
from strata.llm.mixing import copies, domain_posteriors, fit_domains, fit_rates, quality_domains
from strata.llm.near_duplicates import near_duplicates
from strata.llm.tables import stored
from strata.llm.token_files import read_token_index, write_token_files
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.workspace import run_folder

#: Parts of good and poor text in the mix.
QUALITY_SHARES = [0.88, 0.12]


def row_key() -> Column:
    """A document's id together with its text, so that texts without an id or with a shared one differ.

    Never NULL. Keys sort by id, with missing ids last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """``text`` of ``docs`` with the row's key as its ``doc_id``."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a ``doc_id`` of ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("dropped_key")).distinct()
    return docs.join(keys, row_key() == F.col("dropped_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, score_toxicity(keyed(docs), model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles, and one row of each document."""
    found = stored(near_duplicates(keyed(docs)).select("doc_id", "kept"), "near-duplicates")
    repeated = stored(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows")
    single = without(docs, found.where("not kept").select("doc_id").union(repeated))
    again = docs.join(repeated.select(F.col("doc_id").alias("repeated_key")), row_key() == F.col("repeated_key"))
    return single.unionByName(again.dropDuplicates(["repeated_key"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = benchmark_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, find_leaks(keyed(docs), items))


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as the mix needs: all stay, and some gain copies."""
    labels = quality_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    model = fit_domains(docs, labels, len(QUALITY_SHARES))
    rates = fit_rates(stored(domain_posteriors(keyed(docs), model), "posteriors"), QUALITY_SHARES, keep_all=True)
    rates = rates.select("doc_id", copies(F.col("rate"), F.col("doc_id")).alias("copies"))
    # A document's own row is there already; only further copies are joined.
    more = stored(rates.where("copies > 1").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies")), "copies")
    repeated = docs.join(more, row_key() == F.col("key"), "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return repeated.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns where each document's ids lie in them."""
    path = run_folder(spark, "training-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, path, tokenizer, end_id=1, metadata=("lang", "source"))
    return read_token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
