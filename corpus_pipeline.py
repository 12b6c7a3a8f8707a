"""Prepare raw documents for training: tidy, deduplicate, mix and encode them.

run applies the stages in order.  Each takes what the one before has written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import language, mixing, pieces
from tripmart.llm.line_dedup import remove_repeated_lines
from tripmart.llm.near_duplicates import find_near_duplicates
from tripmart.llm.queries import SOURCE_WEIGHTS
from tripmart.llm.storage import shared_folder
from tripmart.llm.text import count_words


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or have no letters.

    Any other text is given the likeliest of the labelled languages, also if it is in none of them, and stays.
    """
    judged = language.predict(docs, language.train(docs))
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document has, and drop documents of which nothing is left."""
    shorter = remove_repeated_lines(docs).where((F.col("n_lines") == 0) | (F.col("n_removed") < F.col("n_lines")))
    return shorter.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document.

    Of rows that share a doc_id the least by its values stays.  Rows without doc_id all stay.
    """
    dropped = find_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    first = rest.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("first"))
    return first.select("first.*").union(rest.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight to as many words as there are; sources that run short are read twice."""
    size = count_words(F.col("text"))
    return mixing.write_out(mixing.mix_sources(docs, size, SOURCE_WEIGHTS, budget_share=1.0, max_repeats=2))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each text as vocabulary numbers."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", pieces.encode(spark, F.col("text"), vocabulary).alias("pieces"))


STAGES = [
    ("known languages", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("vocabulary numbers", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
