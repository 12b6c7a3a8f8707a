"""The operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import hamming_index, html_text, infilling, language, mixing, pieces, secrets, token_links
from tripmart.llm.contamination import find_test_texts
from tripmart.llm.line_dedup import remove_repeated_lines
from tripmart.llm.near_duplicates import Similarity, find_near_duplicates
from tripmart.llm.quality import judge_documents
from tripmart.llm.text import count_words
from tripmart.llm.url_rules import ListedRule, address_tokens, host_and_path, judge_urls, mine_rules

LISTED_RULES = (
    ListedRule("allow", "org", "/"),
    ListedRule("block", "example.org", "/es/"),
    ListedRule("block", "example.org", "/en/1"),
    ListedRule("allow", "com", "/fr/"),
    ListedRule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# Bad pages that a mined rule needs, in a table of any size; fewer could be chance.
LEAST_BAD_PAGES = 20


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many credentials each document holds, where they are, and a digest of the known ones to compare runs by."""
    found = secrets.find_secrets(_read(spark, sf_dir, "documents"))
    known, both = F.col("known_secrets"), F.sort_array(F.concat("known_secrets", "random_strings"))

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(f.kind) for f in secrets.FORMATS),
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(both).alias("spans"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its address.

    Labels come from documents: a page's path ends in the number of the
    document it shows, and a toxic or poor document makes a bad page.
    """
    pages, labels = _read(spark, sf_dir, "pages"), _read(spark, sf_dir, "labels")
    host, path = host_and_path(F.col("url"))
    shown = pages.select(host.alias("host"), path.alias("path"))
    number = F.regexp_extract("path", r"/([0-9]{1,18})(\.\w+)?/?$", 1)
    shown = shown.select(address_tokens(F.col("host"), F.col("path")).alias("tokens"), number.alias("number"))
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    labelled = shown.join(labels.select(F.col("doc_id").cast("string").alias("number"), bad.alias("bad")), "number")
    rules = mine_rules(labelled, LEAST_BAD_PAGES, min_confidence=0.6)
    judged = judge_urls(pages, LISTED_RULES, rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, sf_dir, "pages")
    model = html_text.train_on(pages)
    texts = pages.select("page_id", "url", html_text.extract_text(spark, F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = _read(spark, sf_dir, "embeddings")
    codes = hamming_index.fit_codes(vectors, "embedding")
    return hamming_index.search(vectors.where("vec_id % 20 = 0"), vectors, codes, "vec_id", "embedding", k=20)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return find_near_duplicates(_read(spark, sf_dir, "documents"), Similarity(shingle_words=3, percent=85))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return remove_repeated_lines(_read(spark, sf_dir, "documents"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text as vocabulary numbers, and whether they decode to the same text."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = _read(spark, sf_dir, "documents").select("doc_id", "text", pieces.encode(spark, F.col("text"), vocabulary).alias("pieces"))
    restored = pieces.decode(spark, F.col("pieces"), vocabulary).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", "pieces", F.size("pieces").cast("bigint").alias("n_pieces"), restored.alias("restored"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures of every document, and whether to keep it."""
    judged = judge_documents(_read(spark, sf_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "stop_word_ratio", "mean_word_length")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of one and a half times the corpus, by source weights, in the order it is read."""
    docs = _read(spark, sf_dir, "documents")
    mix = mixing.mix_sources(docs, count_words(F.col("text")), SOURCE_WEIGHTS, budget_share=1.5, max_repeats=2)
    taken = (F.col("mix_size") * F.col("repeats")).alias("taken")
    chosen = mix.select("doc_id", F.col("mix_size").alias("size"), "source_size", "target", taken, "source", "mix_time")
    return chosen.orderBy("mix_time", "doc_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a third of them."""
    docs = _read(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = language.train(docs.where(~held_out))
    judged = language.predict(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text rearranged for fill-in-the-middle training, as digests of the new text and of the restored one."""
    new = infilling.rearrange(_read(spark, sf_dir, "documents"))
    output, form = F.col("infilled"), F.col("form")
    return new.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_end").alias("prefix_chars"),
        (F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infilling.restore(output, form), 256).alias("restored_sha256"),
    )


def linked_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every text, and how usual that is."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        byte_level = f.read()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        by_piece = f.read()
    documents, _ = token_links.link_tokens(_read(spark, sf_dir, "documents"), byte_level, by_piece)
    counts = ["n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum"]
    return documents.select("doc_id", *counts, "groups_sha256")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words lie in them."""
    found = find_test_texts(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
    items = F.col("items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
