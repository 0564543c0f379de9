"""One job per operator: (spark, folder of tables) -> one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow.llm.extraction import extract_text
from catchflow.llm.fingerprints import fingerprint, lexicon, likeness
from catchflow.llm.infilling import infill, infilled_digests
from catchflow.llm.language import language_of, learn_languages
from catchflow.llm.mixing import mix_sources
from catchflow.llm.near_duplicates import near_duplicates
from catchflow.llm.neighbours import with_next
from catchflow.llm.packing import pack_documents
from catchflow.llm.quality import fit_quality, quality_of
from catchflow.llm.token_counts import count_tokens
from catchflow.llm.urls import judge_urls, mine_rules
from catchflow.llm.warc import read_archives, write_archives
from catchflow.session import new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one kept."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy, whose last
    quarter is replaced by the beginning of the next document, with the
    likeness to the edited copy and to the next document."""
    docs = _table(spark, folder, "documents")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = lexicon(docs)
    printed = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"), chosen)), "doc_id", ["text", "fingerprint"])
    n_chars = F.length("text").cast("long")
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    both = printed.select("doc_id", n_chars.alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    both = both.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), "fingerprint",
        fingerprint(F.col("edited"), chosen).alias("edited_fingerprint"), "next_fingerprint",
    )
    return both.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language. Two thirds of the documents, by a
    checksum of the id, are learned from; the others are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language_of(docs, learn_languages(docs.where(~held_out)), F.col("text"))
    judged = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trees = fit_quality(docs, _table(spark, folder, "labels"))
    judged = docs.select("doc_id", quality_of(docs, trees, F.col("text")).alias("found"))
    return judged.select("doc_id", "found.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text."""
    return extract_text(_table(spark, folder, "pages"))


#: Rules for addresses, by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed. Rules are mined from the labels of
    the documents that addresses name by number: of low quality or toxic is bad."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels")
    labels = labels.select(F.col("doc_id").cast("string").alias("number"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract("url", r"://[^?#]*/([0-9]+)", 1)
    labelled = pages.select("url", number.alias("number")).join(labels, "number").select("url", "bad")
    return judge_urls(pages, URL_RULES, mine_rules(labelled))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all pages' records, after writing them to WARC archives in
    the cluster's shared folder and reading those back."""
    path = new_work_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")
    return read_archives(spark, path)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the training sequences.
    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR by default."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers)).drop("doc_row")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's number of tokens and whether it is over the limit.
    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR by default."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for infilling, with digests of the rearranged
    text and of the one rebuilt from it."""
    return infilled_digests(infill(_table(spark, folder, "documents")))
