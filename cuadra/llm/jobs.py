"""Runnable corpus jobs: ``run_*(spark, tables_folder) -> DataFrame``.

Each job applies one operator to a whole table and reduces texts, token ids and
files to lengths and digests, so that results can be compared across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import (alignment, bpe, chat, embedding_dedup, exact_dedup, html_text, licenses, ngram_join, packing,
                        quality, resampling, token_files, warc)
from cuadra.llm.common import table
from cuadra.session import new_run_dir

WINDOW = 2048         # ids of a training sequence
FILE_END_ID = 2       # ends a document in token files
SEQUENCE_END_ID = 1   # ends a document in training sequences


def sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's file from ``TOKENIZER_DIR``. Its content itself goes to the
    tasks, so only the driver needs the file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def word_tokenizer() -> str:
    """The word tokenizer's ``tokenizer.json`` text."""
    return tokenizer_file("word_bpe_49k.json").decode()


def n_ids(ids: str) -> Column:
    return (F.length(ids) / 4).cast("long")


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    spec = word_tokenizer()
    ids = bpe.decode(bpe.encode(table(spark, folder, "documents"), spec), spec)
    return ids.select("doc_id", n_ids("ids").alias("n_tokens"), sha256("ids").alias("ids_sha256"),
                      sha256("text").alias("decoded_sha256"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to seekable files and read them back."""
    docs = table(spark, folder, "documents")
    catalog = token_files.write_token_files(
        bpe.encode(docs, word_tokenizer()), docs.select("doc_id"), new_run_dir(spark, "tokens"), FILE_END_ID)
    return token_files.read_token_files(catalog).select(
        "doc_id", "start", n_ids("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack(docs: DataFrame) -> DataFrame:
    """Where each piece of each of ``docs`` lies in the training sequences."""
    pieces = packing.pack_documents(bpe.encode(docs, word_tokenizer()), WINDOW, SEQUENCE_END_ID)
    return pieces.select("doc_id", "start", n_ids("ids").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences."""
    return pack(table(spark, folder, "documents"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share most of their four-word sequences."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure and decide for every document."""
    return quality.judge(table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records that the archives hold."""
    files = warc.write_archives(table(spark, folder, "pages"), new_run_dir(spark, "web_archives"))
    page = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("long")
    return warc.read_archives(files).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens stand for each other in every document."""
    return alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
                                  tokenizer_file("piece_bpe_32k.model"))


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings that point nearly the same way."""
    return embedding_dedup.similar_vectors(table(spark, folder, "embeddings"))


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that are most like the benchmark's texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the output."""
    read = chat.format_chats(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), sha256("loss").alias("loss_sha256"), "formatted_chars")
