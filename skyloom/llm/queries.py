"""Jobs over whole tables: each applies one operator with production settings and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialise, scratch_root
from ..sources.tables import read_table
from . import (embedding_dedup, fill_middle, html_text, jaccard_join, language, mixing, packing, pieces, quality_rules,
               sharding, token_files, whitening)
from .tables import word_count
from .tokens import tokenizer_path


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of eight shards by its id, with the shard it would have among nine."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", 8)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by capped source weights."""
    sized = materialise(read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size")))
    mixed = mixing.repetitions(sized, mixing.repetition_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("repetitions")).alias("taken"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of every document into sequences of at most 2048."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return packing.pack(pieces)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to coded files and describe each document as read back."""
    root = scratch_root(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), root, tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, root)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fixed quarter of them, held out, teaches nothing."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_languages(docs, profiles, "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether basic limits and learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    failed, rule = quality_rules.base_failed(), quality_rules.first_rule(rules)
    return quality_rules.text_statistics(docs, "doc_id").select(
        "doc_id", *quality_rules.STATISTICS[:5], failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"),
        F.when(~failed, rule).alias("rule"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.93."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, and check that each text can be restored."""
    found = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def piece_ids_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode its ids again."""
    model = pieces.model_path()
    read = pieces.decode_ids(pieces.encode_texts(read_table(spark, tables_dir, "documents"), model), model)
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every vector."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
