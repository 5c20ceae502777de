"""Turns a table of documents into packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, tables_dir)``.  All but the last return the
columns of documents; other columns of ``docs`` are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm import jaccard_join, language, mixing, packing, quality_rules
from skyloom.llm.tables import small_side, word_count
from skyloom.llm.tokens import tokenizer_path
from skyloom.session import materialise, scratch_root
from skyloom.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language identified; drop documents too far from every language.

    How far is too far is learned from the good documents of ``labels``.
    """
    profiles = language.learn_profiles(docs)
    least = language.learn_least_scores(docs, read_table(spark, tables_dir, "labels"), profiles)
    found = language.identify_languages(docs, profiles, *COLUMNS)
    return found.where(language.is_told(least)).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that basic limits or the rules learned from ``labels`` reject."""
    rules = quality_rules.learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    measured = quality_rules.text_statistics(docs, *COLUMNS)
    return measured.where(~quality_rules.base_failed() & quality_rules.first_rule(rules).isNull()).select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8.

    Rows that repeat an id and text are copies too.
    """
    # Two hashes of 64 bits: one alone would confuse a few of ten billion documents.
    row = F.concat_ws(" ", F.xxhash64("doc_id", "text"), F.xxhash64("text", F.lit(1), "doc_id"))
    docs = docs.select(*COLUMNS, row.alias("_row"))
    groups = materialise(jaccard_join.jaccard_components(docs, "_row", width=5, percent=80))
    gone = materialise(groups.where("_row != component_id").select("_row").distinct())
    kept = docs.join(small_side(gone), "_row", "left_anti")
    repeated = materialise(groups.groupBy("_row").count().where("count > 1").select("_row"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(small_side(repeated), "_row", "left_anti").unionByName(once)
    return kept.select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target sizes."""
    sized = materialise(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixed = mixing.repetitions(docs.select(*COLUMNS), mixing.repetition_plan(sized))
    times = F.when(F.col("repetitions") > 0, F.sequence(F.lit(1), F.col("repetitions").cast("int")))
    return mixed.withColumn("_time", F.explode(times)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place each document's pieces in training sequences of at most 2048 token ids."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()))


STAGES = [
    ("identify language", identify_language),
    ("filter quality", filter_quality),
    ("drop near copies", drop_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage but the last is written and read again."""
    root = scratch_root(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
