"""From landed documents to token-ready training data, stage by stage.

Each stage is a function of (spark, documents, folder of landed tables) that
returns the documents it keeps, with their columns. ``run`` writes what a stage
returns and hands it to the next, so a lost executor never costs more than the
present stage. The last stage returns the documents' token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import byte_bpe, decontamination, language_id, line_dedup, near_dedup
from tradewind.llm.staging import read, staged

# Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
# Texts that share this percentage of their five-word shingles add too little to train on both.
NEAR_DUPLICATE_PERCENT = 80


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with ``lang`` set to the predicted one.

    Texts without a letter and those that no language explains best are dropped.
    """
    found = language_id.identify(docs, language_id.fit_languages(docs))
    return (found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
            .select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns]))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that many of them repeat; ``n_chars`` follows the text.

    Documents that have no word left are dropped.
    """
    kept = line_dedup.drop_common_lines(docs, line_dedup.index_lines(docs))
    return kept.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                         for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest id."""
    gone = near_dedup.near_duplicates(docs, threshold=NEAR_DUPLICATE_PERCENT).filter("NOT kept").select("doc_id").distinct()
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and token ids of every document."""
    ids = byte_bpe.encode_column(F.col("text"), byte_bpe.load_ranks())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
