"""Token counts of texts under a sentencepiece model, kept in a digest cache.

The cache is an append-only Parquet table of (digest of a text, tokens), in one
folder for each tokenizer version; the version is a digest of the model and the
library's version. A run joins its texts to the cache, encodes each text that
the cache lacks once, however many documents share it, and appends the new
counts. Texts are digested as they are, for any change (even of white space)
can change a count; only a null text counts as an empty one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.staging import read, staged
from tradewind.session import work_dir

MODEL_FILE = "piece_bpe_32k.model"
# Longest text, in tokens, that a training window takes whole.
TOKEN_LIMIT = 4096
_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(model: bytes) -> str:
    import sentencepiece

    return hashlib.sha256(sentencepiece.__version__.encode() + b"\0" + model).hexdigest()[:32]


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _encode(model: bytes):
    """A task's counter: batches of (digest, text) to (digest, n_tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts = [len(pieces.encode(t.as_py(), num_threads=1)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["digest"].cast(pa.binary()), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def cached_counts(texts: DataFrame, model: bytes, cache: str) -> DataFrame:
    """(digest, n_tokens) of at least every text of ``texts``, after adding what ``cache`` lacked.

    ``cache`` is a folder that all executors reach. Runs may share it: a count
    that two runs add at once is stored twice and read once.
    """
    spark = texts.sparkSession
    table = f"{cache.rstrip('/')}/{tokenizer_version(model)}"
    spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(table)
    known = spark.read.schema(_COUNTS).parquet(table)
    text = F.coalesce("text", F.lit(""))
    misses = (texts.select(text_digest(text).alias("digest"), text.alias("text"))
              .groupBy("digest").agg(F.any_value("text").alias("text"))
              .join(known, "digest", "left_anti"))
    misses.mapInArrow(_encode(model), _COUNTS).write.mode("append").parquet(table)
    return (spark.read.schema(_COUNTS).parquet(table)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, model: bytes, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs``.

    No begin, end or padding tokens are counted and nothing is truncated. A
    null text has no bytes and no tokens, repeated rows are counted alike, and
    other columns play no part.
    """
    # Stored before the join, whose shuffle can then be split at a very common text.
    counts = staged(cached_counts(docs, model, cache), "token-counts")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text_digest(text).alias("digest"))
            .join(counts, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the cache lies in the session's work folder.

    ``tokenizer_dir`` holds the model file and defaults to TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    return count_tokens(read(spark, root, "documents"), model, f"{work_dir(spark)}/token_counts")
