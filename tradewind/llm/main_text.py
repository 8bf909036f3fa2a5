"""The article text of web pages, without menus, adverts, comments and other surroundings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.block_labeller import BlockLabeller, train
from tradewind.llm.html_blocks import text_blocks
from tradewind.llm.staging import read

# Pages labelled together in a task.
PAGES = 500


def main_text_column(html: Column, model: BlockLabeller) -> Column:
    """The blocks of a page that the model takes for its article, joined by line feeds."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts = []
            for a in range(0, len(pages), PAGES):
                blocks = [text_blocks(p or "") for p in pages.slice(a, PAGES).to_pylist()]
                texts += ["\n".join(b.text for b, keep in zip(page, labels) if keep)
                          for page, labels in zip(blocks, model.label(blocks))]
            yield pa.array(texts, pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    A page that is null, empty or has no article has an empty text. Repeated
    rows give equal results, and other columns play no part.
    """
    return (pages.select("page_id", "url", main_text_column(F.col("html"), model).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, root, "pages"), train())
