"""The corpus jobs over the stored tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.alignment import align_tokens
from martflow.llm.bpe import token_digests, tokenizer_definition
from martflow.llm.embedding_dedup import embedding_components
from martflow.llm.jaccard_join import jaccard_components
from martflow.llm.lexical_search import rank_documents
from martflow.llm.line_dedup import MIXED_SITES_RATIO, drop_boilerplate_lines
from martflow.llm.mixing import mix_sources
from martflow.llm.quality import quality_report
from martflow.llm.sharding import shard_documents
from martflow.llm.substring_dedup import remove_repeated_strings
from martflow.llm.texts import count_words, page_text
from martflow.llm.token_files import read_token_files, write_token_files
from martflow.llm.url_filters import url_host
from martflow.llm.warc import archived_pages, read_warc, write_warc
from martflow.session import scratch_root


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix takes, at most two passes over any source."""
    return mix_sources(_table(spark, root, "documents"), "doc_id", "source", count_words(F.col("text")),
                       weights=(3, 1, 2), budget_share=1.5, max_repeats=2)


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document and every web page's text without boilerplate lines.

    A page's site is its URL's host, given as ``source``.  Documents name no
    site, so lines that many documents of all sources share go as well.
    """
    docs = drop_boilerplate_lines(_table(spark, root, "documents"), max_overall=MIXED_SITES_RATIO)
    pages = _table(spark, root, "pages").select("page_id", url_host(F.col("url")).alias("source"),
                                                page_text(F.col("html")).alias("text"))
    return docs.unionByName(drop_boilerplate_lines(pages), allowMissingColumns=True)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in 24 shards of near-equal bytes."""
    return shard_documents(_table(spark, root, "documents"), 24)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return quality_report(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the byte-level vocabulary."""
    return token_digests(_table(spark, root, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to packed files and return what the files hold."""
    path = scratch_root(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return jaccard_components(_table(spark, root, "documents"), k=3, percent=90)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occurred earlier are removed."""
    return remove_repeated_strings(_table(spark, root, "documents"), length=100)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical embeddings that each vector belongs to."""
    return embedding_components(_table(spark, root, "embeddings"), min_cosine=0.98)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked or related text."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def archived_web_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every web page to WARC archives, each payload once, and return what the archives hold."""
    path = scratch_root(spark, "warc")
    write_warc(_table(spark, root, "pages"), path, fetched="2024-01-01T00:00:00Z")
    return archived_pages(read_warc(spark, path, with_payload=False))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_tokens(_table(spark, root, "documents"), tokenizer_definition("byte_bpe_50k.json"), model)
