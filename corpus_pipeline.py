"""Turn the stored documents into a tokenised training mix, stage by stage.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns their tokens.  Between stages the documents
are written as Parquet under the session's checkpoint folder, so a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.bpe import encode_documents, tokenizer_definition
from martflow.llm.jaccard_join import jaccard_components
from martflow.llm.line_dedup import MIXED_SITES_RATIO, drop_boilerplate_lines
from martflow.llm.mixing import mix_sources
from martflow.llm.quality import keep_good_documents
from martflow.llm.texts import count_words
from martflow.session import scratch_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines of their source or of all; ``n_chars`` follows the text."""
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("doc")
    kept = drop_boilerplate_lines(docs.select("source", "text", others), max_overall=MIXED_SITES_RATIO)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def numbered(docs: DataFrame) -> DataFrame:
    """Each document as ``doc`` with a ``row`` number of its own, as ids may be null or repeat.

    Stages read stored files, which give their rows the same numbers each time.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that near copies connect, the one stored first."""
    rows = numbered(docs)
    firsts = jaccard_components(rows, k=5, percent=80, id_col="row", text_col="doc.text").where("doc_id = component_id")
    return rows.join(firsts, F.col("row") == F.col("doc_id"), "left_semi").select("doc.*")


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the sources' target proportions; one that the mix passes twice is there twice."""
    rows = numbered(docs)
    mix = mix_sources(rows, "row", "doc.source", count_words(F.col("doc.text")), weights=(3, 1, 2),
                      budget_share=1.5, max_repeats=2, shuffle_by=F.struct("doc.doc_id", "doc.text"))
    times = mix.where("taken > 0").select(F.col("doc_id").alias("taken_row"), F.expr("CAST(taken DIV size AS INT)").alias("times"))
    return (rows.join(times.hint("shuffle_hash"), F.col("row") == F.col("taken_row"))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encode_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near copies", one_of_each_copy),
    ("source mix", training_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; every result but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_root(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
    return docs
