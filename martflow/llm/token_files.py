"""Write a corpus as packed token ids in document order, and read it back.

The texts are range-partitioned by document id.  Each partition encodes its
documents in order and packs the ids with Simple-8b into segments; a segment
is one row of a Parquet table, which gives the files Spark's commit protocol
and makes them readable from any store Spark reads.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm import simple8b
from martflow.llm.chunks import cut_pieces, encode_texts, slices

#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1_000_000
#: New chunks encoded as one text, and the control character set between them.
GROUP = 200
MARK = "\x01"
SEGMENT = "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, packed binary"
ARROW_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())])


class WordTokenizer:
    """A ``tokenizers`` vocabulary that drops white space, so that each word encodes on its own."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[bytes, bytes] = {}
        (self.mark,) = self._encode([MARK])[0]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, 32 bits each.

        Groups of chunks are encoded as one text with a mark between them,
        which costs half as much as one call's result per chunk.  A group
        in which a chunk has the mark's token itself is encoded one by one.
        """
        out: list[bytes] = []
        for start in range(0, len(chunks), GROUP):
            some = chunks[start:start + GROUP]
            ids = np.array(self._encode([f" {MARK} ".join([*some, ""])])[0], "<u4")
            ends = np.flatnonzero(ids == self.mark)
            if len(ends) == len(some):
                data, edges = ids.tobytes(), [-4, *(4 * ends).tolist()]
                out += [data[a + 4:b] for a, b in pairwise(edges)]
            else:
                out += [np.array(found, "<u4").tobytes() for found in self._encode(some)]
        return out

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, end each document with ``end_id``, and write segments in ascending id order.

    Null and empty texts hold the end id alone.  Rows with equal ids stay
    separate documents, in an order that their texts fix.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, segment = _tokenizer(shipped.value), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        doc_ids: list[pa.Array] = []

        def close() -> pa.RecordBatch:
            columns = [[part], [segment], [pa.concat_arrays(doc_ids)], [np.concatenate(lengths)],
                       [simple8b.encode(np.concatenate(ids))]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SEGMENT, strict=True)],
                                              schema=ARROW_SEGMENT)

        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                found, counts = encode_texts(texts, tokenizer.encode_chunks, tokenizer.known, cut_pieces)
                ids.append(np.insert(found, np.cumsum(counts), np.uint32(end_id)))
                lengths.append(counts + 1)
                doc_ids.append(batch.column("doc_id").slice(start, len(texts)))
                start += len(texts)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield close()
                    ids, lengths, doc_ids, segment = [], [], [], segment + 1
        if ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    # Sampling for the ranges brings keys to the driver, so a hash stands for the text there.
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in the corpus), n_tokens and the ids' CRC-32.

    Segment sizes give each segment its start, so all segments decode in parallel.
    """
    segments = spark.read.parquet(path).withColumn(
        "_n", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))
    parts = segments.groupBy(F.col("part").alias("_part")).agg(F.sum("_n").alias("_all"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_part_start"))
    before = segments.select("part", "segment", "_n").withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = before.join(parts, F.col("part") == F.col("_part")).select(
        F.col("part").alias("_p"), F.col("segment").alias("_s"), (F.col("_part_start") + F.col("_before")).alias("start"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = simple8b.decode(row.packed).astype("<u4")
                lengths = np.array(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "start": row.start + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths, strict=True)]})

    placed = segments.join(starts, (F.col("part") == F.col("_p")) & (F.col("segment") == F.col("_s")))
    return placed.select("start", "doc_ids", "lengths", "packed").mapInPandas(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
