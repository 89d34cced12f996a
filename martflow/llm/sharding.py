"""Cut a corpus into shards along a Hilbert curve through its metadata.

Documents that are close on the curve are close in every dimension, so each
shard covers a small box of metadata values and a reader's filter on any of
the dimensions skips most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.ranking import add_running_totals
from martflow.session import checkpoint_dir


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place of a cell, given by one coordinate of ``bits`` bits per dimension, on the Hilbert curve.

    The coordinates are turned into the transposed index level by level (exchange
    or invert the low bits below each level), Gray-coded, and their bits interleaved.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low, own, first = step["q"] - 1, F.get(x, step["i"]), F.get(x, F.lit(0))
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        inverted = own.bitwiseAND(step["q"]) != 0
        return F.transform(x, lambda v, j: F.when((j == 0) & inverted, v.bitwiseXOR(low))
                           .when(~inverted & ((j == 0) | (j == step["i"])) & (step["i"] != 0), v.bitwiseXOR(swap))
                           .otherwise(v))

    def gray(x: Column) -> Column:
        coded = [reduce(lambda a, b: a.bitwiseXOR(b), [F.get(x, F.lit(j)) for j in range(i + 1)]) for i in range(n)]
        flips = reduce(lambda a, b: a.bitwiseXOR(b), [
            F.when(coded[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0))
            for b in range(bits - 1, 0, -1)], F.lit(0))
        return F.array(*[c.bitwiseXOR(flips) for c in coded])

    turned = F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn, gray)
    places = F.sequence(F.lit(0), F.lit(bits * n - 1))
    return F.aggregate(places, F.struct(turned.alias("x"), F.lit(0).cast("bigint").alias("h")), lambda a, p: F.struct(
        a["x"].alias("x"),
        (a["h"] * 2 + F.call_function("getbit", F.get(a["x"], p % n),
                                      F.lit(bits - 1) - F.floor(p / n).cast("int"))).alias("h")),
        lambda a: a["h"])


def _quantised(rows: DataFrame, dims: list[str], bits: int) -> DataFrame:
    """Replace each dimension's value by the share of rows with a smaller one, in ``bits`` bits."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("d"), F.col(c).cast("string").alias("v"))
                                 for i, c in enumerate(dims)])).alias("_value")
    counts = rows.select(values).groupBy("_value.d", "_value.v").agg(F.count("*").alias("n"))
    ranked = add_running_totals(counts, [F.col("d"), F.col("v").asc_nulls_first()], {"upto": F.col("n")})
    total = F.lit(max(1, rows.count()))
    cells = ranked.select("d", "v", F.floor(((F.col("upto") - F.col("n")) % total) * (1 << bits) / total)
                          .cast("int").alias("cell")).checkpoint()
    for i, c in enumerate(dims):
        own = cells.where(F.col("d") == i).select(F.col("v").alias("_v"), F.col("cell").alias(f"_cell{i}"))
        rows = rows.join(own, F.col(c).cast("string").eqNullSafe(F.col("_v")), "left").drop("_v")
    return rows


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                    dims: tuple[str, ...] = ("lang", "source"), bits: int = 6) -> DataFrame:
    """Give every document a shard of near-equal bytes and a slot in it.

    Dimensions are ``dims`` and the text's length class.  Returns doc_id, size
    (UTF-8 bytes plus the eight of a length prefix), text_crc32, law ``bytes``,
    shard, slot (from 0 without gaps), grown_shard (null: a new shard count
    cuts all runs anew) and curve_index.  Shard borders lie within half a
    document of equal shares.  A null text counts as empty, null metadata as a
    value of its own; equal texts of equal metadata lie side by side.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("bigint") + 8
    rows = docs.select(F.col(id_col).alias("doc_id"), size.alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).cast("bigint").alias("text_crc32"),
                       F.lpad(F.floor(F.log2(size) * 4).cast("string"), 4, "0").alias("_length"),
                       *[F.col(c).alias(f"_dim{i}") for i, c in enumerate(dims)]).checkpoint()
    names = ["_length", *[f"_dim{i}" for i in range(len(dims))]]
    curve = (_quantised(rows, names, bits)
             .withColumn("curve_index", hilbert_index([F.col(f"_cell{i}") for i in range(len(names))], bits))
             .select("doc_id", "size", "text_crc32", "curve_index"))
    order = [F.col(c) for c in ("curve_index", "text_crc32", "doc_id", "size")]
    placed = add_running_totals(curve, order, {"_upto": F.col("size")})
    total = rows.agg(F.sum("size")).first()[0] or 1
    middle = F.col("_upto") * 2 - F.col("size")
    shard = F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.lit(2 * total))).cast("int")
    placed = placed.withColumn("shard", shard)
    firsts = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min("_pos").alias("_first"))
    return (placed.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("_pos") - F.col("_first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "curve_index"))
