"""Find texts that share most of their word shingles, by T-occurrence search.

Texts with equal shingle sets are one class from the start.  The others are
routed by bands of min-hashes: two sets at the threshold miss each other in all
bands with a chance below ``MISS``.  What bands connect is cut into
blocks of bounded size, ordered by set size, and each pair of blocks that may
hold similar sets is searched in one task.  There the sets' inverted lists are
searched for the texts that occur in enough of a query's lists: short lists
are merged, the few longest only probed for what the merge left (DivideSkip).
Every reported link is an exact comparison of shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import connected_components, local_roots
from martflow.llm.hashing import mix, shingles
from martflow.operators.ranking import add_running_totals
from martflow.session import checkpoint_dir

MISS = 1e-9
ROWS = 3
#: Shingles per block; a task holds two blocks.
BLOCK_SHINGLES = 400_000
#: Cost of one step of a list merge, as a share of a probe's step.
MERGE_COST = 0.5


def band_count(threshold: float) -> int:
    """Bands of ``ROWS`` min-hashes that keep the chance to miss a pair at the threshold below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold ** ROWS))


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """One key per band: a hash of the band's min-hashes of a set."""
    seeds = mix(np.arange(1, bands * ROWS + 1, dtype=np.uint64))[:, None]
    least = np.full(bands * ROWS, ~np.uint64(0))
    for start in range(0, len(found), 4096):
        np.minimum(least, ((found[None, start:start + 4096] ^ seeds) * (seeds | np.uint64(1))).min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, ROWS).T:
        keys = mix(keys + column)
    return keys


def set_signatures(docs: DataFrame, k: int, bands: int) -> DataFrame:
    """Per document: its set's size, two hashes that stand for the set, its text's hash, and its band keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *row, text in zip(batch["id"], batch["no_id"], batch["text_hash"], batch["text"], strict=True):
                found = shingles(text, k)
                whole = np.array([found.sum(), mix(found ^ np.uint64(7)).sum()], np.uint64).view(np.int64)
                rows.append((*row, len(found), *whole, band_keys(found, bands).view(np.int64) if len(found) else []))
            yield pd.DataFrame(rows, columns=["id", "no_id", "text_hash", "n_shingles", "h1", "h2", "bands"])

    # In pandas, a null would turn a batch's ids into floats.
    whole = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id"),
                        F.xxhash64("text").alias("text_hash"), "text")
    signed = whole.mapInPandas(run, "id bigint, no_id boolean, text_hash bigint, n_shingles bigint, h1 bigint, h2 bigint, "
                                    "bands array<bigint>")
    return signed.withColumn("doc_id", F.when(~F.col("no_id"), F.col("id"))).drop("id", "no_id")


def occurrence_search(sets: list[np.ndarray], percent: int, apart: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For sets in order of size, yield each set's place and the later sets that are similar to it.

    Similar means that 100 times the common shingles reach ``percent`` times the
    union's.  With ``apart``, only sets of different ``apart`` values are compared.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    lists = owner[np.argsort(inverse, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(inverse, minlength=len(tokens)))])
    own = np.split(inverse, np.cumsum(sizes)[:-1])
    for q, mine in enumerate(own):
        n, length = sizes[q], first[mine + 1] - first[mine]
        needed = math.ceil(2 * percent * n / (100 + percent))
        if np.count_nonzero(length > 1) < needed:
            continue
        order = np.argsort(length)
        skipped = min(needed - 1, int(needed / (MERGE_COST * math.log2(length[order[-1]] + 1) + 1)))
        short, long = mine[order[:n - skipped]], mine[order[n - skipped:]]
        width = first[short + 1] - first[short]
        at = np.repeat(first[short] - np.cumsum(width) + width, width) + np.arange(width.sum())
        count = np.bincount(lists[at], minlength=len(sets))
        found = np.flatnonzero(count >= needed - skipped)
        found = found[found > q]
        if apart is not None:
            found = found[apart[found] != apart[q]]
        common = count[found]
        for token in long if len(found) else ():
            inverted = lists[first[token]:first[token + 1]]
            place = np.minimum(np.searchsorted(inverted, found), len(inverted) - 1)
            common += inverted[place] == found
        similar = found[100 * common >= percent * (n + sizes[found] - common)]
        if len(similar):
            yield q, similar


def _search_tasks(members: DataFrame, percent: int) -> DataFrame:
    """Cut routed sets (node, component, n_shingles) into blocks and pair the blocks to search.

    Blocks follow (component, size), so a component that fits is searched in
    one block, and of a larger one only blocks within the threshold's size ratio meet.
    """
    order = [F.col("component"), F.col("n_shingles"), F.col("node")]
    placed = (add_running_totals(members, order, {"_upto": F.col("n_shingles")})
              .withColumn("block", F.floor((F.col("_upto") - F.col("n_shingles")) / BLOCK_SHINGLES)))
    spans = placed.groupBy("component", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    a, b = spans.alias("a"), spans.alias("b")
    pairs = a.join(b, (F.col("a.component") == F.col("b.component")) & (F.col("a.block") <= F.col("b.block"))
                   & (100 * F.col("a.high") >= percent * F.col("b.low")))
    tasks = pairs.select(F.col("a.component").alias("_c"), F.col("a.block").alias("t1"), F.col("b.block").alias("t2"))
    sides = tasks.select("*", F.explode(F.array_distinct(F.array("t1", "t2"))).alias("_b"))
    return placed.join(sides, (F.col("component") == F.col("_c")) & (F.col("block") == F.col("_b"))).select(
        "node", "id", "text_hash", "size", "block", "t1", "t2")


def jaccard_components(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for every document.

    Two documents link if their sets of k-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; A to Z are compared as a to
    z.  ``component_id`` is the smallest id reachable by links, the document's own included, and
    ``n_links`` the number of documents linked directly.  Texts of fewer words
    are one shingle; null texts and texts without words link with nothing.
    Repeated rows of one id count as copies, and different texts under one id
    are compared as if they had their own.  A null id names no component
    unless all ids in it are null.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = set_signatures(rows, k, band_count(percent / 100)).checkpoint()
    worded = signed.where("n_shingles > 0")
    classes = worded.groupBy("n_shingles", "h1", "h2").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "bands")).alias("first"),
        F.count("*").alias("size")).select(
        F.col("n_shingles").alias("_n"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), F.col("first.doc_id").alias("id"),
        F.col("first.text_hash").alias("text_hash"), F.col("first.bands").alias("bands"), "size").checkpoint()
    # Classes are numbered as they are stored, so that every later read gives them the same numbers.
    classes = classes.withColumn("node", F.monotonically_increasing_id())

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = (banded.groupBy(F.col("band").alias("_band")).agg(F.min("node").alias("b"), F.count("*").alias("_size"))
              .where("_size > 1"))
    routes = banded.join(shared, F.col("band") == F.col("_band")).select(F.col("node").alias("a"), "b")
    routed = connected_components(routes).withColumnRenamed("node", "_node")
    members = classes.join(routed, F.col("node") == F.col("_node")).select(
        "node", "id", "text_hash", "component", F.col("_n").alias("n_shingles"), "size")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [shingles(text, k) for text in group["text"]]
        order = np.argsort([len(s) for s in sets], kind="stable")
        group, sets = group.iloc[order], [sets[i] for i in order]
        ids, size, n_links = group["node"].to_numpy(), group["size"].to_numpy(), np.zeros(len(group), np.int64)
        two = group["t1"].iloc[0] != group["t2"].iloc[0]
        root = np.arange(len(sets))
        for q, similar in occurrence_search(sets, percent, group["block"].to_numpy() if two else None):
            n_links[q] += size[similar].sum()
            n_links[similar] += size[q]
            new = similar[root[similar] != root[q]]
            if len(new):
                root = local_roots(len(sets), np.concatenate([np.arange(len(sets)), np.full(len(new), q)]),
                                   np.concatenate([root, new]))
        return pd.DataFrame({"a": ids, "b": ids[root], "n": n_links})[n_links > 0]

    tasks = _search_tasks(members, percent).hint("shuffle_hash")
    same_text = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    found = (rows.join(tasks, same_text).select("node", "size", "block", "t1", "t2", "text")
             .groupBy("t1", "t2").applyInPandas(search, "a bigint, b bigint, n bigint").checkpoint())
    joined = (connected_components(found.select("a", "b")).withColumnRenamed("node", "_node")
              .join(classes.select("node", "id"), F.col("_node") == F.col("node")).select("_node", "component", "id"))
    names = joined.groupBy(F.col("component").alias("_component")).agg(F.min("id").alias("name"))
    joined = joined.join(names, F.col("component") == F.col("_component")).select("_node", "name")
    links = found.groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("_links"))
    named = (classes.join(joined, F.col("node") == F.col("_node"), "left").join(links, F.col("node") == F.col("_a"), "left")
             .select("_n", "_h1", "_h2", F.coalesce("name", "id").alias("component_id"),
                     (F.coalesce("_links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    same = (F.col("n_shingles") == F.col("_n")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2"))
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
