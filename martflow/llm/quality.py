"""Quality rules applied as a short-circuit cascade.

All rules must pass, so their order changes only the cost.  Each rule's run
time and rejection rate are measured on a bounded sample, and the rule that
rejects most per second goes first; later rules see only texts that passed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.texts import lines, words

SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named condition on a text and its words that is true for texts to reject."""

    name: str
    rejects: Callable[[Column, Column], Column]


def n_symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("bigint")


def n_table_bars(text: Column) -> Column:
    """Single bars that part the cells of a table: three neighbouring lines or more have equally many.

    Two lines of words joined by bars agree by chance now and then, so they are no table yet.
    """
    def in_rows(bars: Column) -> Column:
        def same(n: Column, i: Column, *steps: int) -> Column:
            return reduce(Column.__and__, [F.get(bars, i + step) == n for step in steps])

        rows = F.filter(bars, lambda n, i: same(n, i, -2, -1) | same(n, i, -1, 1) | same(n, i, 1, 2))
        return F.aggregate(rows, F.lit(0), lambda total, n: total + n)

    bars = F.transform(lines(text), lambda line: F.regexp_count(line, F.lit(r"(?<!\|)\|(?!\|)")))
    # A one-element array binds the counts to a name, so that each line is searched once.
    return F.when(F.contains(text, F.lit("|")), F.get(F.transform(F.array(bars), in_rows), F.lit(0))).otherwise(F.lit(0))


def n_stray_symbols(text: Column) -> Column:
    """Symbols other than the bars between a table's cells."""
    return n_symbols(text) - n_table_bars(text)


def n_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    worded = F.filter(lines(text), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(worded) - F.size(F.array_distinct(worded))).cast("bigint")


def n_repeated_words(tokens: Column) -> Column:
    """Words inside any window of three words that occurs twice or more, the first occurrence included.

    The windows' hashes are sorted with their positions, so equal windows are neighbours.
    """
    at = F.sequence(F.lit(0), F.size(tokens) - 3)
    windows = F.transform(at, lambda i: F.struct(
        F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")))

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"])
                        | (F.get(ordered, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    # A one-element array binds the sorted windows to a name, so that they are sorted once.
    starts = F.flatten(F.transform(F.array(F.sort_array(windows)), repeated))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return F.when(F.size(tokens) >= 4, covered).otherwise(F.lit(0)).cast("bigint")


def with_words(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("_text", F.col(text_col)).withColumn("_words", words(F.col("_text")))


def default_rules(min_words: int = 50, max_repeated: float = 0.5, max_symbols: float = 0.1,
                  max_repeated_lines: float = 0.3, max_shouting: float = 0.5,
                  word_length: tuple[float, float] = (2.0, 15.0)) -> list[Rule]:
    """Reject short texts, repetition, markup and symbol noise, shouting and odd word lengths.

    Repeated lines are measured against ten lines at least, so that one
    repeated heading does not condemn a text of a few lines.
    """
    def n(tokens: Column) -> Column:
        return F.greatest(F.size(tokens), F.lit(1))

    def odd_length(text: Column, tokens: Column) -> Column:
        letters = F.length(F.array_join(tokens, ""))
        return (letters < word_length[0] * n(tokens)) | (letters > word_length[1] * n(tokens))

    return [
        Rule("few_words", lambda text, tokens: F.size(tokens) < min_words),
        Rule("repeated_words", lambda text, tokens: n_repeated_words(tokens) > max_repeated * n(tokens)),
        Rule("symbols", lambda text, tokens: n_stray_symbols(text) > max_symbols * n(tokens)),
        Rule("repeated_lines", lambda text, tokens: n_repeated_lines(text)
             > max_repeated_lines * F.greatest(F.size(lines(text)), F.lit(10))),
        Rule("shouting", lambda text, tokens: F.coalesce(F.regexp_count(text, F.lit(r"\b\p{Lu}{2,}\b")), F.lit(0))
             > max_shouting * n(tokens)),
        Rule("word_length", odd_length),
    ]


def order_rules(docs: DataFrame, text_col: str, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per second, measured on about ``sample_rows`` documents.

    The sample decides the order alone; no verdict depends on it.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = with_words(docs.select(text_col).sample(share, seed=5), text_col).select("_text", "_words").persist()
    n = max(1, sample.count())
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.rejects(F.col("_text"), F.col("_words"))).count()
        worth[rule.name] = (rejected / n) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule], text: Column, tokens: Column) -> Column:
    """True if no rule rejects; a rule runs only where all before it passed."""
    first, *rest = [F.coalesce(rule.rejects(text, tokens), F.lit(False)) for rule in rules]
    return reduce(lambda case, rejects: case.when(rejects, False), rest, F.when(first, False)).otherwise(True)


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Documents that pass all rules, with their columns unchanged; a null text counts as empty and goes."""
    ordered = order_rules(docs, text_col, rules or default_rules())
    text = F.col(text_col)
    # A one-element array binds the words to a name; as a column, the filter would split the text again in every rule.
    return docs.where(F.exists(F.array(words(text)), lambda tokens: passes(ordered, text, tokens)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: list[Rule] | None = None, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Per document its counts, ``base_failed`` (too short or too repetitive) and the cascade's verdict ``kept``.

    Null and empty texts have no words and fail.  Counts are whole-text counts;
    repeated rows are reported once each.
    """
    base = {"few_words", "repeated_words"}
    ordered = order_rules(docs, text_col, [r for r in rules or default_rules() if r.name not in base])
    text, tokens = F.col("_text"), F.col("_words")
    counted = with_words(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_t")), "_t").select(
        "doc_id", "_text", "_words", F.size(tokens).cast("bigint").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"), n_symbols(text).alias("n_symbols"),
        n_repeated_lines(text).alias("n_dup_lines"), n_repeated_words(tokens).alias("n_repeat_words"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(ordered, text, tokens)))
            .drop("_text", "_words"))
