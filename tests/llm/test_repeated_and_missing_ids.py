"""Documents without an id, under a used id or stored twice keep their own fate, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from martflow.llm.jaccard_join import jaccard_components
from martflow.llm.line_dedup import drop_boilerplate_lines

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _site string, _times int, n_lines int, row int"


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(40))


def rows(spark, texts: list[tuple[int | None, str]]):
    return spark.createDataFrame([(i, t, "en", "s", len(t), "x", 5, 7, 9) for i, t in texts], SCHEMA).checkpoint()


def test_components_are_named_by_the_smallest_id_there_is(spark):
    """A null id among copies, two texts under id 2, one row stored twice, and copies without any id."""
    docs = rows(spark, [(None, text(1)), (4, text(1)), (3, text(1)), (2, text(2)), (2, text(3)), (5, text(3) + " more"),
                        (7, text(4)), (7, text(4)), (None, text(5)), (None, text(5)), (1 << 60 | 1, text(6))])
    got = sorted((str(r.doc_id), str(r.component_id), r.n_links) for r in jaccard_components(docs, 3, 80).collect())
    assert got == sorted([("None", "3", 2), ("4", "3", 2), ("3", "3", 2), ("2", "2", 0), ("2", "2", 1), ("5", "2", 1),
                          ("7", "7", 1), ("7", "7", 1), ("None", "None", 1), ("None", "None", 1),
                          (str(1 << 60 | 1), str(1 << 60 | 1), 0)])


def test_one_row_of_each_copy_stays(spark):
    docs = rows(spark, [(None, text(1)), (1, text(2)), (2, text(3)), (2, text(3)), (2, text(4)), (7, text(5)), (None, text(5))])
    kept = corpus_pipeline.one_of_each_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(map(text, range(1, 6)))


def test_the_mix_takes_each_row_as_often_as_planned(spark):
    """One source is passed one and a half times, so of six equal lengths three come twice."""
    docs = rows(spark, [(None, text(1)), (1, text(2)), (2, text(3)), (2, text(3)), (2, text(4)), (7, text(5))])
    mix = corpus_pipeline.training_mix(spark, docs, "")
    assert mix.columns == docs.columns and mix.count() == 9
    assert {r.text for r in mix.collect()} == set(map(text, range(1, 6)))


def test_columns_may_have_the_names_of_helpers(spark):
    docs = rows(spark, [(i, f"{text(i)}\nmenu") for i in range(12)])
    cleaned = drop_boilerplate_lines(docs)
    assert {(r._site, r._times, r.n_lines, r.n_dropped) for r in cleaned.collect()} == {("x", 5, 2, 1)}
    staged = corpus_pipeline.without_boilerplate(spark, docs, "")
    assert staged.columns == docs.columns
    assert {(r.text, r.n_chars, r.n_lines, r.row) for r in staged.collect()} == {(text(i), 239, 7, 9) for i in range(12)}
