"""Corpus operators against brute force, on small made-up rows with odd values among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martflow.llm import simple8b
from martflow.llm.bpe import ByteBpe, encode_documents, token_digests, tokenizer_definition
from martflow.llm.chunks import cut_pieces, encode_texts, slices
from martflow.llm.embedding_dedup import embedding_components
from martflow.llm.jaccard_join import jaccard_components
from martflow.llm.jobs import boilerplate_free_documents
from martflow.llm.line_dedup import drop_boilerplate_lines
from martflow.llm.mixing import mix_sources
from martflow.llm.quality import keep_good_documents, quality_report
from martflow.llm.sharding import shard_documents
from martflow.llm.substring_dedup import remove_repeated_strings
from martflow.llm.texts import count_words
from martflow.llm.token_files import WordTokenizer, read_token_files, write_token_files
from martflow.llm.url_filters import judge_captures, spread_hot_keys, url_keys, validity_intervals

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, rank string, cuts int"


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, a long text, runs of one letter, empty and null ones."""
    rng = random.Random(4)
    names = ["ka", "lo", "mi", "tu", "re", "so", "Éa", "ba!", "x#", "中"]

    def text(n: int) -> str:
        return "".join("".join(rng.choices(names, k=3)) + rng.choice("   \n") for _ in range(n))

    base, passage = text(120), text(40)
    edited = base.split(" ")
    edited[7] = "changed"
    texts = [None, "", " \n\t", "one", "One", base, base, " ".join(edited), "a" * 400, passage + text(90),
             text(70) + passage, text(4000), "k <|endoftext|> k", *[text(60) + "\nmenu home" for _ in range(12)]]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "r", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


TEXTS = {row[0]: row[1] or "" for row in made_up_documents()}


def test_repeated_strings_go_and_all_else_stays(docs, empty):
    seen, expected = set(), {}
    for i, text in sorted(TEXTS.items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_strings(docs).collect()} == expected
    assert remove_repeated_strings(empty).count() == 0


def test_repeated_strings_shuffle_texts_once(spark, tmp_dir):
    path = os.path.join(tmp_dir, "documents")
    shared = hashlib.sha512(b"passage").hexdigest()
    spark.createDataFrame([(i, f"{i} {shared} {i * 7}") for i in range(20)], "doc_id long, text string").write.parquet(path)
    found = remove_repeated_strings(spark.read.parquet(path))
    assert sum(row.n_removed > 0 for row in found.collect()) == 19
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_equal_all_pairs(docs, empty, k, percent):
    sets = {}
    for i, text in TEXTS.items():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        sets[i] = {tuple(found[j:j + k]) for j in range(max(1, len(found) - k + 1))} if found else set()
    links = {i: {j for j, b in sets.items() if i != j and a & b and 100 * len(a & b) >= percent * len(a | b)}
             for i, a in sets.items()}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_components(docs, k, percent).collect()}
    assert got == {i: (len(sets[i]), group[i], len(links[i])) for i in sets}
    assert jaccard_components(empty).count() == 0


def test_quality_counts_and_verdicts(docs, empty):
    for r in quality_report(docs).collect():
        found = WORD.findall(TEXTS[r.doc_id])
        windows = list(zip(found, found[1:], found[2:], strict=False))
        times = Counter(windows)
        repeated = {i + d for i, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        worded = [line for line in TEXTS[r.doc_id].split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(found), sum(map(len, found)), len(repeated), len(worded) - len(set(worded)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", TEXTS[r.doc_id]))
        assert r.base_failed == (len(found) < 50 or len(repeated) > len(found) / 2)
        assert not (r.base_failed and r.kept)
    assert keep_good_documents(docs).columns == docs.columns
    assert quality_report(empty).count() == 0


def test_mix_meets_targets_and_repeats_nothing_thrice(docs, empty):
    rows = mix_sources(docs, "doc_id", "source", count_words(F.col("text")), (3, 1, 2), 1.5, 2).collect()
    assert len(rows) == len(TEXTS)
    largest = max(r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mix_sources(empty, "doc_id", "source", F.lit(1), (1,)).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, empty):
    rows = shard_documents(docs, 3).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        assert r.size == len(TEXTS[r.doc_id].encode()) + 8
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - sum(sizes.values()) / 3 <= max(r.size for r in rows)
    assert shard_documents(empty, 3).count() == 0


def test_boilerplate_lines_go_from_their_site_only(spark):
    rows = [(i, f"text {i}\nhome | login\n\nend {i}", "a", 0) for i in range(9)] + [(9, "home | login", "b", 0), (10, None, None, 0)]
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _line int")
    got = {r.doc_id: r for r in drop_boilerplate_lines(pages).collect()}
    assert got[3].text == "text 3\n\nend 3" and got[3].n_dropped == 1
    assert got[9].text == "home | login" and got[10].text is None and len(got) == 11


def test_lines_that_all_sources_share_go_from_each(spark):
    """Made-up texts: a notice on few texts of any source, and one text with many copies."""
    rows = [(i, f"text {i}" + "\nall rights" * (i % 20 == i // 20), f"s{i % 20}") for i in range(400)]
    rows += [(400 + i, "copied", f"s{i % 20}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert drop_boilerplate_lines(docs).where("n_dropped > 0").count() == 0
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(docs, max_overall=0.005).collect()}
    assert got == {i: text.replace("\nall rights", "") for i, text, _ in rows}


def test_page_lines_go_by_host(spark, tmp_path):
    """The pages are made up."""
    html = "<html><script>x='<p>'</script><ul><li><a href='/'>Home</a></li></ul><p>story\n<b>{}</b> &amp; more</p><!-- <p> --></html>"
    pages = [(i, f"https://{'a.com' if i < 9 else 'b.com'}/{i}", html.format(i)) for i in range(10)] + [(10, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(1, "own text", "s")], "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.page_id): r.text for r in boilerplate_free_documents(spark, str(tmp_path)).collect()}
    assert got == {(1, None): "own text", **{(None, i): f"story {i} & more" for i in range(9)},
                   (None, 9): "Home\nstory 9 & more", (None, 10): None}


def test_tables_pass_the_symbol_rule_and_symbol_noise_does_not(spark):
    """All texts are made up: the same words as a table's cells, joined by bars in uneven lines, and with stray symbols."""
    names = [f"cell{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)]
    table = "\n".join(f"| {' | '.join(names[i:i + 8])} |" for i in range(0, 80, 8))
    uneven = "\n".join(" | ".join(names[a:b]) for a, b in ((0, 30), (30, 60), (60, 80)))
    texts = spark.createDataFrame(
        [(1, table), (2, "$$$ ".join(names)), (3, " ||| ".join(names)), (4, " | ".join(names)), (5, uneven),
         (6, table.replace("|", "||"))], "doc_id bigint, text string")
    assert [r.doc_id for r in keep_good_documents(texts).collect()] == [1]


def test_byte_bpe_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    definition = tokenizer_definition("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(definition), ByteBpe(definition)
    rng = random.Random(1)
    odd = ["a", "b", " ", "\n", "'ll", "é", "中", "\xa0", "\x1c", "9", "<|endoftext|>", "😀", "　", "the "]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 12))) for _ in range(2000)]
    for text, ids in zip(texts, own.encode_batch(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and own.decode(ids) == text
    for r in encode_documents(docs, definition).collect():
        assert r.ids == library.encode(TEXTS[r.doc_id], add_special_tokens=False).ids and r.decoded == TEXTS[r.doc_id]
    assert token_digests(empty, definition).count() == 0


def test_word_pieces_encode_like_whole_texts():
    """The texts are made up of characters that the cut must treat with care."""
    from tokenizers import Tokenizer

    definition = tokenizer_definition("word_bpe_49k.json")
    library, own, rng = Tokenizer.from_str(definition), WordTokenizer(definition), random.Random(2)
    odd = ["a", "B", "re", "ll", "'", "'S", "22", ".", ",", " ", "\n", "é", "×", "÷", "\u0301", "Å", "Σ", "中", "\xa0", "\x01", "\x1c",
           "²", "İ", "😀", "<|endoftext|>", "|"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 15))) for _ in range(5000)]
    (column,) = slices(pa.array(texts))
    ids, lengths = encode_texts(column, own.encode_chunks, own.known, cut_pieces)
    for text, found in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_hold_the_corpus_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_definition("word_bpe_49k.json")
    library, path, start = Tokenizer.from_str(definition), os.path.join(tmp_path, "tokens"), 0
    write_token_files(docs, path, definition, end_id=2)
    for r in read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(TEXTS[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


@pytest.mark.parametrize("most", [1, 50_000, 2 ** 40, 2 ** 64 - 1])
def test_simple8b_round_trip(most):
    for n in (0, 1, 59, 60, 255, 256, 257, 3000):
        ids = np.random.default_rng(n).integers(0, most, n, np.uint64, endpoint=True)
        assert (simple8b.decode(simple8b.encode(ids)) == ids).all()


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    near = np.concatenate([base, base + rng.normal(scale=0.06, size=base.shape), base[:2]]).tolist()
    rows = [(i, v, i % 2 if i < 24 else 0) for i, v in enumerate(near)]
    rows += [(90, None, 0), (91, [0.0] * 8, 0), (92, [float("nan")] * 8, 0), (93, near[0], None), (94, [], 0), (95, [1.0, None], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    unit = np.array(near) / np.linalg.norm(near, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:26]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in embedding_components(vectors).collect()}
    assert [got[i].n_links for i in range(26)] == linked.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(90, 96))


@pytest.mark.parametrize("target_recall", [0.95, 1])
def test_embedding_links_across_many_cells(spark, target_recall):
    """Made-up vectors: pairs about as far apart as links may be, which many cell borders cut, and one large group."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(900, 8))
    near = np.concatenate([base, base + rng.normal(scale=0.15, size=base.shape), base[:1] + rng.normal(scale=0.1, size=(300, 8))])
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(near.tolist())], "vec_id bigint, embedding array<double>, label int")
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    rows = embedding_components(vectors, target_recall=target_recall, cell_rows=25).orderBy("vec_id").collect()
    got, group = np.array([r.n_links for r in rows]), np.arange(len(near))
    for _ in range(50):
        group = np.minimum(group, np.where(linked, group, len(near)).min(axis=1))
    component = np.array([r.component_id for r in rows])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= target_recall * linked.sum() and got.sum() % 2 == 0
    assert (component >= group).all() and (component == group).mean() >= target_recall
    assert ((got > 0) == (np.bincount(component, minlength=len(near))[component] > 1)).all()


def test_captures_are_judged_as_of_fetch_time(spark):
    events = spark.createDataFrame(
        [("bad.com", "spam", "add", "2024-02-01"), ("bad.com", "spam", "remove", "2024-03-01"),
         ("ok.com/ads", "ads", "add", "2024-01-01"), (None, "x", "add", "2024-01-01")],
        "pattern string, category string, action string, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    pages = spark.createDataFrame(
        [(1, "http://www.bad.com/x", "2024-01-31"), (2, "http://www.bad.com/x", "2024-02-01"), (3, "http://bad.com", "2024-03-01"),
         (4, "https://ok.com/ads/1?q", "2024-05-01"), (5, "https://ok.com/adsense", "2024-05-01"), (6, None, None), (7, "junk", "2024-05-01")],
        "page_id bigint, url string, fetched_at string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    assert {r.page_id for r in judge_captures(pages, events).collect() if r.blocked} == {2, 4}
    assert judge_captures(pages.limit(0), events).count() == 0
    assert judge_captures(pages, events.limit(0)).where("blocked").count() == 0


def test_captures_of_one_site_are_judged_in_many_parts(spark):
    """Made-up captures: two thirds are of one listed site, and all share a top-level domain that no list holds."""
    rng = random.Random(9)
    events = [(p, c, a, d) for p, c in (("big.com", "site"), ("big.com/x", "page"), ("s3.com", "site"), ("s3.com", None))
              for d, a in zip(sorted(rng.sample(range(100), 6)), ["add", "remove"] * 3, strict=True)]
    pages = [(i, f"http://{'www.big' if i % 3 else f's{i % 5}'}.com/{rng.choice('xyz')}/{i}", rng.randrange(100)) for i in range(3000)]
    expected = {}
    for i, url, at in pages:
        host, folder = url.split("/")[2], url.split("/")[3]
        keys, last = {host, host.removeprefix("www."), f"{host}/{folder}"}, {}
        for p, c, a, d in events:
            if p in keys and d <= at:
                last[p, c] = a
        expected[i] = sorted({c or "unlabelled" for (_, c), a in last.items() if a == "add"})
    events = spark.createDataFrame(events, "pattern string, category string, action string, at int")
    captures = spark.createDataFrame(pages, "page_id bigint, url string, fetched_at int")
    assert {r.page_id: r.categories for r in judge_captures(captures, events).collect()} == expected
    asked, _ = spread_hot_keys(captures.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("_key")),
                               validity_intervals(events))
    sizes = {(r["_key"], r["_part"]): r["count"] for r in asked.groupBy("_key", "_part").count().collect()}
    assert "com" not in {key for key, _ in sizes} and max(sizes.values()) < 100
