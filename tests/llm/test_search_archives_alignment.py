"""Lexical search, WARC archives and tokenizer alignment against plain Python, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import alignment, lexical_search
from martflow.llm.alignment import align_tokens
from martflow.llm.bpe import byte_characters, tokenizer_definition
from martflow.llm.lexical_search import rank_documents
from martflow.llm.warc import archived_pages, read_warc, write_warc

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, score int, item int, a int, n bigint"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, one very long text, texts of signs and of many scripts, repeated ids, empty and null ones."""
    rng = random.Random(8)
    names = ["Ka", "lo", "mi", "tu", "re", "so", "Éa", "x9", "中文", "don't", "(a)", "　", "  ", "\n\t"]

    def text(n: int) -> str:
        return "".join(rng.choice(names) + rng.choice(["", " ", " ", ", "]) for _ in range(n))

    same = text(30)
    texts = [None, "", " ", "one", "trailing  ", "▁ written space", "<|endoftext|> <s> x", "z" * 3000, "?!",
             text(5000), *[same] * 14, *[text(rng.randrange(1, 60)) for _ in range(60)]]
    return [*enumerate(texts), (3, "one more under a used id"), (None, "no id ka")]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 1, 1, 1, 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def best_documents(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    found = [(i, Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in docs]
    found = [(i, c, c.total()) for i, c in found if c]
    n_docs, n_terms = len(found), sum(n for *_, n in found)
    df = Counter(t for _, c, _ in found for t in c)
    out = []
    for item, wanted in items.items():
        scores = []
        for i, counts, n in found:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in wanted if t in counts)
            scores += [(-score, -1 if i is None else i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("postings, terms", [(1_000_000, 200_000), (40, 5)])
def test_search_finds_the_best_documents(spark, texts, monkeypatch, postings, terms):
    """Also with several blocks per task and several passes over the items."""
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    items = [(1, "KA lo, x9"), (2, "éa Éa"), (3, None), (4, "nowhere"), (None, "中文 one"), (5, made_up_texts()[12][1]), (1, "mi"),
             (6, "")]
    wanted = defaultdict(set)
    for item, text in items:
        if found := TERMS.findall((text or "").translate(LOWER)):
            wanted[item] |= set(found)
    got = rank_documents(texts, spark.createDataFrame(items, "item_id bigint, text string"), k=5).collect()
    expected = best_documents(made_up_texts(), wanted, 5)
    assert sorted((str(r[0]), r[1], -1 if r[2] is None else r[2], r[3]) for r in got) == sorted(
        (str(i), *rest) for i, *rest in expected)


def test_search_of_empty_tables_finds_nothing(spark, texts):
    items = spark.createDataFrame([(1, "ka")], "item_id bigint, text string")
    assert rank_documents(texts.limit(0), items).count() == 0
    assert rank_documents(texts, items.limit(0)).count() == 0


def test_highest_tables_name_the_first_highest_value():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 5, 50)
    tables = lexical_search.highest_tables(values, 50)
    for j, table in enumerate(tables):
        for start in range(51 - (1 << j)):
            assert table[start] == start + values[start:start + (1 << j)].argmax()


PAGES = [(1, "http://a.example/x y\n", "<p>" + "shared " * 20), (2, None, "<p>" + "shared " * 20), (3, "http://b.example", None),
         (4, "http://b.example", ""), (5, "u", "tiny"), (6, "u", "tiny"), (None, "u", "<p>" + "shared " * 20),
         (7, "u", "before\r\n\r\nWARC/1.1\r\nafter " + "é" * 60), (8, "u", "long " * 60_000)]


def test_archives_hold_every_page_and_each_payload_once(spark, tmp_dir):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").withColumn("size", F.lit("x"))
    write_warc(pages, f"{tmp_dir}/warc", "2024-01-01T00:00:00Z")
    records = read_warc(spark, f"{tmp_dir}/warc")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(records).collect()}
    again = {2: 1, None: 1}
    assert got == {i: (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest(),
                       "revisit" if i in again else "response", again.get(i)) for i, _, html in PAGES}
    payloads = {r.payload.decode() for r in records.where("record_type = 'response'").collect()}
    assert payloads == {html or "" for *_, html in PAGES}
    assert records.where("problem IS NOT NULL").count() == 0


def test_archive_of_no_pages_is_empty(spark, tmp_dir):
    write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_dir}/warc", "2024-01-01T00:00:00Z")
    assert read_warc(spark, f"{tmp_dir}/warc").count() == 0


def made_up_records() -> list[bytes]:
    """Five invented records, as a writer other than this library might write them."""
    out = []
    for i in range(5):
        body = f"body {i} ".encode() * 30
        digest = hashlib.sha1(body).hexdigest()
        out.append(f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:r:{i}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
                   f"Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    return out


@pytest.mark.parametrize("packed", [False, True])
def test_reader_recovers_what_follows_damage(spark, tmp_dir, packed):
    """The archives are damaged on purpose: a changed byte, lost bytes, rubbish in front and a cut end."""
    parts = [gzip.compress(r) if packed else r for r in made_up_records()]
    size = [len(p) for p in parts]
    changed = bytearray(parts[1])
    changed[-15] ^= 0xFF
    archives = {"whole": (parts, []),
                "changed": ([parts[0], bytes(changed), *parts[2:]], [(size[0], size[1])]),
                "lost": ([parts[0], parts[1][:-40], *parts[2:]], [(size[0], size[1] - 40)]),
                "cut": ([*parts[:4], parts[4][:60]], [(sum(size[:4]), 60)]),
                "rubbish": ([parts[0], b"rubbish", *parts[1:]], [(size[0], 7)])}
    os.makedirs(f"{tmp_dir}/in")
    for name, (content, _) in archives.items():
        Path(tmp_dir, "in", name).write_bytes(b"".join(content))
    rows = read_warc(spark, f"{tmp_dir}/in").collect()
    missing = {"changed": {1}, "lost": {1}, "cut": {4}}
    for name, (_, gaps) in archives.items():
        own = [r for r in rows if r.path.endswith(f"/{name}")]
        assert [(r.offset, r.length) for r in own if r.problem] == gaps
        assert [r.record_id for r in own if not r.problem] == [
            f"<urn:r:{i}>" for i in range(5) if i not in missing.get(name, ())]


MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned(docs: list[tuple]) -> list[tuple]:
    """The counts and groups of every text, by walking along both token lists."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json")), SentencePieceProcessor(model_file=str(MODEL))
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_characters().items()}
    found = []
    for i, text in docs:
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t)
                   else second.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append((i, 0, 0, [], []))
            continue
        owner = {side: [t for t, part in enumerate(parts) for _ in part] for side, parts in (("a", a_bytes), ("b", b_bytes))}
        links = [(a[x], b[y]) for x, y in sorted(set(zip(owner["a"], owner["b"], strict=True)))]
        groups, from_a, from_b = [], 0, 0
        for at in range(len(owner["a"])):
            ends = [at + 1 == len(o) or o[at] != o[at + 1] for o in owner.values()]
            if all(ends):
                to_a, to_b = owner["a"][at] + 1, owner["b"][at] + 1
                groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
                from_a, from_b = to_a, to_b
        found.append((i, len(a), len(b), groups, links))
    held = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(i, n_a, n_b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in found]


@pytest.mark.parametrize("per_pass", [2_000_000, 150])
def test_alignment_equals_a_walk_along_both_token_lists(texts, monkeypatch, per_pass):
    """Also when the counts of pairs are brought back in several passes."""
    monkeypatch.setattr(alignment, "PAIRS_PER_PASS", per_pass)
    got = align_tokens(texts, tokenizer_definition("byte_bpe_50k.json"), MODEL.read_bytes()).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, aligned(made_up_texts())))


def test_alignment_of_no_texts_is_empty(texts):
    assert align_tokens(texts.limit(0), tokenizer_definition("byte_bpe_50k.json"), MODEL.read_bytes()).count() == 0
