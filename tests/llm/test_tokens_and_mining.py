"""Token counts, tokenizer alignment and hard negatives against direct versions, on small invented rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import alignment, jobs, token_counts
from marquee.llm.hard_negatives import hard_negatives

# Invented texts; names of special tokens stand in some of them.
ODD = [None, "", " ", "\n\n \t x", "a<|endoftext|>b <|endoftext|>", "<s> </s> <unk>", "\x00\x01 🙂 ßé ﬁ", "é", "▁x", "don't I'LL"]


def invented(seed: int, n: int) -> str:
    pick = random.Random(seed)
    wide = [chr(pick.choice([pick.randrange(0x20, 0x3000), pick.randrange(0x1F000, 0x1FBFF)])) for _ in range(40)]
    parts = ["ab", "the ", "ing", " ", "  ", "\n", "12", "9.", "é", "ñu ", "tion", "!?", "GNU ", *wide]
    return "".join(pick.choices(parts, k=n))


@pytest.fixture
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_token_counts_equal_those_of_the_library(texts, vocabularies):
    from tokenizers import Tokenizer

    rows = list(enumerate([*ODD, *(invented(i, i) for i in range(200)), "x" * 30_000, " " * 30_000 + "x", "ab" * 9_000]))
    rows += [(3, ODD[3]), (None, "no id")]
    tokenizer = Tokenizer.from_file(vocabularies[0])
    expected = [(id, len((x or "").encode()), len(tokenizer.encode(x or "", add_special_tokens=False).ids)) for id, x in rows]
    got = map(tuple, token_counts.token_counts(texts(rows), vocabularies[0]).collect())
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_words_are_forgotten_but_not_their_counts(monkeypatch, vocabularies):
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    known = token_counts.WordCounts(token_counts.MergeTable(vocabularies[0]))
    rows = [invented(i % 90, 30) for i in range(400)]
    again = [known.count(x) for x in rows]
    assert again[:90] == again[90:180] and len(known.older) < 200


def test_alignments_cut_texts_where_both_tokenizers_do(texts, vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    rows = list(enumerate([*ODD, *(invented(i, 3 * i) for i in range(60))]))
    first, second = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    first.encode_special_tokens = True
    byte_of = {letter: b for b, letter in token_counts.BYTE_LETTERS.items()}

    def piece(n: int) -> bytes:
        name = second.id_to_piece(n)
        return bytes([int(name[3:-1], 16)]) if second.is_byte(n) else name.replace("▁", " ").encode()

    def ends(tokens: list[bytes]) -> dict[int, int]:
        """How many tokens have ended at each byte where one does."""
        at, found = 0, {}
        for n, token in enumerate(tokens, 1):
            at += len(token)
            found[at] = n
        return found

    expected, often = {}, collections.Counter()
    for id, text in rows:
        found = first.encode(f" {text or ''}", add_special_tokens=False)
        a, b = found.ids, second.encode(text or "")
        a_bytes, b_bytes = [bytes(map(byte_of.get, t)) for t in found.tokens], [piece(n) for n in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            expected[id] = (0, 0, "", [])
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append(",".join(map(str, a[i : a_ends[end]])) + "|" + ",".join(map(str, b[j : b_ends[end]])))
            i, j = a_ends[end], b_ends[end]
            links.append((a[i - 1], b[j - 1]))
        often.update(links)
        expected[id] = (len(a), len(b), ";".join(groups), links)
    assert sum(not e[0] for e in expected.values()) < 15
    found = alignment.token_alignments(texts(rows), *vocabularies)
    counts = alignment.link_counts(found)
    best = {b: max(n for (_, other), n in often.items() if other == b) for _, b in often}
    assert {(r["a"], r["b"]): (r["count"], r["best"]) for r in counts.collect()} == {k: (n, n == best[k[1]]) for k, n in often.items()}
    for r in alignment.with_link_counts(found, counts).collect():
        n_a, n_b, groups, links = expected[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links))
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["n_best"] == sum(often[x] == best[x[1]] for x in links)
        assert r["count_sum"] == sum(often[x] for x in links)


def negatives_of(rows: list[tuple], is_anchor, positives: int = 5, negatives: int = 3) -> list[tuple]:
    """Hard negatives by comparing every anchor with every row."""
    known = {}
    for id, vector, label in rows:
        if None in (id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        known[id] = min(known.get(id, row), row)
    found = []
    for anchor, (label, own) in known.items():
        if not is_anchor(anchor):
            continue
        others = sorted((-sum(x * y for x, y in zip(own, v)), id, other) for id, (other, v) in known.items() if id != anchor)
        for top, positive, _ in [o for o in others if o[2] == label][:positives]:
            near = [(s, id) for s, id, other in others if other != label and 50 * -top <= 100 * -s <= 95 * -top]
            found += [(anchor, positive, n, id, -top, -s) for n, (s, id) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [16 << 20, 700])
def test_hard_negatives_equal_a_full_comparison(spark, block_bytes):
    pick = random.Random(4)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 0.5, pick.random()]) for _ in range(6)], i % 3) for i in range(300)]
    rows += [(i, [0.25] * 6, i % 4) for i in range(300, 360)]  # many ties
    rows += [(400, None, 1), (401, [0.1] * 6, None), (402, [0.1, None, *[0.1] * 4], 1), (403, [math.nan] * 6, 1), (404, [math.inf] * 6, 2)]
    rows += [rows[10], rows[10], (20, [0.5] * 6, 1), (405, [0.5, 0.5], 0), (410, [], 1), (420, [0.0] * 6, 7)]
    vectors = spark.createDataFrame(
        [(*r, "x", "x") for r in rows], "vec_id long, embedding array<float>, label int, id string, score string"
    )
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_bytes=block_bytes)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    as_stored = [(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()]
    expected = negatives_of(as_stored, lambda id: id % 10 == 0)
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == expected


def test_long_scores_are_exact(spark):
    rows = [(1, [300_000.3, 1.0], 0), (2, [300_000.2, 2.0], 0), (3, [200_000.1, 1.0], 1), (4, [200_000.1, 0.996], 1), (5, [1e30, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives(vectors, F.lit(True))
    assert sorted(map(tuple, got.collect())) == negatives_of(rows[:4], lambda id: True)


def test_empty_tables_give_empty_results(spark, texts, vocabularies):
    none = texts([(1, "x")]).filter("doc_id > 1")
    assert token_counts.token_counts(none, vocabularies[0]).count() == 0
    found = alignment.token_alignments(none, *vocabularies)
    assert alignment.with_link_counts(found, alignment.link_counts(found)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(vectors, F.lit(True)).count() == 0


def test_document_jobs_derive_their_figures(spark, texts, vocabularies, tmp_path):
    rows = [*enumerate(ODD), (50, "word " * 1_100)]
    texts(rows).select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in jobs.document_lengths(spark, str(tmp_path)).collect() if r["over_limit"]} == {50}
    groups = {r["doc_id"]: r["groups"] for r in alignment.token_alignments(texts(rows), *vocabularies).collect()}
    digests = {r["doc_id"]: r["groups_sha256"] for r in jobs.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert digests == {id: hashlib.sha256(x.encode()).hexdigest() if x else "" for id, x in groups.items()}
