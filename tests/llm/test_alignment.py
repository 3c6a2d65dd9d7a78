"""Token alignment held to a walk over both token lists; all texts are made up for the tests."""

import collections
import hashlib
import os
import random

import pytest

from elastica.llm import alignment
from elastica.session import ship_library

ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "x\n  y", "x \n y", "\n", "\r\n \r\n", "a\x00b", "a \x1cb\x1c c", "▁a b", "don't I'll  're",
    "<|endoftext|> hi <s> </s> <0x41>", "日本語 のテスト", "é è", "é  ", "ﬁ Ａ", "🙂 🙂", "a b", "word " * 30_000, "x" * 50_000,
]


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokens(files):
    """Encodes a whole text with both libraries; no tokens if one of them changes the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as first, open(files[1], "rb") as second:
        pair = alignment.TokenPair(first.read(), second.read())

    def encode(text):
        if not text:
            return [], []
        a, b = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
        sides = [[(i, table[i]) for i in ids] for ids, table in ((a, pair.left_bytes), (b, pair.right_bytes))]
        return sides if all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides) else ([], [])

    return encode


def walk(a, b):
    """Links and groups of two token lists over the same bytes."""
    links, groups, i, j = [], [], 0, 0
    while i < len(a):
        ends, group = [len(a[i][1]), len(b[j][1])], ([a[i][0]], [b[j][0]])
        links.append((a[i][0], b[j][0]))
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                i += 1
                ends[0] += len(a[i][1])
                group[0].append(a[i][0])
            else:
                j += 1
                ends[1] += len(b[j][1])
                group[1].append(b[j][0])
            links.append((a[i][0], b[j][0]))
        groups.append("|".join(",".join(map(str, side)) for side in group))
        i, j = i + 1, j + 1
    return links, groups


def test_alignment_equals_a_walk_over_the_tokens(spark, files, tokens):
    ship_library(spark)
    rng = random.Random(3)
    parts = [" ", " ", "\n", "\t", "a", "be", "'s", "1", "é", "日", " ", "▁", ".", "The", "water"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    texts += texts[-50:]
    found = {i: (*tokens(text), *walk(*tokens(text))) for i, text in enumerate(texts)}
    counts = collections.Counter(link for _, _, links, _ in found.values() for link in links)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_a", "1 as chunk").repartition(5)
    rows = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs, *files).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, links, groups) in found.items():
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert rows[i] == (len(a), len(b), len(groups), len(links), best, sum(map(counts.get, links)), digest), texts[i]


def test_no_documents_give_no_rows(spark, files):
    ship_library(spark)
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
