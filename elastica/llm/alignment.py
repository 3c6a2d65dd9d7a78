"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text into tokens that cover its bytes from start to end.
Within a batch, ``pandas.merge_asof``, keyed by document, finds for the start of
every token the token of the other side that covers it. Two tokens overlap
exactly if the start of one lies in the other, so both directions together give
every overlapping pair, and places where tokens of both sides end cut them into
groups.

How often a pair of ids overlaps is counted over the whole corpus. A batch keeps
its distinct pairs once and its links as positions among them, so the counts travel by
batch and pair rather than by link.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.bpe import byte_symbols
from elastica.llm.common import in_parts, read_corpus, written

#: Tokens of known words that one Python worker remembers before it starts anew.
KNOWN_TOKENS = 1_000_000

#: Bytes of text aligned at once; what is kept of them while they are takes about a hundred times as much.
PART_BYTES = 1 << 20

#: White space that starts with a space or a line break, and what follows up to the next such place.
#: Neither tokenizer has a token that reaches from other characters into such white space.
WORDS = re.compile(r"[ \n]\s*\S*(?:(?![ \n])\s+\S*)*")

#: How byte-level vocabularies of this kind cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ragged(values: np.ndarray, stops: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all ``rows`` in a row, where row i ends at ``stops[i + 1]``, and their number for each."""
    sizes = stops[rows + 1] - stops[rows]
    before = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(stops[rows] - before, sizes)], sizes


class TokenPair:
    """A byte-level tokenizer file and a sentencepiece model, applied to the same words.

    Texts get a leading space, which the second model adds by itself. A word's
    tokens don't depend on the words around it, so each distinct word is
    encoded once.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self.left = Tokenizer.from_str(byte_level)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_proto=pieces)
        byte_of = {symbol: value for value, symbol in enumerate(byte_symbols())}
        special = self.left.get_added_tokens_decoder()
        labels = [self.left.id_to_token(i) for i in range(self.left.get_vocab_size())]
        self.left_bytes = [b"" if i in special else bytes(byte_of[c] for c in label) for i, label in enumerate(labels)]
        self.right_bytes = [self._piece_bytes(i) for i in range(self.right.get_piece_size())]
        if any(re.search(r"[^▁]▁", self.right.id_to_piece(i)) for i in range(len(self.right_bytes))):
            raise ValueError("pieces that reach into the next word are not supported")
        self.lengths = [np.array(list(map(len, table)), np.int64) for table in (self.left_bytes, self.right_bytes)]
        self.prefix = len(self.right.encode("a"))
        self.fast = None
        spec = json.loads(byte_level)
        merges = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merges == sorted(merges) and spec["pre_tokenizer"].get("use_regex") and not spec.get("normalizer"):
            # Ids in the order of the merges are what this much faster library calls ranks.
            ranks = {label: i for i, label in enumerate(self.left_bytes) if label}
            self.fast = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)  # whether the tokens of both sides have exactly the word's bytes
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.stops = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def encode_left(self, words: list[str]) -> list[list[int]]:
        """Libraries may know different versions of Unicode, so the fast one gets ASCII only."""
        fast = self.fast or (lambda word: None)
        ids = [fast(word) if word.isascii() else None for word in words]
        rest = [k for k, found in enumerate(ids) if found is None]
        for k, encoding in zip(rest, self.left.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            ids[k] = encoding.ids
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new."""
        new = [word for word in words if word not in self.known]
        # The model drops a word's first space, so a letter goes before it.
        right = [ids[self.prefix :] for ids in self.right.encode(["a" + word for word in new], num_threads=1)]
        texts = []
        for side, (encoded, table) in enumerate(((self.encode_left(new), self.left_bytes), (right, self.right_bytes))):
            ids = list(chain.from_iterable(encoded))
            stops = np.cumsum([0, *map(len, encoded)])
            text, ends = b"".join(map(table.__getitem__, ids)), np.cumsum([0, *self.lengths[side][ids]])[stops].tolist()
            texts.append([text[start:stop] for start, stop in pairwise(ends)])
            self.stops[side] = np.concatenate([self.stops[side], stops[1:] + len(self.ids[side])])
            self.ids[side] = np.concatenate([self.ids[side], np.array(ids, np.int32)])
        whole = np.fromiter((a == b == word.encode() for word, a, b in zip(new, *texts)), bool, len(new))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.whole = np.concatenate([self.whole, whole])

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts in a row, and the number of the text of each, for both sides."""
        if len(self.ids[0]) > KNOWN_TOKENS:
            self.forget()
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(split)))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        docs = np.repeat(np.arange(len(texts)), list(map(len, split)))
        changed = np.bincount(docs, ~self.whole[words], len(texts)) > 0
        words, docs = words[~changed[docs]], docs[~changed[docs]]
        tokens, sizes = zip(*(ragged(ids, stops, words) for ids, stops in zip(self.ids, self.stops)))
        return list(tokens), [np.repeat(docs, n) for n in sizes]


@lru_cache(maxsize=1)
def token_pair(byte_level: str, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def overlaps(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of both sides, in the order of the documents.

    Both frames have ``start`` (increasing over the whole frame) and ``doc``;
    the tokens of a document cover the same range on both sides.
    """
    covering_left = pd.merge_asof(left, right.assign(at=np.arange(len(right))), on="start", by="doc")["at"].to_numpy(np.int64)
    covering_right = pd.merge_asof(right, left.assign(at=np.arange(len(left))), on="start", by="doc")["at"].to_numpy(np.int64)
    # Tokens that start together were found from the left already.
    more = np.flatnonzero(left["start"].to_numpy()[covering_right] != right["start"].to_numpy())
    a = np.concatenate([np.arange(len(left)), covering_right[more]])
    b = np.concatenate([covering_left, more])
    order = np.argsort(left["doc"].to_numpy()[a], kind="stable")
    return a[order], b[order]


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2``: the ids of both sides, group by group."""

    def __init__(self, left_size: int, right_size: int):
        self.size = max(left_size, right_size)
        ids = [str(i) for i in range(self.size)]
        self.labels = np.array([i + "," for i in ids] + [i + "|" for i in ids] + [i + ";" for i in ids], object)

    def label(self, ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Labels of all tokens in the order they are written; ``last`` marks a group's last token on each side."""
        out = np.empty(len(ids[0]) + len(ids[1]), object)
        group = [np.cumsum(x) - x for x in last]
        ends = [np.concatenate([[0], np.flatnonzero(x) + 1]) for x in last]
        out[np.arange(len(ids[0])) + ends[1][group[0]]] = self.labels[ids[0] + self.size * last[0]]
        out[np.arange(len(ids[1])) + ends[0][group[1] + 1]] = self.labels[ids[1] + 2 * self.size * last[1]]
        return out


ALIGNED = (
    "chunk string, pairs array<long>, times array<long>, links binary, doc_id array<long>, n_a array<long>, n_b array<long>, "
    "n_groups array<long>, n_links array<long>, groups_sha256 array<string>"
)


def align_texts(ids: list, texts: list[str | None], pair: TokenPair, writer: GroupText) -> dict[str, list]:
    """One row of ``ALIGNED``, without ``chunk``: all documents of a batch."""
    tokens, docs = pair.encode(texts)
    counts = [np.bincount(doc, minlength=len(texts)) for doc in docs]
    ends = [np.cumsum(lengths[t]) for lengths, t in zip(pair.lengths, tokens)]
    sides = [pd.DataFrame({"start": end - lengths[t], "doc": doc}) for end, lengths, t, doc in zip(ends, pair.lengths, tokens, docs)]
    a, b = overlaps(*sides)
    last = [np.isin(ends[0], ends[1]).astype(np.int64), np.isin(ends[1], ends[0]).astype(np.int64)]
    labels = writer.label(tuple(tokens), tuple(last))
    stops = np.cumsum(counts[0] + counts[1]).tolist()
    digests = [
        hashlib.sha256("".join(labels[start:stop])[:-1].encode()).hexdigest() if stop > start else ""
        for start, stop in zip([0, *stops], stops)
    ]
    at, pairs = pd.factorize(tokens[0][a].astype(np.int64) << 32 | tokens[1][b])
    per_doc = lambda doc, weights=None: np.bincount(doc, weights, len(texts)).astype(np.int64)
    return {
        "pairs": pairs,
        "times": np.bincount(at, minlength=len(pairs)),
        "links": at.astype(position_type(len(pairs))).tobytes(),
        "doc_id": ids,
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": per_doc(docs[0], last[0]),
        "n_links": per_doc(docs[0][a]),
        "groups_sha256": digests,
    }


def position_type(n: int) -> str:
    """Little-endian integers just wide enough for positions below ``n``."""
    return "<u2" if n <= 1 << 16 else "<u4"


def align(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each text, and how common these overlaps are.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    per row ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. A link is a pair of overlapping tokens, and its count the
    number of links in all texts with the same two ids; ``count_sum`` adds
    them up, and ``n_best`` counts the links whose count no other first id
    exceeds for their second id. Null and empty texts, and texts that
    a tokenizer changes, have no tokens: all numbers are 0 and the digest is empty.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as first, open(pieces_file, "rb") as second:
        shared = spark.sparkContext.broadcast((first.read(), second.read()))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pair = token_pair(*shared.value)
        writer = GroupText(*map(len, pair.lengths))
        for k, batch in enumerate(in_parts(batches, most=PART_BYTES)):
            row = align_texts(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), pair, writer)
            yield pa.RecordBatch.from_pylist([{"chunk": f"{TaskContext.get().partitionId()}-{k}", **row}], arrow_schema)

    arrow_schema = pa.schema(
        [
            ("chunk", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("links", pa.binary()),
            *[(name, pa.list_(pa.int64())) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")],
            ("groups_sha256", pa.list_(pa.string())),
        ]
    )
    aligned = written(docs.select("doc_id", "text").mapInArrow(tokens, ALIGNED), "aligned-tokens")
    found = aligned.select("chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "found")).select("chunk", "at", "found.*")
    totals = found.groupBy("pairs").agg(F.sum("times").alias("total"))
    # A second id meets at most as many first ids as the first vocabulary has.
    best = F.expr("total = max(total) over (partition by pairs & 4294967295)")
    counted = found.select("chunk", "at", "pairs").join(totals.withColumn("best", best), "pairs")
    by_chunk = counted.groupBy("chunk").agg(F.collect_list(F.struct("at", "total", "best")).alias("counts"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                plain = {name: row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                sums = [np.zeros(len(plain["doc_id"]), np.int64)] * 2
                if row["counts"].is_valid:
                    cells = row["counts"].values
                    at = cells.field("at").to_numpy()
                    links = np.frombuffer(row["links"].as_buffer(), position_type(len(at)))
                    stops = np.cumsum(plain["n_links"].to_numpy())
                    for k, name in enumerate(("best", "total")):
                        value = np.zeros(len(at), np.int64)
                        value[at] = cells.field(name).to_numpy(zero_copy_only=False)
                        sums[k] = np.diff(np.concatenate([[0], np.cumsum(value[links])])[stops], prepend=0)
                yield pa.RecordBatch.from_pydict({**plain, "n_best": sums[0], "count_sum": sums[1]})

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    summed = aligned.drop("pairs", "times").join(by_chunk, "chunk", "left").mapInArrow(add_up, columns)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token overlaps of a byte-level and a sentencepiece vocabulary for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, tables_dir, "documents")
    return align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
