"""Byte-pair encoding by a deterministic automaton compiled from the merges.

The automaton reads tokens. It starts with one state that accepts every base
symbol, and each merge (u, v) in turn adds a gadget: the arc v is cut from the
state behind u, and a new arc uv leads from wherever u may be read to the state
behind v. What remains is a deterministic automaton that accepts exactly one
token path for every word, the one byte-pair encoding gives. States and arcs
are kept as the gadgets' tables (cut arcs, where an arc was copied from, which
state it leads to), so the automaton of 50,000 merges takes a few megabytes.

A word is encoded by extending accepted paths over its symbols; words repeat,
so their paths are kept in a bounded table. Decoding emits the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from elastica.llm.common import in_parts, read_corpus

#: Encoded words, and transitions looked up, that one Python worker remembers before it starts anew.
KNOWN_WORDS = 250_000
KNOWN_ARCS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from code point 256 on.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeAutomaton:
    """The automaton of one vocabulary; see the module's description."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        size = max(vocab.values()) + 1
        self.born = [-1] * size  # merge that added the arc; -1: base symbol
        self.enters_like = list(range(size))  # the new arc starts wherever this one did
        self.leaves_like = list(range(size))  # and leads to the state behind this one
        self.cut: dict[tuple[int, int], int] = {}  # merge that cut the second arc behind the first
        for step, (left, right) in enumerate(merges):
            self._add_gadget(step, vocab[left], vocab[right], vocab[left + right])
        self.arcs: dict[int, bool] = {}  # transitions looked up so far
        self.reach: dict[str, int] = {}  # longest arc by its first three symbols
        for token in vocab:
            symbols = token.removesuffix(word_end)
            self.reach[symbols[:3]] = max(len(symbols), self.reach.get(symbols[:3], 0))

    def _add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        self.cut[left, right] = step
        self.born[merged] = step
        self.enters_like[merged] = left
        self.leaves_like[merged] = right

    def accepts(self, last: int, arc: int) -> bool:
        """Whether the state behind ``last`` has this arc: follow the copies back to where it was cut, if it was."""
        before = len(self.cut)
        while True:
            if self.cut.get((last, arc), before) < before:
                return False
            if last == arc and self.born[arc] >= 0:
                before = self.born[arc]
                last, arc = self.leaves_like[last], self.enters_like[arc]
            elif self.born[arc] > self.born[last]:
                before = self.born[arc] + 1
                arc = self.enters_like[arc]
            elif self.born[last] >= 0:
                before = self.born[last]
                last = self.leaves_like[last]
            else:
                return True

    def encode_word(self, symbols: str) -> list[int]:
        """The ids on the one accepted path over ``symbols``.

        Tries the longest arc first and steps back where no arc fits. Any
        accepted path to a position is the only one, so a position that
        failed once is never tried again.
        """
        end, find, table = len(symbols), self.vocab.get, self.arcs
        if len(table) > KNOWN_ARCS:
            table.clear()
        path: list[int] = []
        begins, dead = [0], set()
        stop = min(end, self.reach.get(symbols[:3], 2))
        while end:
            begin = begins[-1]
            while stop > begin:
                if stop not in dead:
                    arc = find(symbols[begin:stop] if stop < end else symbols[begin:] + self.word_end)
                    if arc is not None:
                        if not path:
                            break
                        key = path[-1] << 32 | arc
                        accepted = table.get(key)
                        if accepted is None:
                            accepted = table[key] = self.accepts(path[-1], arc)
                        if accepted:
                            break
                stop -= 1
            else:
                dead.add(begin)
                stop = begins.pop() - 1
                path.pop()
                continue
            path.append(arc)
            if stop == end:
                break
            begins.append(stop)
            stop = min(end, stop + self.reach.get(symbols[stop : stop + 3], 2))
        return path


class Tokenizer:
    """Encodes and decodes with a byte-level tokenizer file that splits words by a pattern.

    Supports what such a file with a ``BPE`` model states: its normalizers
    (NFC, lower case, pattern replacement), its split pattern and its added
    tokens. Anything else in the file is refused rather than ignored.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        if spec.get("decoder") or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("decoders, subword prefixes and byte fallback are not supported")
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if split["type"] != "Split" or not split["invert"] or level["type"] != "ByteLevel" or level["use_regex"]:
            raise ValueError("only a split pattern followed by byte-level symbols is supported")
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(self._pattern(pattern)).findall
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        idle = [] if self.words(" \t\n") else [spaces]  # collapsing what no word contains changes nothing
        self.steps = [self._normalizer(n) for n in spec["normalizer"]["normalizers"] if n not in idle]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.labels = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.added.items()}
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _pattern(pattern: str) -> str:
        """White space is the Unicode property, without the ASCII separators Python adds."""
        return pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")

    def _normalizer(self, step: dict):
        if step["type"] == "NFC":
            return lambda text: unicodedata.normalize("NFC", text)
        if step["type"] == "Lowercase":  # letter by letter, so a final sigma is no exception
            return lambda text: text.replace("Σ", "σ").lower()
        if step["type"] == "Replace":
            pattern, content = regex.compile(self._pattern(step["pattern"]["Regex"])), step["content"]
            return lambda text: pattern.sub(content, text)
        raise ValueError(f"the normalizer {step['type']} is not supported")

    def _learn(self, word: str) -> bytes:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        ids = self.automaton.encode_word("".join([self.symbols[b] for b in word.encode()]))
        packed = array("I", ids).tobytes()
        if len(word) < 64:
            self.known[word] = packed
        return packed

    def _encode_part(self, text: str) -> bytes:
        for step in self.steps:
            text = step(text)
        known, learn = self.known.get, self._learn
        words = self.ascii_words(text) if text.isascii() else self.words(text)
        return b"".join([known(word) or learn(word) for word in words])

    def encode(self, text: str) -> array:
        """Ids of the whole text, added tokens in it included."""
        ids = array("I")
        if self.added_split is None or not self.added_split.search(text):
            ids.frombytes(self._encode_part(text))
            return ids
        for k, part in enumerate(self.added_split.split(text)):
            ids.frombytes(array("I", [self.added[part]]).tobytes() if k % 2 else self._encode_part(part))
        return ids

    def decode(self, ids: array) -> str:
        """The labels of the ids, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=2)
def compiled(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def little_endian(ids: array) -> bytes:
    if array("H", [1]).tobytes() != b"\x01\x00":
        ids = ids[:]
        ids.byteswap()
    return ids.tobytes()


def id_lists(rows: list[array]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids.tobytes() for ids in rows), np.int32)))


def tokenize(docs: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """Add token columns to every row of ``docs``.

    With ``digests`` these are ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``; otherwise ``n_tokens``, ``token_ids`` and ``decoded``.
    Columns of those names are replaced. A null text counts as empty and has
    no tokens. The tokenizer file is read here and sent to the workers, where
    it is compiled once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kinds = "n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>, decoded string")
    added = StructType.fromDDL(kinds)
    rows = docs.drop(*added.names)
    carried = [c for c in rows.columns if not digests or c != "text"]
    schema = StructType([*rows.select(*carried).schema.fields, *added.fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = compiled(shared.value)
        for batch in in_parts(batches):
            counts, first, second = [], [], []
            for text in batch.column("text"):
                ids = tokenizer.encode(text.as_py() or "")
                decoded = tokenizer.decode(ids)
                counts.append(len(ids))
                first.append(hashlib.sha256(little_endian(ids)).hexdigest() if digests else ids)
                second.append(hashlib.sha256(decoded.encode()).hexdigest() if digests else decoded)
            arrays = [pa.array(counts, pa.int64()), pa.array(first, pa.string()) if digests else id_lists(first), pa.array(second, pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *arrays], [*carried, *added.names])

    return rows.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenize(docs, path, digests=True)
