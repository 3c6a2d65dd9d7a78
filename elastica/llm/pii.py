"""Personal data: exact patterns, plus spans found by aggregating weak labelers.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers as
they are usually written; these spans always stay. Looser patterns propose
further spans in unusual spellings ("ann at mail dot example dot com"). Three
labelers vote on every proposal: a pattern labeler (are the parts themselves
valid?), a gazetteer labeler (is a known domain ending, issuer or calling code
in it?) and a context labeler (which words stand before it?). How reliable each
labeler is follows from the votes alone by expectation-maximisation over the
counts of vote combinations in the whole corpus. The resulting probabilities
are the targets of a small logistic span classifier, which decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus, written

KINDS = ("email", "ip", "card", "phone")

#: What the gazetteer labeler knows: common domain endings, first digits of card issuers, calling codes.
DOMAIN_ENDINGS = frozenset("com org net edu gov info io de fr es uk it nl eu us ca au jp cn in br".split())
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CALLING_CODES = ("1", "30", "31", "32", "33", "34", "39", "41", "43", "44", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")

#: Words before a span that speak for its kind, and words that speak against personal data.
CONTEXT = {
    "email": frozenset("email e-mail mail contact write address reach".split()),
    "ip": frozenset("ip host server address from login client".split()),
    "card": frozenset("card visa mastercard amex credit debit payment pay".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax whatsapp number".split()),
}
AGAINST = frozenset("version release isbn order invoice part serial page section total sum room build".split())
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
#: Spans at most used to train the classifier, and the hashed features it has.
MAX_SPANS = 20_000
SLOTS = 1 << 12

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser spellings, and usual ones that a neighbouring number hides from the strict patterns.
#: Each has a bounded length and starts at a word boundary.
LOOSE = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}| at ) ?[A-Za-z0-9-]{1,63}"
        r"(?: ?(?:\(dot\)|\[dot\]|\{dot\}| dot ) ?[A-Za-z0-9-]{1,63}){1,4}(?!\w)"
    ),
    "ip": re.compile(r"[0-9](?<![\w.][0-9])[0-9]{0,2}(?:(?:\[\.\]|\(\.\)| dot )[0-9]{1,3}){3}(?![\w.])"),
    "card": re.compile(r"[0-9](?<![\w.][0-9])(?:[0-9]{12,18}|[0-9]{3}(?:[ ./_-][0-9]{4}){3})(?!\w)"),
    "phone": re.compile(r"[0-9+(](?<![\w.+-][0-9+(])(?:(?<=\+)[1-9][0-9]{0,2}[ .-]|(?<=0)0[1-9][0-9]{0,2}[ .-])?[0-9(]{0,1}[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![\w-])"),
}
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start at each @ and walk left, so that a long run without one costs nothing."""
    free = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < match.start():
            yield start, match.end()
            free = match.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in the usual spellings, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Proposal:
    """A span in a loose spelling with the labelers' votes (1 for, -1 against, 0 none) and its features."""

    kind: str
    start: int
    end: int
    votes: tuple[int, int, int] = (0, 0, 0)
    slots: list[int] = field(default_factory=list)


def _pattern_vote(kind: str, text: str) -> int:
    digits = _digits(text)
    if kind == "ip":
        return 1 if all(int(p) < 256 for p in re.findall("[0-9]+", text)) else -1
    if kind == "card":
        return 1 if luhn(digits) else -1
    if kind == "phone":
        return 1 if 10 <= len(digits) <= 15 and len(set(digits)) > 2 else -1
    return 1 if re.search(r"[\[({]", text) else 0


def _gazetteer_vote(kind: str, text: str) -> int:
    digits = _digits(text)
    if kind == "email":
        return 1 if re.split(r"\W+", text.lower().rstrip(")]}"))[-1] in DOMAIN_ENDINGS else -1
    if kind == "card":
        return 1 if digits.startswith(CARD_ISSUERS) else -1
    if kind == "phone":
        return 1 if digits.startswith("00") and digits[2:].startswith(CALLING_CODES) else 0
    return -1 if digits.startswith("0") else 0


def proposals(text: str, base: list[tuple[str, int, int]]) -> list[Proposal]:
    """Further spans that overlap neither a base span nor an earlier proposal."""
    taken, found = bytearray(len(text)), []
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)
    numbers = _DIGIT.search(text)
    for kind in KINDS:
        possible = re.search("dot", text) if kind == "email" else numbers
        for match in LOOSE[kind].finditer(text) if possible else ():
            start, end = match.span()
            if 1 in taken[start:end]:
                continue
            taken[start:end] = b"\1" * (end - start)
            before = re.findall(r"[\w-]+", text[max(0, start - CONTEXT_CHARS) : start].lower())
            context = -1 if AGAINST & {*before} else 1 if CONTEXT[kind] & {*before} else 0
            shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "9", match[0].lower()))
            names = [kind, f"{kind} {shape}", f"{kind} {len(match[0]) // 4}", *(f"{kind} after {w}" for w in before[-3:])]
            votes = (_pattern_vote(kind, match[0]), _gazetteer_vote(kind, match[0]), context)
            names += [f"{kind} vote {k} {v}" for k, v in enumerate(votes)]
            found.append(Proposal(kind, start, end, votes, [xxhash.xxh32_intdigest(n) % SLOTS for n in names]))
    return found


def vote_posteriors(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span with these votes is personal data, for each ``(kind, votes)``.

    Expectation-maximisation with one reliability table per labeler, shared by
    the kinds, and a share of true spans per kind. It starts from the majority,
    and one pseudo-count per cell keeps rare votes away from certainty.
    """
    keys = sorted(counts)
    weight = np.array([counts[k] for k in keys], float)
    votes = np.array([k[1] for k in keys], int) + 1
    kinds = np.array([KINDS.index(k[0]) for k in keys])
    true = np.clip(0.5 + 0.3 * (votes - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        share = np.array([(1 + (weight * true)[kinds == k].sum()) / (2 + weight[kinds == k].sum()) for k in range(len(KINDS))])
        logit = np.log(share / (1 - share))[kinds]
        for labeler in range(votes.shape[1]):
            cells = [[(v - 1 == side) + 0.5 + (weight * p)[votes[:, labeler] == v].sum() for v in range(3)] for side, p in ((1, true), (-1, 1 - true))]
            yes, no = (np.array(c) / sum(c) for c in cells)
            logit = logit + np.log(yes / no)[votes[:, labeler]]
        true = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return dict(zip(keys, true.tolist()))


def fit_classifier(slots: list[list[int]], targets: list[float], passes: int = 20, rate: float = 0.5) -> np.ndarray:
    """Logistic weights of the hashed features, fitted to probabilities by stochastic gradient descent."""
    weights = np.zeros(SLOTS)
    for step in range(passes):
        for found, target in zip(slots, targets):
            guess = 1 / (1 + np.exp(-np.clip(weights[found].sum(), -30, 30)))
            weights[found] -= rate / (1 + step) * (guess - target)
    return weights


def accepted(span: Proposal, weights: np.ndarray) -> bool:
    """Whether the classifier takes the span; one whose checksum or range is wrong is never taken."""
    return span.votes[0] >= 0 and weights[span.slots].sum() > 0


def train_classifier(docs: DataFrame, max_spans: int = MAX_SPANS) -> np.ndarray:
    """Weights of the span classifier, from the proposals in all of ``docs``.

    Votes are counted over every text. The classifier sees at most
    ``max_spans`` proposals, chosen by hash. Without proposals all weights are 0.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for t in batch.column("text").to_pylist() if t for p in proposals(t, base_spans(t))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p.kind for p in found], pa.string()),
                    pa.array([list(p.votes) for p in found], pa.list_(pa.int32())),
                    pa.array([p.slots for p in found], pa.list_(pa.int32())),
                ],
                ["kind", "votes", "slots"],
            )

    spans = docs.select("text").mapInArrow(propose, "kind string, votes array<int>, slots array<int>")
    # Spans that look alike to the classifier are counted, not kept one by one.
    alike = written(spans.groupBy("kind", "votes", "slots").agg(F.count("*").alias("n")), "proposed-spans")
    votes = alike.groupBy("kind", "votes").agg(F.sum("n").alias("n"))
    counts = {(r.kind, tuple(r.votes)): r.n for r in votes.collect()}
    if not counts:
        return np.zeros(SLOTS)
    posterior = vote_posteriors(counts)
    sample = alike.orderBy(F.xxhash64("slots"), "slots").limit(max_spans).collect()
    return fit_classifier([r.slots for r in sample], [posterior[r.kind, tuple(r.votes)] for r in sample])


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and its spans: ``base`` and ``added`` as arrays of kind, start and end.

    Positions are code points, the end exclusive. A null text counts as empty and has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            base, added = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                strict = base_spans(text)
                base.append(as_rows(strict))
                added.append(as_rows((p.kind, p.start, p.end) for p in proposals(text, strict) if accepted(p, weights)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(added, pa.list_(span))], ["doc_id", "base", "added"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base {spans}, added {spans}")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` joined by commas, by kind in the order of ``KINDS``, then by start."""
    rank = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(rank(x), x["start"], x["end"], x["kind"])))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of the strict spans, and all spans."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_classifier(docs))
    every = F.concat("base", "added")
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"))
