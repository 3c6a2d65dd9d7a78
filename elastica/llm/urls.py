"""URL filtering by explicit host rules and by rules mined from labelled URLs.

Explicit rules come first. For every other URL, combinations of its parts are
matched against association rules: FP-growth finds combinations of URL parts
that often occur with one verdict among labelled URLs, and rules with too
little support or confidence are pruned. An inverted index from part to rules
finds the rules whose parts all occur in a URL.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import ascii_lower, read_corpus

#: Verdict and place; a place covers its host, all subdomains, and every path that starts like its own.
PLACE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


@dataclass(frozen=True)
class MinedRule:
    """URL parts that together give a verdict.

    Each entry of ``parts`` lists parts that always occur together; a URL needs one of each entry.
    """

    parts: tuple[tuple[str, ...], ...]
    verdict: str
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def place_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, place in sorted(rules, key=lambda r: len(r[1])):
        top, _, rest = place.partition("/")
        fits = ((host == top) | host.endswith("." + top)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(place).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_parts(url: Column) -> Column:
    """The parts that rules are made of: all host labels, path segments and query keys but plain numbers."""
    query = F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&")
    groups = [
        ("host", F.reverse(F.split(url_host(url), r"\."))),
        ("path", F.split(url_path(url), "/")),
        ("key", F.transform(query, lambda x: F.substring_index(x, "=", 1))),
    ]
    named = [_tagged(kind, F.filter(parts, lambda x: (x != "") & ~x.rlike(r"^[0-9]+\z"))) for kind, parts in groups]
    return F.coalesce(F.array_distinct(F.concat(*named)), F.array().cast("array<string>"))


def _tagged(kind: str, parts: Column) -> Column:
    return F.transform(parts, lambda x: F.concat(F.lit(kind + ":"), x))


def frequent_parts(labelled: DataFrame, min_support: float) -> dict[str, list[str]]:
    """Parts in a share of at least ``min_support`` of the rows. Those that occur in the same rows stand together, under the first."""
    least = ceil(min_support * labelled.count())
    rows = labelled.select("parts", F.xxhash64(F.monotonically_increasing_id()).alias("row")).select(F.explode("parts").alias("part"), "row")
    counts = rows.groupBy("part").agg(F.count("*").alias("n"), F.bit_xor("row").alias("rows")).where(F.col("n") >= least)
    together = defaultdict(list)
    for found in sorted(counts.collect()):
        together[found.n, found.rows].append(found.part)
    return {parts[0]: parts for parts in together.values()}


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9) -> list[MinedRule]:
    """Rules from rows with ``parts`` and ``verdict``.

    Rare parts can't make a rule and are left out first. Parts that always occur
    together are mined as one and stay one entry of the rule, or a long URL pattern
    would give every combination of its parts.
    """
    frequent = frequent_parts(labelled, min_support)
    known = F.array_intersect("parts", F.array(*map(F.lit, frequent)).cast("array<string>"))
    items = labelled.select(F.array_append(known, F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).collect()
    rules = [MinedRule(tuple((part,) for part in sorted(r.antecedent)), r.consequent[0].removeprefix("verdict:"), r.confidence, r.support) for r in found]
    return [replace(r, parts=tuple(tuple(frequent[part]) for (part,) in r.parts)) for r in most_general(rules)]


def most_general(rules: list[MinedRule]) -> list[MinedRule]:
    """Drop a rule if a subset of its parts gives the same verdict at least as surely."""
    kept: dict[frozenset, MinedRule] = {}
    for rule in sorted(rules, key=lambda r: (len(r.parts), r.parts)):
        parts = frozenset(rule.parts)
        if not any(k < parts and v.verdict == rule.verdict and v.confidence >= rule.confidence for k, v in kept.items()):
            kept[parts] = rule
    return list(kept.values())


def apply_rules(urls: DataFrame, rules: list[MinedRule], default: str = "allow") -> DataFrame:
    """Add ``mined_verdict`` and ``mined_rule`` to rows with ``parts``.

    The surest rule that matches decides, then the one with more support;
    without a match the verdict is ``default`` and the rule null.
    """
    index = defaultdict(list)
    for number, rule in enumerate(rules):
        for entry, parts in enumerate(rule.parts):
            for part in parts:
                index[part].append((number, entry))

    def judge(parts: list[str]) -> tuple[str, str | None]:
        matched: dict[int, dict[int, str]] = defaultdict(dict)
        for part in sorted(parts):
            for number, entry in index.get(part, ()):
                matched[number].setdefault(entry, part)
        full = [(-rules[n].confidence, -rules[n].support, sorted(found.values()), n) for n, found in matched.items() if len(found) == len(rules[n].parts)]
        if not full:
            return default, None
        *_, found, best = min(full)
        return rules[best].verdict, " ".join(found)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [judge(parts or []) for parts in batch.column("parts").to_pylist()]
            arrays = [pa.array([v[k] for v in verdicts], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, "mined_verdict", "mined_rule"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(match, f"{schema}, mined_verdict string, mined_rule string")


def judge_pages(spark: SparkSession, tables_dir: str, rules: tuple[tuple[str, str], ...] = PLACE_RULES) -> DataFrame:
    """Allow or block every page by its URL.

    URLs that an explicit rule judges are the labelled ones: what they have in
    common decides about the URLs that no rule covers.
    """
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    places = pages.select("page_id", host.alias("host"), path.alias("path"), url_parts(F.col("url")).alias("parts"))
    judged = places.withColumn("found", place_rule(F.col("host"), F.col("path"), rules))
    mined = mine_rules(judged.where("found is not null").select("parts", F.col("found.verdict").alias("verdict")))
    return apply_rules(judged, mined).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "mined_verdict").alias("verdict"), "mined_rule"
    )
