"""Small worked cases for the corpus operators; all texts, addresses and numbers are made up for the tests."""

import collections
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from elastica.llm import bpe, chat, exact, jaccard, mixing, nearest, pii, toxicity, urls, warc
from elastica.llm.common import PART_BYTES, in_parts
from elastica.session import ship_library, work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_library(spark)


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCS)


def test_long_texts_are_handled_in_small_parts():
    texts = ["a", None, "b" * (2 * PART_BYTES), "", *["c" * (PART_BYTES // 4)] * 9]
    batch = pa.RecordBatch.from_pydict({"text": texts, "n": range(len(texts))})
    parts = list(in_parts([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert len(parts) > 3 and all(p.num_rows == 1 or sum(len(t or "") for t in p["text"].to_pylist()) <= 3 * PART_BYTES for p in parts)


def test_archives_round_trip_with_revisits(spark):
    pages = [(3, "u3", b"same"), (1, "u1\r\nX: y", b"same"), (2, None, None), (5, "u5", b""), (None, "u0", b"a\r\n\r\nb"), (7, "u7", bytes(range(256)) * 4000)]
    table = spark.createDataFrame(pages, "record_id long, target_uri string, payload binary")
    folder = work_path(spark, "warc-test")
    manifest = warc.write_archives(warc.mark_revisits(table), folder)
    found = {r.record_id: r for r in warc.read_archives(manifest, folder).collect()}
    assert manifest.agg(F.sum("records")).first()[0] == len(found) == 6
    assert (found["3"].record_type, found["3"].refers_to, found["3"].payload_bytes) == ("revisit", "1", 4)
    assert found["3"].payload_digest == found["1"].payload_digest == warc.sha1_base32(b"same")
    assert found["5"].refers_to == "2" and found["2"].record_type == "response"
    assert found["7"].payload == bytes(range(256)) * 4000 and found[""].payload == b"a\r\n\r\nb"
    assert warc.read_archives(warc.write_archives(table.limit(0).withColumn("refers_to", F.lit(None)), folder), folder).count() == 0


def test_damaged_archive_is_noticed():
    record = warc.render_record("1", "u", b"payload", None)
    with pytest.raises(warc.DamagedArchive):
        warc.parse_record(record.replace(b"payload", b"paXload"))
    with pytest.raises(warc.DamagedArchive):
        warc.parse_record(record[:-5])


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(4)
    alphabet = "abehinorst'!.,0159 \n\tÀßçñΣσİ́ \x1c\x85中가😀"
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", "ha" * 400, "x<|endoftext|>y", "a" * 3000]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for row in bpe.tokenize(rows, path).collect():
        wanted = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == wanted and row.n_tokens == len(wanted)
        assert row.decoded == library.decode(wanted, skip_special_tokens=False)


@pytest.mark.parametrize("sample_rows", [16_384, 60])
def test_nearest_vectors_match_brute_force(spark, sample_rows):
    settings = nearest.SearchSettings(sample_rows=sample_rows)
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((600, 24))
    vectors[100:130] = vectors[99]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = collections.defaultdict(list)
    for r in nearest.nearest(table, F.col("id") % 50 == 0, k=5, settings=settings).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -9
        hits += len({*found[q]} & {*np.lexsort((np.arange(600), -scores))[:5].tolist()})
        assert len(found[q]) == 5
    assert hits >= 0.9 * 60 and found[100] == [99, 101, 102, 103, 104]
    assert nearest.nearest(table.limit(0), F.lit(True), k=5).count() == 0
    assert nearest.nearest(table.where("id < 3"), F.col("id") == 0, k=5).count() == 2


def test_nearest_vectors_are_found_by_the_scan_alone(spark, monkeypatch):
    nothing = np.empty(0, np.int64)
    monkeypatch.setattr(nearest, "scan", lambda *_: (nothing, nothing))
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(20)], "id long, vector array<double>")
    assert nearest.nearest(table, F.col("id") == 0, k=5).count() == 0


def test_url_rules(spark):
    cases = {
        "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.net/es/9#t": ("x.net", "/es/9", "net/es/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = urls.url_host(F.col("url")), urls.url_path(F.col("url"))
    for row in table.select("url", host.alias("h"), path.alias("p"), urls.place_rule(host, path, urls.PLACE_RULES).alias("r")).collect():
        assert (row.h, row.p, row.r and row.r.rule, row.r and row.r.verdict) == cases[row.url]


def test_mined_url_rules_need_all_their_parts(spark):
    labelled = [(["host:pills", "path:buy"], "block")] * 30 + [(["host:pills"], "allow")] * 30 + [(["path:buy"], "allow")] * 30
    rules = urls.mine_rules(spark.createDataFrame(labelled, "parts array<string>, verdict string"))
    assert [(r.parts, r.verdict) for r in rules if r.verdict == "block"] == [((("host:pills",), ("path:buy",)), "block")]
    asked = spark.createDataFrame([(["path:buy", "host:pills", "key:x"],), (["host:pills"],), (None,)], "parts array<string>")
    assert [r.mined_verdict for r in urls.apply_rules(asked, rules).collect()] == ["block", "allow", "allow"]
    assert urls.mine_rules(spark.createDataFrame([], "parts array<string>, verdict string")) == []


def test_parts_that_always_occur_together_make_one_rule(spark):
    # Made-up URLs: three sets of 30 parts, blocked only where all three meet.
    sets = [[f"path:{name}{k:02}" for k in range(30)] for name in "abc"]
    pairs = [(sets[0] + sets[1], "allow"), (sets[0] + sets[2], "allow"), (sets[1] + sets[2], "allow"), (sum(sets, []), "block")]
    labelled = spark.createDataFrame([pair for pair in pairs for _ in range(20)], "parts array<string>, verdict string")
    rules = urls.mine_rules(labelled)
    assert len(rules) < 10 and any(len(rule.parts) == 3 for rule in rules)
    asked = spark.createDataFrame([(["path:c07", "path:a29", "path:b03", "path:a02"],), (["path:a01", "path:b01"],)], "parts array<string>")
    found = urls.apply_rules(asked, rules).collect()
    assert [(r.mined_verdict, r.mined_rule) for r in found] == [("block", "path:a02 path:b03 path:c07"), ("allow", None)]


def test_every_part_of_a_url_can_make_a_rule(spark):
    keys = [f"k{n}" for n in range(40)]
    deep = "http://888casino.a.b.c.example.com/1/x/y/z/bonus?" + "&".join(f"{k}=1" for k in keys)
    table = spark.createDataFrame([(deep, "block")] * 30 + [("http://b.c.example.com/x/y/z", "allow")] * 30, "url string, verdict string")
    labelled = table.select(urls.url_parts(F.col("url")).alias("parts"), "verdict")
    telling = {"host:888casino", "host:a", "path:bonus", *(f"key:{k}" for k in keys)}
    assert {*labelled.first().parts} == telling | {"host:b", "host:c", "host:example", "host:com", "path:x", "path:y", "path:z"}
    rules = urls.mine_rules(labelled)
    assert [(r.parts, r.verdict) for r in rules] == [((tuple(sorted(telling)),), "block")]
    asked = spark.createDataFrame([([part, "path:x"],) for part in telling], "parts array<string>")
    assert all((r.mined_verdict, r.mined_rule) == ("block", r.parts[0]) for r in urls.apply_rules(asked, rules).collect())


def test_every_participant_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yo"), (1, 3, "ann", None), (1, 2, "bob", "Yo"), (None, 0, None, "alone"), (2, 0, "system", "x")]
    found = {(r.conv_id, r.perspective): r for r in chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert {*found} == {(1, "ann"), (1, "bob"), (None, "unknown")}
    ann = found[1, "ann"]
    assert [ann.text[s.start : s.end] for s in ann.loss_spans] == ["Hi < |end|>", ""]
    assert ann.text.startswith("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi") and "<|user name=bob|>\nYo" in ann.text and ann.n_turns == 4
    assert [found[1, "bob"].text[s.start : s.end] for s in found[1, "bob"].loss_spans] == ["Yo"]


def test_every_part_of_a_long_conversation_starts_with_its_instructions(spark):
    turns = [(1, 0, "system", "Be kind."), *((1, n, "ann" if n % 2 else "bob", f"t{n}") for n in range(1, 9)), (1, 3, "system", "Be brief.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.part: r for r in chat.rotate_perspectives(table, turns_per_sample=2).where("perspective = 'ann'").collect()}
    said = {part: [x.split("\n")[1] for x in r.text.split("<|end|>\n")[:-1]] for part, r in found.items()}
    assert said == {0: ["Be kind.", "t1"], 1: ["Be kind.", "t2", "t3", "Be brief."], 2: ["Be kind.", "Be brief.", "t4", "t5"], 3: ["Be kind.", "Be brief.", "t6", "t7"]}  # only bob speaks in the last part
    assert [found[2].text[s.start : s.end] for s in found[2].loss_spans] == ["t5"] and found[2].n_turns == 4


def test_long_dialogues_stay_whole(spark):
    turns = [(7, n, ("system", "ann", "bob", "cy")[min(n, 1) + n % 3], f"said {n}") for n in range(1000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.perspective: r for r in chat.rotate_perspectives(table.repartition(7)).collect()}
    assert found.keys() == {"ann", "bob", "cy"}
    for name, row in found.items():
        heads = {"system": "<|system|>", name: "<|assistant|>"}
        assert row.text == "".join(f"{heads.get(role, f'<|user name={role}|>')}\n{text}<|end|>\n" for _, _, role, text in turns)
        assert [row.text[s.start : s.end] for s in row.loss_spans] == [text for _, _, role, text in turns if role == name]


def brute_components(rows, words, part):
    sets = []
    for _, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= part * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    low = {x: min(r[0] for r, y in zip(rows, label) if y == x) for x in label}
    return {r[0]: (len(s), low[x]) for r, s, x in zip(rows, sets, label)}


@pytest.mark.parametrize("block", [4096, 7])
def test_jaccard_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    draw, rows = random.Random(8), []
    for family in range(6):
        base = [f"w{draw.randrange(9999)}" for _ in range(draw.choice((4, 40, 200)))]
        for _ in range(12):
            text = base[:]
            for _ in range(draw.randint(0, 1 + len(base) // 40)):
                text[draw.randrange(len(text))] = f"x{draw.randrange(9999)}"
            rows.append((len(rows), " ".join(text), None))
    rows += [(100, "", None), (101, None, None), (102, " \t", None), (103, "One two", None), (104, "one TWO", None), (105, "É a", None), (106, "é a", None)]
    found = jaccard.link_documents(docs(spark, rows), jaccard.JoinSettings(words=3, part=90, band_rows=5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, 3, 90)
    assert jaccard.link_documents(docs(spark, rows).limit(0)).count() == 0


def test_jaccard_compares_a_large_group_in_bounded_blocks(spark, monkeypatch):
    """Texts that share a passage are candidates for each other, though few of them link."""
    compare = jaccard.block_links

    def bounded(block, settings):
        assert len(block) <= 120, f"{len(block)} sets in one task"
        return compare(block, settings)

    monkeypatch.setattr(jaccard, "BLOCK_SETS", 40)
    monkeypatch.setattr(jaccard, "block_links", bounded)
    draw = random.Random(2)
    passage = [f"p{k}" for k in range(60)]
    texts = [[*passage, *(f"w{draw.randrange(10**6)}" for _ in range(25))] for _ in range(300)]
    texts += [[*text[:-1], "changed"] for text in texts[:40]]
    rows = [(i, " ".join(text), None) for i, text in enumerate(texts)]
    found = jaccard.link_documents(docs(spark, rows), jaccard.JoinSettings(words=3, part=80)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, 3, 80)


def test_near_copies_go_and_other_texts_of_their_id_stay(spark):
    base = [f"w{k}" for k in range(60)]
    near, other = " ".join([*base[:-1], "changed"]), " ".join(reversed(base))
    rows = [(1, " ".join(base), "s"), (5, near, "s"), (5, other, None), (None, near, "s"), (7, None, "s"), (8, "", "s")]
    table = docs(spark, rows).withColumn("_hash", F.lit(0))  # a name that the join uses itself
    kept = jaccard.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(i, t) for i, t, _ in rows} - {(5, near)}
    assert jaccard.drop_near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [1000, 2])
def test_exact_duplicates(spark, monkeypatch, frequent):
    monkeypatch.setattr(exact, "FREQUENT", frequent)
    rows = [(1, "Ab", "s"), (2, "aB", "s"), (3, "É", "s"), (4, "é", "s"), (5, None, "s"), (6, "", "s"), (None, "ab", "s"), (2, "aB", "s"), (8, "x" * 200_000, None)]
    table = docs(spark, rows)
    found = exact.mark_duplicates(table, keep="max").collect()
    assert len(found) == 9
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
        (1, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True), (8, 8, 1, True)
    }
    assert sorted(r.doc_id for r in exact.drop_duplicates(table).collect()) == [1, 3, 4, 5, 8]
    assert exact.drop_duplicates(table.limit(0)).count() == 0


def test_toxicity_is_learned_from_words(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefg", k=2))
    rows = [(" ".join([word() for _ in range(30)] + ["grobble"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(800)]
    model = toxicity.train(spark.createDataFrame(rows[:600], "text string, label int"))
    asked = spark.createDataFrame([*rows[600:], (None, 0), ("", 0)], "text string, label int")
    right = [(r.score >= 0.5) == (r.label == 1) for r in toxicity.score(asked, model).collect()]
    assert sum(right) >= 0.97 * len(right) and len(model[0]) < 5000
    empty = toxicity.train(asked.limit(0))
    assert [r.score for r in toxicity.score(asked.limit(1), empty).collect()] == [0.5]


def test_personal_data_in_usual_and_unusual_spellings(spark):
    rows = [
        (1, "é write ann@mail.example.com or call +1 (826) 555-4081.", None),
        (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.300", None),
        (3, "phone +1 (826) 555-4081 190.137.223.204", None),
        (4, None, None),
        (5, "email bob (at) example (dot) com", None),
    ]
    table = docs(spark, rows)
    found = {r.doc_id: r for r in pii.find_personal_data(table, pii.train_classifier(table)).collect()}
    cut = lambda i, spans: [(s.kind, rows[i - 1][1][s.start : s.end]) for s in spans]
    assert cut(1, found[1].base) == [("email", "ann@mail.example.com"), ("phone", "+1 (826) 555-4081")]
    assert cut(2, found[2].base) == [("card", "4111 1111 1111 1111")] and not found[2].added
    assert cut(3, found[3].added) == [("phone", "+1 (826) 555-4081")]
    assert cut(5, found[5].added) == [("email", "bob (at) example (dot) com")] and found[4].base == []


def test_counts_of_personal_data_leave_out_unusual_spellings(spark, tmp_path):
    """The addresses are made up for the test."""
    table = docs(spark, [(1, "email bob (at) example (dot) com", None), (2, "mail ann@mail.example.com", None)])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert found[1].spans == "email:6:32" and (found[1].n_email, found[2].n_email) == (0, 1)


def test_mix_meets_every_target_to_the_word(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(["w"] * draw.randint(0, 90)), "big" if i % 3 else draw.choice(["a", None, "tiny"])) for i in range(900)] + [(7000, None, "void"), (None, "a b", "a")]
    found = mixing.mix_sources(docs(spark, rows)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    taken, target, size = collections.Counter(), {}, {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and all(target[s] <= 3 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    copies = mixing.mixed_rows(docs(spark, rows))
    again = collections.Counter(r.doc_id for r in mixing.mixed_rows(docs(spark, rows[::-1])).collect())
    assert collections.Counter(r.doc_id for r in copies.collect()) == again and copies.columns == docs(spark, []).columns
    assert mixing.mix_sources(docs(spark, rows).limit(0)).count() == 0


def test_personal_data_in_a_long_list_of_numbers():
    """The work grows with the text, not with the number of spans in it; all numbers are made up."""
    text = ", ".join(f"(020) 794-{n % 10000:04}" for n in range(100_000))
    start = time.perf_counter()
    found = pii.proposals(text, pii.base_spans(text))
    assert len(found) == 100_000 and time.perf_counter() - start < 60
    assert [text[p.start : p.end] for p in found[:2]] == ["(020) 794-0000", "(020) 794-0001"]


def test_strict_spans_equal_plain_patterns():
    draw = random.Random(4)
    parts = ["a", "b.", "@", ".", "1", "25", "255", "4111 1111 1111 1111", "+44 20 7946 0958", " ", "-", "(0)", "x@y.zz", "10.0.0.1", "é"]
    digits = lambda x: "".join(re.findall("[0-9]", x))
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits(x)))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        expected = {(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])}
        assert set(pii.base_spans(text)) == expected, text
