"""The corpus operators against plain versions of what they compute, on small odd corpora."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from citystream.llm import leaks, packing, private, quality, repeats, rules, sharding, simhash, statistics, suffixes, tokens, urls

DOCS = "doc_id long, text string, shingles string, item string"


def corpus(spark, texts, first: int = 0):
    """A row per text, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, "own", "column") for i, t in enumerate(texts)], DOCS)


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "no", "ri", "té", "Su"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


ODD = [None, "", " \n\t ", "word", "two words", "A b\x0bc\x0cd", "é😀 x", "same text here", "same text here", "a<|endoftext|>b ", prose(1, 4000), "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokens.tokenizer_file("word_bpe_49k.json")


def test_token_counts_equal_the_library(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    texts = [*ODD, "ΑΣ İ don't WE'LL 12½ 漢字かな 한글", "a\x85b\xa0c é́"]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in tokens.count_tokens(corpus(spark, texts), vocabulary).collect()}
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got == {i: (len((t or "").encode()), n, n > 2048) for i, (t, n) in enumerate(zip(texts, sizes, strict=True))}


def test_encoder_equals_the_library(vocabulary):
    """Made-up mixtures of rare signs, special strings and words of the vocabulary."""
    library, encoder, pick = Tokenizer.from_str(vocabulary), packing.Encoder(vocabulary), random.Random(2)
    signs = ["a", "B", "é", "É", "×", "'S", "'ll", "_", "1", "½", "²", "İ", "ß", "\x00", "\x85", "\xa0", " ", "\n", "<|endoftext|>", "<", "|", "e\u0301", "漢", "!?", "µ"]
    words = [w.removesuffix("</w>") for w in library.get_vocab()]
    texts = [*words, *("".join(pick.choice(signs) for _ in range(pick.randrange(12))) for _ in range(20_000))]
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoder.encode([t.encode() for t in texts]) == expected


def test_packing_is_an_exact_round_trip(spark, vocabulary):
    library, size = Tokenizer.from_str(vocabulary), 64
    texts = [*ODD, *(prose(i, i % 50) for i in range(300))]
    rows = packing.pack(packing.token_pieces(corpus(spark, texts), vocabulary, size), size, group_items=40).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert {(r["doc_id"], r["piece"]) for r in rows} == {(i, p) for i, own in ids.items() for p in range(-(-len(own) // size))}
    for r in rows:
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == r["piece"] * size and zlib.crc32(np.array(own, "<u4").tobytes()) == r["ids_crc32"]
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / size + 1
    assert packing.pack_documents(corpus(spark, []), vocabulary).count() == 0


def test_simhash_components_equal_all_pairs(spark):
    base = prose(5, 120).split()
    texts = [*ODD, *(" ".join([*base[:i], "changed", *base[i:]]) for i in range(0, 120, 9)), " ".join(base).upper()]

    def fingerprint(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints, group = [*map(fingerprint, texts)], [*range(len(texts))]
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(corpus(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert simhash.near_duplicates(corpus(spark, [])).count() == 0


def test_suffix_array():
    pick = random.Random(3)
    for _ in range(300):
        text = bytes(pick.choice(b"ab\x00\xff") for _ in range(pick.randrange(40)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_copies_within_a_task_leave_the_first_context():
    """Documents 2, 1 and a repeated row of 1 hold the contexts 70 and 80 in a row; document 3 also has one of its own."""
    found = np.array([(2, 0, 4, 7, 70), (2, 5, 9, 8, 80), (1, 0, 4, 7, 70), (1, 5, 9, 8, 80), (1, 0, 4, 7, 70), (3, 0, 4, 7, 70), (3, 5, 9, 7, 71)]).T
    doc, first, last, anchor, whole, copy = repeats.settle_copies(found)
    assert [*zip(doc, first, last, copy)] == [(2, 0, 9, True), (1, 0, 4, False), (1, 5, 9, False), (1, 0, 4, False), (3, 0, 4, True), (3, 5, 9, False)]
    assert anchor[~copy].tolist() == [7, 8, 7, 7] and len({*anchor[copy].tolist()}) == 2 and whole[~copy].tolist() == [70, 80, 70, 71]


def scanned(texts) -> dict:
    """What remains of each text without strings of 100 bytes seen before, found by going through all of them."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = (text or "").encode()
        gone = bytearray(len(own))
        for p in range(len(own) - 99):
            if own[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(own[p : p + 100])
        expected[i] = (len(own), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(own, gone, strict=True) if not g))
    return expected


def test_repeats_equal_a_scan_of_all_strings(spark):
    pick = random.Random(4)
    parts = [prose(i, 60)[:250] for i in range(5)]
    texts = [*ODD, *("".join(pick.choice(parts)[pick.randrange(30) : pick.randrange(90, 250)] for _ in range(pick.randrange(5))) for _ in range(60))]
    got = repeats.remove_repeats(corpus(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == scanned(texts)


def test_a_phrase_in_many_sentences_is_settled_in_blocks(spark):
    phrase, pick = prose(30, 60)[:70], random.Random(5)
    before, after = ([prose(i, 30)[:60] for i in range(n, n + 12)] for n in (40, 60))
    texts = [pick.choice(before)[pick.randrange(9) :] + phrase + pick.choice(after)[: pick.randrange(40, 60)] for _ in range(200)]
    docs = corpus(spark, texts)
    crowded = repeats.crowded_anchors(docs.selectExpr("doc_id", "CAST(text AS binary) AS text"), block=5)
    assert max(crowded.values()) > 5
    got = repeats.remove_repeats(docs, block=5).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == scanned(texts)


def test_repeated_rows_and_missing_ids_lose_nothing(spark):
    text = prose(8, 80)
    rows = spark.createDataFrame([(1, text), (1, text), (None, "q"), (None, None)], "doc_id long, text string")
    assert {r["n_removed"] for r in repeats.remove_repeats(rows).collect()} == {0}


# addresses and numbers made up for the test
PRIVATE = [
    "a@b.c%d@e.f x@y x.y@z..w", "1.2.3.4.5.6.7.8 256.1.1.1 000.0.0.00000001", "4111 1111 1111 1111 4111-1111-1111-1112",
    "+1 (555) 123-4567.. +12 ", "é😀 a@b.co 😀 +4 989898989", "9" * 2000, "a" * 2000, "a.b@" * 200, "1.1.1.1." * 100,
]


def test_exact_private_spans_equal_plain_patterns(spark):
    def luhn(number: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    texts = [*ODD, *PRIVATE]
    for r in private.find_private(corpus(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if check(m[0])] for k, (p, check) in patterns.items()}
        assert [r[f"n_{k}"] for k in patterns] == [*map(len, spans.values())]
        listed = ",".join(s for own in spans.values() for s in own)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and r["spans"].startswith(listed)


def test_redaction_keeps_the_rest(spark):
    docs = corpus(spark, ["to a@b.co, +1 (555) 123-4567 end", None, "none"])
    rows = private.redact(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["to [EMAIL], [PHONE] end", None, "none"] and rows[0]["item"] == "column"


def test_private_data_in_a_text_full_of_numbers(spark):
    # made-up addresses between numbers; each step must stay in proportion to the text
    text = " ".join(f"{i * 7919 % 1000003} a1b{i}" + (f" me{i}@host.io" if i % 1000 == 0 else "") for i in range(16_000))
    found = private.find_private(corpus(spark, [text])).first()
    assert len(text) > 200_000 and found["n_email"] == 16
    bounds = [[*map(int, s.split(":")[1:])] for s in found["spans"].split(",") if s.startswith("email:")]
    assert [text[a:b] for a, b in bounds] == [f"me{i}@host.io" for i in range(0, 16_000, 1000)]
    clean = private.redact(corpus(spark, [text])).first()["text"]
    assert clean.count("[EMAIL]") == 16 and "@" not in clean


def test_a_secret_that_runs_into_an_address_is_redacted_whole(spark):
    # secrets and addresses made up for the test
    texts = [f"secret=ab{i}cd34/ef@host.io" if i % 2 else f"in {i} we met 12 people" for i in range(10, 90)]
    rows = private.with_candidates(private.with_exact_spans(corpus(spark, texts[1:2]))).collect()
    assert [(c["start"], c["end"], c["exact"], c["credential"]) for c in rows[0]["candidates"]] == [(0, 26, True, True), (0, 16, False, True)]
    got = {r["text"] for r in private.redact(corpus(spark, texts)).collect()}
    assert got == {"[PRIVATE][EMAIL]", *texts[::2]}


def test_leaks(spark):
    item = prose(11, 40)
    words = item.split()
    texts = [*ODD, f"{prose(12, 30)} {item.upper()}\n{prose(13, 9)}", item, " ".join([*words[:20], *prose(14, 20).split()]), " ".join([*words[:-1], "other"])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, " "), (10, prose(15, 30))], "item_id long, text string")
    for at_once in (1_000, 20):  # the second searches the benchmark in parts
        got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 3), r["start_word"]) for r in leaks.find_leaks(corpus(spark, texts), benchmark, broadcast_rows=at_once).collect()}
        assert got == {(12, 7): (1.0, 30), (13, 7): (1.0, 0), (15, 7): (round(35 / 37, 3), 0)}


def test_leaks_of_a_few_words(spark):
    texts = [*ODD, "one two three four five one six two three", "Six", "five one"]
    benchmark = spark.createDataFrame([(1, "two THREE"), (2, "six"), (3, "three four five one"), (4, "five one two"), (5, "Two words"), (6, "six")], "item_id long, text string")
    for at_once in (1_000, 1):
        rows = leaks.find_leaks(corpus(spark, texts), benchmark, broadcast_rows=at_once).collect()
        got = sorted((r["doc_id"], r["item_id"], r["similarity"], r["start_word"], r["n_words"]) for r in rows)
        assert got == [(4, 5, 1.0, 0, 2), (12, 1, 1.0, 1, 2), (12, 2, 1.0, 6, 1), (12, 3, 1.0, 2, 4), (12, 6, 1.0, 6, 1), (13, 2, 1.0, 0, 1), (13, 6, 1.0, 0, 1)]


def test_url_rules(spark):
    pages = [
        (1, None, ("", "", None)), (2, "no scheme", ("", "", None)), (3, "HTTP://WWW.Example.com/en/a?b#c", ("www.example.com", "/en/a", "www.example.com/en/")),
        (4, "x://m.example.com/en/", ("m.example.com", "/en/", "example.com/en/")), (5, "x://com", ("com", "", None)), (6, "x://a.net/es/?q", ("a.net", "/es/", "net/es/")),
        (7, "x://telecom/", ("telecom", "/", None)), (7, "x://telecom/", ("telecom", "/", None)),
    ]
    rows = urls.filter_urls(spark.createDataFrame([p[:2] for p in pages], "page_id long, url string")).collect()
    assert sorted((r["page_id"], (r["host"], r["path"], r["rule"])) for r in rows) == [(p[0], p[2]) for p in pages]
    assert all(r["verdict"] in ("allow", "block") for r in rows)


def test_url_model_tells_hosts_apart(spark):
    pick = random.Random(6)
    hosts = [("".join(pick.choice(syllables) for _ in range(4)), tld) for syllables, tld in ((["casi", "bet", "win"], "bad"), (["lib", "doc", "uni"], "good")) for _ in range(200)]
    pages = spark.createDataFrame([(i, f"http://{h}.{'org' if i % 5 == 0 else tld}/") for i, (h, tld) in enumerate(hosts)], "page_id long, url string")
    rows = urls.filter_urls(pages, (urls.HostRule("allow", "good"), urls.HostRule("block", "bad"))).filter("rule IS NULL").collect()
    assert np.mean([(r["verdict"] == "allow") == (r["page_id"] >= 200) for r in rows]) > 0.9


def test_rule_counts(spark):
    text = "a b c a b c d\nx #\n\nx #\n é|"
    counts = statistics.text_counts(text.encode())
    assert counts[:5] == (12, 13, 3, 1, 6)


def labelled(spark, every: int):
    """Documents of which each ``every``-th is full of symbols, and their labels."""
    texts = [prose(i, 80 + i % 40) if i % every else re.sub(" ", "### ", prose(i, 90)) for i in range(600)]
    return corpus(spark, texts), spark.createDataFrame([(i, int(i % every > 0)) for i in range(600)], "doc_id long, quality int")


def test_quality_score_on_held_out_documents(spark):
    docs, labels = labelled(spark, 4)
    rows = quality.score_documents(docs, labels).collect()
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert np.mean([r["predicted"] == int(r["doc_id"] % 4 > 0) for r in held]) > 0.95
    odd = quality.score_documents(corpus(spark, ODD), labels.limit(0)).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)


def test_rules_keep_the_usual(spark):
    docs, labels = labelled(spark, 20)  # what is common isn't anomalous
    rows = rules.judge(docs, labels).collect()
    assert np.mean([r["kept"] for r in rows if r["doc_id"] % 20]) > 0.95
    assert np.mean([r["kept"] for r in rows if r["doc_id"] % 20 == 0]) < 0.2
    assert rules.judge(corpus(spark, ODD), labels.limit(0)).count() == len(ODD)
    assert rules.judge(corpus(spark, []), labels).count() == 0


def test_shards_share_the_table_and_move_little():
    names = [f"s{i}" for i in range(20)]
    owner = sharding.fill_table(names, 10_007)
    sizes = np.bincount(owner)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.fill_table(names[:-1], 10_007)
    assert np.mean([a != b for a, b in zip(owner, fewer, strict=True) if a != 19]) < 0.1


def test_every_row_gets_a_shard(spark):
    rows = sharding.assign_shards(corpus(spark, [*ODD, *ODD]).union(corpus(spark, ODD)), ["a", "b"]).collect()
    assert len(rows) == 3 * len(ODD) and len({(r["doc_id"], r["shard"]) for r in rows}) == 2 * len(ODD)


def test_shards_hold_whole_rows_in_even_files(spark, tmp_path):
    """Rows without a key, half of them copies of one row, all belong to one shard."""
    keyless = [*(f"text {i}" for i in range(1000)), *["copy"] * 1000]
    docs = corpus(spark, keyless).selectExpr("CAST(NULL AS long) AS doc_id", "text", "item").union(corpus(spark, ODD).select("doc_id", "text", "item"))
    many = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}  # small files aren't joined
    usual = {k: spark.conf.get(k) for k in many}
    try:
        for k, v in many.items():
            spark.conf.set(k, v)
        sharding.write_shards(docs, f"{tmp_path}/out", ["1", "2"], files_per_shard=4)
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    rows = sharding.read_shards(spark, f"{tmp_path}/out", docs.schema)
    assert sorted(map(repr, rows.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    placed = sharding.assign_shards(docs, ["1", "2"]).select(rows.columns)
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, placed.collect()))
    sizes = [r["count"] for r in rows.filter("doc_id IS NULL").groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.5 * min(sizes)
    sharding.write_shards(docs.limit(0), f"{tmp_path}/none", ["1"])
    assert sharding.read_shards(spark, f"{tmp_path}/none", docs.schema).count() == 0


def test_larger_tables_get_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_ROWS", 20)
    many = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    usual = {k: spark.conf.get(k) for k in many}
    docs = corpus(spark, [str(i) for i in range(800)])
    try:
        for k, v in many.items():
            spark.conf.set(k, v)
        for rows in (docs.limit(100), docs):
            sharding.write_shards(rows, f"{tmp_path}/{rows.count()}", ["a", "b"])
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    files = [sharding.read_shards(spark, f"{tmp_path}/{n}", docs.schema).select("_metadata.file_path").distinct().count() for n in (100, 800)]
    assert files[0] <= 16 < files[1] <= 40


def test_the_document_job_returns_whole_documents(spark, tmp_path):
    docs = corpus(spark, ODD)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.document_shards(spark, str(tmp_path))
    assert rows.columns == [*docs.columns, "slot", "shard"]
    assert sorted(map(repr, rows.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
