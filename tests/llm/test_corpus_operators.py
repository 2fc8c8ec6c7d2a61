"""The corpus operators on small made-up rows, against plain versions of what they compute."""

import collections
import hashlib
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import dart_minhash, decontamination, line_dedup, nearest, pseudonyms, token_counts, tool_calls, unigram, warc

WORDS = [f"word{i}" for i in range(500)]
DOCUMENTS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def weighted_similarity(a: str, b: str) -> float:
    def count(text):
        w = re.findall(r"\w+", text.lower())
        return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))

    x, y = count(a), count(b)
    return (x & y).total() / (x | y).total()


def test_lines_of_many_documents_go(spark):
    texts = [f"  Shared LINE\t\nown {i}\n" for i in range(10)] + ["shared line", None, "", "rare\nrare"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_frequent_lines(rows).collect()}
    assert got[3] == ("own 3\n", 3, 1)
    assert got[10] == ("", 1, 1)
    assert got[11] == got[12] == ("", 1, 0)
    assert got[13] == ("rare\nrare", 2, 0)


def test_first_document_keeps_the_lines_of_many(spark):
    copy = "one text\n\nof two lines"
    texts = [(i, copy) for i in range(20, 5, -1)] + [(3, "own\nof two lines"), (30, "own too\none text"), (31, ""), (32, None)]
    without_id = [(None, f"no id\n{i}") for i in range(12)]
    rows = spark.createDataFrame(texts + without_id, DOCUMENTS).repartition(5)
    got = line_dedup.drop_frequent_lines(rows, keep_first=True)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    kept = {r.doc_id: r.text for r in got.where("doc_id is not null").collect()}
    assert kept == {3: "own\nof two lines", 6: "one text\n", 30: "own too", 31: "", 32: ""}
    held = [r.text for r in got.where("doc_id is null").collect()]
    assert len(held) == 12 and sum(t.startswith("no id\n") for t in held) == 1


def test_pipeline_keeps_one_whole_copy(spark):
    copy = "\n".join(prose(80 + i, 30) for i in range(4))
    rows = spark.createDataFrame([(i, copy, len(copy)) for i in range(12)] + [(20, "other", 5)], DOCUMENTS + ", n_chars long")
    for step in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_each_group):
        rows = step(spark, rows, "")
    assert sorted(map(tuple, rows.collect())) == [(0, copy, len(copy)), (20, "other", 5)]


def test_nearest_vectors_equal_brute_force(spark):
    v = np.random.default_rng(3).standard_normal((300, 48)).astype("f4").astype(float)
    v[7] = v[8]
    odd = [(900, None), (901, [0.0] * 48), (902, [float("nan")] * 48), (903, [])]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in nearest.nearest(rows, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    scores = v @ v.T
    expected = {q: [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5] for q in range(0, 300, 20)}
    found = sum(len(set(got[q]) & set(expected[q])) for q in expected)
    assert set(got) == set(expected)
    assert found >= 0.9 * 5 * len(expected)


def test_near_duplicates_share_a_class(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = [base, near, base.upper() + "!", prose(2, 200), None, "", "two words", "two words"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    assert weighted_similarity(base, near) >= 0.8
    got = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(rows).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}


def test_benchmark_leaks_equal_brute_force(spark):
    items = [prose(10 + i, n) for i, n in enumerate((15, 30, 60, 120))]
    cut = " ".join(items[2].split()[:57])
    halved = " ".join(items[3].split()[:60])
    texts = [f"{prose(50, 80)} {items[0].upper()}, {prose(51, 80)}", f"{prose(52, 300)} {cut} {prose(53, 9)}", f"{halved} {prose(54, 90)}",
             prose(55, 400), items[1], None, "", "a b"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS + ", item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in decontamination.benchmark_leaks(documents, benchmark).collect()}

    expected, best = {}, {}
    for d, text in enumerate(texts):
        words = (text or "").split()
        for i, item in enumerate(items):
            n = len(item.split())
            own = item.lower().split()
            plain = re.findall(r"\w+", (text or "").lower())
            # Windows in line with the item: some run of five words stands at the same place in both.
            tried = [(weighted_similarity(" ".join(words[s:s + n]), item), -s) for s in range(len(words))
                     if any(plain[s + k:s + k + 5] == own[k:k + 5] for k in range(n - 4))]
            if tried and max(tried)[0] >= 0.8:
                expected[d, i] = (-max(tried)[1], pytest.approx(max(tried)[0]))
            # No window out of line is more similar.
            every = max((weighted_similarity(" ".join(words[s:s + n]), item) for s in range(len(words))), default=0)
            if every >= 0.8:
                best[d, i] = pytest.approx(every)
    assert {k[0] for k in expected} == {0, 1, 4}
    assert got == expected
    assert {pair: similarity for pair, (_, similarity) in got.items()} == best
    kept = decontamination.drop_leaking_documents(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 5, 6, 7}


def test_leaks_at_the_least_similarity_are_found(spark):
    items = [prose(1000 + i, 49) for i in range(400)]
    # The last five of 49 words differ: 40 of 50 shingles are shared.
    texts = [" ".join(item.split()[:44]) + " " + " ".join(f"other{i}x{k}" for k in range(5)) for i, item in enumerate(items)]
    documents, benchmark = (spark.createDataFrame(list(enumerate(t)), f"{c} long, text string") for t, c in ((texts, "doc_id"), (items, "item_id")))
    found = decontamination.benchmark_leaks(documents, benchmark).where("doc_id = item_id and similarity = 0.8").count()
    assert found == len(items)


def test_every_shingle_votes_for_the_fingerprint(spark):
    sizes = [0, 1, 2, 5, 1000, 32767, 32768, 70_000]
    hashes = [np.sort(np.random.default_rng(n).integers(-2**63, 2**63, n)) for n in sizes]
    rows = spark.createDataFrame([(n, h.tolist()) for n, h in zip(sizes, hashes, strict=True)], "n long, shingles array<long>")
    got = {r.n: r.f for r in rows.select("n", decontamination.simhash("shingles").alias("f")).collect()}
    for n, h in zip(sizes, hashes, strict=True):
        votes = [int((h.view("u8") >> np.uint64(k) & np.uint64(1)).sum()) for k in range(64)]
        assert got[n] % 2**64 == sum(1 << k for k, v in enumerate(votes) if v > n // 2)


def test_pseudonyms_keep_the_format(spark):
    # Made-up personal data: a test card number, reserved addresses and phone numbers.
    text = "Card 4111 1111 1111 1111, (212) 555-0123, 192.0.2.7, 2024-02-29, jo.do7@example.com; not 4111111111111112 or 999.1.1.1."
    rows = spark.createDataFrame([(1, text), (2, "again 192.0.2.7"), (3, None), (4, "")], DOCUMENTS)
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymise(rows, b"key").collect()}
    new, n = got[1]
    assert n == 5 and got[3] == (None, 0) and got[4] == ("", 0)
    m = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}), \(\d{3}\) \d{3}-\d{4}, ([\d.]+), (\d{4}-\d\d-\d\d), "
                     r"[a-z]{2}\.[a-z]{2}\d@example\.com; not 4111111111111112 or 999\.1\.1\.1\.", new)
    assert m and got[2][0] == f"again {m[2]}"
    card = m[1].replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == int(card[-1])


@pytest.mark.parametrize("text", [
    # Made-up personal data: test card numbers beside other numbers, and a reserved phone number.
    "<4111 1111 1111 1111> 123", "<4111111111111111> 12/27", "<4111-1111-1111-1111> 12/27", "7 <4111 1111 1111 1111>",
    "12345 <4111 1111 1111 1111> 99", "1234 <4111 1111 1111 1111>", "<3782 822463 10005> 1234", "<41111111 11111111> 123",
    "<4111 1111 1111 1111> <5500 0000 0000 0004>", "<4111 1111 1111 1111> <212 555 0123>", "<212-555-0123> <4111 1111 1111 1111>",
    "<4111 1111 1111 1111> <2024-02-29>",
])
def test_values_beside_other_numbers_are_replaced(text):
    plain = re.sub("[<>]", "", text)
    new, n = pseudonyms.replace_values(plain, b"key")
    kept, values = re.split("<.*?>", text), re.findall("<(.*?)>", text)
    same_form = lambda value: re.sub(r"\d", r"\\d", value)
    assert n == len(values) and len(new) == len(plain)
    found = re.fullmatch("".join(re.escape(k) + (f"({same_form(v)})" if v else "") for k, v in zip(kept, [*values, ""], strict=True)), new)
    assert found and not set(found.groups()) & set(values)


@pytest.mark.parametrize("size", [1, 2, 10, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(i, size, b"key", "x") for i in range(size)) == list(range(size))


def test_derived_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>no()</script><p>One\n two<p>Three <a href='/x'>link</a><!-- no -->"
    responses = spark.createDataFrame([("<urn:1>", "http://a.example", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK", page), (None, None, None, None, None)],
                                      "record_id string, target_uri string, date string, http_headers string, payload string")
    records = warc.derive_records(responses)
    got = {r.warc_type: r for r in records.where("refers_to = '<urn:1>'").collect()}
    assert got["conversion"].block == "A & B\nOne two\nThree link"
    assert json.loads(got["metadata"].block) == {"links": ["/x"], "title": "A & B", "source_headers": "HTTP/1.1 200 OK",
                                                 "source_digest": "sha1:" + hashlib.sha1(page.encode()).hexdigest()}
    for r in got.values():
        assert r.block_digest == "sha1:" + hashlib.sha1(r.block.encode()).hexdigest()
        assert r.source_digest == "sha1:" + hashlib.sha1(page.encode()).hexdigest()
        assert r.content_length == len(r.block.encode()) and r.source_headers == "HTTP/1.1 200 OK"
    assert records.where("refers_to is null").count() == 2
    assert all(r.record.startswith("WARC/1.1\r\nWARC-Type: ") for r in warc.serialised(records).collect())


def test_tool_calls_are_ordered_and_checked(spark):
    # Made-up calls: b uses a, c and d use each other, e has no result, f breaks the schema, g uses an absent call.
    use = lambda call: f'{{"n": {{"$result": "{call}"}}}}'
    calls = [("a", '{"n": 1}'), ("b", use("a")), ("c", use("d")), ("d", use("c")), ("e", '{"n":2}'), ("f", '{"n": "x"}'), ("g", use("z")), ("h", "{")]
    rows = spark.createDataFrame([(1, c, 9 - i, "f", a) for i, (c, a) in enumerate(calls)], "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, c, 20, f"r{c}") for c in "abcdfgh"], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("f", '{"type": "object", "properties": {"n": {"type": "integer"}}}')], "name string, schema string")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(rows, results, schemas).collect()}
    assert {c: (r.level, r.status) for c, r in got.items()} == {
        "a": (0, "ok"), "b": (1, "ok"), "c": (None, "cyclic"), "d": (None, "cyclic"), "e": (0, "unanswered"),
        "f": (0, "invalid"), "g": (0, "invalid"), "h": (0, "invalid")}
    assert got["a"].message == '{"arguments":{"n":1},"id":"a","name":"f","result":"ra"}'
    assert got["f"].faults == ["$.n: expected integer"] and got["g"].faults == ["$: no call z"]


def test_pieces_decode_to_the_text(spark):
    texts = ["Hello  world", " lead", "naïve 漢字 🙂\n\ttab", "", None, "x" * 3000]
    got = {r.doc_id: r for r in unigram.encode_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), model_file()).collect()}
    assert all(r.restored for r in got.values()) and got[3].pieces == got[4].pieces == []


def test_viterbi_finds_the_best_split():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "bab"] + [f"<0x{b:02X}>" for b in range(256)]
    scores = [-2.0, -3.0, -3.5, -4.0, -3.2, -4.1, -6.0] + [0.0] * 256
    model = unigram.Unigram(pieces, scores, list(range(7, 263)), [])

    def best(text):
        if not text:
            return 0.0
        return max((scores[i] + best(text[len(p):]) for i, p in enumerate(pieces[:7]) if text.startswith(p)), default=-np.inf)

    for text in ("a", "abab", "babab", "ba ab", "aabbabab"):
        ids, _ = model.encode([text])
        assert sum(scores[i] for i in ids) == pytest.approx(best("▁" + text.replace(" ", "▁")))
        assert model.decode(ids) == text


def test_chunked_counts_equal_whole_counts():
    with open(model_file(), "rb") as f:
        counter = token_counts.TokenCounter(f.read(), chunk=400, overlap=8)
    texts = [prose(70, 900), "a" * 3000 + " b " * 500, " " * 2000 + prose(71, 300), "漢字 " * 900, None, ""]
    assert counter.count(texts) == [len(x) for x in counter.processor.encode([t or "" for t in texts])]
