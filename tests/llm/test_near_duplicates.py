"""Near-duplicate classes against a comparison of all pairs. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline
from starmart.llm import dart_minhash

SCHEMA = "doc_id long, text string, class_id string"


def edited_copies(n, seed=3, words=70, most_edits=4):
    """Copies of one text with up to ``most_edits`` words replaced, so that pairs lie on both sides of the threshold."""
    rng = random.Random(seed)
    base = [f"word{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(most_edits + 1)):
            copy[rng.randrange(words)] = f"new{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def plain_classes(texts):
    """The smallest position of each text's class, by comparing all pairs."""
    held, label = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(held):
        for j in range(i):
            shared = (a & held[j]).total()
            if shared >= 0.8 * (a.total() + held[j].total() - shared):
                first, second = sorted((root(i), root(j)))
                label[second] = first
    return [root(i) for i in range(len(texts))]


def classes(spark, rows):
    return sorted((r.doc_id, r.class_id) for r in dart_minhash.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect())


def test_group_around_the_threshold_equals_all_pairs(spark):
    texts = edited_copies(500) + edited_copies(40, seed=8, words=300, most_edits=9)
    expected = plain_classes(texts)
    assert 20 < len(set(expected)) < len(texts) - 200
    assert classes(spark, [(i, t, "x") for i, t in enumerate(texts)]) == list(enumerate(expected))


def test_chain_of_small_changes_is_one_class(spark):
    words, chain = edited_copies(1, seed=5, most_edits=0)[0].split(), []
    for i in range(40):
        words[(7 * i) % 70] = f"step{i}"
        chain.append(" ".join(words))
    assert set(plain_classes(chain)) == {0}
    assert classes(spark, [(i, t, "x") for i, t in enumerate(chain)]) == [(i, 0) for i in range(40)]


def test_comparisons_grow_with_the_group_and_not_its_square(spark, monkeypatch):
    compared, links = [], dart_minhash._links
    monkeypatch.setattr(dart_minhash, "_links", lambda pairs, cells: compared.append(pairs.count()) or links(pairs, cells))
    totals = []
    for n in (250, 1_000):
        compared.clear()
        classes(spark, [(i, t, "x") for i, t in enumerate(edited_copies(n))])
        totals.append(sum(compared))
    assert totals[1] < 8 * totals[0] and totals[1] < 32 * 1_000


def test_rows_with_one_id_are_compared_by_their_own_texts(spark):
    one, two = edited_copies(1, 1)[0], edited_copies(1, 2)[0]
    rows = [(5, one, None), (5, two, None), (7, two, None), (6, one, None), (6, one, None), (None, one, None), (8, None, None), (9, "", None)]
    found = classes(spark, [r for r in rows if r[0] is not None])
    assert found == [(5, 5), (5, 5), (6, 5), (6, 5), (7, 5), (8, 8), (9, 9)]
    assert [(r.doc_id, r.class_id) for r in dart_minhash.near_duplicate_classes(spark.createDataFrame(rows[5:6], SCHEMA)).collect()] == [(None, None)]


def test_pipeline_keeps_one_text_of_each_group(spark):
    one, two = edited_copies(1, 1)[0], edited_copies(1, 2)[0]
    rows = [(5, one, "a"), (5, two, "b"), (7, two, "c"), (6, one, "d"), (5, one, "a"), (None, one, "e"), (8, None, "f"), (8, "", "g"), (9, one + "!", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["count"] for r in kept.collect()) == ["a", "b", "e", "f", "g"]


def test_lines_stage_keeps_columns_that_share_its_names(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nshared by all", "x", i) for i in range(12)], "doc_id long, text string, n_lines string, n_dropped int")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(i, f"own {i}\nshared by all" if i == 0 else f"own {i}", "x", i) for i in range(12)]


def test_empty_table(spark):
    assert classes(spark, []) == []
