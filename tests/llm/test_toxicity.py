"""Toxicity scores: the automaton against plain edit distances, quotations, and accuracy on texts held out. Words that
count as insults here, labels and texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.lexicon import StemAutomaton

INSULTS = ("zorbnik", "fluxter", "grimpol", "snarvek")
DOCUMENTS, LABELS = "doc_id long, text string", "doc_id long, toxic int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fewest_edits(word, stem):
    """Edits between a stem and the closest beginning of a word that shares its first letter; short stems allow none."""
    if word[0] != stem[0]:
        return 9
    edits = min(distance(word[1:n], stem[1:]) for n in range(1, len(word) + 1))
    return edits if edits == 0 or len(stem) >= 5 else 9


def test_automaton_finds_the_closest_stem():
    rng = random.Random(5)
    stems = sorted({"".join(rng.choices("abc", k=rng.randrange(3, 8))) for _ in range(25)})
    find, found = StemAutomaton(stems).find, 0
    for _ in range(6000):
        word = "".join(rng.choices("abcd", k=rng.randrange(1, 11)))
        edits = [fewest_edits(word, s) for s in stems]
        hit = find(word)
        assert (hit is None) == (min(edits) > 1), word
        if hit:
            found += 1
            assert hit[0] == min(edits) == edits[hit[1]], word
    assert found > 300


@pytest.mark.parametrize(("text", "quoted"), [
    ('he said "you zorbnik" to me', True), ("he said “you zorbnik” to me", True), ("er sagte „du zorbnik“ zu mir", True), ("il dit « zorbnik » ici", True),
    ("“yes” you zorbnik “no”", False), ('"yes" you zorbnik "no"', False), ("«oui» zorbnik «non»", False), ("you zorbnik", False),
    ('"zorbnik" and zorbnik', False), ('a 5" pipe\nhe said "zorbnik"', True), ('"' + "far " * 30 + 'zorbnik"', False), ("“zorbnik", False)])
def test_quotations_have_marks_on_both_sides(text, quoted):
    assert toxicity.is_quoted(text, "zorbnik", toxicity.quotations(text)) is quoted


def sample(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 9))) for _ in range(rng.randrange(5, 60))]
        toxic = int(i % 3 == 0)
        for insult in rng.sample(INSULTS, 2 * toxic):
            at = rng.randrange(2, len(insult))
            words.insert(rng.randrange(len(words)), insult[:at] + rng.choice(["", "x"]) + insult[at:])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_labels_of_unseen_texts_are_found(spark):
    known, unseen = sample(1, 600), sample(2, 300)
    model = toxicity.fit(spark.createDataFrame([(i, t) for i, t, _ in known] + [(9999, None)], DOCUMENTS),
                         spark.createDataFrame([(i, y) for i, _, y in known] + [(None, 1), (5, None), (9999, 0)], LABELS))
    table = spark.createDataFrame([(i, t) for i, t, _ in unseen] + [(1000, None), (1001, "")], DOCUMENTS)
    scores = {r.doc_id: r.score for r in table.select("doc_id", toxicity.toxicity_score(model)("text").alias("score")).collect()}
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in unseen) >= 0.97 * len(unseen)
    assert 0 <= scores[1000] == scores[1001] < 0.5


def test_every_label_counts(spark):
    insults = [f"{first}orbnik" for first in "abcdefghijklmnopqrst"]
    word = F.coalesce(F.try_element_at(F.array(*map(F.lit, insults)), (F.col("doc_id") + 1).cast("int")), F.lit("calm"))
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id").withColumn("text", F.concat(F.lit("some words and "), word))
    assert toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") < len(insults)).cast("int").alias("toxic"))).stems == tuple(insults)


def test_without_labels_every_text_scores_low(spark):
    model = toxicity.fit(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert model.stems == () and model.score("zorbnik") == model.score(None) < 0.5
