"""What must not depend on a text's length or on where in it something stands.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from knitgraph.llm.language import identify_language, learn_dictionaries
from knitgraph.llm.toxicity import learn_toxicity, tag_toxicity

PHRASE = "vile grumbag snorfel"


def prose(rng, words):
    return ["".join(rng.choice("aeiou") + rng.choice("bcdlmprt") for _ in range(rng.randint(1, 3))) for _ in range(words)]


@pytest.fixture(scope="module")
def tagger(spark):
    """Learned from long texts only, each with the phrase in one place."""
    rng, rows = random.Random(1), []
    for i in range(80):
        words = prose(rng, 2500)
        if i % 2:
            words.insert(rng.randrange(2500), PHRASE)
        rows.append((i, " ".join(words), i % 2))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return learn_toxicity(labelled, labelled)


def test_a_toxic_phrase_counts_the_same_at_every_place(spark, tagger):
    rng = random.Random(2)
    rows = []
    for at in range(140):
        words = prose(rng, 140)
        rows += [(at, " ".join(words)), (1000 + at, " ".join([*words[:at], PHRASE, *words[at:]]))]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", tag_toxicity(F.col("text"), tagger).alias("r")).collect()
    bad = [r.r.score for r in found if r.doc_id >= 1000]
    assert min(bad) > 0.5 and max(bad) - min(bad) < 0.05
    assert max(r.r.score for r in found if r.doc_id < 1000) < 0.5


def test_number_signs_are_no_letters_and_short_samples_count(spark):
    labelled = spark.createDataFrame([("the river and the garden", "en"), ("zo", "xx")], "text string, lang string")
    dictionaries = learn_dictionaries(labelled)
    assert set(dictionaries) == {"en", "xx"}
    texts = spark.createDataFrame([("½ 2²",), ("the garden",)], "text string")
    assert [r[0] for r in texts.select(identify_language(F.col("text"), dictionaries)["best"]).collect()] == ["und", "en"]
