"""Every stage of the corpus pipeline on small made-up documents, and the rows that once broke one."""

import os

import pytest

import corpus_pipeline
from storepulse.llm import decontamination, language_id, packing, queries

STAGES = dict(corpus_pipeline.STAGES)


def test_a_million_blanks_are_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    rows = packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").select("length", "doc_tokens").collect()
    assert sum(r.length for r in rows) == rows[0].doc_tokens > 1


def test_rows_that_repeat_an_id_are_searched_apart(spark):
    words = [f"w{i}" for i in range(13)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    halves = [(5, " ".join(words[:7])), (5, " ".join(["x"] * 7 + words[7:])), (None, " ".join(words))]
    found = decontamination.benchmark_matches(spark.createDataFrame(halves, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in found) == [(0, 13), (5, 0), (5, 0)]


def test_long_texts_are_told_with_the_same_margin(spark):
    """Invented sentences; numerals without letters have no language."""
    texts = {"en": "the cat and the dog went with that man to the town ", "de": "der Hund und die Katze gingen mit dem Mann in die Stadt "}
    learned = spark.createDataFrame([(i, t, n, "x") for i, (n, t) in enumerate(texts.items())], "doc_id long, text string, lang string, at string")
    samples = language_id.language_samples(learned)
    asked = [(0, "a dog in that town, " * 40_000), (1, "½ ²")]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), samples).collect()}
    assert found[0].lang_pred == "en" and found[1].nearest == "und"
