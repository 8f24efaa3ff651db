"""Corpus operators on small made-up rows, against brute force, round trips and odd input."""

import os
from array import array
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from storepulse.llm import (
    decontamination,
    language_id,
    line_templates,
    packing,
    quality,
    sharding,
    simhash,
    token_count,
    url_filter,
    vector_dedup,
)
from storepulse.functions.components import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, doc string, word string, label string"
#: Invented texts: nulls, blanks, ties, repeated rows, other alphabets and a long one.
ODD_TEXTS = [None, "", " \n\t", "One two three four five", "One two three four five", "ΑΒΓ 漢字 🎉", "1 2", "word " * 30_000, "a  b \n c"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7000, 6000), (6000, 7000), (5, 5), (None, 3)]
    found = rows_by(connected_components(spark.createDataFrame(links, "x long, y long")), "node")
    assert {n: r.component for n, r in found.items()} == (
        {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)} | {6000: 6000, 7000: 6000}
    )


def test_token_counts_equal_the_unigram_tokenizer(spark, odd_docs):
    pieces = token_count.ranked_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    least = min(pieces.values())
    listed = [("<unk>", least), *pieces.items(), *((f"<0x{i:02X}>", least) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(listed, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    found = rows_by(token_count.count_tokens(odd_docs, pieces), "doc_id")
    for i, text in enumerate(ODD_TEXTS):
        assert found[i].n_tokens == len(tokenizer.encode(text or "").ids), text


def test_equal_splits_keep_the_longer_last_piece():
    count = token_count.word_counter({"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0})
    assert [count(w) for w in ("ab", "abc", "é", "")] == [1, 2, 2, 0]


def test_urls_are_judged_by_the_longest_entry(spark):
    listed = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("org", "", "block")], "host string, path string, verdict string"
    )
    urls = {
        "http://x.A.net/en/1?q": ("x.a.net", "/en/1", "a.net/en/", "allow"),
        "http://a.net/de#x": ("a.net", "/de", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://org?x": ("org", "", "org", "block"),
        "http://borg/": ("borg", "/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(0, next(iter(urls)), "h")], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, listed).collect()
    assert len(found) == len(urls) + 1
    assert {(r.page_id, *r[1:]) for r in found} == {(i, *want) for i, want in enumerate(urls.values())}


def test_vector_links_equal_brute_force(spark):
    drawn = np.random.default_rng(1)
    centres = drawn.standard_normal((60, 16))
    vectors = np.repeat(centres, 5, axis=0) + 0.1 * drawn.standard_normal((300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist())]
    bad = [(901, None), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [])]
    found = rows_by(vector_dedup.vector_groups(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")), "vec_id")
    ids, matrix = [i for i, _ in rows], np.array([v for _, v in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    links = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    assert [found[i].n_links for i in ids] == links.tolist()
    assert found[900].component_id == 0 and not found[900].kept
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in bad)


def test_shared_lines_stay_in_the_first_document_only(spark):
    shared, odd = "Posted by the team on day {} of the year", "Only this text has these very words"
    texts = {1: shared.format(11), 2: f"{odd}\n{shared.format(12)}", 3: shared.format(13), 4: "Short line\nShort line", 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, line string")
    found = rows_by(line_templates.drop_recurring_lines(docs), "doc_id")
    assert {i: r.text for i, r in found.items()} == {1: texts[1], 2: odd, 4: texts[4], 5: None, 6: ""}


def test_all_links_of_a_group_larger_than_the_window_count(spark):
    drawn = np.random.default_rng(2)
    vectors = drawn.standard_normal(16) + 0.001 * drawn.standard_normal((2500, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r.n_links for r in vector_dedup.vector_groups(rows, window=32).collect()} == {2499}


def test_passes_grow_with_the_table():
    assert [vector_dedup.passes_for(10**n, 0.9, 512, 0.99) for n in (3, 5, 6, 7, 8)] == [12, 13, 23, 40, 68]


def lines_left(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}


def test_a_shared_line_goes_however_many_variants_it_has(spark):
    """Made-up lines that differ in the sixth word."""
    texts = [f"This page was written by {chr(97 + i % 26)}{chr(97 + i // 26)}x for all our readers" for i in range(600)]
    assert lines_left(spark, texts) == {0: texts[0]}


def test_short_and_unspaced_lines_recur_by_their_text(spark):
    """Made-up lines; two documents share a short one by chance."""
    unspaced = "本网站的所有内容均受法律保护"
    texts = [f"All rights reserved.\nown{chr(97 + i)}" for i in range(10)] + ["By chance\n" + unspaced, "By chance\n" + unspaced]
    left = lines_left(spark, texts)
    assert left == {0: texts[0]} | {i: f"own{chr(97 + i)}" for i in range(1, 10)} | {10: texts[10], 11: "By chance"}


def test_rows_of_numbers_go_only_when_equal(spark):
    texts = ["1 2 3 4 5", "6 7 8 9 10", "1 2 3 4 5", "| 1 | 2 | 3 |", "| 4 | 5 | 6 |"]
    assert lines_left(spark, texts) == {i: texts[i] for i in (0, 1, 3, 4)}


def test_masks_cover_every_choice_of_positions():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a))


def test_simhash_groups_equal_brute_force(spark, odd_docs):
    found = simhash.simhash_groups(odd_docs, shingle_words=3, distance=3).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    prints = [simhash.text_fingerprint(t, 3) for t in ODD_TEXTS]
    near = {i: min(j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for i, p in enumerate(prints)}
    assert {r.doc_id: r.component_id for r in found} == near
    assert simhash.keep_one_per_group(odd_docs).count() == len(set(near.values()))


def test_a_new_shard_only_takes_rows_for_itself(spark, odd_docs):
    found = sharding.shard_manifest(spark.range(5000).selectExpr("id doc_id", "cast(id as string) text"), 4).collect()
    assert all(r.grown_shard in (r["shard"], 4) for r in found)
    slots = [sorted(r.slot for r in found if r["shard"] == s) for s in range(4)]
    assert all(s == list(range(len(s))) and 1000 < len(s) < 1500 for s in slots)
    assert sharding.shard_manifest(odd_docs, 8).count() == len(ODD_TEXTS) + 1


def test_languages_are_told_apart(spark, odd_docs):
    """Invented sentences in two languages."""
    texts = [("en", "the cat and the dog went with that man to the town"), ("de", "der Hund und die Katze gingen mit dem Mann in die Stadt")]
    samples = language_id.language_samples(spark.createDataFrame([(i, t, n) for i, (n, t) in enumerate(texts)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(0, "the dog went to the town"), (1, "die Katze und der Hund")], "doc_id long, text string")
    assert {r.doc_id: r.nearest for r in language_id.identify_languages(asked, samples).collect()} == {0: "en", 1: "de"}
    odd = rows_by(language_id.identify_languages(odd_docs, samples), "doc_id")
    assert [i for i, r in odd.items() if r.nearest == "und"] == [0, 1, 2, 6]
    assert {r.nearest for r in language_id.identify_languages(odd_docs, {}).collect()} == {"und"}


def test_packed_ids_give_back_each_document(spark, odd_docs):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs.distinct(), f"{TOKENIZERS}/byte_bpe_50k.json").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length.bit_count() == 1 and r.length <= 1024 and len(r.ids) == 4 * r.length for r in rows)
    for i, text in enumerate(ODD_TEXTS):
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert list(array("I", ids)) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_benchmark_passages_are_found_word_for_word(spark, odd_docs):
    passage = [f"w{i}" for i in range(20)]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "five words are one window"), (9, None)], "item_id long, text string")
    texts = {
        1: "intro " + ", ".join(passage[3:17]).upper() + " outro",
        2: " ".join(passage[:12]),
        3: "Five words are ONE window! Five words are one window",
        4: None,
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, pos string")
    found = rows_by(decontamination.benchmark_matches(docs, items), "doc_id")
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in found.items()} == {1: (16, 14, 1), 2: (12, 0, 0), 3: (10, 10, 1), 4: (0, 0, 0)}
    assert decontamination.benchmark_matches(odd_docs, items.limit(0)).count() == len(ODD_TEXTS) + 1


def test_scattered_benchmark_words_are_near_wherever_they_start(spark):
    """Made-up words, with others between them so that no phrase matches."""
    items = spark.createDataFrame([(1, "alpha beta"), (2, " ".join(f"v{i}" for i in range(80)))], "item_id long, text string")
    apart = {(start, gap): ["x"] * start + ["alpha"] + ["x"] * (gap - 1) + ["beta"] for start in (0, 10, 20, 30) for gap in (30, 49, 50)}
    long = [f"v{i}" if i % 12 else f"v{i} x" for i in range(80)]
    docs = [(i, " ".join(words)) for i, words in enumerate([*apart.values(), long, ["alpha"] * 60])]
    found = rows_by(decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items), "doc_id")
    assert [found[i].n_near for i in range(len(docs))] == [int(gap < 50) for _, gap in apart] + [1, 0]
    assert all(r.n_hit == 0 for r in found.values())


def test_quality_is_learned_and_empty_tables_score_even(spark, odd_docs):
    """Made-up texts: running words are good, shouted symbols are not."""
    good, bad = "some plain words about number {} and more", "BUY!! {} $$$ NOW!! $$$ WOW!!"
    docs = spark.createDataFrame([(i, (good, bad)[i % 2].format(i)) for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) label").filter("doc_id < 200")
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", quality.quality_score("text", model).alias("s")).filter("doc_id >= 200").collect()
    assert all((r.s > 0.5) == (r.doc_id % 2 == 0) for r in scored)
    untaught = quality.train_quality_model(docs, labels.limit(0))
    assert {r[0] for r in odd_docs.select(quality.quality_score("text", untaught)).collect()} == {0.5}


def test_checksums_match_the_texts(spark, odd_docs):
    found = rows_by(sharding.shard_manifest(odd_docs, 2), "doc_id")
    assert all(found[i].text_crc32 == crc32((t or "").encode()) for i, t in enumerate(ODD_TEXTS))


def test_the_pipeline_stores_token_ids_in_buckets(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Some made-up words"), (2, None)], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "table", lambda *_: docs)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    found = corpus_pipeline.run(spark, "")
    assert all(len(r.ids) == 4 * r.length for r in found.collect())
    assert {r.doc_id for r in found.collect()} == {1, 2}
    assert all("/length=" in file for file in found.inputFiles())
