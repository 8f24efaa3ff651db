"""Recurring lines against comparing every pair of lines. All texts are made up."""

import random

from storepulse.llm import line_templates


def alike(one, other):
    one, other = one.split(), other.split()
    if len(one) != len(other) or one[:3] != other[:3]:
        return False
    return sum(a == b for a, b in zip(one, other)) >= 0.8 * len(one)


def test_lines_equal_a_comparison_of_all_pairs(spark):
    """Families of three lines with up to three words changed anywhere; none is alike to a changed one only."""
    drawn = random.Random(5)
    def word():
        return "".join(drawn.choices("abcdefghij", k=5))

    texts = []
    for _ in range(80):
        base = [word() for _ in range(drawn.randrange(5, 16))]
        for _ in range(3):
            changed = list(base)
            for at in drawn.sample(range(len(base)), drawn.randrange(4)):
                changed[at] = word()
            texts.append(" ".join(changed))
    drawn.shuffle(texts)
    docs = spark.createDataFrame([(i, f"own {i}\n{t}") for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.lines_dropped for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text in enumerate(texts):
        first = min([j for j in range(i) if alike(texts[j], text)], default=None)
        assert left[i] == (first is not None), text


def test_templates_show_what_varies(spark):
    lines = [f"This page was written by {name} for our readers" for name in ("anna", "ben", "cem")]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate([*lines, lines[0], "Nobody else wrote this one line"])], "doc_id long, text string")
    found = line_templates.line_templates(docs).collect()
    assert [tuple(r) for r in found] == [("This page was written by * for our readers", 4, 0)]


def test_other_columns_keep_their_names_and_values(spark):
    names = ["doc", "dropped", "lines", "lines_dropped", "row", "shorter"]
    shared = "one line that both of them have"
    rows = [(i, f"own\n{shared}", *"abcdef") for i in range(2)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, ["doc_id", "text", *names])).collect()
    assert {(r.doc_id, r.text, r.lines_dropped) for r in found} == {(0, rows[0][1], 0), (1, "own", 1)}
    assert {tuple(r[n] for n in names if n != "lines_dropped") for r in found} == {tuple("abcef")}


def test_a_short_line_is_common_by_its_share_of_all_documents(spark):
    texts = [f"All rights reserved.\nown{chr(97 + i)}x" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [line_templates.drop_recurring_lines(docs, least_share=s).filter("lines_dropped = 0").count() for s in (0.5, 1.1)]
    assert kept == [1, 20]


def test_documents_that_share_many_lines(spark):
    """Time grows with the number of lines, not with its square."""
    text = "\n".join(f"line {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}q of a long shared list" for i in range(17_000))
    docs = spark.createDataFrame([(1, text), (2, f"own\n{text}")], "doc_id long, text string")
    assert {r.doc_id: len(r.text.split("\n")) for r in line_templates.drop_recurring_lines(docs).collect()}[2] == 1


def test_each_text_is_shortened_once(spark, capsys):
    # A made-up page footer.
    texts = [(i, f"{i} words of its own\nall pages end with this line") for i in range(3)]
    left = line_templates.drop_recurring_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    left.selectExpr("doc_id", "text", "char_length(text) AS n_chars").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
