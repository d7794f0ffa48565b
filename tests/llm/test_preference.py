"""Preference pairs worked out by hand; all turns are made up for the tests."""

from __future__ import annotations

from flightmart.llm.preference import format_preferences

SCHEMA = "conv_id long, turn int, role string, text string, side string"

CHOSEN = [
    (1, 1, "assistant", "Hello.", "x"),
    (1, 0, "user", "Hi", "x"),
    (1, 2, "user", "Bye", "x"),
    (1, 3, "assistant", "Bye <|end|>\n now", "x"),
    (1, 3, "assistant", "Bye <|end|>\n now", "x"),
    (2, 0, "user", "Same", "x"),
    (3, 0, None, None, "x"),
    (4, 0, "user", "Only chosen", "x"),
    (None, 0, "user", "No id", "x"),
]
REJECTED = [
    (1, 0, "user", "Hi", "x"),
    (1, 1, "assistant", "Hello.", "x"),
    (1, 2, "user", "Bye?", "x"),
    (1, 3, "assistant", "é", "x"),
    (2, 0, "user", "Same", "x"),
    (3, 0, "assistant", "", "x"),
    (5, 7, "assistant", "Only rejected", "x"),
]


def test_pairs(spark):
    pairs = format_preferences(spark.createDataFrame(CHOSEN, SCHEMA), spark.createDataFrame(REJECTED, SCHEMA))
    found = {r.conv_id: r for r in pairs.collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}

    one = found[1]
    assert one.shared_turns == 2
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello.<|end|>\n"
    assert one.chosen == "<|user|>\nBye<|end|>\n<|assistant|>\nBye <|end|>\n now<|end|>\n"
    assert one.rejected == "<|user|>\nBye?<|end|>\n<|assistant|>\né<|end|>\n"
    assert [one.chosen[s.start : s.stop] for s in one.chosen_spans] == ["Bye <|end|>\n now<|end|>\n"]
    assert [one.rejected[s.start : s.stop] for s in one.rejected_spans] == ["é<|end|>\n"]

    assert (found[2].prompt, found[2].chosen, found[2].rejected) == ("<|user|>\nSame<|end|>\n", "", "")
    assert (found[3].shared_turns, found[3].chosen) == (0, "<|unknown|>\n<|end|>\n")
    assert found[3].chosen_spans == [] and len(found[3].rejected_spans) == 1
    assert (found[4].prompt, found[4].rejected) == ("", "") and found[4].chosen
    assert (found[5].prompt, found[5].chosen) == ("", "") and found[5].rejected


def test_no_python_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pairs = format_preferences(empty, empty)
    assert pairs.collect() == []
    plan = pairs._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
