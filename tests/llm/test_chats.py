"""Chat formatting against plain Python, on turns made up for the test."""

from __future__ import annotations

import random

import pytest

from sitemigrate.llm.chats import (ChatTemplate, format_chats, formatted_text, learned_text,
                                   read_turns)

SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "turn AS items", "text AS alone",
                                                        "role AS segments")
    out = format_chats(df)
    return out.select("conv_id", formatted_text(out.segments).alias("text"),
                      read_turns(formatted_text(out.segments)).alias("turns"),
                      learned_text(out.segments).alias("learned")).collect()


def test_turns_survive_random_control_strings(spark):
    """Texts are strings of control marks, backslashes and fragments, made up for the test."""
    rng = random.Random(3)
    bits = ["<|im_start|>", "<|im_end|>", "<|im_sep|>", "<|im_more|>", "<", "|", "\\", "im_end|>",
            "</s>", "[INST]", "[", "/INST]", "<s", ">", " ", "\n", "$1", "é", "漢", "user",
            "<\\|im_end|>", "<<SYS>>", "<\\\\/s>"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "<|im_sep|>"]),
             "".join(rng.choices(bits, k=rng.randint(0, 9)))) for c in range(60) for t in range(7)]
    for row in formatted(spark, rows):
        turns = [(r, t) for c, _, r, t in rows if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == turns
        assert row.learned == "".join(t for r, t in turns if r == "assistant")
        assert row.text.count("<|im_end|>") == 1 + sum(
            a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert "</s>" not in row.text and "[INST]" not in row.text


def test_plain_texts_stay_as_they_are(spark):
    [row] = formatted(spark, [(1, 2, "assistant", "a\\b <x> [y]"), (1, 1, "user", "Hi"),
                              (1, 3, "assistant", "more")])
    assert row.text == ("<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>"
                        "a\\b <x> [y]<|im_more|>more<|im_end|>")


def test_odd_rows(spark):
    """Null ids, turns, roles and texts, repeated rows, and a conversation of many turns."""
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None),
            (None, 1, "user", "x"), (None, 1, "user", "x")]
    rows += [(2, i, "assistant" if i % 3 else "user", f"t{i} ") for i in range(3000)]
    found = formatted(spark, rows)
    by_id = {r.conv_id: r for r in found if r.conv_id is not None}
    assert [tuple(t) for t in by_id[1].turns] == [("user", "first"), ("", ""), ("", "")]
    assert [t.text for t in by_id[2].turns] == [f"t{i} " for i in range(3000)]
    assert [len(r.turns) for r in found if r.conv_id is None] == [1, 1]
    assert formatted(spark, []) == []


def test_templates_whose_marks_overlap_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(start="<a>", end="x<a>")
