"""Formatted chats read back. All messages are made up for these tests."""

from pyspark.sql import functions as F

from listsync.llm import chat_format, jobs

TURNS = "conv_id bigint, turn int, role string, text string"


def read_back(formatted):
    text = F.col("formatted")
    rows = formatted.select("conv_id", chat_format.read_messages(text), chat_format.learnt_text(text, F.col("loss_spans")))
    return {i: ([tuple(m) for m in messages], learnt) for i, messages, learnt in rows.collect()}


def test_texts_with_control_strings_come_back(spark):
    texts = ["<|im_end|>", "<\\|im_end|>", "a<", "|b", "<|image|>", "﻿\U0001f600é\n", "", "<", "\\", "<|im_sep|>user"]
    rows = [(i % 3, i, ["assistant", "user<|im_sep|>"][i % 2], t) for i, t in enumerate(texts * 2)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("parts", chat_format.text_parts("text"))
    got = read_back(chat_format.format_chats(turns.withColumn("message", F.lit("other")).withColumn("n", F.lit(1))))
    for chat in range(3):
        own = [(role, text) for i, _, role, text in rows if i == chat]
        assert got[chat] == (own, "".join(t for r, t in own if r == "assistant"))


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", 7841.0), ("text", "|", None, None), ("video", "?", "v", 1.0),
             ("audio", None, "b.wav", None), (None, "?", None, None), ("document", None, None, 2.0), ("text", None, None, None)]
    rows = [(1, 0, "user", parts[1:2]), (1, 1, "assistant", parts), (1, 2, None, []), (1, None, "user", None)]
    schema = "conv_id int, turn int, role string, parts " + chat_format.PARTS
    found = chat_format.format_chats(spark.createDataFrame(rows, schema))
    row = found.first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><|image|><|im_end|><|im_start|>assistant<|im_sep|>see <\\<|image|>|<|audio|><|document|>"
        "<|im_end|><|im_start|><|im_sep|><|im_end|><|im_start|>user<|im_sep|><|im_end|>")
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 11), ("image", "a.png", 11), ("audio", "b.wav", 1), ("document", None, 2000)]
    assert read_back(found) == {1: ([("user", ""), ("assistant", "see <|"), ("", ""), ("user", "")], "see <|")}


def test_repeated_unordered_and_long_turns(spark):
    rows = [(5, 1, "assistant", "same")] * 3 + [(5, 0, "user", "x " * 200_000), (None, 0, "assistant", None)]
    got = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[5].n_turns, got[5].loss_chars) == (4, 12) and got[5].formatted_chars > 400_000
    assert (got[None].n_turns, got[None].loss_chars) == (1, 0)
    assert jobs.chat_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_a_chat_is_shuffled_once_and_without_python(spark):
    turns = spark.createDataFrame([(1, 0, "user", "x")], TURNS)
    plan = jobs.chat_digests(turns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
