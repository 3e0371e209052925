"""Chat formatting reads back exactly; the messages are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tillroll.llm import chat

MESSAGES = "conv_id long, turn long, role string, text string, conv_id_extra string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_odd_texts_read_back(spark):
    texts = ["", None, "plain", "</s>[INST] ok [/INST]", r"[\INST] <\\/s> \ ", "a</s", "é😀\n\r\n",
             "[INST", "[[INST]]</s></s>", "$1 \\$2", "x" * 50_000 + "</s>"]
    rows = [(c, t, "assistant" if t % 2 else "user", text, "x")
            for c in (1, 2, None) for t, text in enumerate(texts[::-1] if c == 2 else texts)]
    rows += [(3, None, None, None, None), (4, 0, "a</s>b", "same", ""), (4, 0, "a</s>b", "same", "")]
    got = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, MESSAGES)).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv in got:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        masked = "".join(t for role, t in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert got[conv]["loss_chars"] == len(masked)
        assert got[conv]["loss_sha256"] == digest(masked)


def test_texts_that_look_like_placeholders_read_back(spark):
    """A made-up text that says a placeholder stays apart from a real part."""
    said = "<image:0> <\\image:0> <\\\\:7> [doc:1> <image:x> a < b: 1>"
    rows = [(1, 0, "user", [("text", said, None, None)]), (2, 0, "user", [("image", None, "a", 1)]),
            (3, 0, "user", [("<s>:1", None, "a", 1)])]
    found = chat.format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts {chat.PART_TYPE}"))
    read = {r["conv_id"]: r for r in found.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted"))[0]["text"].alias("text")).collect()}
    assert read[1]["text"] == said and "<image:0>" not in read[1]["formatted"]
    assert read[2]["text"] == "<image:0>" and read[3]["text"] == "<_s__1:0>"


def test_parts_become_placeholders(spark):
    rows = [(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 256),
                            ("document", None, "b.pdf", None), ("text", None, None, None)]),
            (1, 1, "assistant", None)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    row = chat.format_conversations(df).first()
    assert row["formatted"] == ("[INST]user[/INST]see <image:1><document:2></s>"
                                "[INST]assistant[/INST]</s>")
    assert [(a["placeholder"], a["ref"], a["tokens"]) for a in row["attachments"]] == [
        ("<image:1>", "a.png", 256), ("<document:2>", "b.pdf", 0)]
    assert row["attachment_tokens"] == 256


def test_no_messages(spark):
    empty = spark.createDataFrame([], MESSAGES)
    assert chat.conversation_digests(empty).count() == 0


def test_escape_is_reversible(spark):
    texts = [a + b + c for a in ("", "[", "<", "[\\") for b in ("INST]", "/INST]", "/s>", "\\/s>")
             for c in ("", "</s>", "\\")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    escaped = df.withColumn("e", chat.escape_marks(F.col("t")))
    for row in escaped.withColumn("u", chat.unescape_marks(F.col("e"))).collect():
        assert row["u"] == row["t"]
        assert "</s>" not in row["e"] and "[INST]" not in row["e"] and "[/INST]" not in row["e"]
