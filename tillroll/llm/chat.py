"""Chat formatting: typed message parts become one training string with a loss mask.

A message is a list of parts. A text part contributes its text. An image,
audio or document part contributes a numbered placeholder, and its reference
and token count are recorded as an attachment. A conversation is written as

    [INST]role[/INST]text</s>[INST]role[/INST]text</s>...

The three marks and placeholders may also occur inside a role or text. There each
gets a backslash after its first character (``[\\INST]``), and a mark that already
has backslashes there gets one more, so reading back removes exactly one.

Everything is built from Spark column functions, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_OPEN, ROLE_CLOSE, TURN_END = "[INST]", "[/INST]", "</s>"
_MARK = r"\\*(?:/?(?:INST\]|s>)|[\p{L}\p{N}_]*:[0-9]+>)"
_PLAIN_MARK = rf"([\[<])({_MARK})"
_ESCAPED_MARK = rf"([\[<])\\({_MARK})"

PART_TYPE = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN_MARK, r"$1\\$2")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "$1$2")


def text_part(text: Column) -> Column:
    """A message of a single text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("tokens"))).cast(PART_TYPE)


def flatten_parts(parts: Column) -> Column:
    """Visit the parts in order: struct of text, attachments and attachment_tokens.

    Parts other than text become ``<kind:n>``, n being the part's position in the
    message from 0; characters of a kind other than letters and digits become ``_``.
    Marks in texts are escaped. A null list, part, kind or text contributes nothing.
    """
    parts = F.coalesce(parts, F.array().cast(PART_TYPE))
    is_text = lambda p: p["kind"] == "text"
    placeholder = lambda p, i: F.concat(
        F.lit("<"), F.regexp_replace(p["kind"], r"[^\p{L}\p{N}_]", "_"), F.lit(":"),
        i.cast("string"), F.lit(">"))
    pieces = F.transform(parts, lambda p, i: F.coalesce(
        F.when(is_text(p), escape_marks(p["text"])).otherwise(placeholder(p, i)), F.lit("")))
    numbered = F.transform(parts, lambda p, i: F.struct(
        placeholder(p, i).alias("placeholder"), p["kind"].alias("kind"), p["ref"].alias("ref"),
        F.coalesce(p["tokens"], F.lit(0)).cast("bigint").alias("tokens")))
    attachments = F.filter(numbered, lambda a: a["kind"] != "text")
    return F.struct(
        F.array_join(pieces, "").alias("text"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda s, a: s + a["tokens"])
        .alias("attachment_tokens"))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training string per conversation.

    ``messages`` has conv_id, turn, role and parts (see PART_TYPE); other columns
    are ignored. Returns conv_id, formatted, loss_spans (start from 0 and length,
    in code points, of each text of ``trained_role``), attachments and
    attachment_tokens.

    Turns are ordered by turn, then role, then text; nulls come first. Repeated
    rows stay repeated turns. A null role or text is empty. Messages without a
    conv_id form one conversation with a null id. No messages give no rows.
    """
    flat = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        flatten_parts(F.col("parts")).alias("flat"))
    turns = flat.select(
        "conv_id", "turn", "role", "flat",
        F.concat(F.lit(ROLE_OPEN), escape_marks(F.col("role")), F.lit(ROLE_CLOSE)).alias("head"),
        F.col("flat.text").alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", unescape_marks(F.col("body")))
    placed = turns.select(
        "conv_id", "role", "flat", F.length("body").cast("bigint").alias("length"),
        F.concat("head", "body", F.lit(TURN_END)).alias("piece"), F.length("head").alias("skip"),
        F.row_number().over(order).alias("place"))
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = placed.withColumn(
        "start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("skip"))
    collected = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", "role", "start", "length",
        F.col("flat.attachments").alias("attachments"),
        F.col("flat.attachment_tokens").alias("tokens")))).alias("turns"))
    trained = F.filter("turns", lambda t: t["role"] == trained_role)
    return collected.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"),
                                                t["length"].alias("length"))).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        F.aggregate("turns.tokens", F.lit(0).cast("bigint"), lambda s, n: s + n)
        .alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training string: array of role and text, marks unescaped."""
    pieces = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape_marks(F.substring_index(F.substr(p, F.lit(len(ROLE_OPEN) + 1)),
                                             ROLE_CLOSE, 1)).alias("role"),
            unescape_marks(F.substr(p, F.instr(p, ROLE_CLOSE) + len(ROLE_CLOSE))).alias("text")))


def read_masked(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape_marks(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations of plain text and describe what reads back from the result.

    ``messages`` has conv_id, turn, role and text. Per conversation: n_turns,
    turns_sha256 (of role, newline, text, newline for each turn), loss_chars and
    loss_sha256 (of all text under the loss mask) and formatted_chars.
    """
    parts = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(parts).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_masked(F.col("formatted"), F.col("loss_spans")).alias("masked"))
    transcript = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(transcript.cast("binary"), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
