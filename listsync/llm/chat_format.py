"""Chats as training text, with the places that a model learns from.

A message is a list of typed parts. Each kind of part has a visitor: text is
written with its control strings escaped; an image, a recording or a document
leaves a placeholder, and its reference and the number of tokens that take the
placeholder's place are recorded in the same order.

A message is written as ``<|im_start|>role<|im_sep|>content<|im_end|>``. Every
control string starts with ``<|``, and a backslash follows every ``<`` of a text
or role, so that neither can ever hold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, CONTENT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What stands for an attachment, by kind, and the tokens for each unit of its
# amount: pixels of an image, seconds of a recording, pages of a document.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 1000.0}
LEARNT_ROLE = "assistant"
PARTS = "array<struct<kind:string,text:string,reference:string,amount:double>>"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: str) -> Column:
    """A message that is only text, as a list of parts."""
    return F.array(F.struct(F.lit("text"), F.col(text), F.lit(None), F.lit(None))).cast(PARTS)


def _visit(part: Column) -> Column:
    """What a part leaves in the text; null for a part of an unknown kind."""
    written = F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit(""))))
    for kind, placeholder in PLACEHOLDERS.items():
        written = written.when(part["kind"] == kind, F.lit(placeholder))
    return written


def _tokens(part: Column, tokens_per_unit: dict[str, float]) -> Column:
    """The tokens that an attachment expands to, at least one; null for text."""
    found = F.lit(None).cast("double")
    for kind, rate in tokens_per_unit.items():
        found = F.when(part["kind"] == kind, F.coalesce(part["amount"], F.lit(0.0)) * rate).otherwise(found)
    return F.greatest(F.ceil(found), F.when(found.isNotNull(), F.lit(1))).cast("bigint")


def format_chats(messages: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", tokens_per_unit: dict[str, float] = TOKENS_PER_UNIT) -> DataFrame:
    """One row for each chat: its id, ``formatted``, ``attachments`` (kind,
    reference and tokens, in the order of their placeholders) and ``loss_spans``
    (start from 0 and length, in characters of ``formatted``): the text of the
    assistant, without marks and placeholders.

    Messages are written by turn, unknown turns last; of those with the same turn,
    by role and content, and a repeated message repeats. A null role counts as
    empty, as does a null text; a message without parts has empty content, and a
    part of an unknown kind leaves nothing. Other columns are ignored, and no
    message gives no row. A chat becomes one training text, so it is put together
    in one task.
    """
    part, position = F.col("part"), F.coalesce("position", F.lit(0))
    by_turn = Window.partitionBy("chat").orderBy(F.col("turn").asc_nulls_last(), "role", "parts")
    rows = messages.select(
        F.col(chat_col).alias("chat"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.col(parts_col).cast(PARTS).alias("parts")).withColumn("message", F.row_number().over(by_turn))
    rows = rows.withColumn("count", F.size("parts")).select(
        "chat", "role", "message", "count", F.posexplode_outer("parts").alias("position", "part"))
    rows = rows.select(
        "chat", "role", "part", "message", position.alias("position"),
        F.when(position == 0, F.concat(F.lit(START), escaped(F.col("role")), F.lit(CONTENT))).otherwise("").alias("before"),
        F.coalesce(_visit(part), F.lit("")).alias("written"),
        F.when(position + 1 >= F.coalesce("count", F.lit(0)), END).otherwise("").alias("after"))
    so_far = Window.partitionBy("chat").orderBy("message", "position").rowsBetween(Window.unboundedPreceding, 0)
    size, tail = F.length("before") + F.length("written") + F.length("after"), F.length("written") + F.length("after")
    learnt = (F.col("role") == LEARNT_ROLE) & (part["kind"] == "text") & (F.length("written") > 0)
    tokens = _tokens(part, tokens_per_unit)
    pieces = rows.withColumn("end", F.sum(size).over(so_far)).select(
        "chat", "message", "position", F.concat("before", "written", "after").alias("text"),
        F.when(tokens.isNotNull(), F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"),
                                            tokens.alias("tokens"))).alias("attachment"),
        F.when(learnt, F.struct((F.col("end") - tail).alias("start"), F.length("written").cast("bigint").alias("length"))
               ).alias("span"))
    whole = pieces.groupBy("chat").agg(
        F.sort_array(F.collect_list(F.struct("message", "position", "text", "attachment", "span"))).alias("p"))
    present = lambda name: F.filter(F.col("p")[name], lambda x: x.isNotNull())
    return whole.select(F.col("chat").alias(chat_col), F.array_join(F.col("p")["text"], "").alias("formatted"),
                        present("attachment").alias("attachments"), present("span").alias("loss_spans"))


def read_messages(formatted: Column) -> Column:
    """The role and text of each message of a formatted chat; placeholders of
    attachments are left out."""
    marks = "|".join(rf"\Q{x}\E" for x in PLACEHOLDERS.values())

    def read(message: Column) -> Column:
        content = F.substring_index(F.substring_index(message, CONTENT, -1), END, 1)
        return F.struct(unescaped(F.substring_index(message, CONTENT, 1)).alias("role"),
                        unescaped(F.regexp_replace(content, marks, "")).alias("text"))

    pieces = F.split(formatted, rf"\Q{START}\E")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), read)


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, joined."""
    # Four bytes for each character: a span is found without counting through
    # the text before it. The mark in front says so and is not part of the text.
    mark, wide = F.unhex(F.lit("0000FEFF")), F.array(F.encode(formatted, "UTF-32"))
    cut = lambda text: F.transform(spans, lambda s: F.decode(
        F.concat(mark, F.substring(text, (4 * s["start"] + 1).cast("int"), (4 * s["length"]).cast("int"))), "UTF-32"))
    return unescaped(F.array_join(F.flatten(F.transform(wide, cut)), ""))
