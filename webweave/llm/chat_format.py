r"""Conversations as one text each, with a mask of what a model should learn.

A turn reads ``[INST]role[/INST]text</s>``.  Every rendered conversation is read
back by a parser; where the turns differ from the source, because a text holds
one of the marks, the marks inside the texts are escaped with a backslash and
the result is read back again.  All steps are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webweave.session import write_table

TURNS = "array<struct<role:string,text:string>>"
SEGMENTS = "array<struct<text:string,loss:boolean>>"


def _quoted(text: str) -> str:
    """The text as a pattern that matches just it."""
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around the role and the text of a turn."""

    before_role: str = "[INST]"
    after_role: str = "[/INST]"
    after_text: str = "</s>"
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(mark) < 2 or "\\" in mark for mark in self.marks):
            raise ValueError("marks need two characters and no backslash")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.before_role, self.after_role, self.after_text

    def _escaped_mark(self, backslashes: str) -> str:
        """A mark's first character and the backslashes after it."""
        first = "|".join(sorted({_quoted(mark[0]) for mark in self.marks}))
        rest = "|".join(_quoted(mark[1:]) for mark in self.marks)
        return rf"({first}){backslashes}(\\*)(?={rest})"

    def escape(self, text: Column) -> Column:
        """One more backslash in every mark, escaped or not."""
        return F.regexp_replace(text, self._escaped_mark(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        """One backslash less in every escaped mark."""
        return F.regexp_replace(text, self._escaped_mark(r"\\"), "$1$2")

    def render(self, turns: Column) -> Column:
        """Turns as segments of text, marks included."""

        def segments(turn: Column) -> Column:
            head = F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))
            learned = turn["role"] == self.learned_role
            parts = [(head, F.lit(False)), (turn["text"], learned), (F.lit(self.after_text), F.lit(False))]
            return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

        return F.flatten(F.transform(turns, segments)).cast(SEGMENTS)

    def parse(self, formatted: Column) -> Column:
        """The turns that a formatted text holds."""
        turn = "(?s)" + _quoted(self.before_role) + "(.*?)" + _quoted(self.after_role) + "(.*?)" + _quoted(self.after_text)
        roles, texts = (F.regexp_extract_all(formatted, F.lit(turn), F.lit(group)) for group in (1, 2))
        return F.zip_with(
            roles, texts, lambda role, text: F.struct(self.unescape(role).alias("role"), self.unescape(text).alias("text"))
        ).cast(TURNS)


def joined(segments: Column) -> Column:
    """The whole text of some segments."""
    return F.array_join(F.transform(segments, lambda part: part["text"]), "")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, segments``: each conversation as consecutive pieces of one text.

    ``loss`` marks the pieces that a model should learn: the texts of the
    learned role.  Turns are taken in order of ``turn``, those with the same
    number by role and text, those without one last; repeated rows all stay.  Null roles and texts count
    as empty, and rows without a ``conv_id`` form one conversation.  A
    conversation becomes one row, so it must fit in memory.  One that cannot be
    read back, with marks of which one ends as another begins, raises an error.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("turn").isNull(), "turn", empty("role"), empty("text")))
        ).alias("turns")
    )
    source = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).cast(TURNS).alias("turns"),
    )
    escaped = F.transform(
        "turns",
        lambda t: F.struct(template.escape(t["role"]).alias("role"), template.escape(t["text"]).alias("text")),
    )
    same = template.parse(joined(F.col("segments"))) == F.col("turns")
    plain = source.withColumn("segments", template.render(F.col("turns"))).withColumn("same", same)
    settled = plain.withColumn("segments", F.when(F.col("same"), F.col("segments")).otherwise(template.render(escaped)))
    lost = F.raise_error(F.lit("a conversation cannot be read back with these marks")).cast(SEGMENTS)
    return settled.select("conv_id", F.when(F.col("same") | same, F.col("segments")).otherwise(lost).alias("segments"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, formatted, turns, learned``: the text of each conversation, the
    turns found in it and the unescaped text under the loss mask."""
    learned = F.filter("segments", lambda part: part["loss"])
    texts = F.transform(learned, lambda part: template.unescape(part["text"]))
    whole = formatted.select("conv_id", joined(F.col("segments")).alias("formatted"), F.array_join(texts, "").alias("learned"))
    return whole.withColumn("turns", template.parse(F.col("formatted")))


def conversation_digests(turns: DataFrame, folder: str) -> DataFrame:
    """Write all conversations formatted to ``folder`` and describe what is read back."""
    found = read_back(write_table(format_conversations(turns), folder))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
