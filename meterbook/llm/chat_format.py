"""Conversations as training text, proved by reading them back.

Each turn is set between the marks of its role.  A text that holds a mark would
be read as something else, so the marks in it are escaped.  Whether that is
needed, and whether it was enough, is not guessed: the text is parsed again and
compared with the turns that it came from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatGrammar:
    """How turns are marked: the opening and closing mark of each known role, and those of any other role's name.

    A conversation is any number of turns.  A turn is an opening mark, text and
    the matching closing mark; a turn of another role has the role's name, set in
    ``name_marks``, before its opening mark.  No text or name holds a mark.  In a
    mark within a text, backslashes follow the first character, one more than there were.
    """

    marks: tuple[tuple[str, str, str], ...] = (("system", "[SYS]", "[/SYS]"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
    name_marks: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    other_marks: tuple[str, str] = ("[TEXT]", "[/TEXT]")

    @property
    def controls(self) -> list[str]:
        return [*(mark for _, *pair in self.marks for mark in pair), *self.name_marks, *self.other_marks]

    def pattern(self, backslashes: str) -> re.Pattern[str]:
        """Any mark with so many backslashes after its first character."""
        return re.compile("|".join(f"(?<={re.escape(m[0])}){backslashes}(?={re.escape(m[1:])})" for m in self.controls))

    def escape(self, text: str) -> str:
        return self.pattern(r"\\*").sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.pattern(r"\\+").sub(lambda found: found[0][1:], text)

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[str, int, int]]]:
        """The formatted text, and each turn's role and the place of its text."""
        known, parts, places, at = {role: (a, b) for role, a, b in self.marks}, [], [], 0
        for role, text in turns:
            opening, closing = known.get(role) or (f"{self.name_marks[0]}{role}{self.name_marks[1]}{self.other_marks[0]}", self.other_marks[1])
            parts += [opening, text, closing]
            places.append((role, at + len(opening), at + len(opening) + len(text)))
            at += len(opening) + len(text) + len(closing)
        return "".join(parts), places

    def parse(self, formatted: str) -> list[Turn] | None:
        """The turns of a formatted text, unescaped; None if it isn't one."""
        marks = re.compile("|".join(map(re.escape, self.controls)))
        roles, turns, at, role = {opening: (role, closing) for role, opening, closing in self.marks}, [], 0, None
        roles[self.other_marks[0]], roles[self.name_marks[0]] = (None, self.other_marks[1]), (None, self.name_marks[1])
        while at < len(formatted):
            opening = marks.match(formatted, at)
            closing = opening and marks.search(formatted, opening.end())
            name, expected = roles.get(opening[0], (None, None)) if opening else (None, None)
            named = opening is not None and opening[0] == self.other_marks[0]
            if not closing or closing[0] != expected or named != (role is not None):
                return None
            text, at = self.unescape(formatted[opening.end() : closing.start()]), closing.end()
            if opening[0] == self.name_marks[0]:
                role = text
            else:
                turns.append((role if named else name, text))
                role = None
        return turns if role is None else None

    def format(self, turns: list[Turn]) -> tuple[str, list[tuple[str, int, int]]]:
        """Render turns so that they parse to the same turns: those that don't are escaped."""
        formatted, places = self.render(turns)
        if self.parse(formatted) != turns:
            fits = [self.parse(self.render([turn])[0]) == [turn] for turn in turns]
            turns_out = [turn if fit else (self.escape(turn[0]), self.escape(turn[1])) for turn, fit in zip(turns, fits)]
            formatted, places = self.render(turns_out)
            if self.parse(formatted) != turns:
                raise ValueError("a conversation cannot be read back from its formatted text")
        return formatted, places


GRAMMAR = ChatGrammar()
FORMATTED = "conv_id long, formatted string, loss array<struct<start: int, end: int>>"


def format_conversations(rows: DataFrame, grammar: ChatGrammar = GRAMMAR) -> DataFrame:
    """One training text for each conversation, with the places of the assistant's texts.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    ``formatted`` is the whole conversation in the order of its turns, ``loss`` the code
    points that a model is to learn, as they stand there, escapes included.

    Null texts and roles count as empty ones, null turns come first, and rows of one turn
    are ordered by role and text; repeated rows stay.  Rows with a null ``conv_id`` are one
    conversation.  A conversation is one text of the result, so one task formats it whole.
    """

    def format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                formatted, places = grammar.format(turns)
                loss = [{"start": a, "end": b} for (role, _), (_, a, b) in zip(turns, places) if role == "assistant"]
                out.append({"conv_id": conv_id, "formatted": formatted, "loss": loss})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    return conversation_turns(rows).mapInArrow(format_all, FORMATTED)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: each conversation's turns in order, with null roles and texts as empty ones."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def read_formatted(formatted: DataFrame, grammar: ChatGrammar = GRAMMAR) -> DataFrame:
    """Read formatted conversations back: ``turns``, and ``learned``, the unescaped texts under the loss mask."""

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                learned = [grammar.unescape(row["formatted"][span["start"] : span["end"]]) for span in row["loss"]]
                turns = [{"role": role, "text": text} for role, text in grammar.parse(row["formatted"])]
                out.append({"conv_id": row["conv_id"], "turns": turns, "learned": learned, "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string())), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(read_all, "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What comes back from each formatted conversation: digests of its turns and of the text under the loss mask."""
    read = read_formatted(format_conversations(rows))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
