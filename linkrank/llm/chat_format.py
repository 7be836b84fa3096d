"""Turning conversations of many layouts into one training format with a loss mask.

The nested field paths that a record fills are hashed to its layout's fingerprint. Each known
layout has a mapping, written as SQL, that gives the canonical turns (role, text). The turns are
then written with markers, and the assistant's texts are marked for the loss.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.shared import spare_name


class Layout(NamedTuple):
    """Field paths of a kind of record, and the SQL expression for its turns."""

    paths: tuple[str, ...]
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


def _list(field: str, role: str, text: str) -> Layout:
    turns = f"transform({field}, turn -> {_turn(f'turn.{role}', f'turn.{text}')})"
    return Layout((f"{field}.{role}", f"{field}.{text}"), turns)


def _pair(question: str, answer: str, *more: str) -> Layout:
    asked = f"concat_ws('\\n\\n', {', '.join((question, *[f"nullif({field}, '')" for field in more]))})"
    return Layout((question, answer, *more), f"array({_turn("'user'", asked)}, {_turn("'assistant'", answer)})")


LAYOUTS = (
    _list("messages", "role", "text"),
    _list("messages", "role", "content"),
    _list("conversations", "from", "value"),
    _pair("prompt", "response"),
    _pair("prompt", "completion"),
    _pair("instruction", "output"),
    _pair("instruction", "output", "input"),
)
KNOWN = {path for layout in LAYOUTS for path in layout.paths}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
TURN_END = "</turn>\n"


def _paths(name: str, kind: T.DataType) -> list[str]:
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if isinstance(kind, T.StructType):
        return [path for field in kind for path in _paths(f"{name}.{field.name}", field.dataType)]
    return [name]


def _fingerprint(paths: list[Column]) -> Column:
    return F.xxhash64(F.concat_ws("\n", F.array_sort(F.flatten(F.array_compact(F.array(*paths))))))


def layout_fingerprint(records: DataFrame, id_column: str) -> Column:
    """Hash of the sorted field paths of the columns that a record fills.

    Its id and fields that no mapping knows, such as a source or a date, tell nothing about the layout.
    """
    return _fingerprint(
        [
            F.when(
                F.col(f"`{field.name}`").isNotNull(),
                F.array(*[F.lit(path) for path in _paths(field.name, field.dataType) if path in KNOWN]),
            )
            for field in records.schema
            if field.name != id_column and not KNOWN.isdisjoint(_paths(field.name, field.dataType))
        ]
        or [F.array().cast("array<string>")]
    )


def canonical_turns(records: DataFrame, id_column: str) -> Column:
    """The turns of a record by the mapping for its layout; null when no mapping fits."""
    present = {path for field in records.schema for path in _paths(field.name, field.dataType)}
    fingerprint = layout_fingerprint(records, id_column)
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        if present.issuperset(layout.paths):
            known = _fingerprint([F.array(*[F.lit(path) for path in layout.paths])])
            turns = F.when(fingerprint == known, F.expr(layout.turns)).otherwise(turns)
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(
        turns,
        lambda turn: F.struct(
            F.coalesce(F.try_element_at(role, turn["role"]), turn["role"], F.lit("")).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
        ),
    )


def escape(text: Column) -> Column:
    """Text without angle brackets, so that it cannot hold a marker."""
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_chats(records: DataFrame, id_column: str) -> DataFrame:
    """One row per record: its id, ``layout``, ``formatted`` text and ``loss_spans``.

    ``formatted`` is ``<turn ROLE>TEXT</turn>`` and a line break per turn, with escaped role and
    text. ``loss_spans`` holds start and length, in characters, of each assistant text in it. Null
    roles and texts are empty. Records of an unknown layout have null for both; ``layout`` then
    tells which mapping is missing. Repeated rows are each formatted.
    """
    piece = F.transform(
        canonical_turns(records, id_column),
        lambda turn: F.struct(
            F.concat(F.lit("<turn "), escape(turn["role"]), F.lit(">")).alias("head"),
            escape(turn["text"]).alias("text"),
            (turn["role"] == "assistant").alias("learned"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin, length = done["at"] + F.length(turn["head"]), F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct(
            (begin + length + len(TURN_END)).alias("at"),
            F.when(turn["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    pieces = spare_name(records, "pieces")
    return records.withColumn(pieces, piece).select(
        F.col(f"`{id_column}`"),
        layout_fingerprint(records, id_column).alias("layout"),
        F.array_join(
            F.transform(pieces, lambda turn: F.concat(turn["head"], turn["text"], F.lit(TURN_END))), ""
        ).alias("formatted"),
        F.aggregate(pieces, start, step, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")
    head = len("<turn ")
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.substring(F.substring_index(part, ">", 1), head + 1, 2**31 - 1)).alias("role"),
            unescape(F.substring(part, F.instr(part, ">") + 1, F.length(part))).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(
        F.transform(spans, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["length"]))), ""
    )


def records_from_turns(
    turns: DataFrame, id_column: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One record with ``messages`` per conversation, from a table that holds a row per turn."""
    turn = F.struct(*[F.col(f"`{name}`").alias(alias) for name, alias in ((order, "turn"), (role, "role"), (text, "text"))])
    messages = F.transform(
        F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    )
    return turns.groupBy(F.col(f"`{id_column}`")).agg(messages.alias("messages"))


def formatting_digest(turns: DataFrame) -> DataFrame:
    """Format a table of turns and describe, per conversation, what is read back from the result."""
    formatted = format_chats(records_from_turns(turns), "conv_id")
    found, loss = read_turns(F.col("formatted")), read_loss_text(F.col("formatted"), F.col("loss_spans"))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select("conv_id", found.alias("turns"), loss.alias("loss"), F.length("formatted").alias("size")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
