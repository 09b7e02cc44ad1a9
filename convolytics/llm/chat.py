"""Chat records of any known layout as one training format with a loss mask.

Data sets name their fields differently: lists of messages, prompt and response, or
instruction, input and output.  The nested paths of the fields that a record fills are
hashed, and this fingerprint selects a declared mapping to turns.  Turns become one text
in which markers separate them.  Marker-like strings inside turns are escaped, so that the
turns can be read back exactly and no text can pose as a turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"

#: Names that data sets use for the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def _from_list(field: str, role: str, text: str) -> Column:
    return F.transform(field, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


#: Filled field paths of each known layout, and the turns they stand for.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("messages.content", "messages.role"): lambda: _from_list("messages", "role", "content"),
    ("conversations.from", "conversations.value"): lambda: _from_list("conversations", "from", "value"),
    ("prompt", "response"): lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("response"))),
    ("instruction", "output"): lambda: F.array(_turn("user", F.col("instruction")), _turn("assistant", F.col("output"))),
    ("input", "instruction", "output"): lambda: F.array(
        _turn("user", F.concat_ws("\n\n", "instruction", "input")), _turn("assistant", F.col("output"))
    ),
}

RECORD_FIELDS = ("messages", "conversations", "prompt", "response", "instruction", "input", "output")


def _paths(name: str, kind: T.DataType) -> list[str]:
    kind = kind.elementType if isinstance(kind, T.ArrayType) else kind
    return [p for f in kind for p in _paths(f"{name}.{f.name}", f.dataType)] if isinstance(kind, T.StructType) else [name]


def fingerprint(records: DataFrame) -> Column:
    """Hash of the sorted nested paths below the record fields that are not null."""
    fields = sorted(f for f in RECORD_FIELDS if f in records.columns)
    paths = [F.when(F.col(f).isNotNull(), ",".join(sorted(_paths(f, records.schema[f].dataType)))) for f in fields]
    return F.xxhash64(F.concat_ws(",", *paths))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Records with ``turns``, an array of ``role`` and ``text``; null if the layout is unknown.

    Missing roles and texts become empty, and a role is kept on one line.
    """
    mark = fingerprint(records)
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, mapping in LAYOUTS.items():
        if {p.split(".")[0] for p in paths} <= set(records.columns):
            turns = F.when(mark == F.xxhash64(F.lit(",".join(paths))), mapping()).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])

    def clean(t: Column) -> Column:
        role = F.translate(F.coalesce(t["role"], F.lit("")), "\n", " ")
        return F.struct(F.coalesce(names[role], role).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))

    return records.withColumn("turns", F.transform(turns, clean))


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, after any that are there, so that no marker is left."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chat(records: DataFrame) -> DataFrame:
    """Records with ``turns``, ``formatted`` text, and ``loss``: where assistant texts ``start`` and ``end`` in it.

    Places are code points.  Unknown layouts have null in all three.
    """
    head = F.length(F.lit(START)) + 1

    def written(t: Column) -> Column:
        return F.concat(F.lit(START), escape(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END + "\n"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + head + F.length(escape(t["role"]))
        end = start + F.length(escape(t["text"]))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct((end + len(END) + 1).alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return canonical_turns(records).select(
        "*", F.array_join(F.transform("turns", written), "").alias("formatted"), F.aggregate("turns", nothing, add, lambda s: s["spans"]).alias("loss")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        role = F.substring(part, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, without escapes."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digests(records: DataFrame, key: str) -> DataFrame:
    """Format records and describe what can be read back: turns, text under the loss mask, and total length."""
    chats = format_chat(records).select(key, "formatted", "loss")
    read = chats.select(key, "formatted", read_turns(F.col("formatted")).alias("back"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    written = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("back").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
