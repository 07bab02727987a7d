"""Chat records of many layouts as canonical turns, and turns as training text.

The nested field paths of a record, hashed, name its layout, and each known
layout has a declared mapping into turns.  The chat template marks every turn;
control strings inside a text are escaped so that they can be taken back, and
character ranges tell which text the loss counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string, of this template and of other common ones.
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|/?SYS>>)"


class Layout(NamedTuple):
    """A record's schema (DDL) and the SQL expression that makes an array of (role, text) of it, called ``record``."""

    schema: str
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


def _answered(prompt: str, answer: str) -> str:
    return f"""array({_turn("'user'", prompt)}, {_turn("'assistant'", answer)})"""


_SPEAKER = "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END"
LAYOUTS = [
    Layout("role string, text string", f"array({_turn('record.role', 'record.text')})"),
    Layout("role string, content string", f"array({_turn('record.role', 'record.content')})"),
    Layout("messages array<struct<role string, content string>>", f"transform(record.messages, m -> {_turn('m.role', 'm.content')})"),
    Layout("conversations array<struct<`from` string, value string>>", f"transform(record.conversations, m -> {_turn(_SPEAKER, 'm.value')})"),
    Layout("prompt string, response string", _answered("record.prompt", "record.response")),
    Layout("prompt string, completion string", _answered("record.prompt", "record.completion")),
    Layout("instruction string, output string", _answered("record.instruction", "record.output")),
    Layout("instruction string, input string, output string",
           _answered("concat_ws('\\n\\n', record.instruction, nullif(record.input, ''))", "record.output")),
]


def _shape(kind: T.DataType) -> str:
    """The nested names of a type, sorted, in the form that _record_shape gives for a JSON record."""
    if isinstance(kind, T.StructType):
        return "OBJECT<" + ", ".join(f"{f.name}: {_shape(f.dataType)}" for f in sorted(kind.fields, key=lambda f: f.name)) + ">"
    return f"ARRAY<{_shape(kind.elementType)}>" if isinstance(kind, T.ArrayType) else ""


def _record_shape(record: Column) -> Column:
    """The nested names of a JSON record, without the types of its leaves; null if it is no JSON."""
    leaf = r"(?<=[ <])(?!OBJECT<|ARRAY<)[A-Z]+(\(\d+,\d+\))?(?=[,>])"
    return F.regexp_replace(F.schema_of_variant(F.try_parse_json(record)), leaf, "")


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``layout`` (hash of the nested field paths) and ``turns``, an array of (role, text).

    ``record`` is a struct, or JSON texts of any mix of the LAYOUTS with their
    fields in any order.  Records of other layouts, null ones and broken JSON get
    null turns.  Input columns named ``layout`` or ``turns`` are replaced.
    """
    kind = records.schema[record].dataType
    typed = isinstance(kind, T.StructType)
    others = [F.col(f"`{c}`") for c in records.columns if c not in ("layout", "turns", record)]
    layout = F.xxhash64(F.lit(_shape(kind)) if typed else _record_shape(F.col(record)))
    out = records.select(F.struct(*others, F.col(record)).alias("row"), F.col(record).alias("own"), layout.alias("layout"),
                         F.lit(None).cast("array<struct<role:string,text:string>>").alias("turns"))
    for known in LAYOUTS:
        schema = T.StructType.fromDDL(known.schema)
        if typed and _shape(schema) != _shape(kind):
            continue
        same = F.col("layout") == F.xxhash64(F.lit(_shape(schema)))
        own = F.when(same, F.col("own"))
        out = out.withColumn("record", own if typed else F.from_json(own, schema))
        out = out.withColumn("turns", F.when(same & F.col("own").isNotNull(), F.expr(known.turns)).otherwise(F.col("turns")))
    return out.select("row.*", "layout", "turns")


def escape(text: Column) -> Column:
    """The text with a backslash more in each control string, behind its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` text and ``loss``, the character ranges of what assistants say.

    ``turns`` has ``key``, ``order``, ``role`` and ``text`` in a row for each
    turn; rows with equal places go by role, then text, and repeated rows are
    turns of their own.  Null roles and texts are empty.  Ranges count code
    points, without the character at the end.
    """
    role = escape(F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    text = escape(F.coalesce("text", F.lit("")))
    rows = turns.select(F.col(key).alias("_key"), F.col(order).alias("_order"), "role", F.concat(F.lit(START), role, F.lit("\n")).alias("_head"), text.alias("_body"))
    rows = rows.withColumn("_size", F.length("_head") + F.length("_body") + len(END) + 1)
    so_far = Window.partitionBy("_key").orderBy("_order", "role", "_body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_begin", F.sum("_size").over(so_far) - F.col("_size"))
    begin = F.col("_begin") + F.length("_head")
    piece = F.struct("_begin", F.concat("_head", "_body", F.lit(END + "\n")).alias("piece"),
                     F.when(F.col("role") == "assistant", F.struct(begin.alias("start"), (begin + F.length("_body")).alias("end"))).alias("loss"))
    whole = rows.groupBy("_key").agg(F.array_sort(F.collect_list(piece)).alias("_pieces"))
    return whole.select(F.col("_key").alias(key), F.array_join("_pieces.piece", "").alias("formatted"), F.filter("_pieces.loss", lambda x: x.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of (role, text)."""
    marked = F.lit(r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n")
    both = F.arrays_zip(F.regexp_extract_all(formatted, marked, F.lit(1)).alias("role"), F.regexp_extract_all(formatted, marked, F.lit(2)).alias("text"))

    def role(escaped: Column) -> Column:
        # A doubled backslash is one; a single one before n is a line break.
        return F.replace(F.regexp_replace(unescape(escaped), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), F.lit("\\\\"), F.lit("\\"))

    return F.transform(both, lambda t: F.struct(role(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text within the loss ranges, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda r: unescape(F.substring(formatted, r["start"].cast("int") + 1, (r["end"] - r["start"]).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """For every conversation, what can be read back from its training text: turns, text under the loss, and sizes."""
    rows = conversations.select("conv_id", "turn", F.struct("role", "text").alias("record"))
    turns = canonical_turns(rows).select("conv_id", "turn", F.inline("turns"))
    read = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              read_loss_text(F.col("formatted"), F.col("loss")).alias("said"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("said").cast("bigint").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
