"""Chat formatting: conversations of any known layout as one training text with a loss mask.

Each record's layout is recognised by a fingerprint, a hash of the nested field paths
it fills, which selects a declarative mapping to turns of ``role`` and ``text``.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
BREAK = "<|nl|>"
ROLE_NAMES = "map('human', 'user', 'gpt', 'assistant')"
# Strings that this or another common chat template gives a meaning, without their first character.
CONTROL_TAILS = r"\||s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields, with ``[]`` after each array."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return [path for field in schema for path in field_paths(field.dataType, dot + field.name)]
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """A hash of a set of field paths that does not depend on their order."""
    return sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout and the SQL that makes its turns: an array of ``turn, role, text``."""

    paths: tuple[str, ...]
    turns: str


def _said(*turns: tuple[str, str]) -> str:
    rows = [
        f"named_struct('turn', {i}L, 'role', '{role}', 'text', cast({text} as string))"
        for i, (role, text) in enumerate(turns)
    ]
    return f"array({', '.join(rows)})"


def _listed(field: str, role: str, text: str) -> str:
    return f"transform({field}, (m, i) -> named_struct('turn', cast(i as bigint), 'role', {role}, 'text', m.{text}))"


LAYOUTS = [
    Layout(
        ("turn", "role", "text"),
        "array(named_struct('turn', cast(turn as bigint), 'role', role, 'text', text))",
    ),
    Layout(("messages[].role", "messages[].content"), _listed("messages", "m.role", "content")),
    Layout(
        ("conversations[].from", "conversations[].value"),
        _listed("conversations", f"coalesce({ROLE_NAMES}[m.`from`], m.`from`)", "value"),
    ),
    Layout(
        ("instruction", "input", "output"),
        _said(("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))"), ("assistant", "output")),
    ),
    Layout(("prompt", "completion"), _said(("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), _said(("user", "prompt"), ("assistant", "response"))),
]


def _mappings() -> dict[str, int]:
    """The layout of every set of fields that a record of it may fill, by fingerprint; the first layout wins."""
    found: dict[str, int] = {}
    for number, layout in enumerate(LAYOUTS):
        fields = sorted({top_field(path) for path in layout.paths})
        for size in range(len(fields), 0, -1):
            for filled in combinations(fields, size):
                found.setdefault(fingerprint([path for path in layout.paths if top_field(path) in filled]), number)
    return found


def top_field(path: str) -> str:
    """The column that a field path begins with."""
    return path.split(".")[0].removesuffix("[]")


MAPPINGS = _mappings()


def fitting_layouts(schema: T.StructType) -> list[int]:
    """The layouts whose fields a table has, by number."""
    paths = set(field_paths(schema))
    return [number for number, layout in enumerate(LAYOUTS) if paths >= set(layout.paths)]


def with_layout(records: DataFrame) -> DataFrame:
    """``records`` with ``__mark``, a fingerprint of the fields that each fills, and ``__layout``, the number it selects.

    Columns that no layout knows are left out of the fingerprint.  A record that
    fills none of the fields belongs to the table's layout if it has just one.
    ``__layout`` is NULL for a mixture of fields that no layout has.
    """
    known = {path for layout in LAYOUTS for path in layout.paths}
    filled = [
        F.when(F.col(f"`{field.name}`").isNotNull(), F.lit("\n".join(paths)))
        for field in records.schema
        if (paths := sorted(known.intersection(field_paths(T.StructType([field])))))
    ]
    fitting = fitting_layouts(records.schema)
    only = {fingerprint([]): fitting[0]} if len(fitting) == 1 else {}
    # Sorting whole columns by path sorts all paths, as a column's paths begin alike.
    mark = F.substring(F.sha2(F.array_join(F.array_sort(F.array_compact(F.array(*filled))), "\n"), 256), 1, 16)
    selects = {name: number for name, number in MAPPINGS.items() if number in fitting} | only
    if not selects:
        return records.withColumn("__mark", mark if filled else F.lit(fingerprint([]))).withColumn("__layout", F.lit(None).cast("int"))
    table = F.create_map(*[F.lit(x) for pair in selects.items() for x in pair])
    return records.withColumn("__mark", mark).withColumn("__layout", F.try_element_at(table, F.col("__mark")))


def unknown_layouts(records: DataFrame) -> DataFrame:
    """``fingerprint, records`` for the records that ``canonical_turns`` has no mapping for."""
    unknown = with_layout(records).where("__layout IS NULL")
    return unknown.groupBy(F.col("__mark").alias("fingerprint")).agg(F.count("*").alias("records"))


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``conv_id, turn, role, text`` of records in any known layouts, which one table may mix.

    NULL roles and texts become empty.  Records of unknown layouts have no turns
    here; ``unknown_layouts`` counts them.  A table without the fields of any
    layout is an error.
    """
    fitting = fitting_layouts(records.schema)
    if not fitting:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(records.schema))}")
    cases = " ".join(f"WHEN __layout = {number} THEN {LAYOUTS[number].turns}" for number in fitting)
    turns = with_layout(records).select(F.col(key).alias("conv_id"), F.expr(f"inline(CASE {cases} END)"))
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    return turns.select("conv_id", "turn", *filled)


def escaped(text: Column) -> Column:
    """Text in which no control string is left: a backslash follows its first character.

    Backslashes of the text itself are doubled, so ``unescaped`` gives it back exactly.
    """
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={CONTROL_TAILS})", r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.regexp_replace(text, rf"([<\[])\\(?={CONTROL_TAILS})", "$1"), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id, formatted, loss``.

    ``turns`` is the result of ``canonical_turns``.  Turns follow in order of
    ``turn``, then role and text; NULL numbers come first and repeated rows are
    kept.  ``loss`` lists the spans ``start, length`` of the texts that an
    assistant said, in code points of ``formatted``, start from 0.  A
    conversation is one text, so its turns meet in one row.
    """
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    said = escaped(F.col("text"))
    row = F.struct("turn", "role", "text", head.alias("head"), said.alias("said"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    none = F.expr("cast(array() as array<struct<start: int, length: int>>)")

    def step(seen: Column, turn: Column) -> Column:
        start, length = seen["at"] + F.length(turn["head"]), F.length(turn["said"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        loss = F.when(turn["role"] == "assistant", F.concat(seen["loss"], span)).otherwise(seen["loss"])
        return F.struct((start + length + len(END)).alias("at"), loss.alias("loss"))

    loss = F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("loss")), step, lambda seen: seen["loss"])
    pieces = F.transform("turns", lambda turn: F.concat(turn["head"], turn["said"], F.lit(END)))
    return grouped.select("conv_id", F.array_join(pieces, "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, read back: array of ``role, text``."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        name = F.replace(F.substring(role, len(START) + 1, F.length(role)), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescaped(name).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(
        F.transform(loss, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["length"]))), ""
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted texts."""
    formatted = format_chats(canonical_turns(records))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
