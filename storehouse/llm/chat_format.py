"""Renders conversations as marked-up training text that always reads back as the same turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
#: One turn of the grammar: a role without line breaks, then text. Neither holds the start of a control string, but a role may hold ``NEWLINE``.
TURN = re.compile(r"<\|im_start\|>(?P<role>(?:[^<\n]++|<(?!\|)|<\|nl\|>)*+)\n(?P<text>(?:[^<]++|<(?!\|))*+)<\|im_end\|>\n")


def escape(text: str) -> str:
    """Break up every control string by a backslash; strings that look escaped get one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text. Raises ValueError where it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at {at}")
        turns.append((unescape(turn["role"].replace(NEWLINE, "\n")), unescape(turn["text"])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it.

    Written plainly first. If that doesn't read back as this one turn, the
    parts are escaped, after which it does.
    """
    for write_role, write_text in ((str, str), (lambda r: escape(r).replace("\n", NEWLINE), escape)):
        head, body = f"{START}{write_role(role)}\n", write_text(text)
        formatted = f"{head}{body}{END}\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(head), len(head) + len(body)
        except ValueError:
            pass
    raise AssertionError("an escaped turn reads back as itself")


def format_turns(turns: DataFrame, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Add ``formatted``, and ``loss_start`` and ``loss_end``: the part of it that a model learns from.

    A conversation's training text is its turns' ``formatted`` texts, in order,
    with nothing between. Only turns of the role ``assistant`` have a loss part.
    A missing role or text is an empty one.
    """
    @F.arrow_udf("struct<formatted: string, loss_start: int, loss_end: int>")
    def rendered(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for role, text in zip(roles, texts, strict=True):
            role = role.as_py() or ""
            formatted, start, end = render(role, text.as_py() or "")
            rows.append((formatted, start, end) if role == "assistant" else (formatted, None, None))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32()), strict=True)],
                                          ["formatted", "loss_start", "loss_end"])

    return turns.withColumn("__turn", rendered(F.col(role_col), F.col(text_col))).withColumns(
        {name: F.col(f"__turn.{name}") for name in ("formatted", "loss_start", "loss_end")}).drop("__turn")


class _Reader:
    """Digests of one conversation, turn by turn."""

    def __init__(self, key):
        self.key, self.turns, self.loss, self.chars, self.loss_chars, self.n = key, hashlib.sha256(), hashlib.sha256(), 0, 0, 0

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse(formatted):
            self.n += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        self.chars += len(formatted)
        if start is not None:
            learned = unescape(formatted[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.key, self.n, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, id_col: str = "conv_id", order_by: tuple[str, ...] = ("turn", "role", "text")) -> DataFrame:
    """Parse formatted conversations and digest what they hold.

    Returns ``id_col``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break for every turn), ``loss_chars``, ``loss_sha256`` (the learned
    texts, joined) and ``formatted_chars``. Turns with equal places in
    ``order_by`` are equal, so their order doesn't matter.

    Turns stream through in order and only running digests are kept, so a
    conversation may be of any length.
    """
    key = StructField(id_col, formatted.schema[id_col].dataType)
    schema = StructType([key]).add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long").add(
        "loss_sha256", "string").add("formatted_chars", "long")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, kind = None, [], None
        for batch in batches:
            kind = batch.schema.field(0).type
            for row in zip(*batch.columns, strict=True):
                name, *turn = (value.as_py() for value in row)
                if reader is None or reader.key != name:
                    rows += [reader.row()] if reader else []
                    reader = _Reader(name)
                reader.add(*turn)
            if len(rows) >= 1000:
                yield _batch(rows, kind)
                rows = []
        if reader:
            yield _batch([*rows, reader.row()], kind)

    def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema.names)

    return (
        formatted.repartition(F.col(id_col)).sortWithinPartitions(id_col, *order_by)
        .select(id_col, "formatted", "loss_start", "loss_end").mapInArrow(digested, schema)
    )
