"""Chat conversations as training text with marked turns, placeholders and a loss mask.

A message is a list of typed parts.  A visitor flattens them in order: text is
escaped and kept, an image, a sound or a document becomes a numbered
placeholder, with its reference and the number of tokens it expands to on
record.  Turns look like ``<turn ROLE>TEXT</turn>``; a backslash stands before
every backslash and angle bracket of the original texts, so no text can pass
for a mark and everything can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPECIAL = re.compile(r"([\\<>])")
ESCAPED = re.compile(r"\\([\\<>])")
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.|<(?:image|audio|document) \d+>)*)</turn>\n", re.S)
PLACEHOLDER = re.compile(r"(\\.)|<(?:image|audio|document) \d+>", re.S)

PART = "struct<kind:string,text:string,ref:string,units:bigint>"
FORMATTED = (
    "conv_id {id}, formatted string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<turn:int,kind:string,ref:string,tokens:bigint>>"
)


class TokenCosts(NamedTuple):
    """Tokens that one unit of an attachment expands to, and tokens around each attachment."""

    image_tile: int = 256
    audio_second: int = 25
    document_page: int = 600
    frame: int = 2


class Flattener:
    """Visits the parts of one conversation and writes its text."""

    def __init__(self, costs: TokenCosts):
        self.costs = costs
        self.written: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def message(self, turn: int, role: str, parts: list[dict]) -> None:
        self.write(f"<turn {SPECIAL.sub(r'\\\1', role)}>")
        start = self.length
        for part in parts:
            getattr(self, f"visit_{part['kind'] or 'text'}")(turn, part)
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write("</turn>\n")

    def visit_text(self, turn: int, part: dict) -> None:
        self.write(SPECIAL.sub(r"\\\1", part["text"] or ""))

    def visit_image(self, turn: int, part: dict) -> None:
        self.attach(turn, part, self.costs.image_tile)

    def visit_audio(self, turn: int, part: dict) -> None:
        self.attach(turn, part, self.costs.audio_second)

    def visit_document(self, turn: int, part: dict) -> None:
        self.attach(turn, part, self.costs.document_page)

    def attach(self, turn: int, part: dict, cost: int) -> None:
        self.write(f"<{part['kind']} {len(self.attachments)}>")
        tokens = (part["units"] or 0) * cost + self.costs.frame
        self.attachments.append({"turn": turn, "kind": part["kind"], "ref": part["ref"], "tokens": tokens})


def plain_text(marked: str) -> str:
    """The original text behind a stretch of formatted text, without placeholders."""
    return ESCAPED.sub(r"\1", PLACEHOLDER.sub(lambda m: m[1] or "", marked))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(plain_text(role), plain_text(text)) for role, text in TURN.findall(formatted)]


def text_parts(conversations: DataFrame, text: str = "text") -> DataFrame:
    """Plain-text messages as messages of one text part each, in the column ``parts``."""
    part = F.struct(F.lit("text").alias("kind"), F.col(text).cast("string").alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return conversations.withColumn("parts", F.array(part).cast(f"array<{PART}>"))


def format_chats(messages: DataFrame, costs: TokenCosts = TokenCosts(), conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss`` and ``attachments``.

    ``messages`` has ``turn``, ``role`` and ``parts`` (an array of ``kind``,
    ``text``, ``ref``, ``units``).  Turns are taken in order; equal turn numbers
    are ordered by role and content, so repeated rows stay as repeated turns.  A
    null role, text or list of parts is empty; messages without an id form one
    conversation.  ``loss`` has the character ranges of assistant messages in
    ``formatted``.  An unknown kind of part stops the job.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.col("parts").cast(f"array<{PART}>").alias("parts"))
    chats = messages.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    schema = FORMATTED.format(id=chats.schema["conv_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch["messages"]:
                flat = Flattener(costs)
                for k, message in enumerate(conversation.as_py()):
                    flat.message(k, message["role"], message["parts"] or [])
                rows.append({"formatted": "".join(flat.written), "loss": flat.loss, "attachments": flat.attachments})
            columns = pa.RecordBatch.from_pylist(rows, OUTPUT)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns.columns], ["conv_id", *columns.schema.names])

    return chats.mapInArrow(run, schema)


OUTPUT = pa.schema(
    {
        "formatted": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "attachments": pa.list_(pa.struct({"turn": pa.int32(), "kind": pa.string(), "ref": pa.string(), "tokens": pa.int64()})),
    }
)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of turns and loss text, read from the formatted text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist()):
                turns = read_turns(text)
                learned = "".join(plain_text(text[s["start"] : s["end"]]) for s in spans)
                values = len(turns), _digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _digest(learned), len(text)
                for column, value in zip(rows.values(), values):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, rows.values())], ["conv_id", *rows])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
