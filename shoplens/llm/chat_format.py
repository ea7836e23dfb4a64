"""Conversations as training text, with attachments as placeholders and a loss mask.

A message is a list of typed parts: text, or a reference to an image, a recording or a
document.  A visitor walks over a message's parts in order.  Texts are written out, with the
strings that steer a model escaped; every attachment leaves a placeholder in the text and a
record of its address and of the tokens that the placeholder stands for later on.

The written form of a message is ``<|start|>role<|body|>parts<|end|>``.

Messages are dealt to tasks by ranges of (conversation, turn), so a very long conversation is
spread over several tasks.  It then takes several rows, called pieces, and so does the one that
lies across two tasks' ranges.  A task holds one piece at a time.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"
#: Strings that steer this format or other common ones.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED = "assistant"       # the role whose texts are under the loss mask
IMAGE_PATCH = 28            # an image takes one token for each square of so many pixels a side
AUDIO_TOKENS = 25           # for each second of a recording
PAGE_TOKENS = 1_000         # for each page of a document
PIECE_CHARS = 1 << 20       # a piece ends with the message that brings it to so many characters

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
PIECES = ("conv_id bigint, piece bigint, whole boolean, formatted string, "
          "loss array<struct<start: int, end: int>>, "
          "attachments array<struct<at: int, kind: string, uri: string, tokens: bigint>>")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")

_CONTROL = re.compile("|".join(f"{re.escape(x[0])}(?={re.escape(x[1:])})" for x in CONTROLS))
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """``text`` without control strings: their first character is followed by a backslash, and
    backslashes of the text itself are doubled."""
    return _CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def text_part(text: Column) -> Column:
    """A message's parts if it is a text alone."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text)).cast(
        "array<struct<kind: string, text: string>>")


class Piece:
    """Part of a conversation.  ``visit_<kind>`` adds one part of a message."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.written: list[str] = []
        self.chars = 0
        self.loss: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []

    def write(self, text: str) -> None:
        self.written.append(text)
        self.chars += len(text)

    def add(self, role: str | None, parts: list[dict[str, Any]]) -> None:
        """Write a message.  Texts that follow each other become one, so that no control
        string can come up between them."""
        self.write(START + escape(role or "") + BODY)
        text: list[str] = []
        for part in parts:
            kind = part.get("kind") or "text"
            if kind == "text":
                text.append(part.get("text") or "")
            else:
                self.visit_text("".join(text), role)
                text = []
                getattr(self, f"visit_{kind}", self.visit_other)(part)
        self.visit_text("".join(text), role)
        self.write(END)

    def visit_text(self, text: str, role: str | None) -> None:
        first = self.chars
        self.write(escape(text))
        if role == LEARNED and text:
            self.loss.append({"start": first, "end": self.chars})

    def visit_image(self, part: dict[str, Any]) -> None:
        across, down = (math.ceil((part.get(x) or 0) / IMAGE_PATCH) for x in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict[str, Any]) -> None:
        self.attach("audio", part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict[str, Any]) -> None:
        self.attach("document", part, (part.get("pages") or 0) * PAGE_TOKENS)

    def visit_other(self, part: dict[str, Any]) -> None:
        self.attach("file", part, 0)

    def attach(self, kind: str, part: dict[str, Any], tokens: int) -> None:
        self.attachments.append({"at": self.chars, "kind": kind, "uri": part.get("uri"), "tokens": tokens})
        self.write(f"<|{kind}|>")

    def row(self, number: int, whole: bool) -> dict[str, Any]:
        return {"conv_id": self.conv_id, "piece": number, "whole": whole, "formatted": "".join(self.written),
                "loss": self.loss, "attachments": self.attachments}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for first in range(0, len(batch), 64):
            yield from batch.slice(first, 64).to_pylist()


def _pieces(messages: Iterator[dict[str, Any]], chars: int) -> Iterator[dict[str, Any]]:
    """The pieces that a task's sorted messages make up, numbered so that a conversation's
    pieces are in order over all tasks.  The task's first and last conversation may go on in
    another task."""
    number = TaskContext.get().partitionId() << 33
    piece, whole = None, False
    for m in messages:
        if piece is not None:
            other = m["conv_id"] != piece.conv_id
            if other or piece.chars >= chars:
                yield piece.row(number, whole and other)
                number += 1
                piece, whole = None, other
        if piece is None:
            piece = Piece(m["conv_id"])
        piece.add(m["role"], m["parts"] or [])
    if piece is not None:
        yield piece.row(number, False)


def _map(rows: DataFrame, step: Callable[[Iterator[dict[str, Any]]], Iterator[dict[str, Any]]], ddl: str) -> DataFrame:
    """Apply ``step``, from an iterator of rows to one of new rows, within each task."""
    kind = StructType.fromDDL(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, arrow = [], 0, to_arrow_schema(kind)
        for row in step(_rows(batches)):
            held.append(row)
            size += 100 + len(row.get("formatted", ""))
            if size > PIECE_CHARS:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return rows.mapInArrow(run, kind)


def format_conversations(messages: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Pieces of training text (see ``PIECES``) from ``messages`` (conv_id, turn, role, parts;
    other columns are ignored).

    ``parts`` is an array of structs with any of the fields of ``PART``.  ``loss`` holds the
    places in ``formatted`` that a model learns from, and ``attachments`` those of the
    placeholders, both counted in characters.  ``whole`` says that a piece is surely all of its
    conversation; the pieces of any other one follow each other by ``piece``.

    Messages are in order of their turn, those without one first; messages that share a turn
    follow in an order that depends on their content alone, and repeated rows stay repeated.
    Missing roles, texts and parts count as empty, and messages without conv_id form one
    conversation.  Attachments of unknown kind leave a placeholder of no tokens.  An empty
    table gives no pieces.
    """
    keyed = messages.select("conv_id", "turn", "role", "parts", F.xxhash64("role", "parts").alias("tie"))
    keys = ["conv_id", "turn", "tie"]
    return _map(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys), partial(_pieces, chars=piece_chars), PIECES)


def turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every message of a piece; attachments are left as placeholders."""
    for message in formatted.split(END)[:-1]:
        role, _, body = message.removeprefix(START).partition(BODY)
        yield unescape(role), unescape(body)


def _digests(pieces: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    now: dict[str, Any] | None = None
    said = learned = None

    def done() -> dict[str, Any]:
        return now | {"turns_sha256": said.hexdigest(), "loss_sha256": learned.hexdigest()}

    for piece in pieces:
        if now is None or now["conv_id"] != piece["conv_id"]:
            if now is not None:
                yield done()
            said, learned = hashlib.sha256(), hashlib.sha256()
            now = {"conv_id": piece["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        text = piece["formatted"]
        now["formatted_chars"] += len(text)
        for role, body in turns(text):
            now["n_turns"] += 1
            said.update(f"{role}\n{body}\n".encode())
        for span in piece["loss"]:
            own = unescape(text[span["start"]:span["end"]])
            now["loss_chars"] += len(own)
            learned.update(own.encode())
    if now is not None:
        yield done()


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """What stored pieces say, one row per conversation (see ``DIGESTS``): a digest of all roles
    and texts, and one of the texts under the loss mask.

    Whole conversations are read where they lie.  Only the others are brought together, and
    are digested piece by piece.
    """
    columns = ["conv_id", "piece", "formatted", "loss"]
    rest = pieces.where("not whole").select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return _map(pieces.where("whole").select(*columns).union(rest), _digests, DIGESTS)
