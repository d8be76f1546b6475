"""Chat transcripts from typed content parts.

A visitor turns the parts of each turn into text: text parts with their control strings escaped, other parts as
numbered placeholders, in order. What a placeholder stands for, and how many tokens it expands to, is recorded beside
the transcript. The text of assistant turns is what a model should learn; its places are recorded as well.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: Strings that may steer a model: the marks and placeholders of this template, and those of other common ones.
_CONTROL = re.compile(r"(<|\[)(\\*)(\||/?s>|/?INST\]|/?SYS)")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(\||/?s>|/?INST\]|/?SYS)")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|body\|>(.*?)<\|end\|>", re.DOTALL)

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
_TRANSCRIPT = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.large_string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
    ]
)
TRANSCRIPT = "conv_id long, formatted string, loss array<struct<start: long, end: long>>, attachments array<struct<number: int, kind: string, ref: string, tokens: long>>"


@dataclass(frozen=True)
class TokenRates:
    """How many tokens attachments expand to: one per square of pixels, per part of a second, and per page."""

    pixels: int = 28
    per_second: float = 25.0
    per_page: int = 1024


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass
class Transcript:
    """Visits the parts of one conversation, turn by turn."""

    rates: TokenRates
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit_turn(self, role: str, parts: list[dict]) -> None:
        self.write(f"{TURN}{escape(role)}{BODY}")
        start = self.length
        # Neighbouring texts are escaped as one, since a control string may span them.
        text = ""
        for part in parts:
            if part is None:
                continue
            if part["kind"] == "text":
                text += part["text"] or ""
            else:
                self.write(escape(text))
                text = ""
                self.visit_attachment(part)
        self.write(escape(text))
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write(END)

    def visit_attachment(self, part: dict) -> None:
        match part["kind"]:
            case "image":
                tokens = math.ceil((part["width"] or 0) / self.rates.pixels) * math.ceil((part["height"] or 0) / self.rates.pixels)
            case "audio":
                tokens = math.ceil((part["seconds"] or 0) * self.rates.per_second)
            case "document":
                tokens = (part["pages"] or 0) * self.rates.per_page
            case other:
                raise ValueError(f"unknown kind of content part: {other}")
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "kind": part["kind"], "ref": part["ref"], "tokens": tokens})
        self.write(f"<|{part['kind']}:{number}|>")


def text_turns(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns with one text part."""
    part = F.struct(F.lit("text").alias("kind"), "text", *(F.lit(None).cast(kind).alias(name) for name, kind in [("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")]))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_conversations(turns: DataFrame, rates: TokenRates = TokenRates()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id long, turn, role, parts as in PARTS), with the columns of TRANSCRIPT.

    ``loss`` holds the character ranges of assistant content in ``formatted``. Turns follow ``turn``; of equal ones the
    role and then the parts decide, and repeated rows are repeated turns. Rows without a conv_id form one conversation
    without an id. A null role or text is empty, null parts are none, whether all are null or some. Other columns are ignored. A conversation is one
    value, so one task holds one conversation at a time.
    """
    turns = turns.select("conv_id", "turn", "role", "parts")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")

    def transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        size = 0
        now, open_ = None, None
        for batch in batches:
            for row in batch.select(["conv_id", "role", "parts"]).to_pylist():
                if open_ is None or row["conv_id"] != now:
                    if open_ is not None:
                        done.append(_row(now, open_))
                        size += open_.length
                    if size > 4_000_000 or len(done) >= 5_000:
                        yield pa.RecordBatch.from_pylist(done, _TRANSCRIPT)
                        done, size = [], 0
                    now, open_ = row["conv_id"], Transcript(rates)
                open_.visit_turn(row["role"] or "", row["parts"] or [])
        if open_ is not None:
            yield pa.RecordBatch.from_pylist([*done, _row(now, open_)], _TRANSCRIPT)

    return ordered.mapInArrow(transcripts, TRANSCRIPT)


def _row(conv_id: int | None, made: Transcript) -> dict:
    return {"conv_id": conv_id, "formatted": "".join(made.pieces), "loss": made.loss, "attachments": made.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a transcript; placeholders stay as they are."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def read_loss(formatted: str, loss: list[dict]) -> str:
    """All text that the loss mask covers."""
    return "".join(unescape(formatted[span["start"] : span["end"]]) for span in loss)


def transcript_digest(transcripts: DataFrame) -> DataFrame:
    """What is read back from each transcript: its turns and the text under its loss mask, as counts and sha256 sums."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, learned = read_turns(row["formatted"]), read_loss(row["formatted"], row["loss"])
                listed = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), _sha256(listed), len(learned), _sha256(learned), len(row["formatted"])))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in schema.split(", ")])

    return transcripts.select("conv_id", "formatted", "loss").mapInArrow(digest, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
