"""Chat formatting: conversations as marked-up training text, and back.

A message is a list of typed parts. A visitor turns each part into text: text
parts are escaped, and image, audio and document parts become ordered
placeholders whose attachment and expanded token count are recorded. Each turn
is formatted by itself, so a conversation of any length is spread over rows;
its text is the turns' text one after another.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Control strings have "<" directly before "|". One backslash more between the
#: two marks a literal, whatever number of backslashes stood there.
_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one message; ``attachments`` collects what the placeholders stand for.

    Tokens: one per ``patch`` x ``patch`` pixels of an image, ``audio_rate``
    per second of audio, ``page_tokens`` per document page; at least one each.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 800) -> None:
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        kind = part.get("type") or "text"
        method = getattr(self, f"visit_{kind}", None)
        if method is None:
            raise ValueError(f"unknown content part type {kind!r}")
        return method(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part.get(side) or 0) / self.patch) for side in ("width", "height"))
        return self._placeholder("image", part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._placeholder("audio", part, math.ceil((part.get("seconds") or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> str:
        return self._placeholder("document", part, (part.get("pages") or 0) * self.page_tokens)

    def _placeholder(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append({"position": len(self.attachments), "type": kind, "ref": part.get("ref"), "tokens": max(1, tokens)})
        return f"<|{kind}_{len(self.attachments) - 1}|>"


#: The type of a ``parts`` column.
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"

FORMATTED = "struct<formatted:string,loss_start:int,loss_end:int,attachments:array<struct<position:int,type:string,ref:string,tokens:long>>>"
FORMATTED_ARROW = pa.struct([
    ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
    ("attachments", pa.list_(pa.struct([("position", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])))])


def text_parts(text: Column) -> Column:
    """A plain text as a message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string,text:string>>")


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", parts_col: str | None = None) -> DataFrame:
    """(conversation, turn, formatted, loss_start, loss_end, attachments), one row per turn.

    Content is ``parts_col`` (of type :data:`PARTS`), or ``text_col`` as one
    text part. The loss mask covers the content of assistant turns, as offsets
    in ``formatted``; elsewhere it is empty. Null texts, parts and roles count
    as empty; repeated rows stay repeated.
    """

    @F.arrow_udf(FORMATTED)
    def formatted(roles: pa.Array, contents: pa.Array) -> pa.Array:
        rows = []
        for role, parts in zip(roles.to_pylist(), contents):
            visitor = PartVisitor()
            content = "".join(visitor.visit(p) for p in parts.as_py() or () if p)
            head = f"{START}{escape(role or '').replace(chr(10), '<|nl|>')}\n"
            learned = len(content) if role == "assistant" else 0
            rows.append({"formatted": f"{head}{content}{END}\n", "loss_start": len(head), "loss_end": len(head) + learned, "attachments": visitor.attachments})
        return pa.array(rows, FORMATTED_ARROW)

    content = F.col(parts_col) if parts_col else text_parts(F.col(text_col))
    return turns.select(conv_col, turn_col, formatted(F.col(role_col), content).alias("turn_text")).select(conv_col, turn_col, "turn_text.*")


def parse_turn(formatted: str) -> tuple[str, str]:
    """(role, content) of one formatted turn; placeholders stay in the content."""
    if not (formatted.startswith(START) and formatted.endswith(f"{END}\n")):
        raise ValueError("not a formatted turn")
    role, _, content = formatted[len(START):-len(END) - 1].partition("\n")
    return unescape(role.replace("<|nl|>", "\n")), unescape(content)


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What the formatted turns say, read back: one row of counts and digests per conversation.

    Turns are sorted and read as a stream, so a conversation need not fit in
    memory. Turns with equal numbers are taken in the order of their text.
    """
    schema = f"{conv_col} long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss, counts = None, None, None, [0, 0, 0]
        names = [f.split()[0] for f in schema.split(", ")]
        done: list[tuple] = []

        def close() -> None:
            if turns is not None:
                done.append((now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        def packed() -> pa.RecordBatch:
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names)
            done.clear()
            return batch

        for batch in batches:
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is None or conv != now:
                    close()
                    now, turns, loss, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, content = parse_turn(text)
                learned = unescape(text[start:end])
                turns.update(f"{role}\n{content}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(text)]
            yield packed()
        close()
        yield packed()

    ordered = formatted.repartition(F.col(conv_col)).sortWithinPartitions(conv_col, turn_col, "formatted")
    return ordered.select(F.col(conv_col).cast("long"), "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
