r"""Chat conversations as training text with one example per assistant reply.

Template: every turn reads ``<|turn|>role`` and a line feed, then the text, then
``<|end|>``. Control strings inside a text would end a turn or start an
instruction, so a backslash goes after their first character; backslashes
double, which makes the escape reversible.

Every assistant reply is an example of its own: its text holds all turns before
it as context, then the reply, and only the reply is trained on. The examples of
a conversation thus take space in proportion to its length times its replies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: Control strings of common chat templates, or what they begin with.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ROLE = re.compile(r"((?:[^\\\n]++|\\.)*+)\n", re.DOTALL)
EXAMPLES = "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint"
#: Examples are handed on once they hold so many characters together.
BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROLS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return "\\".join(part.replace("\\", "") for part in text.split("\\\\"))


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text, and where its own text begins and ends in it."""
    head = f"{TURN}{escape(role).replace(chr(10), chr(92) + chr(10))}\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that a formatted text was made from, one at a time."""
    at = 0
    while at < len(formatted):
        role = _ROLE.match(formatted, at + len(TURN))
        end = formatted.index(END, role.end())
        yield unescape(role[1]), unescape(formatted[role.end() : end])
        at = end + len(END)


def reply_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per assistant turn of every conversation, plus one for turns after the last.

    ``text`` is the whole example: all turns from the conversation's first one on,
    the reply last. ``loss_start`` and ``loss_end`` bound the reply within it; they
    are null in a row without a reply. Turns are ordered by number, role and text,
    nulls first; a null role or text is empty; repeated turns all count; rows with
    a null conversation form one conversation. An empty table gives no rows.
    """
    rows = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.select("conv", "role", "text").mapInArrow(_examples, EXAMPLES)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows come conversation by conversation, so only one context is held at a time.
    conv, number, context, later, out, size = None, 0, "", [], [], 0
    for batch in batches:
        for now, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text")), strict=True):
            if now != conv:
                if later:
                    out.append((conv, number, context + "".join(later), None, None))
                conv, number, context, later = now, 0, "", []
            turn, start, end = format_turn(role, text)
            later.append(turn)
            if role == "assistant":
                context, later = context + "".join(later), []
                before = len(context) - len(turn)
                out.append((conv, number, context, before + start, before + end))
                number, size = number + 1, size + len(context)
            if size > BATCH_CHARS:
                yield _rows(out)
                out, size = [], 0
    if later:
        out.append((conv, number, context + "".join(later), None, None))
    if out:
        yield _rows(out)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "example", "text", "loss_start", "loss_end"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "text" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def full_texts(examples: DataFrame) -> DataFrame:
    """The examples to train on: those with a reply."""
    return examples.where("loss_start IS NOT NULL")


def describe_examples(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and describe each conversation.

    Turns are parsed from the examples' texts, and replies are cut out by the bounds
    of the loss. The last example holds all turns of its conversation, so
    ``n_turns``, ``turns_sha256`` and ``formatted_chars`` are that one's; the loss
    figures cover the replies of all examples in order.
    """
    read = examples.mapInArrow(_read, "conv_id bigint, example bigint, turns bigint, digest string, reply string, chars bigint")
    last = F.max_by(F.struct("turns", "digest", "chars"), "example").alias("last")
    replies = F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda e: e["reply"])
    found = read.groupBy("conv_id").agg(last, F.array_join(replies, "").alias("loss"))
    return found.select(
        "conv_id", F.col("last.turns").alias("n_turns"), F.col("last.digest").alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), F.col("last.chars").alias("formatted_chars"),
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        convs, texts, starts, ends = (batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))
        found = []
        for k, (text, start, end) in enumerate(zip(texts, starts, ends, strict=True)):
            reply = None if start is None else unescape(text[start:end])
            # A text that the next one continues is parsed with that one.
            if k + 1 < len(texts) and convs[k] == convs[k + 1] and len(text) < len(texts[k + 1]) and texts[k + 1].startswith(text):
                found.append((None, None, reply, None))
                continue
            turns, digest = 0, hashlib.sha256()
            for role, said in parse_turns(text):
                digest.update(f"{role}\n{said}\n".encode())
                turns += 1
            found.append((turns, digest.hexdigest(), reply, len(text)))
        columns = [pa.array([f[c] for f in found], t) for c, t in enumerate((pa.int64(), pa.string(), pa.string(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("example"), *columns], ["conv_id", "example", "turns", "digest", "reply", "chars"])
