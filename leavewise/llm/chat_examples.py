"""Training examples from conversations, one for each assistant turn.

An example holds everything said up to its reply; only the reply is trainable.
Every example is written whole, so the text grows with the square of a
conversation's length.

A turn is ``<s>role``, a line feed, the text and ``</s>``. Control strings
inside roles and texts get a backslash after their first character, and those
that have some get one more, so reading back restores every text exactly."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.sources.storage import new_work_dir

_CONTROL = re.compile(r"([<\[])(\\*)(?=(?:/?s>|/?INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=(?:/?s>|/?INST\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
TRAINABLE = "assistant"
#: Characters of examples that a task holds before it hands them on.
HELD_CHARS = 4 << 20


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn, and where its text begins. A role's line feeds become spaces."""
    head = f"<s>{escape(role.replace(chr(10), ' '))}\n"
    return f"{head}{escape(text)}</s>", len(head)


def _conversation_id() -> Column:
    return F.when(~F.startswith("conversation", F.lit("row ")), F.col("conversation")).cast("long").alias("conv_id")


def training_examples(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are
    ignored). One row for each reply: ``conv_id``, ``conversation`` (a key that rows
    without an id have too), ``example``, ``text`` with all
    turns before the reply and the reply itself, ``shared_chars`` (how much of its
    beginning the example before holds too) and the trainable ``loss_start`` and
    ``loss_end``. Turns after the last reply belong to no example; they form a row
    of their own whose loss positions are null. Null texts and roles count as
    empty; turns of equal number are ordered by role and text, and a row without a
    ``conv_id`` is a conversation of its own. Conversations are read turn by turn, and a
    task holds one example and a few megabytes of finished ones."""
    names = ["conversation", "example", "text", "shared_chars", "loss_start", "loss_end"]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in ("loss_start", "loss_end")})

    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, whole, new, number = None, "", [], 0
        out, held = [], 0
        for frame in frames:
            for conv, role, text in zip(frame["conversation"], frame["role"], frame["text"]):
                if conv != now:
                    if new:
                        out.append((now, number, "".join(new), 0, None, None))
                    now, whole, new, number = conv, "", [], 0
                turn, begin = format_turn(role or "", text or "")
                new.append(turn)
                if role == TRAINABLE:
                    shared, whole = len(whole), "".join([whole, *new])
                    out.append((conv, number, whole, shared, len(whole) - len(turn) + begin, len(whole) - len("</s>")))
                    new, number, held = [], number + 1, held + len(whole)
                if held > HELD_CHARS:
                    yield table(out)
                    out, held = [], 0
        if new:
            out.append((now, number, "".join(new), 0, None, None))
        yield table(out)

    # Ids travel as text: next to a null, pandas would turn numbers into floats.
    alone = F.concat(F.lit("row "), F.monotonically_increasing_id())
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long").cast("string"), alone).alias("conversation"), "turn", "role", "text")
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    made = rows.drop("turn").mapInPandas(
        examples, "conversation string, example int, text string, shared_chars long, loss_start long, loss_end long")
    return made.select(_conversation_id(), "*")


def write_examples(examples: DataFrame) -> DataFrame:
    """Write examples once as Parquet and read them back. Pages hold several
    examples, so the beginnings that they share are compressed away. A session of
    its own reads few rows at a time, since a single one can hold megabytes."""
    path = new_work_dir(examples.sparkSession, "chat-examples")
    examples.write.option("parquet.page.size", 8 << 20).parquet(path, compression="zstd")
    session = examples.sparkSession.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "32")
    return session.read.schema(examples.schema).parquet(path)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted text."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back and describe each conversation: ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars`` and ``loss_sha256`` of all trainable text, ``n_examples`` and
    ``formatted_chars`` (of all rows, with every example's context). Only the
    turns that an example adds are brought together by conversation."""
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "n_examples", "formatted_chars"]

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        end = lambda: (now, turns, said.hexdigest(), chars, loss.hexdigest(), replies, size)
        for frame in frames:
            out = []
            for conv, text, a, b, whole in zip(*(frame[c] for c in ("conversation", "text", "loss_start", "loss_end", "chars"))):
                if conv != now:
                    if now:
                        out.append(end())
                    now, turns, chars, replies, size = conv, 0, 0, 0, 0
                    said, loss = hashlib.sha256(), hashlib.sha256()
                for role, content in read_turns(text):
                    said.update(f"{role}\n{content}\n".encode())
                    turns += 1
                if not pd.isna(a):
                    learned = unescape(text[int(a):int(b)])
                    loss.update(learned.encode())
                    chars, replies = chars + len(learned), replies + 1
                size += int(whole)
            yield pd.DataFrame(out, columns=names)
        if now:
            yield pd.DataFrame([end()], columns=names)

    added = examples.select(
        "conversation", "example", F.expr("substring(text, int(shared_chars + 1))").alias("text"),
        *[(F.col(c) - F.col("shared_chars")).alias(c) for c in ("loss_start", "loss_end")], F.length("text").alias("chars"))
    ordered = added.repartition("conversation").sortWithinPartitions("conversation", "example")
    found = ordered.drop("example").mapInPandas(
        digests, "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "n_examples long, formatted_chars long")
    return found.select(_conversation_id(), *found.columns[1:])
