r"""Chat logs folded into final messages and rendered as training text.

A log holds one row for each event. A message can be changed by later events
that name its turn as their target: `delta` adds streamed text, `edit` and
`regenerate` replace what was there. Messages are rendered in order of turn as

    ### Role: text</turn>

and a line end. Within roles and texts a backslash stands before every `###`,
`</turn>` and backslash (and before colons in roles), so that no message can
imitate the markup and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TURNS = 1024
PART_CHARS = 1 << 20

_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]++|\\(?:\\|###|</turn>|:))*): ((?:[^\\<]++|<(?!/turn>)|\\(?:\\|###|</turn>))*)</turn>\n")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def _shown_role(role: str) -> str:
    """Plain small-letter roles get a capital; others stand behind an equals sign."""
    shown = role[:1].upper() + role[1:] if role.isascii() and role.islower() else "=" + role
    return _ROLE_CONTROL.sub(lambda m: "\\" + m[0], shown)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def fold_events(log: DataFrame, event: str = "event", target: str = "target") -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log whose columns `event` and
    `target` say what each row does and to which turn.

    Rows whose event is null or `message` are messages. The changes of a message
    are applied in order of their own turns; a change without a message is void.
    Any other event is an error.
    """
    kind = F.coalesce(event, F.lit("message"))
    known = kind.isin("message", "delta", "edit", "regenerate")
    log = log.select("conv_id", "turn", "role", "text", F.col(target).alias("target"),
                     F.when(known, kind).otherwise(F.raise_error(F.concat(F.lit("unknown chat event: "), kind))).alias("event"))
    messages = log.where("event = 'message'").select("conv_id", "turn", "role", "text")
    change = F.struct("turn", (F.col("event") != "delta").alias("replaces"), F.coalesce("text", F.lit("")).alias("text"))
    changes = (log.where("event <> 'message'")
               .groupBy("conv_id", F.col("target").alias("turn")).agg(F.sort_array(F.collect_list(change)).alias("changes")))
    folded = F.aggregate("changes", F.coalesce("text", F.lit("")),
                         lambda text, c: F.when(c["replaces"], c["text"]).otherwise(F.concat(text, c["text"])))
    return (messages.join(changes, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", F.when(F.col("changes").isNull(), F.col("text")).otherwise(folded).alias("text")))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Renders messages (conv_id, turn, role, text) as training text.

    Columns: conv_id, part, text and loss, the spans (start, end) of characters
    that a model should learn to write: the texts of the role `learn_from`. A
    conversation is the texts of its parts one after the other; only very long
    ones have several parts, or those that lie on a partition's border. Null
    roles and texts are empty. Rows of the same turn are sorted by role and
    text, null turns come first, and repeated rows stay.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        conv, pieces, spans, size = None, [], [], 0
        done: list[tuple] = []

        def rows() -> pa.RecordBatch:
            kinds = {"conv_id": pa.int64(), "part": pa.int64(), "text": pa.string(),
                     "loss": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))}
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds.values())], names=list(kinds))

        for batch in batches:
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if pieces and (key != conv or len(pieces) >= PART_TURNS or size >= PART_CHARS):
                    done.append((conv, part, "".join(pieces), spans))
                    part, pieces, spans, size = part + 1, [], [], 0
                role = role or ""
                head = f"### {_shown_role(role)}: "
                body = escape(text or "")
                if role == learn_from:
                    spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
                pieces.append(head + body + "</turn>\n")
                conv, size = key, size + len(pieces[-1])
            if len(done) >= 1000:
                yield rows()
                done = []
        if pieces:
            done.append((conv, part, "".join(pieces), spans))
        if done:
            yield rows()

    order = ["conv_id", "turn", "role", "text"]
    return (messages.select(F.col("conv_id").cast("long").alias("conv_id"), *order[1:])
            .repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
            .mapInArrow(write, "conv_id long, part long, text string, loss array<struct<start:int,end:int>>"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs of a rendered text."""
    at = 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        role = unescape(turn[1])
        yield (role[1:] if role[:1] == "=" else role[:1].lower() + role[1:]), unescape(turn[2])
        at = turn.end()


def digests(rendered: DataFrame) -> DataFrame:
    """Reads rendered conversations back: one row for each with its number of
    turns, digests of the turns and of the text under the loss spans, and sizes.

    A conversation's parts pass one by one, so its length doesn't matter.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []

        def row() -> tuple:
            n, turns, loss_chars, loss, chars = state
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                if state is None or key != conv:
                    if state:
                        done.append(row())
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(row())], names=names)

    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "text", "loss")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long"))
