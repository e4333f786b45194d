"""Chat logs folded into final messages, and messages rendered as training text with a loss mask.

A log has one row for each event: a message `start`s with its role, grows by `delta`s, and may be replaced by an
`edit` or begun anew by a `regenerate`; all carry the text they add. Folding groups by message, so even a very long
conversation is spread over many tasks. Rendered text marks each turn with control strings, and any that occur
inside a message are escaped, so that the messages can be read back from it exactly.
"""

from __future__ import annotations

import hashlib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN, ROLE_END, CLOSE = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) from events (conv_id, seq, message, kind, role, text).

    Events count in the order of seq; one that was delivered twice counts once. The role is the last one given.
    A null role or text is empty, and a message without a `start` begins with its first event. An unknown kind raises.
    """
    known = F.col("kind").isin("start", "delta", "edit", "regenerate")
    kind = F.when(known, F.col("kind")).otherwise(F.raise_error(F.concat(F.lit("unknown event kind "), F.coalesce("kind", F.lit("null")))))
    event = F.struct("seq", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    last = F.array_max(F.transform("log", lambda e, k: F.when(e.kind != "delta", k).otherwise(0)))
    return log.withColumn("last", last).select(
        "conv_id", "message",
        F.coalesce(F.try_element_at(F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull()), F.lit(-1)),
                   F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("log", F.col("last") + 1, F.size("log")), lambda e: e.text), "").alias("text"))


def rendered(messages: DataFrame) -> DataFrame:
    """(conv_id, message, formatted, loss_start, loss_end): a conversation's text is its rows in order of message.

    The loss mask covers the escaped text of assistant messages, as offsets in code points within the row.
    """
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(ROLE_END))
    body = escaped(F.col("text"))
    start = F.when(F.col("role") == LEARNED_ROLE, F.length(head))
    return messages.select("conv_id", "message", F.concat(head, body, F.lit(CLOSE)).alias("formatted"),
                           start.alias("loss_start"), (start + F.length(body)).alias("loss_end"))


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, message, role, text, learned, size) from rendered rows; learned is the text under the mask."""
    inner = F.expr(f"substring(formatted, {len(OPEN) + 1}, length(formatted) - {len(OPEN) + len(CLOSE)})")
    learned = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    # Escaping leaves no control string inside a role or text, so the only one left ends the role.
    return formatted.select(
        "conv_id", "message", unescaped(F.substring_index(inner, ROLE_END, 1)).alias("role"),
        unescaped(F.substring_index(inner, ROLE_END, -1)).alias("text"),
        F.coalesce(unescaped(learned), F.lit("")).alias("learned"), F.length("formatted").cast("long").alias("size"))


def digests(frames):
    """One row for each conversation of rows sorted by conversation and message; memory holds one batch."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_id, state, some = None, None, False
    for frame in frames:
        done = []
        for conv_id, role, text, learned, size in zip(*(frame[c] for c in ("conv_id", "role", "text", "learned", "size"))):
            if not some or conv_id != open_id:
                if some:
                    done.append((open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                open_id, some, state = conv_id, True, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += size
        yield pd.DataFrame(done, columns=names)
    if some:
        yield pd.DataFrame([(open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], columns=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn count, sizes and digests of each conversation's turns and learned text, read back from rendered rows.

    A digest needs a conversation's turns in order, so one task streams through them; it never holds them all.
    Rows without a conv_id are left out.
    """
    rows = read_back(formatted).where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return rows.select("conv_id", "role", "text", "learned", "size").mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
