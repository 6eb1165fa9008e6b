"""Reconstruct conversations from event logs and format them for training.

An event log has the columns ``conv_id, seq, turn, message_id, kind, role, text``. A message is
keyed by ``conv_id``, ``turn`` and ``message_id``, and its events are applied in ``seq`` order:

* ``create``, ``edit`` and ``regenerate`` overwrite the message text;
* ``delta`` appends a streamed chunk;
* ``delete`` removes the message until a later event overwrites its text.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. The log is shuffled once,
by conversation. Long conversations are split into pages of consecutive turns to limit task and row
size; concatenating the pages gives the full text. If individual messages have been rewritten very
often, run :func:`compact_log` first.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from cellframe.llm.columns import null_to_empty
from cellframe.operators.skew import find_skewed_keys

MESSAGE_KEY = ("conv_id", "turn", "message_id")
# Event fields, in the sort precedence used to order a message's history.
EVENT_COLUMNS = ("seq", "kind", "text", "role")
EVENT_KINDS = ("create", "delta", "edit", "regenerate", "delete")
TURNS_PER_PAGE = 256
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Delimiters and their escape sequences. Backslashes are escaped first, so every backslash in the
# output starts an escape sequence and the replacements can be undone in reverse order.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", r"\c"))


def format_conversations(
    events: DataFrame,
    *,
    trained_role: str = "assistant",
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Replay an event log and render it as ``conv_id, page, n_turns, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each
    ``trained_role`` message text in ``formatted``. NULL roles and texts are treated as empty, and
    text is never truncated. See :func:`replay_events` for duplicate and malformed events. Extra
    columns are ignored, and empty input produces empty output.
    """
    return render_messages(replay_events(events, page_turns), trained_role)


def compact_log(events: DataFrame) -> DataFrame:
    """Drop superseded events for skewed message keys without changing the conversations.

    A bounded number of skewed keys is detected by sampling. Each task partially aggregates their
    events to find the latest non-delta event and the latest event with a role. The log is then
    filtered in place, so a very long history is never shuffled to a single task. Extra columns and
    events with an unknown or NULL kind are dropped. Events tied with a latest event are kept.
    """
    valid_events = events.where(col("kind").isin(*EVENT_KINDS)).select(
        *MESSAGE_KEY, *EVENT_COLUMNS
    )
    key_matches = struct(*MESSAGE_KEY) == col("_key")
    skewed_events = valid_events.join(
        broadcast(find_skewed_keys(valid_events, MESSAGE_KEY, [*MESSAGE_KEY, "seq"])),
        key_matches,
    )
    latest_seqs = skewed_events.groupBy("_key").agg(
        expr("max(seq) FILTER (WHERE kind != 'delta') AS replaced"),
        expr("max(seq) FILTER (WHERE role IS NOT NULL) AS stated"),
    )
    keep_condition = (
        "replaced IS NULL OR seq >= replaced OR role IS NOT NULL AND seq <=> stated"
    )
    return (
        valid_events.join(broadcast(latest_seqs), key_matches, "left")
        .where(keep_condition)
        .select(valid_events.columns)
    )


def replay_events(events: DataFrame, page_turns: int = TURNS_PER_PAGE) -> DataFrame:
    """Return the final state of each message as ``conv_id, page, turn, message_id, role, text``.

    Events are deduplicated, and those with an unknown or NULL kind are ignored. Ties on ``seq``
    are broken by kind and text, and events with a NULL ``seq`` are applied first. The latest
    non-NULL role is used. NULL is a valid id or turn.

    Each history is sorted, spilling to disk if needed, and scanned newest first. Only events that
    contribute to the final text are collected, so memory scales with that text, not the history.
    """
    paged_events = events.where(col("kind").isin(*EVENT_KINDS)).select(
        *MESSAGE_KEY,
        expr(f"turn div {page_turns:d}").alias("page"),
        struct(*EVENT_COLUMNS).alias("event"),
    )
    message_keys = ["conv_id", "page", "turn", "message_id"]
    event = col("event")
    newest_first = Window.partitionBy(*message_keys).orderBy(event.desc())
    newer_rows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_superseded = count(when(event.kind != "delta", 1)).over(newer_rows) > 0
    is_duplicate = lag(event).over(newest_first).eqNullSafe(event)
    masked_events = paged_events.repartition("conv_id", "page").select(
        *message_keys,
        when(count(event.role).over(newer_rows) == 0, event.role).alias("last_role"),
        when(~is_superseded & ~is_duplicate, event).alias("live"),
    )
    messages = masked_events.groupBy(*message_keys).agg(
        any_value("last_role", True).alias("role"),
        sort_array(collect_list("live")).alias("current"),
    )
    return messages.where("current[0].kind != 'delete'").select(
        *message_keys, "role", array_join("current.text", "").alias("text")
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each page's messages, ordered by ``turn`` and ``message_id`` with NULLs first."""
    page_keys = ["conv_id", "page"]
    label = concat(
        lit(TURN_START), escape(null_to_empty("role"), ROLE_ESCAPES), lit(ROLE_END)
    )
    turns = messages.withColumns(
        {"label": label, "body": escape(null_to_empty("text"))}
    )
    rendered = concat("label", "body", lit(TURN_END))
    page_window = Window.partitionBy(*page_keys).orderBy("turn", "message_id")
    end_offset = F.sum(length(rendered)).over(
        page_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.withColumns({"rendered": rendered, "end": end_offset})

    body_length = length("body")
    body_start = (col("end") - len(TURN_END) - body_length).cast("int")
    span = struct(body_start.alias("start"), body_length.alias("length"))
    sorted_turns = sort_array(collect_list(struct("end", "rendered")))
    loss_spans = sort_array(collect_list(when(col("role") == trained_role, span)))
    return turns_with_offsets.groupBy(*page_keys).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns.rendered, "").alias("formatted"),
        loss_spans.alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of unescaped ``role, text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        role = unescape(parts[0], ROLE_ESCAPES)
        text = unescape(parts[1])
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Concatenate and unescape all text covered by the loss mask."""
    texts = transform(
        spans, lambda span: substr(formatted, span.start + 1, span.length)
    )
    return unescape(array_join(texts, ""))


def escape(text: Column, escapes: tuple = TEXT_ESCAPES) -> Column:
    """Escape delimiters so that message content cannot open or close a turn."""
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), escapes, text)


def unescape(text: Column, escapes: tuple = TEXT_ESCAPES) -> Column:
    """Undo :func:`escape`."""
    return escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
