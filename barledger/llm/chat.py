"""Rebuild conversations from event logs and render them for training, with built-in functions only.

In the event log, ``conv_id``, ``turn`` and ``message_id`` identify a message and its position,
and ``seq``, ``kind``, ``role`` and ``text`` describe each event and its order. The event kinds are:

``message``     sets the role and the text
``delta``       appends streamed text
``edit``        replaces the text without affecting the rest of the conversation
``regenerate``  restarts the text and discards later turns that started before this event
``delete``      removes the message

Conversations are split into *parts* of consecutive turns, so a very long one is spread across
tasks. The log is shuffled once, by part, and both replay and rendering reuse that partitioning.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    nvl,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from barledger.functions.frames import sql, stack
from barledger.functions.windows import preceding_frame, unbounded_frame

EVENT_KINDS = ["message", "delta", "edit", "regenerate", "delete"]

PART_KEY = ["conv_id", "part"]

LAST_PART = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Markers inside a role or text are escaped by inserting a backslash after the ``<``, even if
    they are already escaped. Escaping is always reversible and leaves all other text unchanged.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = {self.opening, self.separator, self.closing}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError("markers must differ, and have the form <name>")

    @property
    def _marker_tail(self) -> str:
        suffixes = (
            re.escape(marker[1:])
            for marker in (self.opening, self.separator, self.closing)
        )
        return rf"(?=\\*+(?:{'|'.join(suffixes)}))"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"<{self._marker_tail}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._marker_tail}", "<")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            fields = split(
                body, f"{re.escape(self.opening)}|{re.escape(self.separator)}"
            )
            role = self.unescape(fields[1])
            text = self.unescape(fields[2])
            return struct(role.alias("role"), text.alias("text"))

        bodies = split(rendered, re.escape(self.closing) + "\n")
        return transform(array_remove(bodies, ""), parse_turn)


def replay_events(events: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """Replay a log into its final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    ``is_whole`` is true when the part is the only one in its conversation.

    Events are applied in ``seq`` order, nulls first. On ties, deltas are applied last, and any
    remaining ties are broken by kind and text. Duplicate events are applied once, and events with a
    null or unknown kind are ignored. Null text and missing roles become empty strings. Null ids are
    treated as ordinary ids. Messages with a null turn sort last and never discard other turns.
    Extra columns are ignored, and an empty log produces no messages.
    """
    part = nvl(expr(f"turn DIV {turns_per_part}"), lit(LAST_PART))
    events = events.select(
        "conv_id", "turn", "message_id", "seq", "kind", "role", "text"
    )
    events = events.filter(col("kind").isin(EVENT_KINDS)).withColumn("part", part)
    partitioned = stack(events, _build_part_markers(events)).repartition(*PART_KEY)

    event_struct = (
        "struct(seq, kind = 'delta' AS is_delta, kind, string(text) AS text, role)"
    )
    message_logs = partitioned.groupBy(
        *PART_KEY, "turn", "message_id", "is_inherited"
    ).agg(
        *sql(
            f"sort_array(collect_set({event_struct})) AS log",
            "max(seq) FILTER (WHERE kind = 'regenerate' AND turn IS NOT NULL) AS regenerated",
            "nvl(max(seq) FILTER (WHERE kind IN ('message', 'regenerate')), min(seq)) AS begun",
        )
    )
    turn_window = Window.partitionBy(PART_KEY).orderBy(asc_nulls_last("turn"))
    cutoff_seq = F.max("regenerated").over(
        turn_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    last_reset_index = (
        "array_max(transform(log, (event, at) -> if(event.is_delta, 0, at)))"
    )
    replayed = message_logs.withColumns(
        {
            "rewound": cutoff_seq,
            "is_whole": count("is_inherited").over(unbounded_frame(turn_window)) == 0,
            "live": expr(f"slice(log, {last_reset_index} + 1, size(log))"),
        }
    )
    current = replayed.filter(
        "is_inherited IS NULL AND (rewound IS NULL OR begun >= rewound)"
    )
    return current.filter("live[0].kind != 'delete'").selectExpr(
        *PART_KEY,
        "turn",
        "nvl(string(try_element_at(array_compact(log.role), -1)), '') AS role",
        "array_join(live.text, '') AS text",
        "is_whole",
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render one row per ``replay_events`` part: ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Concatenating the parts in order gives the full conversation; most have a single part, flagged
    ``is_whole``. Each loss span holds the zero-based ``start`` and the ``length``, in code points,
    of a trained role's text. Messages that share a turn are all rendered, ordered by role and text.
    """
    opening = lit(template.opening)
    separator = lit(template.separator)
    turns = messages.withColumns(
        {
            "head": concat(opening, template.escape(col("role")), separator),
            "body": template.escape(col("text")),
        }
    )
    rendered = concat("head", "body", lit(f"{template.closing}\n"))
    turn_window = Window.partitionBy(PART_KEY).orderBy(
        asc_nulls_last("turn"), "role", "body"
    )
    start = nvl(
        F.sum(length(rendered)).over(preceding_frame(turn_window)), lit(0)
    ) + length("head")
    span = struct("start", length("body").cast("long").alias("length"))
    is_trained = col("role").isin(list(template.trained_roles))
    texts = sort_array(collect_list(struct("start", rendered.alias("text"))))["text"]
    spans = sort_array(collect_list(when(is_trained, span)))
    parts = turns.withColumn("start", start).groupBy(*PART_KEY, "is_whole")
    return parts.agg(array_join(texts, "").alias("text"), spans.alias("loss_spans"))


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 128,
) -> DataFrame:
    """Replay an event log and render the resulting messages."""
    return render_messages(replay_events(events, turns_per_part), template)


def compute_chat_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit rendered parts by parsing them and hashing each conversation's turns and loss text.

    Parts flagged ``is_whole`` are hashed map-side, so their text is not shuffled. SHA-256 digests
    cannot be merged, so this is the only step that collects a multi-part conversation into one row.
    """

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(substring("text", span["start"] + 1, span["length"]))

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    def aggregate_digest(field: str) -> Column:
        concatenated = (
            f"array_join(sort_array(collect_list((part, {field}))).{field}, '')"
        )
        return expr(f"if(is_whole, {concatenated}, sha2({concatenated}, 256))")

    parsed = parts.withColumn("turns", template.parse(col("text")))
    extracted = parsed.withColumns(
        {
            "lines": array_join(transform("turns", serialize_turn), ""),
            "loss": array_join(transform("loss_spans", extract_loss_text), ""),
        }
    )
    part_stats = extracted.selectExpr(
        *PART_KEY,
        "is_whole",
        "size(turns) AS n_turns",
        "length(loss) AS loss_chars",
        "length(text) AS formatted_chars",
        *[
            f"if(is_whole, sha2({field}, 256), {field}) AS {field}"
            for field in ("lines", "loss")
        ],
    )
    conversations = part_stats.repartition("conv_id").groupBy("conv_id", "is_whole")
    digests = conversations.agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("lines").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return digests.drop("is_whole")


def _build_part_markers(events: DataFrame) -> DataFrame:
    """Build a marker event for each part of a split conversation, with the last prior regeneration.

    The window runs over just one narrow row per part of a conversation.
    """
    parts = events.groupBy(PART_KEY).agg(
        *sql("max(seq) FILTER (WHERE kind = 'regenerate') AS seq", "min(turn) AS turn")
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    inherited = {
        name: F.max(name).over(preceding_frame(part_window)) for name in ("seq", "turn")
    }
    with_counts = parts.withColumns(
        inherited | {"parts": count("*").over(unbounded_frame(part_window))}
    )
    marker_columns = {"kind": lit("regenerate"), "is_inherited": lit(True)}
    return with_counts.filter("parts > 1").drop("parts").withColumns(marker_columns)
