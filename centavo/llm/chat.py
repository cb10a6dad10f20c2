"""Rebuild training transcripts from chat event logs using only built-in Spark functions.

An event log has the columns `conv_id`, `message_id` (the message's position in its conversation),
`seq` (event order), `kind`, `role` and `text`. The event kinds are:

- `message` and `edit` set a message's text;
- `regenerate` discards the current text and restarts from the event's text;
- `delta` appends to the text;
- `delete` removes the message until a `message`, `edit` or `regenerate` event restores it.

The log is partitioned by conversation. Long conversations are split further into parts of
consecutive messages, so a conversation never has to fit in a single task or row.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.distributed.lookup import Lookup, spread
from centavo.llm.frames import (
    materialize_and_clean_shuffle,
    alias_passthrough_columns,
    text_or_empty,
)

MESSAGE = "message"
EDIT = "edit"
REGENERATE = "regenerate"
DELTA = "delta"
DELETE = "delete"

_EVENT_COLUMNS = ("conv_id", "message_id", "seq", "kind", "role", "text")


@dataclass(frozen=True)
class Template:
    """The control strings that begin a transcript and that open and close each role's turns.

    A role without markers of its own is named between the first two of `other`. Inside a text, the
    first character of a control string is written as a reference such as `&#91;`, and so is an
    ampersand that could be taken for the start of one. Every other character stays as it is.
    """

    begin: str
    turns: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        reserved_chars = set(
            "".join(token[1:] for token in self._controls) + "&#;0123456789"
        )
        if any(token[0] in reserved_chars for token in self._controls):
            raise ValueError(
                "a control string must start with a character that only starts them"
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string, in a form that `unescape` undoes."""
        text = F.regexp_replace(text, "&(?=#[0-9]+;)", _to_char_reference("&"))
        for token in self._controls:
            text = F.replace(
                text, F.lit(token), F.lit(_to_char_reference(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        for character in [*sorted({token[0] for token in self._controls}), "&"]:
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text

    def opening(self, role: Column) -> Column:
        """Return the turn prefix for `role`."""
        default = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        return F.coalesce(
            *(F.when(role == r, tags[0]) for r, tags in self.turns.items()), default
        )

    def closing(self, role: Column) -> Column:
        """Return the turn suffix for `role`."""
        cases = (F.when(role == name, tags[1]) for name, tags in self.turns.items())
        return F.coalesce(*cases, F.lit(self.other[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted transcript into the `role` and `text` of each turn."""
        name_start, name_end, turn_end = map(re.escape, self.other)
        prefixes, suffixes = (
            "|".join(map(re.escape, tags)) for tags in zip(*self.turns.values())
        )
        pattern = f"(?s)(?:({prefixes})|{name_start}(.*?){name_end})(.*?)(?:{suffixes}|{turn_end})"
        groups = (
            F.regexp_extract_all(formatted, F.lit(pattern), group_index).alias(name)
            for group_index, name in enumerate(("opening", "name", "body"), 1)
        )

        def parse_turn(match: Column) -> Column:
            cases = (
                F.when(match["opening"] == tags[0], r) for r, tags in self.turns.items()
            )
            role = F.coalesce(*cases, self.unescape(match["name"]))
            return F.struct(
                role.alias("role"), self.unescape(match["body"]).alias("text")
            )

        return F.transform(F.arrays_zip(*groups), parse_turn)

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span in a transcript's loss mask."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )

    @property
    def _controls(self) -> list[str]:
        tags = (tag for pair in self.turns.values() for tag in pair)
        return sorted({self.begin, *tags, *self.other} - {""})


INSTRUCT = Template(
    begin="<s>",
    turns={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def format_chats(
    events: DataFrame,
    template: Template = INSTRUCT,
    trained_role: str = "assistant",
    part_messages: int = 256,
) -> DataFrame:
    """Return the `formatted` text, `n_turns` and `loss_spans` for each `conv_id` and `part`.

    Concatenating a conversation's parts in order gives the same transcript for any `part_messages`,
    since only the first part has the begin token. Loss spans cover the texts of `trained_role`,
    with a zero-based `start` within the part and a `length`, both in code points. See
    `replay_events` for how duplicate and malformed events are handled.
    """
    role = F.col("role")
    prefix = F.col("opening")
    body = F.col("body")
    preceding_turns = (
        Window.partitionBy("conv_id", "part")
        .orderBy("message_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum(F.length("turn")).over(preceding_turns), F.lit(0))
    span = F.struct(
        (offset + F.length(prefix)).alias("start"), F.length(body).alias("length")
    )
    parts = (
        replay_events(events, part_messages)
        .withColumns(
            {"opening": template.opening(role), "body": template.escape(F.col("text"))}
        )
        .withColumn("turn", F.concat(prefix, body, template.closing(role)))
        .withColumn("span", F.when(role == trained_role, span))
        .groupBy("conv_id", "part")
        .agg(
            _concat_ordered("turn", "message_id").alias("formatted"),
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
    begin = F.when(F.col("part") == F.col("first_part"), template.begin).otherwise("")
    shifted = F.transform(
        "loss_spans", lambda s: s.withField("start", s.start + F.length(begin))
    )
    return (
        _with_first_part(parts, events, part_messages)
        .withColumns({"formatted": F.concat(begin, "formatted"), "loss_spans": shifted})
        .select(*parts.columns)
    )


def replay_events(events: DataFrame, part_messages: int = 256) -> DataFrame:
    """Return each message's final `role` and `text`, keyed by `conv_id`, `part` and `message_id`.

    Events are deduplicated. Ties on `seq` are ordered with deltas last, then by kind, role and
    text. A null ID is treated as a regular key, and a null `message_id` or `seq` sorts first. Null
    text is treated as empty. A message takes the latest non-null role among its events, defaulting
    to an empty string. Events with a null or unknown kind are skipped, and extra columns are
    ignored.
    """
    kind, event_rank = F.col("kind"), F.col("place")
    message_window = Window.partitionBy("conv_id", "part", "message_id")
    tiebreakers = kind == DELTA, "kind", "role", "text"
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "message_id", "seq", *tiebreakers
    )
    latest_reset = F.max(F.when(kind != DELTA, F.struct(event_rank, kind))).over(
        message_window
    )
    latest_role = F.max_by("role", F.when(F.col("role").isNotNull(), event_rank)).over(
        message_window
    )
    return (
        _filter_known_events(events, part_messages)
        .withColumns(
            {
                "place": F.rank().over(part_window),
                "number": F.row_number().over(part_window),
            }
        )
        .filter(event_rank == F.col("number"))
        .withColumns({"restart": latest_reset, "role": latest_role})
        .filter(
            F.col("restart").isNull()
            | (
                (event_rank >= F.col("restart.place"))
                & (F.col("restart.kind") != DELETE)
            )
        )
        .groupBy("conv_id", "part", "message_id", text_or_empty("role").alias("role"))
        .agg(_concat_ordered("text", "place").alias("text"))
    )


def _filter_known_events(events: DataFrame, part_messages: int) -> DataFrame:
    return (
        alias_passthrough_columns(events, *_EVENT_COLUMNS)
        .select(*_EVENT_COLUMNS)
        .filter(F.col("kind").isin(MESSAGE, EDIT, REGENERATE, DELTA, DELETE))
        .withColumn("text", text_or_empty())
        .withColumn("part", F.floor(F.coalesce("message_id", F.lit(0)) / part_messages))
    )


def _with_first_part(
    parts: DataFrame, events: DataFrame, part_messages: int
) -> DataFrame:
    """Add `first_part`, the conversation's earliest part with a non-deleted message.

    This is usually part 0, so a scan that skips the text finds the exceptions and joins only those.
    """
    kind, join_key = F.col("kind"), F.struct(
        "conv_id"
    )  # the struct makes the join null-safe
    latest_reset = F.max(F.when(kind != DELTA, F.struct("seq", kind)))
    nonzero_first_parts = materialize_and_clean_shuffle(
        _filter_known_events(events, part_messages)
        .groupBy("conv_id", "part", "message_id")
        .agg(latest_reset["kind"].alias("kind"))
        .filter(~kind.eqNullSafe(DELETE))
        .groupBy("conv_id")
        .agg(F.min("part").alias("first_part"))
        .filter(F.col("first_part") != 0)
        .select(join_key.alias("conversation"), "first_part")
    )
    first_part_lookup = Lookup.of(nonzero_first_parts, ["conversation"])
    if not first_part_lookup.n_bytes:
        return parts.withColumn("first_part", F.lit(0))
    keyed_parts = parts.withColumn("conversation", join_key)
    salt_factors = None
    if not first_part_lookup.fits_broadcast:
        keyed_events = _filter_known_events(events, part_messages).withColumn(
            "conversation", join_key
        )
        salt_factors = spread(keyed_events, first_part_lookup.keys)
    return first_part_lookup.join(keyed_parts, "left", salt_factors).fillna(
        0, "first_part"
    )


def _concat_ordered(text_col: str, order_col: str) -> Column:
    """Return an aggregate that concatenates a group's `text_col` values sorted by `order_col`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
