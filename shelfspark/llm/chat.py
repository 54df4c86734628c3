"""Render conversations as training text with round-trip validation, using only Spark SQL expressions."""

import re
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, stored
from shelfspark.llm.columns import with_column_no_inline, let
from shelfspark.operators.ordering import add_running_totals

TURNS_PER_PART = 1024
# Spark samples sort keys to find range partition boundaries, so sort on a prefix and a hash instead of the full text.
_SORT_PREFIX_CHARS = 80


class EscapeLevel(IntEnum):
    """The escaping applied to a turn. Each level includes the lower levels."""

    NONE = 0
    # The role is percent-encoded, and control strings in the text get a backslash after their first character.
    CONTROL_STRINGS = 1
    # Text that already looks like an escaped control string gets an additional backslash.
    LOOK_ALIKES = 2


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with grammar ``(start role "\\n" text end "\\n")*``; no role or text contains a control string.

    The control strings are ``start``, ``end`` and those in ``reserved``. The loss mask covers ``trained_roles``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if self.start == self.end or not all(
            re.fullmatch(r"[^\\\n]{2,}", text) for text in self._controls
        ):
            raise ValueError(
                "control strings must differ and have two or more characters, none a backslash or newline"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    def _pattern(self, fmt: str) -> str:
        return "|".join(
            fmt.format(head=re.escape(text[0]), tail=re.escape(text[1:]))
            for text in self._controls
        )

    def unescape(self, text: Column) -> Column:
        """Restore a turn's original text from its escaped form."""
        return F.regexp_replace(
            text, self._pattern(r"\\(?<={head}\\)(?=\\*+{tail})"), ""
        )

    def render(self, role: Column, text: Column, escape_level: EscapeLevel) -> Column:
        """Render one turn at the given escape level, without checking that it round-trips."""
        if escape_level > EscapeLevel.NONE:
            fmt = (
                r"{head}(?=\\*+{tail})"
                if escape_level == EscapeLevel.LOOK_ALIKES
                else "{head}(?={tail})"
            )
            role = F.url_encode(role)
            text = F.regexp_replace(text, self._pattern(fmt), r"$0\\")
        return F.concat(
            F.lit(self.start), role, F.lit("\n"), text, F.lit(f"{self.end}\n")
        )

    def _parse_turn(self, chunk: Column) -> Column:
        header = F.substring_index(chunk, "\n", 1)
        role = F.try_url_decode(F.substr(header, F.lit(len(self.start) + 1)))
        text = self.unescape(F.substr(chunk, F.length(header) + 2))
        only_start = chunk.startswith(self.start) & (
            F.regexp_count(chunk, F.lit(self._pattern("{head}{tail}"))) == 1
        )
        is_well_formed = only_start & chunk.contains("\n") & role.isNotNull()
        return F.when(is_well_formed, F.struct(role.alias("role"), text.alias("text")))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped ``role, text`` structs, or null if it is malformed."""

        def parse_chunks(chunks: Column) -> Column:
            parsed = F.transform(
                F.slice(chunks, 1, F.array_size(chunks) - 1), self._parse_turn
            )
            is_terminated = F.element_at(chunks, -1) == ""
            return let(
                parsed,
                lambda turns: F.when(
                    is_terminated & F.forall(turns, F.isnotnull), turns
                ),
            )

        return let(F.split(formatted, re.escape(self.end) + r"\n"), parse_chunks)

    def render_faithfully(self, role: Column, text: Column) -> Column:
        """Render a turn at the lowest escape level that round-trips, returning a ``rendered, escaping`` struct."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def try_render(escape_level: EscapeLevel) -> Column:
            level = F.lit(int(escape_level)).alias("escaping")
            return let(
                self.render(role, text, escape_level),
                lambda rendered: F.when(
                    self.parse(rendered) == expected,
                    F.struct(rendered.alias("rendered"), level),
                ),
            )

        return F.coalesce(
            *map(try_render, EscapeLevel),
            F.raise_error("the template's control strings can't be escaped"),
        )


def _turn_sort_keys() -> list[Column]:
    return [
        F.asc_nulls_last("turn"),
        F.left("rendered", F.lit(_SORT_PREFIX_CHARS)),
        F.col("digest"),
    ]


def _assign_parts(
    rendered: DataFrame, turns: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add a ``part`` column to the rendered turns. Only multi-part conversations go through a distributed ranking."""
    # Wrap the ID in a struct to make the join key null-safe.
    join_key = F.struct("conv_id").alias("conversation")
    long_ids = broadcast_if_small(
        turns.groupBy(join_key)
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    first_part = F.lit(0).cast("bigint")
    if long_ids.isEmpty():
        return rendered.withColumn("part", first_part)

    keyed = rendered.select("*", join_key)
    # Unique row IDs let even duplicate rows be spread across tasks. Materializing keeps the IDs stable.
    row_id = F.monotonically_increasing_id()
    numbered = stored(
        join_skewed_lookup(keyed, long_ids, "conversation", "left_semi").withColumn(
            "serial", row_id
        )
    )
    ranked = add_running_totals(
        numbered, ["conversation"], [*_turn_sort_keys(), "serial"], {"rank": F.lit(1)}
    )
    multi_part = ranked.select(
        *rendered.columns, F.expr(f"(rank - 1) DIV {turns_per_part:d} AS part")
    )
    single_part = join_skewed_lookup(
        keyed, long_ids, "conversation", "left_anti"
    ).select(*rendered.columns, first_part.alias("part"))
    return single_part.unionByName(multi_part)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as training examples.

    Returns ``conv_id, part, formatted, loss_mask, n_turns, escaped_turns, round_trips``. A conversation of up to
    ``turns_per_part`` turns produces one row and is shuffled once. Longer ones are split into parts, built in separate
    tasks, that concatenate in ``part`` order to the full text. ``loss_mask`` holds the ``start`` and exclusive ``end``
    of each text to train on, as 0-based code point offsets. ``round_trips`` indicates whether parsing the assembled
    text reproduces the source turns.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by rendered text prefix
    and then by hash. Duplicate rows are not deduplicated. Rows with a null ``conv_id`` form one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rendered = with_column_no_inline(
        df, "result", template.render_faithfully(F.col("role"), F.col("text"))
    ).select(
        "conv_id",
        "turn",
        "result.*",
        F.col("role").isin(*template.trained_roles).alias("trained"),
        F.xxhash64("role", "text").alias("digest"),
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_turn_sort_keys())
    end_offset = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    text_span = F.struct(
        (end_offset - F.length("rendered") + F.instr("rendered", "\n")).alias("start"),
        (end_offset - len(template.end) - 1).alias("end"),
    )
    turn_struct = F.struct("span", "rendered", "trained", "digest")
    parts = (
        _assign_parts(rendered, turns, turns_per_part)
        .withColumn("span", text_span)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.count("*").alias("n_turns"),
            F.count_if(F.col("escaping") > 0).alias("escaped_turns"),
        )
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    parsed_hashes = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return parts.select(
        "conv_id",
        "part",
        "formatted",
        F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_mask"),
        "n_turns",
        "escaped_turns",
        parsed_hashes.eqNullSafe(F.col("turns.digest")).alias("round_trips"),
    )


def extract_loss_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_mask, extract_span), "")
