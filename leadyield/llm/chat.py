"""Prefix-target expansion of conversations, using only built-in Spark functions.

Each assistant turn becomes a separate example: all preceding turns as context, followed by the
reply. The loss mask covers only the reply.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    isnull,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from leadyield.operators.rows import union_all
from leadyield.session import shuffle_partitions

ASSISTANT = "assistant"

# Conversations with more examples than this are repartitioned in chunks of this size.
_EXAMPLES_PER_CHUNK = 32


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, role, ``separator``, text, ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of every control string. Escaping is reversible and prevents text from injecting a turn.

    Attributes:
        reserved: Additional control strings that tokenizers treat as special tokens.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more and no backslash"
            )
        suffixes = [marker[i:] for marker in markers for i in range(len(marker))]
        for marker in markers:
            if (
                sum(
                    marker.startswith(suffix) or suffix.startswith(marker)
                    for suffix in suffixes
                )
                > 1
            ):
                raise ValueError(f"the marker {marker} overlaps itself or another")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        control_pattern = "|".join(
            map(re.escape, (self.start, self.separator, self.end, *self.reserved))
        )
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn."""
        start, separator, end = map(lit, (self.start, self.separator, self.end))
        return concat(start, self.escape(role), separator, self.escape(text), end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(segment: Column) -> Column:
            role = substr(
                substring_index(segment, self.separator, 1), lit(len(self.start) + 1)
            )
            text = substring_index(segment, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = True,
) -> DataFrame:
    """Build an example per assistant row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, the example's ``n_turns``, its formatted ``text``, and the loss mask as the
    range [``loss_start``, ``loss_end``) in zero-based code points. An example is ``complete`` if it
    contains every turn. With ``keep_unanswered``, a conversation that does not end in a reply also
    emits its full text with an empty mask and ``trainable`` false, so that no turn is lost.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples.

    Turns are shuffled once. A conversation must fit in a row, since its last example contains all
    of it, but a long conversation's examples are spread across tasks and flagged ``dealt_out``.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    grouped = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def get_example_size(turn: Column, index: Column) -> Column:
        is_last = lit(keep_unanswered) & (index + 1 == size("turns"))
        return when((turn["role"] == ASSISTANT) | is_last, index + 1)

    conversations = grouped.select(
        "conv_id",
        col("turns.role").alias("roles"),
        transform("turns", lambda t: template.render(t["role"], t["text"])).alias(
            "rendered"
        ),
        array_compact(transform("turns", get_example_size)).alias("sizes"),
    )
    examples = _repartition_long_conversations(conversations).withColumn(
        "n_turns", explode("sizes")
    )
    last_turn = element_at("rendered", col("n_turns"))
    examples = examples.select(
        "conv_id",
        col("n_turns").cast("long"),
        array_join(F.slice("rendered", 1, col("n_turns")), "").alias("text"),
        (element_at("roles", col("n_turns")) == ASSISTANT).alias("trainable"),
        (col("n_turns") == size("roles")).alias("complete"),
        "dealt_out",
        F.length(substring_index(last_turn, template.separator, -1)).alias("tail"),
    )
    length = F.length("text").cast("long")
    suffix_length = when(col("trainable"), col("tail")).otherwise(len(template.end))
    loss_mask = {
        "loss_start": length - suffix_length,
        "loss_end": length - len(template.end),
    }
    return examples.withColumns(loss_mask).drop("tail")


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples to verify that formatting is lossless.

    Returns ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline per turn) from
    the complete example; ``loss_chars`` and ``loss_sha256`` of all text under the loss mask,
    unescaped and in order; and the totals ``formatted_chars`` and ``n_examples``.
    """
    # Examples that were not repartitioned are still co-located, so they need no second shuffle.
    subsets = (
        examples.where(col("dealt_out") == repartitioned)
        for repartitioned in (False, True)
    )
    return union_all(_reconstruct_conversations(subset, template) for subset in subsets)


def _reconstruct_conversations(
    examples: DataFrame, template: ChatTemplate
) -> DataFrame:
    target_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parsed = examples.select(
        "conv_id",
        F.length("text").alias("chars"),
        "n_turns",
        when(col("complete"), template.parse(col("text"))).alias("turns"),
        template.unescape(target_text).alias("target"),
    )
    example_summary = struct(
        "n_turns",
        array_size("turns").cast("long").alias("turns_read"),
        sha2(array_join(lines, ""), 256).alias("digest"),
        "target",
    )
    grouped = parsed.groupBy("conv_id").agg(
        sort_array(collect_list(example_summary)).alias("readings"),
        F.sum("chars").alias("formatted_chars"),
    )
    longest = element_at("readings", -1)
    loss_text = array_join("readings.target", "")
    return grouped.select(
        "conv_id",
        longest["turns_read"].alias("n_turns"),
        longest["digest"].alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("readings").cast("long").alias("n_examples"),
    )


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split the example ``sizes`` of long conversations into chunks and shuffle only those."""
    is_long = size("sizes") > _EXAMPLES_PER_CHUNK
    chunk_starts = sequence(lit(1), size("sizes"), lit(_EXAMPLES_PER_CHUNK))
    chunks = (
        conversations.where(is_long)
        .withColumn("first", explode(chunk_starts))
        .withColumn("sizes", F.slice("sizes", col("first"), _EXAMPLES_PER_CHUNK))
        .withColumn("rendered", F.slice("rendered", 1, array_max("sizes")))
        .repartition(shuffle_partitions(conversations.sparkSession), "conv_id", "first")
        .withColumn("dealt_out", lit(True))
    )
    short_conversations = conversations.where(~is_long).withColumn(
        "dealt_out", lit(False)
    )
    return short_conversations.unionByName(chunks.drop("first"))
