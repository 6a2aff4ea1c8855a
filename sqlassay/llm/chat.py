"""Format conversations for training, with a loss mask over assistant messages, and parse them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.expressions import ColumnOrName, as_column, let
from sqlassay.llm.documents import text_or_empty
from sqlassay.llm.reply_trees import select_best_paths_by_tree


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Within a role or text, these three delimiters and the ``reserved`` strings are escaped by inserting a backslash
    after their first character. Occurrences that already have backslashes there get one more, which makes escaping
    reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        control_tokens = self._controls()
        require(
            all(len(token) > 1 and "\\" not in token for token in control_tokens),
            "Unfit control string.",
        )
        suffix_chars = "".join(token[1:] for token in control_tokens)
        has_prefix_conflict = sum(
            token.startswith(other)
            for token in control_tokens
            for other in control_tokens
        ) > len(control_tokens)
        require(
            not has_prefix_conflict
            and all(token[0] not in suffix_chars for token in control_tokens),
            "Control strings overlap.",
        )

    def escape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(
            text_or_empty(text), self._first_character(r"\\*"), r"$0\\"
        )

    def unescape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(
            as_column(text), "(" + self._first_character(r"\\+") + r")\\", "$1"
        )

    def turns(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into an array of unescaped ``role`` and ``text`` structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = F.substring_index(formatted_turn, self.text_start, 1)
            text = F.substring_index(
                F.substring_index(formatted_turn, self.text_start, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""),
            parse_turn,
        )

    def trained_texts(self, formatted: ColumnOrName, loss_mask: ColumnOrName) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract_spans(content: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = F.substring(
                    content,
                    span["byte_start"] + 1,
                    span["byte_end"] - span["byte_start"],
                )
                return self.unescape(span_bytes.cast("string"))

            return F.transform(loss_mask, extract_span)

        return let(as_column(formatted).cast("binary"), extract_spans)

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _first_character(self, backslash_pattern: str) -> str:
        return "|".join(
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self._controls()
        )


def format_turns(
    paths: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each row of ``select_best_paths`` as a full turn (``marked``), its escaped ``body`` and a ``trained`` flag.

    This needs no shuffle, so it also works for conversations too long to fit in a single value. Nulls are treated as
    empty strings.
    """
    turn_start, text_start, turn_end = map(
        F.lit, (template.turn_start, template.text_start, template.turn_end)
    )
    return paths.withColumn("body", template.escape("text")).select(
        "conv_id",
        "branch",
        "position",
        F.concat(
            turn_start, template.escape("role"), text_start, "body", turn_end
        ).alias("marked"),
        "body",
        F.col("role").eqNullSafe(template.trained_role).alias("trained"),
    )


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Return ``conv_id``, ``branch``, ``text`` and ``loss_mask`` for each path chosen by ``select_best_paths``.

    The mask has one span per message of the trained role, in code points (``start``, ``end``) and in UTF-8 bytes
    (``byte_start``, ``byte_end``). A null role or text is treated as empty. Each conversation becomes a single value,
    so all turns of a path are aggregated in one task; the other branches of a large tree are not.
    """
    turns = format_turns(select_best_paths_by_tree(messages, branches), template)
    span_offsets = {}
    cumulative_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = (
            F.sum(length_fn("marked")).over(cumulative_window)
            - length_fn(F.lit(template.turn_end))
        ).cast("int")
        span_offsets |= {f"{prefix}start": end - length_fn("body"), f"{prefix}end": end}

    turn = F.struct(
        "position",
        "marked",
        F.when(F.col("trained"), F.struct(*span_offsets)).alias("span"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn))
    conversations = (
        turns.withColumns(span_offsets)
        .groupBy("conv_id", "branch")
        .agg(sorted_turns.alias("turns"))
    )
    text = F.array_join("turns.marked", "")
    mask = F.array_compact("turns.span")
    return conversations.select(
        "conv_id", "branch", text.alias("text"), mask.alias("loss_mask")
    )
