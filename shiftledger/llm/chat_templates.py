"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORDS_PER_PART = 256
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role` + role + `before_text` + text + `after_text`.

    These control tokens and the `reserved` ones are escaped in roles and text by replacing their
    first character with a numeric character reference, so `</s>` becomes `&#60;/s>`. The `&` in
    `&#` is escaped the same way, which makes escaping reversible and leaves ordinary text unchanged.
    """

    before_role: str = "[INST]"
    before_text: str = "[/INST]"
    after_text: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")

    def __post_init__(self):
        forbidden_first_chars = set("&#;0123456789").union(
            *(token[1:] for token in self.controls)
        )
        if any(
            not token or token[0] in forbidden_first_chars for token in self.controls
        ):
            raise ValueError(
                "a control string must open with a character that none holds inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def escape(self, text: Column) -> Column:
        for token in ("&#", *self.controls):
            text = F.replace(
                text, F.lit(token), F.lit(f"&#{ord(token[0])};{token[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in (*sorted({token[0] for token in self.controls}), "&"):
            text = F.replace(text, F.lit(f"&#{ord(first_char)};"), F.lit(first_char))
        return text

    def turns_of(self, formatted: Column) -> Column:
        """Parse formatted text back into turns (role, text)."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = F.substr(rendered_turn, F.lit(len(self.before_role) + 1))
            role, text = (
                F.substring_index(body, self.before_text, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        rendered_turns = F.split(formatted, re.escape(self.after_text))
        return F.transform(F.array_remove(rendered_turns, ""), parse_turn)

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract the unescaped text covered by each span of the loss mask."""
        return F.transform(
            loss_mask,
            lambda span: self.unescape(
                F.substr(formatted, span.start + 1, span.end - span.start)
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Render the records' `turns`, grouped by `conv_id` and ordered by `turn` number.

    Returns `conv_id`, `part`, the `formatted` text, and a `loss_mask` with the code point span of
    each assistant text. Each part covers `records_per_part` consecutive turn numbers, so a very
    long conversation is split across tasks; concatenate its parts in order to get the full text.
    `is_whole` is true if the part is the only one for a non-null `conv_id`.

    Ties are broken by `turns`, and duplicate records are all rendered. Records with a null `turn`
    sort last, those with a null `conv_id` form one conversation, and those without turns produce
    no text.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    part = F.call_function("div", turn_number, F.lit(records_per_part))

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(value, F.lit("")))
            for value in (turn.role, turn.text)
        )
        header = F.concat(
            F.lit(template.before_role), role, F.lit(template.before_text)
        )
        return F.struct(header.alias("head"), text.alias("text"))

    keyed_df = records_df.select(
        "conv_id", part.alias("part"), turn_number.alias("number"), "turns"
    )
    part_window = Window.partitionBy("conv_id", "part")
    numbered_df = keyed_df.withColumn(
        "record", F.row_number().over(part_window.orderBy("number", "turns"))
    )
    exploded_turns = F.posexplode(F.transform("turns", render_turn)).alias("no", "turn")
    turns_df = numbered_df.select("conv_id", "part", "record", exploded_turns)

    rendered_turn = F.concat("turn.head", "turn.text", F.lit(template.after_text))
    end_offset = F.sum(F.length(rendered_turn)).over(
        part_window.orderBy("record", "no")
    ) - len(template.after_text)
    span = F.struct((F.col("end") - F.length("turn.text")).alias("start"), "end")
    is_trained_role = (
        F.col("turn.head") == template.before_role + TRAINED_ROLE + template.before_text
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered_turn.alias("whole")))
    )
    is_single_part = F.count("*").over(Window.partitionBy("conv_id")) == 1
    part_flags_df = (
        keyed_df.select("conv_id", "part")
        .distinct()
        .withColumn("is_whole", is_single_part)
    )
    return (
        turns_df.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["whole"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias(
                "loss_mask"
            ),
        )
        .join(part_flags_df, ["conv_id", "part"], "left")
        .fillna({"is_whole": False})
    )
