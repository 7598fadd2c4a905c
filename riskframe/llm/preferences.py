"""Preference pairs for training: one shared prompt and two masked completions, by built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.frames import filter_by_keys
from riskframe.sources.scratch import store

_NO_SPANS = "named_struct('offset', 0L, 'spans', CAST(array() AS array<struct<start: bigint, stop: bigint>>))"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text and ``closing``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), self._body(turn))
            ),
            "",
        )

    def loss_mask(self, turns: Column) -> Column:
        """The ranges of code points in ``render(turns)`` to learn from: trained roles' texts and closings."""

        def advance(done: Column, turn: Column) -> Column:
            start = done["offset"] + F.length(self._header(turn))
            stop = start + F.length(self._body(turn))
            longer = F.array_append(
                done["spans"], F.struct(start.alias("start"), stop.alias("stop"))
            )
            spans = F.when(turn["role"].isin(*self.trained_roles), longer).otherwise(
                done["spans"]
            )
            return F.struct(stop.alias("offset"), spans.alias("spans"))

        return F.aggregate(turns, F.expr(_NO_SPANS), advance)["spans"]


def _first_divergent_turn(chosen: str, rejected: str) -> Column:
    """The number of the first turn in which two sorted arrays of messages differ; null if there is none."""

    def if_different(one: Column, other: Column) -> Column:
        return F.when(~one.eqNullSafe(other), F.least(one["turn"], other["turn"]))

    return F.array_min(F.zip_with(chosen, rejected, if_different))


def _find_divergence_across_parts(messages: DataFrame) -> DataFrame:
    """Per ``part`` of a ``pair`` with several: the pair's first turn that is not shared. Moves no text."""
    spans = messages.groupBy("pair").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    of_long_pairs = filter_by_keys(
        messages, F.col("pair"), store(spans.filter("is_long").select("pair")), "semi"
    )
    content = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)).alias(
        "content"
    )
    compared = of_long_pairs.groupBy("pair", "part", "turn", content).agg(
        (F.min("chosen") == F.max("chosen")).alias("one_sided")
    )
    parts = compared.groupBy("pair", "part").agg(
        F.min(F.when(F.col("one_sided"), F.col("turn"))).alias("fork")
    )
    return parts.withColumn("fork", F.min("fork").over(Window.partitionBy("pair")))


def format_preferences(
    turns: DataFrame,
    pair: str = "pair_id",
    chosen: str = "chosen",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair of conversations as a ``prompt`` and a ``chosen`` and a ``rejected`` completion.

    ``turns`` has a row per turn of either conversation; the boolean ``chosen`` tells which. The
    prompt is the longest prefix of turns that agree in number, role and text. ``chosen_mask`` and
    ``rejected_mask`` list the ranges ``[start, stop)`` of each completion that carry loss, and
    ``prompt_turns`` counts the shared turns.

    A pair is one row, with ``part`` 0, unless its turn numbers reach ``turns_per_row``. It then goes
    on in further parts, whose texts concatenate to the whole, so that no task holds all of it.

    Equal conversations have empty completions, and a missing side leaves the prompt empty. A null
    role or text is empty, and a null turn number is -1. Repeated rows count once; different messages
    with one number are ordered by role and text, and shared only if all are. Rows with a null pair
    or side belong to no conversation. Other columns are ignored, and no rows give no rows.
    """
    number = F.coalesce(F.col(turn).cast("bigint"), F.lit(-1))
    messages = turns.select(
        F.col(pair).alias("pair"),
        F.col(chosen).alias("chosen"),
        F.call_function("div", number, F.lit(turns_per_row)).alias("part"),
        number.alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).filter("pair IS NOT NULL AND chosen IS NOT NULL")

    def conversation(side: Column) -> Column:
        return F.sort_array(
            F.collect_set(F.when(side, F.struct("turn", "role", "text")))
        )

    def is_shared(message: Column) -> Column:
        return F.isnull("fork") | (message["turn"] < F.col("fork"))

    sides = messages.groupBy("pair", "part").agg(
        conversation(F.col("chosen")).alias("chosen"),
        conversation(~F.col("chosen")).alias("rejected"),
    )
    forked = sides.join(
        _find_divergence_across_parts(messages), ["pair", "part"], "left"
    )
    cut = forked.withColumn(
        "fork", F.coalesce("fork", _first_divergent_turn("chosen", "rejected"))
    ).select(
        "pair",
        "part",
        F.filter("chosen", is_shared).alias("prompt"),
        *(
            F.filter(side, lambda message: ~is_shared(message)).alias(side)
            for side in ("chosen", "rejected")
        ),
    )
    return cut.select(
        F.col("pair").alias(pair),
        "part",
        F.size("prompt").alias("prompt_turns"),
        *(
            template.render(F.col(name)).alias(name)
            for name in ("prompt", "chosen", "rejected")
        ),
        *(
            template.loss_mask(F.col(side)).alias(f"{side}_mask")
            for side in ("chosen", "rejected")
        ),
    )
