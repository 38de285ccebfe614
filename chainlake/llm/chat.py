"""Chat formatting: one training example per participant, seen from that participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import bind

START, END = "<|im_start|>", "<|im_end|>\n"


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render every conversation once for each of its speakers.

    The chosen speaker's turns are the assistant's, and the others are users named for their role.
    System turns stay as they are and give no example of their own. Text is cut into segments, a
    header and a body per turn; ``trained`` marks the bodies that the chosen speaker wrote.

    Turns are in order of ``turn_col`` (null last, then role and text), and a turn that is loaded
    twice counts once. A null role speaks as ``unknown``; a null text is an empty turn. Control marks
    inside a text get a backslash after their first character, so no text can end its own turn.
    Returns ``conv_id, speaker, text, segment_chars, trained, n_turns``; the texts of the segments
    have ``segment_chars`` code points each, one after the other. One conversation must fit in a row.
    """
    role = F.coalesce(F.col(role_col), F.lit("unknown"))
    body = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1")
    turn = F.struct(F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"), role.alias("role"), body.alias("body"))
    whole = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: r != "system")))
    each = whole.withColumn("speaker", F.explode(speakers))

    def segments(t: Column) -> Column:
        own = t["role"] == F.col("speaker")
        name = F.when(own, "assistant").when(t["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), t["role"]))
        header = F.struct(F.concat(F.lit(START), name, F.lit("\n")).alias("text"), F.lit(False).alias("trained"))
        return F.array(header, F.struct(F.concat(t["body"], F.lit(END)).alias("text"), own.alias("trained")))

    rendered = bind(
        F.flatten(F.transform("turns", segments)),
        lambda s: F.struct(
            F.array_join(s["text"], "").alias("text"),
            F.transform(s, lambda x: F.char_length(x["text"])).alias("segment_chars"),
            s["trained"].alias("trained"),
        ),
    )
    return each.select("conv_id", "speaker", rendered.alias("r"), F.size("turns").alias("n_turns")).select(
        F.col("conv_id").alias(conv_col), "speaker", "r.text", "r.segment_chars", "r.trained", "n_turns"
    )
