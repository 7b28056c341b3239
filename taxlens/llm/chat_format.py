"""Conversations as training text with turn marks and a loss mask.

A turn is rendered as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break. The text of a conversation is first rendered
as it is and parsed again. The parser takes every start and end mark for one,
wherever it stands, as a tokenizer does. If the turns that it recovers differ
from the source, because a text contains marks of its own, its marks are
escaped: each ``<|`` in it gets a backslash in between, and one more if it has
some already, so that the parser can take exactly one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED = "assistant"

_START = r"<\\|im_start\\|>"
_MARK = r"<\\|im_(?:start|end)\\|>"


def _escaped(text: str) -> str:
    return rf"regexp_replace({text}, '<(\\\\*)\\|', '<$1\\\\|')"


def _unescaped(text: str) -> str:
    return rf"regexp_replace({text}, '<\\\\(\\\\*)\\|', '<$1|')"


def _role_in(role: str) -> str:
    """A role on one line: backslashes doubled, line breaks as backslash n."""
    return rf"replace(replace({role}, '\\', '\\\\'), '\n', '\\n')"


def _role_out(role: str) -> str:
    return rf"array_join(transform(split({role}, '\\\\\\\\', -1), p -> replace(p, '\\n', '\n')), '\\')"


def _rendered(turns: str, escape: bool) -> str:
    """One string for each turn."""
    role, text = _role_in("t.role"), "t.text"
    if escape:
        role, text = _escaped(role), _escaped(text)
    return f"transform({turns}, t -> concat('{START}', {role}, '\\n', {text}, '{END}\\n'))"


def parse(formatted: str) -> Column:
    """The turns (role, text) of a formatted conversation, escapes undone."""
    role = _role_out(_unescaped("regexp_extract(t, '^([^\\n]*)\\n', 1)"))
    text = _unescaped("regexp_replace(t, '^[^\\n]*\\n', '')")
    pieces = f"split({formatted}, '{_MARK}', -1)"
    # What stands between marks is in turn outside and inside of a turn; the last piece is not closed by a mark.
    inside = f"filter(slice({pieces}, 1, size({pieces}) - 1), (t, i) -> i % 2 = 1)"
    return F.expr(f"transform({inside}, t -> struct({role} AS role, {text} AS text))")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, and loss, the (start, length) of each learned text in it.

    `turns` has conv_id, turn, role and text. Turns are ordered by number,
    then role and text; a NULL number comes first. NULL texts and roles count
    as empty. Rows without conv_id form one conversation. Lengths and starts
    count code points, from 0.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    plain = (source.withColumn("parts", F.expr(_rendered("turns", escape=False)))
             .withColumn("read", parse("array_join(parts, '')")))
    same = F.expr("read = transform(turns, t -> struct(t.role AS role, t.text AS text))")
    sure = plain.withColumn("parts", F.when(same, F.col("parts")).otherwise(F.expr(_rendered("turns", escape=True))))
    head = f"{len(START) + 1} + char_length(regexp_extract(t.part, '^{_START}([^\\n]*)\\n', 1))"
    loss = f"""aggregate(arrays_zip(turns, parts AS part), named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (acc, t) -> named_struct('at', acc.at + char_length(t.part), 'spans', IF(t.turns.role = '{LEARNED}',
            array_append(acc.spans, named_struct('start', acc.at + {head}, 'length', char_length(t.part) - ({head}) - {len(END) + 1})), acc.spans)),
        acc -> acc.spans)""".replace("parts AS part", "part")
    return (sure.withColumnRenamed("parts", "part").withColumn("loss", F.expr(loss))
            .select("conv_id", F.array_join("part", "").alias("formatted"), "loss"))


def learned_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the loss mask, escapes undone."""
    return F.expr(f"array_join(transform({loss}, s -> {_unescaped(f'substr({formatted}, s.start + 1, s.length)')}), '')")
