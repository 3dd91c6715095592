"""Chat turns as one training text per conversation, with the parts to learn from marked.

Turns are gathered into one array per conversation, sorted, cut into runs of one role, and
joined by Spark's array functions. A text is written between control strings:

    <|im_start|>ROLE<|im_sep|>TEXT<|im_more|>TEXT<|im_end|>

``<|im_more|>`` stands between texts of neighbouring turns that share a role. A control string
that occurs in a role or text gets a backslash after its first character, and one more if it
has some already, so that reading the text back restores every turn exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

# Control strings of other chat formats, which must not reach a tokenizer from inside a text.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings round turns, others to escape, and the roles to learn from."""

    start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    more: str = "<|im_more|>"
    end: str = "<|im_end|>"
    foreign: tuple[str, ...] = FOREIGN
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        own = (self.start, self.role_end, self.more, self.end)
        heads = {c[0] for c in own}
        if len(set(own)) < 4 or any(h in c[1:] for h in heads for c in own):
            raise ValueError("control strings must differ, and none may begin inside another")

    def _pattern(self, slashes: str) -> str:
        """Matches a control string with backslashes after its first character."""
        rest: dict[str, list[str]] = {}
        for c in (self.start, self.role_end, self.more, self.end, *self.foreign):
            rest.setdefault(c[0], []).append(re.escape(c[1:]))
        return "|".join(f"(?<={re.escape(head)}){slashes}(?=\\\\*(?:{'|'.join(tails)}))"
                        for head, tails in sorted(rest.items()))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\"), "")


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, learn).

    The segments joined are the formatted text (``formatted_text``); a model learns from those
    with ``learn`` set, which hold the texts of the learned roles and nothing else. ``turns``
    has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn`` (null first), then role and text, and repeated rows are turns of their
    own. Null roles and texts count as empty. A turn without a conversation id is a
    conversation of its own. An empty table gives no rows. A conversation must fit in one row.
    """
    t = template or ChatTemplate()
    own = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rows = turns.select(
        "conv_id", own.alias("alone"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")).alias("item"))
    sorted_turns = (rows.groupBy("conv_id", "alone")
                    .agg(F.sort_array(F.collect_list("item")).alias("items")))

    items, last = F.col("items"), F.size("items") - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (
        F.get(items, i).role != F.get(items, i - 1).role))
    runs = sorted_turns.select("conv_id", "items", starts.alias("starts")).select(
        "conv_id", F.transform("starts", lambda a, n: F.slice(
            items, a + 1, F.coalesce(F.get("starts", n + 1), F.size(items)) - a)).alias("runs"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def merged(run: Column) -> Column:
        role = F.get(run, F.lit(0)).role
        head = F.concat(F.lit(t.start), t.escape(role), F.lit(t.role_end))
        texts = F.transform(run, lambda item, n: F.array(
            segment(F.when(n == 0, head).otherwise(F.lit(t.more)), F.lit(False)),
            segment(t.escape(item.text), role.isin(*t.learned))))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(t.end), F.lit(False))))

    return runs.select("conv_id", F.flatten(F.transform("runs", merged)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted text, as they were before formatting."""
    t = template or ChatTemplate()

    def after(part: Column, mark: str) -> Column:
        return F.substr(part, F.locate(mark, part) + F.lit(len(mark)))

    def turns(run: Column) -> Column:
        role = F.substring_index(after(run, t.start), t.role_end, 1)
        return F.transform(F.split(after(run, t.role_end), re.escape(t.more), -1), lambda text:
                           F.struct(t.unescape(role).alias("role"), t.unescape(text).alias("text")))

    runs = F.split(text, re.escape(t.end), -1)
    return F.flatten(F.transform(F.slice(runs, 1, F.size(runs) - 1), turns))


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text that a model learns from, unescaped, with nothing between the parts."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learn),
                                    lambda s: t.unescape(s.text)), "")
