"""Text column expressions: slugs, parentheses, path segments, HTML fragments, keys.

Every function returns a native Column, so the work stays inside whole-stage codegen.
Positions count characters (code points) unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..config import EMPTY_PARAGRAPHS


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_position(c: Column | str, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``c``, 0 when absent."""
    c = _c(c)
    from_end = F.locate(ch, F.reverse(c))
    return F.when(from_end > 0, F.length(c) - from_end + 1).otherwise(F.lit(0))


def strip_parenthetical(c: Column | str) -> Column:
    """Remove the span from the first '(' through the last ')'.

    When there is no ')' at all the span runs from the first '(' to the end; when the last
    ')' comes before the first '(' the text is left as it is.
    """
    c = _c(c)
    first = F.locate("(", c)
    last = last_position(c, ")")
    head = c.substr(F.lit(1), first - 1)
    return (F.when((first > 0) & (last > first), F.concat(head, c.substr(last + 1, F.length(c))))
            .when((first > 0) & (last == 0), head)
            .otherwise(c))


def strip_parenthetical_bytes(c: Column | str) -> Column:
    """The legacy script's parenthesis removal, kept for parity runs.

    It measures the span with the byte length while offsets count characters, removes every
    occurrence of the measured text rather than the one span, and removes nothing when the
    name has no '(' or the span length is not positive.
    """
    c = _c(c)
    first = F.locate("(", c)
    span = F.octet_length(c) - F.locate(")", F.reverse(c)) - first + 2
    piece = c.substr(first, span)
    return F.when((first > 0) & (span > 0) & (F.length(piece) > 0),
                  F.replace(c, piece, F.lit(""))).otherwise(c)


def slug_words(c: Column | str) -> Column:
    """',' becomes ' and', '&' becomes 'and', then each space becomes '_'."""
    c = _c(c)
    c = F.replace(c, F.lit(","), F.lit(" and"))
    c = F.replace(c, F.lit("&"), F.lit("and"))
    return F.replace(c, F.lit(" "), F.lit("_"))


def slugify(c: Column | str, strip_parens: bool = True, trim: bool = True) -> Column:
    """URL slug of a term name: lower-case, parentheses removed, trimmed, words joined.

    NULL names give ''. ``trim`` removes spaces (U+0020) only; tabs and other white space
    stay, as do accents.
    """
    s = F.lower(F.coalesce(_c(c), F.lit("")))
    if strip_parens:
        s = strip_parenthetical(s)
    if trim:
        s = F.trim(s)
    return slug_words(s)


def slugify_as_written(c: Column | str, strip_parens: bool) -> Column:
    """Slugs as the legacy script builds them: byte-measured parentheses and no trimming."""
    s = F.lower(F.coalesce(_c(c), F.lit("")))
    if strip_parens:
        s = strip_parenthetical_bytes(s)
    return slug_words(s)


def strip_fixed_prefix(c: Column | str, width: int = 10) -> Column:
    """Drop the first ``width + 1`` characters when character ``width + 1`` is '/'.

    Suits a 'yyyy/mm/dd/' prefix on a public path.
    """
    c = _c(c)
    return F.when(c.substr(width + 1, 1) == "/", c.substr(F.lit(width + 2), F.length(c))
                  ).otherwise(c)


def path_basename(c: Column | str, blank_if_flat: bool = False) -> Column:
    """Text after the last '/'; with no '/' the whole text, or '' when ``blank_if_flat``."""
    c = _c(c)
    tail = F.substring_index(c, "/", -1)
    if blank_if_flat:
        return F.when(F.instr(c, "/") > 0, tail).otherwise(F.when(c.isNotNull(), F.lit("")))
    return tail


def strip_fragments(c: Column | str, fragments: tuple[str, ...] = EMPTY_PARAGRAPHS) -> Column:
    """Remove each literal fragment in turn: case-sensitive, one left-to-right pass each."""
    c = _c(c)
    for frag in fragments:
        c = F.replace(c, F.lit(frag), F.lit(""))
    return c


def plain_text(c: Column | str) -> Column:
    """Text without markup: each tag, then each character entity, becomes a space."""
    untagged = F.regexp_replace(_c(c), "<[^>]*>", " ")
    return F.regexp_replace(untagged, "&[A-Za-z0-9#]+;", " ")


def words_of(c: Column | str) -> Column:
    """Lower-cased words: runs of letters, marks and decimal digits of any script.

    A run of marks alone is no word. Accents count.
    """
    runs = F.regexp_extract_all(F.lower(_c(c)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.filter(runs, lambda w: w.rlike(r"[\p{L}\p{Nd}]"))


def count_occurrences(c: Column | str, fragment: str, ignore_case: bool = False) -> Column:
    """Non-overlapping occurrences of a literal fragment, found left to right."""
    c = _c(c)
    frag = F.lit(fragment.lower() if ignore_case else fragment)
    text = F.lower(c) if ignore_case else c
    removed = F.length(text) - F.length(F.replace(text, frag, F.lit("")))
    return (removed / len(fragment)).cast("bigint")


def match_key(c: Column | str) -> Column:
    """Key for matching names across tables: lower-cased, trailing spaces removed."""
    return F.rtrim(F.lower(_c(c)))


def title_key(c: Column | str) -> Column:
    """Lower-cased title with white space runs (tabs and no-break spaces too) collapsed."""
    collapsed = F.regexp_replace(F.lower(_c(c)), r"[\s\u00A0\u2007\u202F]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def flag_label(c: Column | str, on: int = 1, yes: str = "publish", no: str = "private") -> Column:
    """``yes`` when the flag equals ``on``; anything else, NULL included, gives ``no``."""
    return F.when(_c(c) == on, F.lit(yes)).otherwise(F.lit(no))
