"""Text rules for catalogue titles, genre lists and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space mark, en quad .. hair space (U+2000..U+200A), line
# separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A title that ends in a space and a bracket of digits, spaces and
# hyphens: group 1 is the name, group 2 the bracket's content.
TITLE_YEAR_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)\z"

# Separator of the genre list of a catalogue row.
GENRE_SEPARATOR = r"\|"


def trim_white_space(col: Column) -> Column:
    """Strip Unicode white space (tabs and no-break spaces included) at both ends."""
    return F.trim(col, F.lit(UNICODE_WHITE_SPACE))


def trim_spaces_and_tabs(col: Column) -> Column:
    return F.trim(col, F.lit(" \t"))


def title_bracket(title: Column) -> Column:
    """Content of the trailing year bracket of a trimmed title, NULL without one."""
    return F.when(title.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(title, TITLE_YEAR_PATTERN, 2))


def release_year(title: Column) -> Column:
    """Release year from a trimmed title.

    A bracket content of more than four characters is a range such as
    ``1998-2003`` or ``2005-``: its part before the first hyphen is used.
    The result is the remaining digits as an integer, NULL otherwise.
    """
    c = title_bracket(title)
    head = F.when(F.length(c) > 4, F.substring_index(c, "-", 1)).otherwise(c)
    head = F.trim(head)
    return F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int"))


def genre_tokens(genres: Column) -> Column:
    """The pipe-separated genre list as an array; empty tokens are kept."""
    return F.split(genres, GENRE_SEPARATOR)


def ascii_digits(col: Column) -> Column:
    """True when the text is a non-empty run of ASCII digits."""
    return col.rlike(r"^[0-9]+\z")


def as_bigint_id(text: Column) -> Column:
    """ASCII digit text that fits in a bigint, else NULL."""
    return F.when(ascii_digits(text), text.try_cast("bigint"))
