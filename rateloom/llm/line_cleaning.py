"""Line-first cleaning of web text, in DataFrame expressions only.

Every line is judged by itself: shouting or broken punctuation, navigation
bars and boilerplate notices fail. Failed lines are removed, and a document
that loses too much of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
LEAST_LEFT = 50  # per cent of the characters in words

# Notices that are no part of a page's own text.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept cookies|"
               r"enable javascript|sign in|log in|subscribe to our newsletter|click here|lorem ipsum)\b")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(words: Column) -> Column:
    """Words lying in a window of five words that the text holds more than once."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
        starts = _bind(pairs, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(s, i, i - 1) | same(s, i, i + 1)), lambda x: x["i"])))
        # each repeated window adds what the next one does not cover
        return _bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))
        return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    long_enough = F.size(words) >= WINDOW
    return F.when(long_enough, _bind(F.transform(words, lambda w: F.xxhash64(w)), count)).otherwise(0)


def line_fails(line: Column) -> Column:
    """True for lines that are no running text."""
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    symbols = F.length(line) - _without(line, SYMBOLS)
    navigation = F.length(line) - _without(line, "|»›•")
    marks = F.length(line) - _without(line, "!?")
    shouting = (words >= 4) & (F.upper(line) == line) & (F.lower(line) != line)
    punctuation = (symbols * 10 > words * 3) | ((words >= 4) & (marks * 2 > words)) | shouting
    notice = (words <= 12) & line.rlike(BOILERPLATE)
    return punctuation | ((navigation >= 2) & (navigation * 5 > words)) | notice


def clean_documents(docs: DataFrame) -> DataFrame:
    """Counts and a verdict for every document of ``docs`` (``doc_id, text``).

    A null text has no words and fails. Documents also fail with fewer than
    ten words, or with more than a fifth of their words in repeated windows
    of five. The others are kept if their lines that pass hold at least half
    of the characters in words. Repeated rows are judged alike. Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, cleaned_text``; the last is the text without failed lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumns({
        "words": words_of(text), "lines": F.split(text, "\n")})
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), _without(F.col("text"), SPACE).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        _bind(F.filter("lines", has_word), lambda full: F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: ~line_fails(line)), "\n").alias("cleaned_text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = 100 * _without(F.col("cleaned_text"), SPACE) >= LEAST_LEFT * F.col("word_chars")
    return rows.select(*rows.columns[:-1], failed.alias("base_failed"), (~failed & enough).alias("kept"), "cleaned_text")
