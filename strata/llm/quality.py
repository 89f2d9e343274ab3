"""Quality rules that clean a text line by line before judging it, in DataFrame
functions only.

Rules about punctuation, navigation and boilerplate are tried on every line, and
lines that fail one are removed.  A document that loses too much of its text is
rejected.  So a good article keeps its place when a menu or a cookie notice stands
above it, and a page that is nothing else does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8
#: Texts with fewer words, or a larger percentage of repeated ones, fail at once.
LEAST_WORDS = 20
MOST_REPEATED = 30
#: A document is rejected when it loses more than this share of its characters.
MOST_LOST = 0.5

#: A line fails when marks are over this share of its characters without space.
MOST_MARKS = 0.15
MARK = r"[\p{P}\p{S}]"
#: Signs between menu entries, and how many words each must part at least.
SEPARATOR = r"[|»›•·→]|(?<=\s)[/>](?=\s)"
WORDS_A_SEPARATOR = 4
#: A line of so few words without a closing mark is a menu entry or a heading.
ENTRY_WORDS = 3
CLOSED = r"[\p{P}&&[^,;\-–—(\[{]]\s*$"
#: Phrases of page furniture.  They count in lines of at most FURNITURE_WORDS words.
FURNITURE = (
    "accept cookies", "accept all cookies", "uses cookies", "use cookies", "cookie policy", "enable javascript", "requires javascript",
    "privacy policy", "terms of use", "terms of service", "terms and conditions", "all rights reserved", "click here", "read more",
    "sign up", "log in", "subscribe to", "share this", "follow us", "back to top", "skip to content", "lorem ipsum",
)
FURNITURE_WORDS = 30
#: Also boilerplate: a line with over this share of words equal to the word before.
MOST_STUTTER = 0.3


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def with_measures(docs: DataFrame, text: str = "text", name: str = "measures") -> DataFrame:
    """Add a struct of counts over the whole text, replacing a column of that name.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier line; and ``n_repeat_words``, words that
    lie in an eight-word window found at least twice in the text.  A NULL text has none.
    """
    seen, windows = "__words", "__windows"
    docs = docs.withColumn(seen, _words(_text(text))).withColumn(windows, F.col(seen))
    for distance in (1, 2, 4):  # hashes of two words, of four, of eight
        docs = docs.withColumn(windows, F.zip_with(windows, F.slice(windows, distance + 1, F.size(windows)), lambda a, b: F.xxhash64(a, b)))
    docs = docs.withColumn(windows, F.slice(windows, 1, F.greatest(F.size(seen) - (WINDOW - 1), F.lit(0))))
    # Most texts repeat nothing, and for them the steps below get an empty array.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    docs = docs.withColumn(windows, F.when(repeats, F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))))
    both = F.zip_with(windows, F.slice(windows, 2, F.size(windows)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    docs = docs.withColumn(windows, F.array_sort(F.array_distinct(F.flatten(F.filter(both, lambda pair: pair.isNotNull())))))
    # Each repeated window adds the words that the next one does not cover.
    reach = F.zip_with(windows, F.slice(windows, 2, F.size(windows)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    lines = F.filter(F.split(_text(text), "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    docs = docs.withColumn("__lines", lines)
    return docs.withColumn(name, F.struct(
        F.size(seen).cast("long").alias("n_words"),
        _without(_text(text), " \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.char_length(_text(text)) - _without(_text(text), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(reach, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
    )).drop(seen, windows, "__lines")


def line_fault(line: Column, words: Column) -> Column:
    """The rule that a line breaks: punctuation, navigation or boilerplate, else NULL.

    ``words`` holds the line's words.  A line without one breaks no rule.
    """
    count = F.size(words)
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    stutter = F.size(F.filter(F.zip_with(words, F.slice(words, 2, count), lambda a, b: a == b), lambda same: same))
    return (
        F.when(count == 0, None)
        .when((separators >= 2) & (separators * WORDS_A_SEPARATOR >= count - separators), "navigation")
        .when((count <= ENTRY_WORDS) & ~line.rlike(CLOSED), "navigation")
        .when(F.regexp_count(line, F.lit(MARK)) > MOST_MARKS * _without(line, " \t\x0b\x0c\r") + 3, "punctuation")
        .when((count <= FURNITURE_WORDS) & F.lower(line).rlike("|".join(FURNITURE)), "boilerplate")
        .when(stutter > MOST_STUTTER * count + 1, "boilerplate")
    )


def with_clean_text(docs: DataFrame, text: str = "text", name: str = "cleaned") -> DataFrame:
    """Add a struct: ``text`` without the lines that break a rule, ``faults``, the
    removed lines as (rule, line), and ``lost``, the removed share of characters.

    A column of that name is replaced.  An empty or NULL text loses nothing.
    """
    lines = F.transform(F.split(_text(text), "\n"), lambda line: F.struct(line.alias("line"), _words(line).alias("words")))
    docs = docs.withColumn("__lines", F.transform(lines, lambda part: F.struct(
        line_fault(part["line"], part["words"]).alias("rule"), part["line"].alias("line"))))
    kept = F.transform(F.filter("__lines", lambda part: part["rule"].isNull()), lambda part: part["line"])
    docs = docs.withColumn("__faults", F.filter("__lines", lambda part: part["rule"].isNotNull()))
    lost = F.aggregate("__faults", F.lit(0), lambda total, part: total + F.char_length(part["line"]))
    return docs.withColumn(name, F.struct(
        F.array_join(kept, "\n").alias("text"), F.col("__faults").alias("faults"),
        (lost / F.greatest(F.char_length(_text(text)), F.lit(1))).alias("lost"))).drop("__lines", "__faults")


def base_failed(measures: str = "measures") -> Column:
    """Too few words, or too many of them repeated."""
    m = F.col(measures)
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, ``cleaned``, ``base_failed`` and ``kept`` to every document.

    Columns of these names are replaced, all rows stay, repeated ones too.  ``kept``
    is false for texts that fail on the whole or lose over MOST_LOST of their
    characters.  NULL and empty texts are never kept.
    """
    docs = with_clean_text(with_measures(docs, text), text)
    docs = docs.withColumn("base_failed", base_failed())
    return docs.withColumn("kept", ~F.col("base_failed") & (F.col("cleaned.lost") <= MOST_LOST))
