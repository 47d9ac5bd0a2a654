"""Rule-based cleaning line by line, and rejection of texts that lose too much of themselves.

Every line is judged on its own: does it read like a sentence, is it a row of
menu entries, is it a stock phrase of web pages, is it full of symbols? Lines that
fail are removed. A text that is mostly made of such lines was no prose to begin
with and is rejected as a whole, as is one that is very short or repeats itself.

Everything is built-in Spark functions over one row at a time, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"  # white space between words
_NOT_WHITE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
RULES = ("symbols", "navigation", "boilerplate", "punctuation")
# A line of prose ends with one of these, or with a closing quote or bracket after it.
_SENTENCE_END = r"[.!?…:;。！？।؟][\"'”’»)\]]*" + WHITE + "*$"
_SEPARATORS = "[|»›•·→>]"
# Phrases that web pages repeat on every page, in lower case.
STOCK_PHRASES = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "follow us", "lorem ipsum", "privacy policy",
    "read more", "share this", "sign up", "skip to content", "terms of service", "terms of use",
    "alle rechte vorbehalten", "datenschutzerklärung", "mehr erfahren", "weiterlesen",
    "tous droits réservés", "politique de confidentialité", "en savoir plus", "lire la suite",
    "todos los derechos reservados", "política de privacidad", "leer más",
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, WHITE + "+"), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of three that the text has more than once, the first time included.

    Runs are compared by a 64-bit hash within their text. Sorted by hash, equal
    runs are neighbours; sorted by place, the words under them are counted once.
    """

    def covered(places: Column) -> Column:
        own = F.transform(places, lambda at, i: F.least(F.lit(3), F.get(places, i + 1) - at))
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def among(runs: Column) -> Column:
        same = F.filter(runs, lambda run, i: run.h.eqNullSafe(F.get(runs, i - 1).h) | run.h.eqNullSafe(F.get(runs, i + 1).h))
        return let(F.sort_array(F.transform(same, lambda run: run.at)), covered)

    def counted(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(runs), among))

    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    several = F.when(F.size(words) > 3, let(F.slice(hashes, F.lit(1), F.size(words) - 2), counted))
    return F.coalesce(several, F.lit(0).cast("bigint"))


def line_fault(line: Column, prose_words: int = 12) -> Column:
    """Name of the first rule that a line breaks, or null.

    ``symbols``: a symbol for every second word or more. ``navigation``: menu
    separators between every few words. ``boilerplate``: a stock phrase in a line
    of fewer than ``prose_words`` words. ``punctuation``: no sentence end, and
    fewer words than that; a longer line counts as prose that was cut off.
    """

    def stock(folded: Column) -> Column:
        found = folded.contains(STOCK_PHRASES[0])
        for phrase in STOCK_PHRASES[1:]:
            found = found | folded.contains(phrase)
        return found

    def judged(size: Column) -> Column:
        return (
            F.when(2 * symbols_in(line) >= size, "symbols")
            .when(4 * F.regexp_count(line, F.lit(_SEPARATORS)) >= size, "navigation")
            .when((size < prose_words) & let(F.lower(line), stock), "boilerplate")
            .when((size < prose_words) & ~line.rlike(_SENTENCE_END), "punctuation")
        )

    return let(F.regexp_count(line, F.lit(_NOT_WHITE + "+")), judged)


def symbols_in(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def clean_lines(documents: DataFrame, text: str = "text", max_lost: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """All rows of ``documents`` with the column ``cleaning`` added (in place of one that has this name).

    ``cleaning`` holds ``text`` (the lines that passed, in order, unchanged),
    ``faults`` (how many lines broke each rule), ``lost`` (share of the text's
    non-blank characters in removed lines), the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier one) and ``n_repeat_words``, and two verdicts. ``base_failed``:
    fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated runs of three. ``kept``: the base rules hold, and no more than
    ``max_lost`` was lost.

    Null and empty texts have no words: they fail, and their cleaned text is
    empty. Lines without a word are dropped and break no rule.
    """
    given = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    lines = F.filter(F.split(given, "\n"), lambda line: line.rlike(_NOT_WHITE))

    def broken(judged: Column, rule: str) -> Column:
        return F.size(F.filter(judged, lambda x: x.fault == rule)).alias(rule)

    def cleaned(judged: Column) -> Column:
        passed = F.transform(F.filter(judged, lambda x: x.fault.isNull()), lambda x: x.line)
        again = F.size(judged) - F.size(F.array_distinct(F.transform(judged, lambda x: x.line)))
        return F.struct(F.array_join(passed, "\n").alias("text"), F.struct(*(broken(judged, rule) for rule in RULES)).alias("faults"), again.alias("again"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), repeated_words(words).alias("repeated"))

    def verdict(x: Column) -> Column:
        failed = (x.words.n < min_words) | (x.words.repeated > max_repeated * x.words.n)
        left = F.length(F.regexp_replace(x.lines.text, WHITE + "+", ""))
        return let(F.coalesce(1 - F.try_divide(left, x.words.chars), F.lit(0.0)), lambda lost: F.struct(
            x.lines.text.alias("text"), x.lines.faults.alias("faults"), lost.alias("lost"),
            x.words.n.cast("bigint").alias("n_words"), x.words.chars.cast("bigint").alias("word_chars"), symbols_in(given).cast("bigint").alias("n_symbols"),
            x.lines.again.cast("bigint").alias("n_dup_lines"), x.words.repeated.alias("n_repeat_words"),
            failed.alias("base_failed"), (~failed & (lost <= max_lost)).alias("kept"),
        ))

    judged = F.transform(lines, lambda line: F.struct(line.alias("line"), line_fault(line).alias("fault")))
    found = F.struct(let(words_of(given), of_words).alias("words"), let(judged, cleaned).alias("lines"))
    return documents.withColumn("cleaning", let(found, verdict))
