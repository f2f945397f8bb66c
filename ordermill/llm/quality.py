"""Line-first cleaning: remove the lines that are not prose, then reject the documents that lose too much.

Everything here is a column expression, so a corpus is judged in one scan, without a shuffle or Python.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    index_range,
    total,
    text_or_empty,
    split_words,
)

SYMBOLS = "#*$%&|<>"
# Marks that end a sentence, in Latin, CJK, Arabic, Devanagari, Armenian and Ethiopic script.
SENTENCE_END_PATTERN = "[.!?:…。！？؟۔।։።]"
# What stands between the entries of a menu or a breadcrumb trail.
MENU_SEPARATORS = ("|", " > ", "»", "›", " • ", " · ")
# Lines that consist of nothing but a link's caption.
MENU_LABEL_PATTERN = (
    r"(?i)^\W*+(home|menu|search|log ?in|log ?out|sign (in|up)|next|previous|back to top|read more|share( this)?"
    r"|skip to (main )?content|contact us|about us|page \d+( of \d+)?)\W*+$"
)
# Notices that sites put on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "lorem ipsum",
)
LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for whole documents."""

    max_separators_per_word: float = 0.2
    max_symbols_per_word: float = 0.5
    # A longer line that mentions a notice is prose about it.
    max_notice_words: int = 30
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document, with its measures, its outcome and its cleaned text.

    Measured on the text as given:

    - `n_words`, and `word_chars`, the code points in them; `n_symbols`, the characters among `SYMBOLS`;
    - `n_dup_lines`, the lines with a word that equal an earlier line;
    - `n_repeat_words`, the words in windows of `repeat_window` words that occur more than once;
    - `base_failed`: the text has too few words, or too many of them are repeats.

    A line is removed as `navigation` (a menu or a link's caption), as `boilerplate` (a short stock notice) or for
    its `punctuation` (no sentence ends in it, or it is strewn with symbols and "!!"). Each fault's lines are counted
    in `n_<fault>_lines`. `lost_chars` is the part of `word_chars` that goes with them, and `clean_text` is what
    stays; blank lines always do. `kept` is false if `base_failed` or if over `max_lost_percent` is lost.

    A null or empty text has no words and is rejected. Repeated rows and null ids are judged like any other, and
    further columns are ignored.
    """
    return docs.select("doc_id", inline(array(_assess_text(text_or_empty(), rules))))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that `assess_quality` keeps, with all their columns and the cleaned text as `text`."""
    # Behind a generator, the assessment is not computed a second time for the filter.
    outcome = explode(array(_assess_text(text_or_empty(), rules))).alias("outcome")
    kept = docs.select(struct("*").alias("doc"), outcome).filter(col("outcome.kept"))
    return kept.select(
        col("doc").withField("text", col("outcome.clean_text")).alias("doc")
    ).select("doc.*")


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def measures(lines: Column) -> Column:
        return struct(
            total(lines, lambda line: size(line["words"])).alias("n_words"),
            total(lines["chars"]).alias("word_chars"),
            total(lines["symbols"]).alias("n_symbols"),
            _count_duplicate_lines(lines["text"]).alias("n_dup_lines"),
            bind_once(
                flatten(lines["words"]),
                lambda words: _count_repeated_words(words, rules),
            ).alias("n_repeat_words"),
        )

    def outcome(lines: Column, found: Column) -> Column:
        words = found["n_words"]
        repeats = found["n_repeat_words"]
        base_failed = (words < rules.min_words) | (
            100 * repeats > rules.max_repeat_percent * words
        )
        lost = total(
            lines, lambda line: when(line["fault"].isNull(), 0).otherwise(line["chars"])
        )
        return struct(
            *[
                found[name].alias(name)
                for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
            ],
            repeats.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * lost <= rules.max_lost_percent * found["word_chars"])
            ).alias("kept"),
            *[
                _count_in_array(fault, lines["fault"]).alias(f"n_{fault}_lines")
                for fault in LINE_REJECT_REASONS
            ],
            lost.alias("lost_chars"),
            array_join(
                F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
            ).alias("clean_text"),
        )

    measured = transform(split(text, "\n"), _measure_line)
    judged = transform(
        measured, lambda line: line.withField("fault", _line_reject_reason(line, rules))
    )
    return bind_once(
        judged,
        lambda lines: bind_once(measures(lines), lambda found: outcome(lines, found)),
    )


def _measure_line(line: Column) -> Column:
    symbols = sum(_count_substring(line, symbol) for symbol in SYMBOLS)
    return bind_once(
        split_words(line),
        lambda words: struct(
            line.alias("text"),
            words.alias("words"),
            total(words, length).alias("chars"),
            symbols.alias("symbols"),
        ),
    )


def _line_reject_reason(line: Column, rules: QualityRules) -> Column:
    """The first rule that a line breaks, or null."""
    text, words = line["text"], size(line["words"])
    separators = sum(_count_substring(text, separator) for separator in MENU_SEPARATORS)
    notice = bind_once(
        F.lower(text),
        lambda lower: reduce(or_, map(lower.contains, BOILERPLATE_PHRASES)),
    )
    noise = line["symbols"] + _count_substring(text, "!!")
    return (
        when(words == 0, lit(None))
        .when(
            (separators > rules.max_separators_per_word * words)
            | text.rlike(MENU_LABEL_PATTERN),
            "navigation",
        )
        .when((words <= rules.max_notice_words) & notice, "boilerplate")
        .when(
            (noise > rules.max_symbols_per_word * words)
            | ~text.rlike(SENTENCE_END_PATTERN),
            "punctuation",
        )
    )


def _count_duplicate_lines(lines: Column) -> Column:
    worded = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        worded, lambda texts: size(texts) - size(array_distinct(texts))
    ).cast("long")


def _count_repeated_words(words: Column, rules: QualityRules) -> Column:
    """The number of words covered by windows that occur twice. Where all windows hash differently, none does."""
    width = rules.repeat_window
    starts = index_range(size(words) - width + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start + 1, width)))

    def window(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start + 1, width), " ").alias("words"),
            start.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, at: Column) -> Column:
            return each["words"].isin(
                get(ordered, at - 1)["words"], get(ordered, at + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        return total(
            transform(
                found, lambda start, at: least(get(found, at + 1) - start, lit(width))
            )
        )

    exact = bind_once(
        bind_once(sort_array(transform(starts, window)), repeated_starts), covered
    )
    return when(
        size(array_distinct(hashes)) > size(words) - width, lit(0).cast("long")
    ).otherwise(exact)


def _count_substring(text: Column, part: str) -> Column:
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(part)))
    return (removed_bytes / len(part.encode())).cast("int")


def _count_in_array(value: str, values: Column) -> Column:
    return size(F.filter(values, lambda each: each == value)).cast("long")
