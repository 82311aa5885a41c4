"""Quality rules: a table of thresholds compiled into one projection.

Each measure is a ratio of counts over a document's words and lines, and each
rule bounds one measure. Everything is built-in Spark expressions on one row, so
the rules run inside the scan: nothing is shuffled, and no Python runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.expressions import BLANKS, all_of, blank_separated_words, let
from staylens.sources.tables import read_table

#: Punctuation that marks table borders, markup and keyboard noise rather than prose.
SYMBOLS = r"[#*$%&|<>]"
#: Words repeated in passages are looked for in windows of this many words.
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: The most common function words of the languages below; texts in others aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in a is that it for was on are with as be at by this or "
    "der die und das den von zu mit des im ist ein "
    "le la les et des du un une est que en dans pour "
    "el los las y del se por con no una"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("mean_word_length", low=2, high=20),
    Rule("symbols_per_word", high=0.25),
    Rule("exclamations_per_word", high=0.25),
    Rule("stop_word_share", low=0.01),
    Rule("duplicate_line_share", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of REPEAT_WINDOW words that occur twice or more."""

    def covered(positions: Column) -> Column:
        """Length of the union of the windows that start at the sorted positions."""
        start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))

        def add(state: Column, at: Column) -> Column:
            end = at + REPEAT_WINDOW
            return F.struct((state.covered + end - F.greatest(at, state.reach)).alias("covered"), end.alias("reach"))

        return F.aggregate(positions, start, add, lambda state: state.covered)

    def repeated(windows: Column) -> Column:
        by_window = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))

        def starts(pairs: Column) -> Column:
            def mark(pair: Column, k: Column) -> Column:
                same = [F.coalesce(F.get(pairs, k + d).window == pair.window, F.lit(False)) for d in (-1, 1)]
                return F.when(same[0] | same[1], pair["at"])

            return F.array_sort(F.array_compact(F.transform(pairs, mark)))

        return covered(let(by_window, starts))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - REPEAT_WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WINDOW)]))

    return F.when(F.size(words) < REPEAT_WINDOW, F.lit(0)).otherwise(
        let(
            hashed(words),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(repeated(h)),
        )
    )


def with_quality_measures(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add one struct column, ``quality``, with the counts and ratios of each text.

    NULL text counts as having no words. Ratios of a text without words are 0. The
    share of stop words is NULL unless the text is in one of STOP_WORD_LANGUAGES.
    Very long texts are measured whole, in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    listed = F.lower(F.substring(lang_col, 1, 2)).isin(*STOP_WORD_LANGUAGES)

    def measures(words: Column, lines: Column) -> Column:
        n_words = F.size(words)
        per_word = lambda count: F.when(n_words > 0, count / n_words).otherwise(F.lit(0.0))
        word_chars = F.length(F.array_join(words, ""))
        n_symbols = F.regexp_count(text, F.lit(SYMBOLS))
        n_dup_lines = F.size(lines) - F.size(F.array_distinct(lines))
        stop_words = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
        return F.struct(
            n_words.cast("long").alias("n_words"),
            word_chars.cast("long").alias("word_chars"),
            n_symbols.cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            per_word(word_chars).alias("mean_word_length"),
            per_word(n_symbols).alias("symbols_per_word"),
            per_word(F.regexp_count(text, F.lit("!"))).alias("exclamations_per_word"),
            F.when(listed, per_word(stop_words)).alias("stop_word_share"),
            F.when(F.size(lines) > 0, n_dup_lines / F.size(lines)).otherwise(F.lit(0.0)).alias("duplicate_line_share"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return docs.withColumn(
        "quality", let(blank_separated_words(text), lambda words: let(lines, lambda found: measures(words, found)))
    )


def fails_basics(quality: Column) -> Column:
    """Too short to judge, or mostly text that repeats itself."""
    return (quality.n_words < MIN_WORDS) | (100 * quality.n_repeat_words > MAX_REPEATED_PERCENT * quality.n_words)


def passes_rules(quality: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition. A measure that a text doesn't have breaks no rule."""
    return all_of([F.coalesce(quality[r.measure].between(F.lit(r.low), F.lit(r.high)), F.lit(True)) for r in rules])


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged.

    NULL and empty texts have no words and go. Repeated rows are judged alike,
    each on its own. Extra columns pass through; a column named ``quality`` keeps
    its values.
    """
    judged = with_quality_measures(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    quality = F.col("quality")
    return judged.where(~fails_basics(quality) & passes_rules(quality)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the basics, and the verdict of the rules."""
    judged = with_quality_measures(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    quality = F.col("quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = [r.measure for r in RULES]
    failed = fails_basics(quality)
    return judged.select(
        "doc_id",
        *[quality[c].alias(c) for c in counts],
        failed.alias("base_failed"),
        (~failed & passes_rules(quality)).alias("kept"),
        *[quality[c].alias(c) for c in shares],
    )
