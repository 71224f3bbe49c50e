"""Quality filtering with adaptive thresholds per language and source, using only built-in Spark functions.

A document fails the base checks if it is very short or highly repetitive. For the remaining documents, quality signals
are summarized in quantile sketches per language and source. A document is rejected if any signal falls far outside
its group's interquartile range. There is no fixed percentile cutoff, so a group of clean documents is kept in full.

Words are split on ASCII whitespace. A null or empty text has no words and fails the base checks; long texts are never
truncated. A null language or source forms its own group. A value equal to a threshold passes. Duplicate rows are each
counted and get the same verdict. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import text_or_empty, unique_column_name
from barloom.llm.scratch import ScratchSpace
from barloom.llm.sketches import build_sketches, merge_sketches, read_quantiles
from barloom.operators.skew import lookup_join


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is checked for high outliers, and also for low outliers if ``two_sided``.

    When most documents in a group have the same value, the interquartile range is zero. ``min_spread`` sets a lower
    bound on that range so that small deviations are not flagged as outliers.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Signal("symbols_per_word", "n_symbols", "n_words", 0.04),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.17),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.15),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("non_letters", "n_non_letters", "word_chars", 0.06),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base checks and outlier detection.

    Attributes:
        min_words: Minimum word count required to pass the base checks.
        max_repeat_percent: Maximum percentage of words in repeated trigrams allowed by the base checks.
        fence: Tukey fence multiplier: how many interquartile ranges a signal may fall beyond its quartile.
        min_group_size: A source with fewer documents in a language falls back to the language-level thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group_size: int = 50
    signals: tuple[Signal, ...] = SIGNALS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in an array function, it would run for every element."""
    return F.transform(F.array(value), body)[0]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams, found by sorting the trigrams and comparing adjacent ones."""

    def trigram_at(position: Column) -> Column:
        text = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(text.alias("text"), position.alias("place"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_trigram = F.get(trigrams, index - 1)
            next_trigram = F.get(trigrams, index + 1)
            return (trigram["text"] == prev_trigram["text"]) | (
                trigram["text"] == next_trigram["text"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda dup: F.sequence(dup["place"], dup["place"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), trigram_at)
    )
    return F.when(
        F.size(words) > 3, _let(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def text_counts(column: str = "text") -> Column:
    """Return a struct of the counts used by the signals. Characters are code points, and blank lines are ignored."""
    text = text_or_empty(column)

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.array_remove(F.split(text, r"\s"), "")
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        F.struct(all_words.alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def _signal_value(signal: Signal) -> Column:
    return F.try_divide(signal.numerator, signal.denominator)


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches by ``lang``, ``source`` and ``signal`` from the documents that pass the base checks."""
    signal_columns = [
        _signal_value(signal).alias(signal.name) for signal in rules.signals
    ]
    wide_df = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", *signal_columns
    )
    long_df = wide_df.unpivot(["lang", "source"], None, "signal", "value")
    return build_sketches(long_df, ["lang", "source", "signal"], F.col("value"))


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``: a map from each signal to its ``low`` and ``high`` thresholds."""

    def compute_fences(
        group_sketches: DataFrame, keys: list[str], output_column: str
    ) -> DataFrame:
        min_spread = F.create_map(
            *(
                F.lit(item)
                for signal in rules.signals
                for item in (signal.name, signal.min_spread)
            )
        )
        margin = rules.fence * F.greatest(
            F.col("upper") - F.col("lower"), min_spread[F.col("signal")]
        )
        limits = F.struct(
            (F.col("lower") - margin).alias("low"),
            (F.col("upper") + margin).alias("high"),
        )
        quartiles = read_quantiles(group_sketches, keys, {"lower": 0.25, "upper": 0.75})
        # Wrap the join key in a struct to make the join null-safe.
        return quartiles.withColumns(
            {output_column: limits, "key": F.struct("lang", "signal")}
        )

    by_source = compute_fences(sketches, ["lang", "source", "signal"], "own")
    by_language = compute_fences(
        merge_sketches(sketches, ["lang", "signal"]), ["lang", "signal"], "pooled"
    )
    effective_limits = F.when(
        F.col("count") >= rules.min_group_size, F.col("own")
    ).otherwise(F.col("pooled"))
    return (
        by_source.join(by_language.select("key", "pooled"), "key")
        .groupBy("lang", "source")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("signal", effective_limits))
            ).alias("limits")
        )
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source``, :func:`text_counts` fields and quality verdict.

    ``base_failed`` is true if the document fails the base checks, ``outliers`` lists the signals outside their
    thresholds, and ``kept`` is true if neither applies. Other input columns are ignored.
    """
    return _compute_verdicts(
        documents, rules, ScratchSpace(documents.sparkSession, "quality")
    ).drop("variant")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, preserving all columns."""
    scratch = ScratchSpace(documents.sparkSession, "quality")
    join_key = unique_column_name(documents, "_document")
    rejected = _compute_verdicts(documents, rules, scratch).filter(~F.col("kept"))
    rejected_keys = scratch.keep(
        rejected.select(
            F.struct("doc_id", "lang", "source", "variant").alias(join_key)
        ).distinct()
    )
    return lookup_join(
        documents.withColumn(join_key, F.struct(*_document_key_columns())),
        rejected_keys,
        [join_key],
        "left_anti",
    ).drop(join_key)


def _document_key_columns() -> list[Column]:
    """Return ``doc_id`` and every column that a verdict depends on, with the text replaced by its hash."""
    return [
        *(F.col(name).alias(name) for name in ("doc_id", "lang", "source")),
        F.xxhash64("text").alias("variant"),
    ]


def _compute_verdicts(
    documents: DataFrame, rules: QualityRules, scratch: ScratchSpace
) -> DataFrame:
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    counts = (
        documents.select(*_document_key_columns(), text_counts().alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
    )
    metrics = scratch.keep(counts.withColumn("base_failed", too_short | too_repetitive))

    group_key = F.struct("lang", "source").alias("group")
    thresholds = scratch.keep(
        compute_thresholds(sketch_signals(metrics, rules), rules).select(
            group_key, "limits"
        )
    )

    def name_if_outlier(signal: Signal) -> Column:
        value = _signal_value(signal)
        limits = F.col("limits")[signal.name]
        return F.when(
            (value > limits["high"])
            | (F.lit(signal.two_sided) & (value < limits["low"])),
            signal.name,
        )

    return (
        lookup_join(
            metrics.select("*", group_key),
            thresholds,
            ["group"],
            "left",
            row_bytes=128 * len(rules.signals),
        )
        .withColumn(
            "outliers", F.array_compact(F.array(*map(name_if_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("group", "limits")
    )
