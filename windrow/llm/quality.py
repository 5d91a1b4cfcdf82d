"""Quality rules whose cutoffs carry a guarantee, with built-in functions only.

The calibration is "Learn then Test" (Angelopoulos et al., 2021): every candidate setting is a
hypothesis that too many good documents are rejected, and a setting may be used only where
labelled documents refute that.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    min_by,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from windrow.functions.columns import let
from windrow.llm.corpus import binary_labels, select_texts
from windrow.llm.expressions import one_based_range
from windrow.operators.skew import lookup_join
from windrow.workspace import materialize

_WINDOW_WORDS = 5
_START_MASK = 2**31 - 1
_MIN_WORDS, _MAX_REPEAT_PERCENT = 10, 20
# Each rule's signal and its nominal limit. Calibration scales all limits of a stratum alike.
NOMINAL_LIMITS = {
    "symbols_per_word": 0.1,
    "dup_line_share": 0.3,
    "upper_case_share": 0.3,
    "digit_share": 0.2,
    "mean_word_length": 10.0,
}
_SCALES = tuple(round(2 ** (step / 4), 3) for step in range(-8, 13))


@dataclass(frozen=True)
class RiskControl:
    """With the given confidence, the rules reject at most a share of each stratum's good texts."""

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.9
    limits: Mapping[str, float] = field(default_factory=NOMINAL_LIMITS.copy)


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Per row: the ``quality_signals``, its stratum's ``scale``, ``failed_rules`` and ``kept``.

    A document is kept unless it fails the base rules or a signal exceeds its calibrated cutoff; a
    tie passes. ``labels.quality`` is 1 for good documents and 0 for bad ones. Null, empty and blank
    texts have no words and fail the base rules. Null is a stratum like any other. A stratum with
    too few labels for any guarantee has no scale, and only the base rules apply to it. Repeated
    rows are each judged, but count once as evidence.
    """
    signals = materialize(compute_quality_signals(documents, control.stratum))
    return apply_cutoffs(signals, calibrate_cutoffs(signals, labels, control), control)


def compute_quality_signals(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row: counts, the base verdict, and the signals of the rules. Nothing is shuffled.

    Words lie between ASCII blanks. ``n_dup_lines`` counts lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words inside any five-word window that occurs twice or more.
    The base rules fail a text with under ten words, or with over a fifth of them in such windows.
    """
    texts = select_texts(documents, col(stratum).cast("string").alias("stratum"))
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = let(
        words, lambda words: let(lines, lambda lines: _text_counts(words, lines))
    )
    n_words = col("n_words")
    repeats_much = 100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    return texts.select("doc_id", inline(array(counts)), "stratum").withColumns(
        {
            "base_failed": (n_words < _MIN_WORDS) | repeats_much,
            "symbols_per_word": _safe_ratio("n_symbols", "n_words"),
            "dup_line_share": _safe_ratio("n_dup_lines", "n_lines"),
            "upper_case_share": _safe_ratio("n_upper_case", "word_chars"),
            "digit_share": _safe_ratio("n_digits", "word_chars"),
            "mean_word_length": _safe_ratio("word_chars", "n_words"),
        }
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """For each stratum where one is safe: the ``scale`` of the limits, and the evidence for it.

    The candidates are fixed before any label is seen, so all labelled documents that pass the base
    rules are a holdout. A candidate's ``p_value`` is the exact binomial chance of so few false
    rejections, were their true rate at the bound. Bonferroni's correction divides the permitted
    error among the strata. Within one, the candidates are a fixed sequence from lenient to strict
    whose p-values can only rise, which needs no further correction. Of the candidates that pass,
    the one with the fewest labelled mistakes is chosen, and of equals the nearest to nominal.
    """
    ratios = [col(name) / limit for name, limit in control.limits.items()]
    holdout = (
        signals.filter(~col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.max(array_max(array(*ratios))).alias("severity"))
        .join(binary_labels(labels, "quality"), "doc_id")
    )
    is_good = col("label") == 1
    is_rejected = col("severity") > col("scale")
    candidates = materialize(
        holdout.withColumn("scale", explode(lit(list(_SCALES))))
        .groupBy("stratum", "scale")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    n_strata = candidates.count() // len(_SCALES)
    p_value = binomial_cdf(
        col("good_rejected"), col("n_good"), control.max_false_rejection
    )
    tested = candidates.withColumn("p_value", p_value)
    preference = struct(expr("good_rejected + bad_kept"), F.abs(log("scale")), "scale")
    return (
        tested.filter(col("p_value") * n_strata <= 1 - control.confidence)
        .groupBy("stratum")
        .agg(min_by(struct(*tested.columns), preference).alias("chosen"))
        .select("chosen.*")
    )


def apply_cutoffs(
    signals: DataFrame, scales: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Judge signals, also those of later documents, by what ``calibrate`` returned."""
    # Null values inside a struct are equal in a join.
    key = struct("stratum").alias("key")
    scaled = lookup_join(
        signals.select("*", key), scales.select(key, "scale"), ["key"], "left"
    )
    failures = (
        when(col(name) / limit > col("scale"), name)
        for name, limit in control.limits.items()
    )
    return (
        scaled.drop("key")
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most so many successes, summed term by term as logarithms."""

    def add_term(sums: Column, k: Column) -> Column:
        term = sums.term + log((trials - k + 1) / k * (rate / (1 - rate)))
        total = greatest(sums.total, term) + log1p(exp(-F.abs(sums.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    none = trials * math.log1p(-rate)
    first = struct(none.alias("term"), none.alias("total"))
    return aggregate(
        one_based_range(successes), first, add_term, lambda sums: exp(sums.total)
    )


def _text_counts(words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_upper_case": regexp_count("text", lit("[A-Z]")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Find windows that may repeat by their hashes, compare those by their words, and add up."""

    def window_hash(start: Column) -> Column:
        return xxhash64(*(words[start + step] for step in range(-1, _WINDOW_WORDS - 1)))

    def spelled_out(tagged: Column) -> Column:
        start = tagged.bitwiseAND(_START_MASK).cast("int")
        text = concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        return struct(text.alias("text"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def in_repeats(hashes: Column) -> Column:
        # Plain integers sort fastest, so a window's start replaces the low bits of its hash.
        tagged = transform(
            hashes, lambda own, at: own.bitwiseAND(~_START_MASK) + at + 1
        )
        suspects = _items_with_duplicate_keys(
            tagged, lambda own: own.bitwiseAND(~_START_MASK)
        )
        repeated = _items_with_duplicate_keys(
            transform(suspects, spelled_out), lambda own: own.text
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(has_repeats, let(sort_array(repeated.start), covered)).otherwise(0)

    return let(
        transform(one_based_range(size(words) - _WINDOW_WORDS + 1), window_hash),
        in_repeats,
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key, by which they sort, is also that of another."""

    def in_runs(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            before, after = (key(get(ordered, at + step)) for step in (-1, 1))
            return (key(own) == before) | (key(own) == after)

        return F.filter(ordered, has_twin)

    return let(sort_array(items), in_runs)


def _safe_ratio(part: str, whole: str) -> Column:
    return coalesce(try_divide(part, whole), lit(0.0))
