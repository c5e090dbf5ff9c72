"""Quality filters with a statistically bounded false rejection rate, using only built-in functions.

A third of the labelled texts is the tuning set, used to estimate the mean and standard deviation of
each signal over a stratum's good documents. These define a sequence of increasingly strict cutoff
levels, where level k is k standard deviations above the mean. The remaining labelled texts are the
holdout set. From the loosest level to the strictest, an exact binomial test certifies each level's
false rejection rate, stopping at the first failure. Fixed-sequence testing needs no multiple-testing
correction within a stratum; a Bonferroni correction is applied across strata (Angelopoulos et al.,
"Learn then test", 2021). The certified level with the fewest holdout errors is selected.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    desc,
    exp,
    factorial,
    greatest,
    inline_outer,
    lit,
    ln,
    pi,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from claimloom.functions.sql import exprs, quoted
from claimloom.llm.documents import prepare_labels
from claimloom.operators.joins import anti_join, lookup_join, skew_join
from claimloom.scratch import spill_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CUTOFF_LEVEL = 40

# For every signal, a higher value means lower quality.
SIGNALS = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "characters_per_word": "try_divide(word_chars, n_words)",
    "words_per_character": "try_divide(n_words, word_chars)",
}

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_SYMBOL_PATTERN = "'[#*$%&|<>]'"
_UPPERCASE_PATTERN = r"r'\p{Lu}'"
# Floor on the standard deviation, so a signal with zero variance still has some tolerance per level.
_MIN_STDDEV = 0.01
_SEVERITY = "greatest({})".format(
    ", ".join(
        f"({expr} - usual.{name}) / spread.{name}" for name, expr in SIGNALS.items()
    )
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts`` fields, ``base_failed`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are
    repeats, so null and empty texts always fail. Any other text is kept unless a signal exceeds its
    stratum's cutoff from ``calibrate_cutoffs``; ``severity`` is the largest z-score among its
    signals. Null is treated as its own stratum. Rows with a null or duplicate id are evaluated
    normally. Other columns are ignored, and empty input gives an empty result.
    """
    evaluated = _calibrate_and_apply(
        docs, labels, stratum, max_false_rejection, error_probability
    )
    return evaluated.drop("stratum", "text_hash")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    evaluated = _calibrate_and_apply(
        docs, labels, stratum, max_false_rejection, error_probability
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_key_columns(stratum))
    rejected = evaluated.filter("NOT kept")
    return anti_join(
        keyed_docs, rejected, keyed_docs.columns[1:], nulls_match=True
    ).select("row.*")


def compute_quality_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, the text counts and ``base_failed`` per row."""
    # The generator blocks predicate pushdown, which would make Spark compute the counts twice.
    counts = docs.select(
        *_key_columns(stratum), inline_outer(array(text_counts("text")))
    )
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts.withColumn("base_failed", F.expr(fails_base_rules))


def text_counts(column: str) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``n_words``, ``word_chars``, ``n_symbols`` and ``n_capitals`` count words, characters in words,
    symbols and uppercase letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word trigram that
    occurs more than once.
    """
    text = f"coalesce({quoted(column)}, '')"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count({text}, {_SYMBOL_PATTERN})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) < 4, 0, {_repeated_words_expr()})",
        "n_lines": "size(lines)",
        "n_capitals": f"regexp_count({text}, {_UPPERCASE_PATTERN})",
    }
    fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()
    )
    lines = rf"filter(split({text}, '\n'), line -> line RLIKE {_WORD_PATTERN})"
    words = f"regexp_extract_all({text}, {_WORD_PATTERN}, 0)"
    return F.expr(
        _bind_once("words", words, _bind_once("lines", lines, f"struct({fields})"))
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return the selected ``level``, its ``cutoffs`` and the supporting statistics per ``stratum``.

    With probability at least 1 - ``error_probability``, all strata simultaneously reject at most
    ``max_false_rejection`` of the good texts that pass the base rules. This assumes the labelled
    texts are a random sample. A stratum with no certified level has no row, so no cutoffs apply.

    ``labels`` maps ``doc_id`` to ``quality``: 1 for good, 0 for bad; nulls are ignored.
    Duplicate texts count once, and are treated as bad if any copy is labelled bad.
    """
    doc_labels = prepare_labels(labels, "quality", metrics).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min("quality").alias("good"))
    passed = metrics.filter("NOT base_failed")
    by_text = skew_join(passed, doc_labels, ["doc_id"]).groupBy(
        *passed.drop("doc_id").columns
    )
    labelled = spill_to_parquet(by_text.agg(F.min("good").alias("good")))
    is_tuning = pmod("text_hash", lit(3)) == 0
    signal_stats = spill_to_parquet(
        _compute_signal_stats(labelled.filter(is_tuning & col("good")))
    )

    holdout = skew_join(
        labelled.filter(~is_tuning), signal_stats, ["stratum"], nulls_match=True
    )
    p_value = binomial_tail(
        col("good_rejected"), col("good_held_out"), max_false_rejection
    )
    stratum_window = Window.partitionBy("stratum")
    certified = (
        _count_false_rejections_by_level(holdout)
        .withColumn(
            "p_value", F.max(p_value).over(stratum_window.orderBy(desc("level")))
        )
        .filter(col("p_value") * signal_stats.count() <= error_probability)
    )
    rank_window = stratum_window.orderBy(
        col("good_rejected") + col("bad_kept"), desc("level")
    )
    best_levels = certified.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )
    cutoffs = exprs(
        *(f"usual.{name} + level * spread.{name} AS {name}" for name in SIGNALS)
    )
    with_stats = skew_join(
        best_levels.drop("place"), signal_stats, ["stratum"], nulls_match=True
    )
    return spill_to_parquet(
        with_stats.withColumn("cutoffs", struct(*cutoffs)).hint("rebalance")
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept`` and ``severity`` to ``metrics``, using the output of ``calibrate_cutoffs``."""
    levels = cutoffs.select("stratum", "usual", "spread", "level")
    return lookup_join(metrics, levels, ["stratum"], nulls_match=True).selectExpr(
        *metrics.columns,
        f"NOT base_failed AND coalesce({_SEVERITY} <= level, true) AS kept",
        f"{_SEVERITY} AS severity",
    )


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the binomial CDF at ``successes``, or 1 if ``successes`` exceeds the expected value.

    The terms are summed directly. Terms more than ten standard deviations below the largest one are
    negligible at double precision and are skipped.
    """
    if not 0 < probability < 1:
        raise ValueError("the chance must lie between 0 and 1")

    def pmf(k: Column) -> Column:
        log_comb = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(
            log_comb
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )

    lower_bound = greatest(lit(0), successes - 10 * ceil(sqrt(successes)) - 10)
    counts = sequence(lower_bound, successes)
    cdf = aggregate(counts, lit(0.0), lambda acc, k: acc + pmf(k))
    return when(successes <= trials * probability, cdf).otherwise(1.0)


def _calibrate_and_apply(
    docs: DataFrame, labels: DataFrame, stratum: str, *error_bounds: float
) -> DataFrame:
    metrics = spill_to_parquet(compute_quality_metrics(docs, stratum))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, *error_bounds))


def _key_columns(stratum: str) -> list[Column]:
    return exprs(
        "doc_id", f"{quoted(stratum)} AS stratum", "xxhash64(text) AS text_hash"
    )


def _log_factorial(n: Column) -> Column:
    """Return ln(n!). Where n! overflows a long, Stirling's series is accurate to double precision."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * ln(x) - x + ln(2 * pi() * x) / 2 + series
    return when(n <= 20, ln(factorial(n.cast("int")))).otherwise(stirling)


def _compute_signal_stats(good_docs: DataFrame) -> DataFrame:
    def aggregate_signals(template: str) -> Column:
        fields = (
            F.expr(template.format(expr)).alias(name) for name, expr in SIGNALS.items()
        )
        return struct(*fields)

    return good_docs.groupBy("stratum").agg(
        aggregate_signals("avg({})").alias("usual"),
        aggregate_signals(f"greatest(stddev({{}}), {_MIN_STDDEV}D)").alias("spread"),
    )


def _count_false_rejections_by_level(holdout: DataFrame) -> DataFrame:
    """Count errors per level, pre-aggregating by required level to keep large strata to few rows."""
    required_level = (
        f"ceil(greatest(0, least({_SEVERITY}, {MAX_CUTOFF_LEVEL + 1}))) AS needed"
    )
    return (
        holdout.groupBy("stratum", "good", F.expr(required_level))
        .count()
        .selectExpr("*", f"explode(sequence(1, {MAX_CUTOFF_LEVEL})) AS level")
        .groupBy("stratum", "level")
        .agg(
            *exprs(
                "sum(IF(good, count, 0)) AS good_held_out",
                "sum(IF(good AND needed > level, count, 0)) AS good_rejected",
                "sum(IF(NOT good AND needed <= level, count, 0)) AS bad_kept",
            )
        )
    )


def _repeated_words_expr() -> str:
    """Build SQL to count words in repeated trigrams, in O(n log n) by sorting duplicates together."""
    trigram = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    trigrams = f"transform(sequence(0, size(words) - 3), i -> struct({trigram} AS text, i AS at))"
    is_duplicate = (
        "w.text = get(windows, i - 1).text OR w.text = get(windows, i + 1).text"
    )
    positions = f"transform(filter(windows, (w, i) -> {is_duplicate}), w -> sequence(w.at, w.at + 2))"
    return _bind_once(
        "windows",
        f"sort_array({trigrams})",
        f"size(array_distinct(flatten({positions})))",
    )


def _bind_once(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, however often ``body`` or its lambdas use it."""
    return f"transform(array({value}), {name} -> {body})[0]"
