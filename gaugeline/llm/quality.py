"""Document quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.joins import broadcast_if_small
from gaugeline.llm.robust import (
    chi_squared_quantile,
    fit_robust_covariance,
    choose_join_strategy,
    squared_distance,
)
from gaugeline.storage.locations import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
NON_LETTERS_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]+"

# Maps each feature expression to a standard deviation floor, which applies even if a cohort has zero variance.
# Ratios use the arcsine square root transform, which makes their variance independent of their magnitude.
FEATURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.05,
    "asin(sqrt(n_symbols / greatest(word_chars, 1)))": 0.03,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_non_letters / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_dup_lines / greatest(n_lines, 1)))": 0.16,
    "asin(sqrt(n_repeat_words / greatest(n_words, 1)))": 0.16,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and per-cohort outlier detection settings.

    A cohort is the set of documents with equal values in the ``cohort`` columns. If fewer than ``least_cohort``
    of them pass the fixed thresholds, it falls back to the parent cohort (dropping the last column), and finally
    to the whole corpus. ``support`` is the fraction of a cohort assumed to be inliers. ``false_alarms`` is the
    false positive rate under a normal distribution, which determines the distance threshold.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    cohort: Sequence[str] = ("lang", "source")
    least_cohort: int = 50
    support: float = 0.75
    false_alarms: float = 1e-6


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``distance`` and ``kept`` per document.

    ``base_failed`` documents violate a fixed threshold. They are rejected, have a null distance and are excluded
    from fitting. The rest are kept if their Mahalanobis distance from their cohort's minimum covariance
    determinant estimate is at or below the distance threshold.

    Null text has no words and therefore fails. A null language or source is treated as a regular value. Each
    input row produces one output row, including duplicates and rows with a null id. Empty input gives empty
    output. Other columns are not read.
    """
    return _apply_quality_rules(
        documents, rules, F.col(doc_id), text
    ).withColumnRenamed("key", "doc_id")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows ``evaluate_quality`` keeps, unchanged. The join key is a content hash, so ids are ignored."""
    content_hash = F.unhex(
        F.md5(F.concat(_cohort_key(rules.cohort), F.coalesce(text, F.lit(""))))
    )
    rejected = materialize(
        _apply_quality_rules(documents, rules, content_hash, text)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    keyed = documents.select(F.struct("*").alias("row"), content_hash.alias("key"))
    return keyed.join(broadcast_if_small(rejected), "key", "left_anti").select("row.*")


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with counts computed over the full text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points; ``n_symbols``,
    ``n_capitals`` and ``n_non_letters`` count subsets of those. ``n_lines`` counts non-blank lines, of which
    ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` of the ``n_words`` belong to a repeated trigram.
    """

    def count_matching_chars(pattern: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all("text", F.lit(pattern), 0), "")
        )

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Sorting makes duplicate trigrams adjacent, which keeps the cost at O(n log n) for long texts.
    sorted_trigrams = """sort_array(slice(
        arrays_zip(slice(words, 1, n_words), slice(words, 2, n_words), slice(words, 3, n_words), sequence(0, n_words)),
        1, greatest(n_words - 2, 0)))"""
    repeated_starts = """array_distinct(flatten(array_compact(zip_with(
        windows, slice(windows, 2, n_words),
        (a, b) -> if(a.`2` = b.`2` AND a.`1` = b.`1` AND a.`0` = b.`0`, array(a.`3`, b.`3`), NULL)))))"""
    repeated_positions = f"array_distinct(flatten(transform({repeated_starts}, start -> sequence(start, start + 2))))"
    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matching_chars(SYMBOLS_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.expr(repeated_positions)),
        "n_lines": F.size("lines"),
        "n_capitals": count_matching_chars(UPPERCASE_PATTERN),
        "n_non_letters": count_matching_chars(NON_LETTERS_PATTERN),
    }
    return (
        df.withColumns(
            {
                "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
                "lines": lines,
            }
        )
        .withColumn("n_words", F.size("words"))
        .withColumn("windows", F.expr(sorted_trigrams))
        .select(
            *df.drop("text").columns,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def _cohort_key(columns: Sequence[str]) -> Column:
    """Build a non-null string key that is unique to each combination of column values."""
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in columns)).cast("array<string>")
    )


def _apply_quality_rules(
    documents: DataFrame, rules: QualityRules, key: Column, text: str
) -> DataFrame:
    cohort_hierarchy = F.array(
        *(
            _cohort_key(rules.cohort[:depth])
            for depth in range(len(rules.cohort), -1, -1)
        )
    )
    texts = documents.select(
        key.alias("key"),
        cohort_hierarchy.alias("cohorts"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    stats = materialize(text_statistics(texts))
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > rules.most_repeated_percent * F.col("n_words")
    features = stats.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.least_words) | too_repetitive,
            "point": F.array(*map(F.expr, FEATURES)),
            "cohort": F.col("cohorts")[0],
        }
    )
    passed = features.where("NOT base_failed")
    points = passed.select(F.explode("cohorts").alias("cohort"), "point")
    estimates = _select_cohort_estimates(
        passed,
        fit_robust_covariance(points, list(FEATURES.values()), rules.support),
        rules,
    )

    max_distance = chi_squared_quantile(1 - rules.false_alarms, len(FEATURES)) ** 0.5
    scored = choose_join_strategy(estimates)(passed, estimates).withColumn(
        "distance", F.sqrt(squared_distance(len(FEATURES)))
    )
    results = scored.unionByName(
        features.where("base_failed"), allowMissingColumns=True
    )
    is_inlier = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return results.select(
        *stats.drop("cohorts").columns,
        "base_failed",
        "distance",
        is_inlier.alias("kept"),
    )


def _select_cohort_estimates(
    documents: DataFrame, estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    """For each cohort, select the estimate from the most specific level of its hierarchy with enough documents."""
    hierarchies = documents.select("cohorts").distinct()
    candidates = hierarchies.select(
        F.col("cohorts")[0].alias("own"),
        F.posexplode("cohorts").alias("width", "cohort"),
    )
    is_eligible = (F.col("size") >= rules.least_cohort) | (
        F.col("width") == len(rules.cohort)
    )
    most_specific = F.min_by(F.struct("centre", "precision"), "width").alias("estimate")
    selected = (
        choose_join_strategy(estimates)(candidates, estimates)
        .where(is_eligible)
        .groupBy(F.col("own").alias("cohort"))
        .agg(most_specific)
    )
    return materialize(selected.select("cohort", "estimate.*"))
