"""Tests that quality statistics match reference counts and outliers are rejected at 20% cohort contamination."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm.joins import MAX_BROADCAST_ROWS_SETTING
from gaugeline.llm.quality import evaluate_quality, filter_by_quality, text_statistics
from gaugeline.llm.robust import (
    chi_squared_quantile,
    chi_squared_cdf,
    fit_robust_covariance,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    LABELLED_DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
)


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_without_python_udfs(spark, capsys):
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "\r", "#|"], k=n % 30))
        for n in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_texts,
        generate_prose(rng, 100_000),
        "so " * 50_000,
    ]
    stats_df = text_statistics(frame(spark, enumerate(texts)))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows(
        stats_df.select(*columns),
        [(n, *reference_statistics(text)) for n, text in enumerate(texts)],
    )
    stats_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_estimate_matches_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(9, 3)) @ np.array(
        [[1, 0.8, 0], [0, 0.5, 0.3], [0, 0, 1]]
    )
    points = np.vstack([inliers, rng.normal(30, 9, size=(3, 3))])
    mcd_subset = min(
        map(np.array, itertools.combinations(points, 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    points_df = frame(
        spark,
        [("x", point) for point in points.tolist()],
        "cohort string, point array<double>",
    )
    estimate = fit_robust_covariance(points_df, floors=[1e-6] * 3).first()
    covariance = (
        np.cov(mcd_subset.T, bias=True)
        * 0.75
        / chi_squared_cdf(chi_squared_quantile(0.75, 3), 5)
    )
    assert np.allclose(estimate.centre, mcd_subset.mean(axis=0))
    assert np.allclose(
        np.reshape(estimate.precision, (3, 3)), np.linalg.inv(covariance)
    )
    assert estimate.log_determinant == pytest.approx(np.linalg.slogdet(covariance)[1])
    assert chi_squared_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


@pytest.mark.parametrize("most_broadcast", [10**6, 0], ids=["broadcast", "shuffled"])
def test_quality_is_evaluated_per_language_and_source(spark, most_broadcast):
    spark.conf.set(MAX_BROADCAST_ROWS_SETTING, most_broadcast)
    rng = random.Random(7)
    # Deliberately corrupted prose. Uppercase text is an outlier on the web, but normal in telegrams.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "1234 "),
    ]
    cases = [
        (generate_prose(rng, rng.randrange(50, 900)), "aa", "web", True)
        for _ in range(160)
    ]
    cases += [
        (corrupt(generate_prose(rng, 200)), "aa", "web", False)
        for corrupt in corruptions * 13
    ]
    cases += [
        (generate_prose(rng, 200).upper(), "aa", "telegrams", True) for _ in range(50)
    ]
    cases += [(generate_prose(rng, 200), "aa", "books", True) for _ in range(200)]
    cases += [
        (generate_prose(rng, 200), None, None, True),
        (corruptions[1](generate_prose(rng, 200)), "aa", "tiny", False),
    ]
    documents_df = frame(
        spark,
        [(n, *case[:3]) for n, case in enumerate(cases)],
        LABELLED_DOCUMENT_SCHEMA,
    )
    assert_rows(
        evaluate_quality(documents_df).select("doc_id", "kept"),
        [(n, case[3]) for n, case in enumerate(cases)],
    )


def test_rejects_text_with_mostly_duplicate_lines(spark):
    rng = random.Random(9)
    # Deliberately corrupted prose: 60% of the lines are duplicates, accounting for 20% of the words.
    lines = [" ".join(generate_prose(rng, 54).split()) for _ in range(19)] + [
        generate_prose(rng, 9)
    ] * 31
    texts = ["\n".join(lines), *(generate_prose(rng, 300) for _ in range(100))]
    documents_df = frame(
        spark,
        [(n, text, "aa", "web") for n, text in enumerate(texts)],
        LABELLED_DOCUMENT_SCHEMA,
    )
    assert_rows(
        evaluate_quality(documents_df)
        .where("NOT kept")
        .select("doc_id", "base_failed"),
        [(0, False)],
    )


def test_fixed_thresholds_with_nulls_duplicates_and_column_collisions(spark):
    words = generate_prose(random.Random(8), 100).split()
    clean, half_repeated, over_half_repeated = (
        " ".join(words[: 100 - n] + words[:n]) for n in (0, 25, 26)
    )
    rows = [
        (None, clean),
        (None, clean),
        (1, clean),
        (1, None),
        (2, " ".join(words[:49])),
        (3, half_repeated),
        (4, over_half_repeated),
    ]
    documents_df = frame(
        spark,
        [(*row, None, "s", 1, 2) for row in rows],
        f"{LABELLED_DOCUMENT_SCHEMA}, kept int, key int",
    )
    expected = [
        (None, False),
        (None, False),
        (1, False),
        (1, True),
        (2, True),
        (3, False),
        (4, True),
    ]
    assert_rows(
        evaluate_quality(documents_df).select("doc_id", "base_failed"), expected
    )
    assert_rows(
        filter_by_quality(documents_df.where("NOT doc_id <=> 3")),
        [(*row, None, "s", 1, 2) for row in rows[:3]],
    )


def test_empty_input(spark):
    assert evaluate_quality(frame(spark, [], LABELLED_DOCUMENT_SCHEMA)).collect() == []
