"""Test graph algorithms against brute force, estimates against exact values, and holdout AUC."""

import math
import random

import numpy as np
import pytest

from rollbook.analytics.dropout_risk import predict_dropout_risk
from rollbook.analytics.estimates import (
    approx_absence_quantiles,
    approx_distinct_students,
)
from rollbook.operators.frames import create_literal_df
from rollbook.operators.graphs import connected_components, find_roots
from rollbook.plain_sql import load_statement
from rollbook.plans.run import Run
from tests.plain import fetch_sql_rows
from tests.staged import code, enrollment, values
from tests.tangled import write_fuzzed_staging


@pytest.fixture(scope="module", params=["sample", "tangled"])
def delivery(request, spark, data_dir, tmp_path_factory):
    if request.param == "tangled":
        return write_fuzzed_staging(
            tmp_path_factory.mktemp("tangled"), data_dir / "sf0.001"
        )
    return str(data_dir / "sf0.1")


def test_find_roots_returns_root_and_depth_or_null_for_cycles(spark):
    rng = random.Random(1)
    parents = {node: node - 1 if node else None for node in range(300)}
    parents.update({300: 300, 301: 302, 302: 303, 303: 301})
    parents.update({node: rng.randrange(290, 400) for node in range(304, 400)})

    def walk_to_root(node):
        for hops in range(len(parents)):
            if parents[node] is None:
                return node, hops
            node = parents[node]
        return None, None

    edges_df = create_literal_df(spark, parents.items(), "node int, parent int")
    assert values(find_roots(edges_df)) == [
        (node, *walk_to_root(node)) for node in sorted(parents)
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(500), 500)
    edges = list(zip(nodes[:150], nodes[1:151])) + [
        (nodes[151], node) for node in nodes[151:300]
    ]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(120)]

    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    components_df = connected_components(
        create_literal_df(spark, edges, "left int, right int")
    )
    assert values(components_df) == expected


def test_approx_distinct_students_is_within_five_percent(spark, delivery):
    exact = sorted(fetch_sql_rows(delivery, load_statement("exact_course_takers")))
    estimated = values(approx_distinct_students(spark, delivery))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, exact_count * 0.05)


def test_approx_absence_quantiles_are_within_one_percent_rank_error(spark, delivery):
    exact = sorted(fetch_sql_rows(delivery, load_statement("absence_rates")))
    estimated = values(approx_absence_quantiles(spark, delivery))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, median, p90), (*_, rates) in zip(estimated, exact):
        for quantile, estimate in [(0.5, median), (0.9, p90)]:
            low = rates[max(math.floor((quantile - 0.01) * len(rates)), 1) - 1]
            high = rates[min(math.ceil((quantile + 0.01) * len(rates)), len(rates)) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels, None] - scores[None, ~labels]
    return (margins > 0).mean() + (margins == 0).mean() / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dropout_risk_is_accurate_on_holdout_year(
    spark, data_dir, warehouse_dir, scale
):
    staging = str(data_dir / scale)
    enrollments = sorted(
        fetch_sql_rows(staging, load_statement("high_school_outcomes"))
    )
    _, ids, labels, absence = zip(*(row for row in enrollments if row[0] == 2024))
    train_dropout_rate = np.mean([row[2] for row in enrollments if row[0] < 2024])

    predictions = values(
        predict_dropout_risk(spark, staging, warehouse_dir=warehouse_dir)
    )
    assert [row[:2] for row in predictions] == list(zip(ids, labels))
    risks = [risk for *_, risk in predictions]
    assert all(0 <= risk <= 1 for risk in risks)
    assert area_under_roc(risks, labels) >= area_under_roc(absence, labels) - 0.05
    assert abs(np.mean(risks) - train_dropout_rate) <= 0.05

    log_df = Run.start(spark, staging, warehouse_dir).log.entries()
    (logged_auc,) = values(
        log_df.filter("message LIKE 'Area%'"), "double(right(message, 5))"
    )
    assert logged_auc == pytest.approx(area_under_roc(risks, labels), abs=0.005)


@pytest.mark.parametrize("earlier", [[], [None], [None, "DO"]])
def test_dropout_risk_is_valid_probability_with_minimal_training_data(
    spark, stage, earlier
):
    crosswalk = [
        code("RefGradeLevel", "9", "09", year, "000100") for year in (2023, 2024)
    ]
    train_rows = [
        enrollment(grade_level="9", exit_type=exit_type) for exit_type in earlier
    ]
    invalid = {"birthdate": None, "school_days": 0, "days_absent": -1}
    staging = stage(
        code_crosswalk=[*crosswalk, code("RefExitOrWithdrawalType", "DO", "Dropout")],
        k12_enrollment=[
            *train_rows,
            enrollment(None, grade_level="9", school_year=2024, **invalid),
        ],
    )
    (risk,) = values(predict_dropout_risk(spark, staging), "risk")
    assert 0 <= risk <= 1
