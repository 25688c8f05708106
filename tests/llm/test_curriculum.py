"""Test targets against a reference allocation and training order against the schedule integral."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from formcast.llm import jobs
from formcast.llm.curriculum import Curriculum, MixConfig
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_doc,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    with_clashing_columns,
    words,
)
from tests.support import assert_results_equal, configured, get_executed_plan


def make_schedule_df(spark, weights):
    return spark.createDataFrame(list(weights), "source STRING, weights ARRAY<DOUBLE>")


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in shares if shares[name] > 2 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(actual):
    by_source = defaultdict(list)
    for row in actual:
        by_source[row["source"]].append(row)
        assert row["taken"] == row["size"] * len(row["positions"]) <= 2 * row["size"]
    sizes = {name: sum(row["size"] for row in rows) for name, rows in by_source.items()}
    for name, target in compute_expected_targets(sizes).items():
        rows = by_source[name]
        (totals,) = {(row["source_size"], row["target"]) for row in rows}
        assert totals == pytest.approx((sizes[name], target))
        deviation = abs(sum(row["taken"] for row in rows) - target)
        assert deviation <= max(row["size"] for row in rows) / 2 + 1e-6
        copy_counts = [len(row["positions"]) for row in rows if row["size"]]
        assert max(copy_counts, default=0) - min(copy_counts, default=0) <= 1


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    shares_df = jobs.curriculum_shares(spark, sample_dir)
    assert_meets_targets(records(shares_df))
    assert shares_df.count() == jobs.read(spark, sample_dir, "documents").count()
    assert "Python" not in get_executed_plan(shares_df)


def test_edge_case_rows_and_skewed_source(spark, either_join):
    sources = ["hot", "hot", "hot", "Z", "é", "", None]
    rows = [
        make_doc(n, generate_text(n, 5 + n % 40), source=sources[n % 7])
        for n in range(400)
    ]
    rows += [*make_edge_case_documents(), make_doc(999, "", source="wordless")]
    docs_df = documents(spark, rows)
    actual = records(
        Curriculum(
            docs_df, jobs.build_rotating_schedule(docs_df), jobs.MIX
        ).allocation()
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row["doc_id"] for row in rows
    )
    assert all(row["size"] == len(words(row["text"])) for row in actual)
    assert_meets_targets(actual)


def test_source_mix_follows_schedule_throughout_training(spark):
    weights = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 1.0, 5.0, 0.0],
        "even": [1.0],
        "off": [0.0],
    }
    sources = [*weights, "unscheduled"]
    rows = [
        make_doc(n, generate_text(n, 4 + n % 7), source=sources[n % 5])
        for n in range(1_500)
    ]
    docs_df = documents(spark, rows)
    ordered_df = Curriculum(
        docs_df, make_schedule_df(spark, weights.items()), MixConfig(1, 4)
    ).ordered()
    actual = [row.asDict() for row in ordered_df.collect()]
    assert [row["position"] for row in actual] == sorted(
        row["position"] for row in actual
    )
    assert "rangepartitioning(position" in get_executed_plan(ordered_df)
    grid = np.linspace(0, 1, 100_001)
    integrals = {
        n: np.interp(grid, np.linspace(0, 1, len(w)), w).cumsum()
        for n, w in weights.items()
    }
    scale = sum(4 + n % 7 for n in range(1_500)) / sum(
        integral[-1] for integral in integrals.values()
    )
    cumulative_sizes = Counter()
    for row in actual:
        size = len(words(row["text"]))
        expected = np.interp(row["position"], grid, integrals[row["source"]])
        assert cumulative_sizes[row["source"]] + size / 2 == pytest.approx(
            scale * expected, abs=0.5
        )
        cumulative_sizes[row["source"]] += size
    assert set(cumulative_sizes) == {"fading", "late", "even"}
    epochs = [row["epoch"] for row in actual if row["source"] == "fading"]
    assert epochs == sorted(epochs) and epochs[-1] == 2


def test_allocation_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        make_doc(n, generate_text(n, 3 + n % 9), source=f"s{n % 4}") for n in range(200)
    ]

    def compute_allocation(rows):
        docs_df = documents(spark, rows)
        return (
            Curriculum(docs_df, jobs.build_rotating_schedule(docs_df), jobs.MIX)
            .allocation()
            .toArrow()
        )

    with configured(spark, {"spark.sql.shuffle.partitions": 17}):
        reordered_allocation = compute_allocation(rows[::-1])
    assert_results_equal(compute_allocation(rows), reordered_allocation)


def test_empty_tables_epoch_cap_and_clashing_columns(spark):
    schedule_df = make_schedule_df(spark, [("web", [1.0])])
    assert Curriculum(documents(spark, []), schedule_df).ordered().isEmpty()
    clashing_df = with_clashing_columns(documents(spark, [make_doc(1, "a b")]))
    capped_curriculum = Curriculum(
        clashing_df, schedule_df, MixConfig(budget=9, max_epochs=3)
    )
    assert capped_curriculum.ordered().count() == 3
    assert_extra_columns_preserved(capped_curriculum.ordered(), {"epoch", "position"})
    assert_extra_columns_preserved(capped_curriculum.allocation(), {"size"})


@pytest.mark.parametrize(
    "weights", [[None], [[]], [[-1.0]], [[1.0, None]], [[1.0], [2.0]]]
)
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError, match="Source web"):
        Curriculum(
            documents(spark, []), make_schedule_df(spark, (("web", w) for w in weights))
        )
