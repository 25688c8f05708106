"""Tests for file I/O: round trips, input formats, output publishing and versioned tables."""

import csv
import json
import os
import re
from types import SimpleNamespace

import pytest

from formcast import schemas
from formcast.plans.baseline import baseline_forecast
from formcast.sources import folders
from formcast.sources.csv_files import read_csv, read_history_csv
from formcast.sources.folders import REPLACED
from formcast.sources.responses import BOOTSTRAP_LOG, validate_responses
from formcast.sources.stored import VersionedTable
from formcast.sources.tables import read_table, write_table
from formcast.sources.workspace import (
    CHECKPOINT_SETTING,
    new_folder_path,
    get_shared_folder,
)
from tests.support import (
    configured,
    make_df,
    get_executed_plan,
    response,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key INT, value STRING"


def read_csv_rows(csv_dir):
    """Return the header and data rows of a CSV directory, parsed independently of Spark."""
    rows_per_file = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows_per_file.append(list(csv.reader(file)))
    (header,) = {tuple(rows[0]) for rows in rows_per_file}
    return header, [row for rows in rows_per_file for row in rows[1:]]


@pytest.mark.parametrize(
    "content", ["key,value\nseven,x\n", "value,key\n1,2\n", "key,value\n1\n"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), KEY_VALUE_SCHEMA).collect()


def test_reads_history_csv_written_by_pandas_on_windows(spark, tmp_path):
    lines = [",".join(schemas.EXPORT_TYPES), "7,Ada,3,1,2,5.0,,True,2.0,0,0,0", ""]
    (tmp_path / "history.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_rows(
        read_history_csv(spark, str(tmp_path / "history.csv"))
    ) == [(7, "Ada", 3, 1, 2, 5, None, True, 2, 0, 0, 0, 0)]


def test_predictions_are_in_rank_order_across_files(spark, tiny_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = collect_sorted_rows(baseline_forecast(spark, tiny_dir, tmp_path))
    header, csv_rows = read_csv_rows(tmp_path / "predictions.csv")
    assert len(list((tmp_path / "predictions.csv").glob("*.csv"))) > 1
    assert header == schemas.PREDICTION_COLUMNS
    assert [int(row[0]) for row in csv_rows] == [row[1] for row in ranked_rows]


def test_response_validation_requires_strict_json(spark):
    # Synthetic response bodies, most of them deliberately invalid.
    expected_verdicts = {
        ' \n{"elements": [], "extra": {"deep": [1e999]}}\t': "usable",
        '{"\\u0065lements": [{}]}': "usable",
        '{"elements": [], "corrupt": "no", "sealed": false}': "usable",
        '[{"elements": []}]': "wrong_shape",
        '""': "wrong_shape",
        "true": "wrong_shape",
        '{"elements": [],}': "malformed",
        '{"elements": [], "x": NaN}': "malformed",
        '{"elements": [], "x": 01}': "malformed",
        '{"elements": [], "x": "raw\nbreak"}': "malformed",
        '{"elements": [], "x": "\\q"}': "malformed",
        '{"elements": []} // note': "malformed",
        '{"elements": []}{"elements": []}': "malformed",
        '{"elements": []}]': "malformed",
        '{"elements": []}], "x": [1': "malformed",
        '{"elements": []}],"sealed":true}': "malformed",
    }
    rows = [
        response(fetch_id, 1, body) for fetch_id, body in enumerate(expected_verdicts)
    ]
    validated_df = validate_responses(
        make_df(spark, "bootstrap_docs", rows), BOOTSTRAP_LOG
    )
    actual_verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(validated_df, "fetch_id", "verdict")
    ]
    assert dict(zip(expected_verdicts, actual_verdicts)) == expected_verdicts


def test_overwrite_preserves_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "numbers.parquet")
    write_table(spark.range(3), tmp_path, "numbers")
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(9).selectExpr(
            "IF(id = 8, raise_error('stopped'), id) AS id"
        )
        write_table(failing_df, tmp_path, "numbers")
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.range(5), tmp_path, "numbers").count() == 5
    (archived_path,) = (tmp_path / REPLACED).iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_failed_publish_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    path = tmp_path / "numbers.parquet"
    original_move = folders._move
    write_table(spark.range(3), tmp_path, "numbers")

    def fail_after_partial_write(spark, source, target):
        if folders.STAGING not in source:
            return original_move(spark, source, target)
        spark.range(1).write.parquet(target)
        raise OSError("stopped")

    monkeypatch.setattr(folders, "_move", fail_after_partial_write)
    with pytest.raises(OSError, match="stopped"):
        write_table(spark.range(9), tmp_path, "numbers")
    assert spark.read.parquet(str(path)).count() == 3 and folders.is_published(
        spark, path
    )


def test_single_key_lookup_scans_one_bucket(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(spark.range(1_000).selectExpr("INT(id) AS key", "'old' AS value"))
    table.upsert(spark.createDataFrame([(7, "new"), (8, "new")], KEY_VALUE_SCHEMA))
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        for key, value in [(7, "new"), (9, "old")]:
            result_df = table.read(near=spark.range(key, key + 1).toDF("key"))
            assert collect_sorted_rows(result_df) == [(key, value)]
        plan = get_executed_plan(result_df)
    assert re.search(r"PartitionFilters: \[\(\(_bucket#\d+ = \d+\)", plan)
    assert "GreaterThanOrEqual(key,9), LessThanOrEqual(key,9)" in plan


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    table.replace(
        spark.range(5_000).selectExpr("INT(id) AS key", "md5(STRING(id)) AS value")
    )
    for key in range(5):
        delete_keys_df = spark.createDataFrame([(key + 1,), (key + 100,)], "key INT")
        table.upsert(
            spark.createDataFrame([(key, "new")], KEY_VALUE_SCHEMA),
            clear=delete_keys_df,
        )
    assert len(list(tmp_path.glob("*-whole-*"))) == 1
    assert collect_sorted_rows(table.read().filter("key <= 5")) == [
        (key, "new") for key in range(5)
    ]
    assert [table.read(before_version).count() for before_version in (3, None)] == [
        4_997,
        4_994,
    ]


def test_upsert_replaces_all_rows_for_a_key_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_every=3)
    assert table.read().isEmpty() and not table.exists()
    expected = []
    for rows, delete_keys in [
        ([(1, "a"), (1, "b"), (2, "c"), (3, "d")], []),
        ([(1, "e")], [2]),
        ([(2, "f"), (2, "g")], [2, 3]),
        ([(4, None)], [1]),
        ([], []),
        ([(3, "h")], [9]),
    ]:
        delete_keys_df = spark.createDataFrame(
            [(key,) for key in delete_keys], "key INT"
        )
        table.upsert(
            spark.createDataFrame(rows, KEY_VALUE_SCHEMA), clear=delete_keys_df
        )
        affected_keys = {*delete_keys, *dict(rows)}
        expected = sorted(
            [row for row in expected if row[0] not in affected_keys] + rows
        )
        assert collect_sorted_rows(table.read()) == expected


def test_versioned_table_ignores_replays_and_uncommitted_versions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    for version, value in [(0, "old"), (1, "new"), (1, "new"), (2, "unfinished")]:
        table.upsert(spark.createDataFrame([(1, value)], KEY_VALUE_SCHEMA), version)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "new")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "old")]
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(table.read(), 0)


def test_versioned_table_commits_when_cluster_disables_success_markers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.upsert(spark.createDataFrame([(1, "kept")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "kept")]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    assert new_folder_path(spark, "table").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
