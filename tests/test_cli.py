"""Tests for the command-line interface."""

import logging
import re
from pathlib import Path

import pytest

from formcast.catalog import JOBS
from formcast.cli import build_parser, get_job_kwargs, main
from formcast.models.boosting import BoostingConfig
from formcast.models.preparation import PreprocessingConfig
from formcast.session import estimate_shuffle_partitions
from formcast.sources.folders import size_in_bytes
from formcast.streaming.runner import TriggerConfig
from tests.support import update


@pytest.fixture(autouse=True)
def quiet_afterwards():
    yield
    logging.getLogger("formcast").setLevel(logging.NOTSET)


def test_cli_options_map_to_job_kwargs():
    command = "stream_forecast_updates in --output-dir out --learning-rate 0.1 --files-per-batch 2"
    args = build_parser().parse_args([*command.split(), "--premium-threshold", "110"])
    assert get_job_kwargs(JOBS[args.job], args) == {
        "output_dir": "out",
        "pace": TriggerConfig(files_per_batch=2),
        "settings": BoostingConfig(learning_rate=0.1),
        "preparation": PreprocessingConfig(premium_threshold=110),
    }


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["rolling_form", str(tmp_path)])
    assert "has no table match_history" in capsys.readouterr().err


def test_invalid_config_exits_with_error_message(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["train_points_model", "in", "--depth", "0"])
    assert "depth must be" in capsys.readouterr().err


def test_shuffle_partitions_scale_with_input_size(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part").write_bytes(bytes(1_000))
    assert (
        size_in_bytes(spark, tmp_path) == 1_000
        and size_in_bytes(spark, tmp_path / "no") == 0
    )
    sizes = (1_000, 2**40, 100 * 2**40)
    assert [estimate_shuffle_partitions(size, cores=8) for size in sizes] == [
        16,
        32_768,
        200_000,
    ]


def test_docs_list_all_jobs():
    docs_path = Path(__file__).parent.parent / "docs" / "jobs.md"
    assert sorted(
        re.findall(r"^\| `(\w+)` \|", docs_path.read_text(), re.MULTILINE)
    ) == sorted(JOBS)
