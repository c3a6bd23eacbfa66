"""Tests for the command-line interface."""

import pyarrow.compute as pc
import pytest

from termsight import cli
from termsight.sources.store import TableStore
from tests.compare import assert_same_rows, run_reference_query


def test_job_applies_options_and_writes_output(spark, small_dir, output_dir):
    cli.main(["census_snapshot", small_dir, "--output", output_dir, "--snapshot", "1"])
    expected = (
        run_reference_query("all_snapshots", small_dir)
        .filter(pc.field("proc_ind") == 1)
        .drop_columns("proc_ind")
    )
    assert_same_rows(TableStore(spark, output_dir).read("census_snapshot"), expected)


def test_output_saved_by_job_is_not_written_twice(spark, small_dir, output_dir):
    cli.main(["enrollment_rejects", small_dir, "--output", output_dir])
    assert TableStore(spark, output_dir).current("enrollment_rejects").number == 1


def test_unknown_snapshot_raises_value_error(spark, small_dir, output_dir):
    with pytest.raises(ValueError, match="snapshot"):
        cli.main(
            ["census_snapshot", small_dir, "--output", output_dir, "--snapshot", "4"]
        )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_registered_jobs()) <= set(capsys.readouterr().out.split())
