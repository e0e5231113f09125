"""Tests for the CLI commands, in the order they would typically be scheduled."""

import json
import shutil

import pytest

from monthlake.catalog import QUERIES
from monthlake.cli import main
from monthlake.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.rows import values


@pytest.fixture
def command(spark, capsys):
    def run(command_line):
        assert main(command_line.split()) == 0
        return capsys.readouterr().out

    return run


def test_export_and_downstream_commands_end_to_end(spark, odd, tmp_path, command):
    as_of_arg = "--as-of 2025-06-15T18:00"
    account_args = (
        f"--source {odd} --target {tmp_path}/lake --org 7 --metastore-id aws:home:id"
    )
    root = json.loads(
        command(f"export {account_args} --backfill-months 24 {as_of_arg}")
    )["base"]

    assert root == f"{tmp_path}/lake/org=7/cloud=aws/source=system_tables"
    assert "2025-06 added" in command(f"sync --root {root} --target {tmp_path}/usage")
    assert (
        command(f"sync --root {root} --target {tmp_path}/usage --verify").count("|true")
        == 10
    )
    assert command(f"reconcile --root {root}").count("|ok") == 10
    assert command(f"compact --root {root}") == ""
    command(f"history --root {root} --target {tmp_path}/history {as_of_arg}")
    assert spark.read.parquet(f"{tmp_path}/history/jobs").count() == 12
    command(f"drift --root {root} --source {odd} --output {tmp_path}/drift")
    assert spark.read.parquet(f"{tmp_path}/drift").isEmpty()
    assert command(f"repair {account_args} --retained-from 2020-01") == ""
    assert "|SUCCESS|11 " in command(f"inspect last-run --root {root}")
    assert command(f"inspect months --root {root}").count("|billing_usage") == 10
    assert "|workspaces      |4 " in command(f"inspect tables --root {root}")
    command(f"query team_chargeback --source {root} --output {tmp_path}/report")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"), load_sql()["team_chargeback"], odd
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("billing", "billing_usage"),
        ("daily-cost", "billing_usage"),
        ("bursts", "query_history"),
    ],
)
def test_stream_processes_available_data_and_terminates(
    odd, tmp_path, command, name, table
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd}/{table}.parquet", tmp_path / "inbox")
    path_args = f"--inbox {tmp_path}/inbox --target {tmp_path}/target --progress {tmp_path}/progress"
    command(f"stream {name} {path_args} --source {odd} --metastore-id aws:home:id")
    assert list((tmp_path / "target").rglob("*.parquet"))


def test_query_accepts_only_declared_parameters(spark, odd, tmp_path, command):
    command(
        f"query top_cost_resources --source {odd} --set how_many=2 --output {tmp_path}/top"
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/top"), "cost_rank")) == {1, 2}
    with pytest.raises(SystemExit, match="no parameter days"):
        command(f"query top_cost_resources --source {odd} --set days=2")


def test_failed_export_returns_nonzero_exit_code(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("monthlake.storage.retry.time.sleep", lambda _: None)
    path_args = f"--source {tmp_path}/nothing --target {tmp_path}/lake"
    assert main(f"export {path_args} --metastore-id aws:home:id".split()) == 1


@pytest.mark.parametrize(
    "reader", ["reconcile --root", "query net_daily_usage --source"]
)
def test_nonexistent_root_is_not_treated_as_empty_lake(spark, tmp_path, caplog, reader):
    assert main([*reader.split(), f"{tmp_path}/source=system_tables"]) == 1
    assert "no billing has been exported" in caplog.text


def test_invalid_parameters_are_reported_before_any_write(tmp_path):
    with pytest.raises(
        SystemExit, match="metastore_id must be .* cloud must be one of"
    ):
        main(
            f"export --source {tmp_path} --target {tmp_path}/lake --cloud moon".split()
        )
    assert not list(tmp_path.iterdir())


def test_list_describes_every_query(command):
    assert [line.split()[0] for line in command("list").splitlines()] == list(QUERIES)
