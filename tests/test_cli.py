"""End-to-end tests of the warehouse lifecycle through the CLI."""

import pytest

from carbonloom import cli
from carbonloom.warehouse.tables import BRONZE_FACTORS, FACT
from tests.builders import (
    estimate,
    make_estimate_call,
    make_page,
    collect_sorted_rows,
    make_search_call,
    table,
)


@pytest.fixture
def command(warehouse, capsys):
    def run(*args):
        warehouse_args = [
            "--warehouse",
            warehouse.name,
            "--location",
            warehouse.location,
        ]
        cli.main([*warehouse_args, *map(str, args)])
        return capsys.readouterr().out

    return run


def write_inputs(spark, data_dir, **inputs):
    for name, rows in inputs.items():
        table(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))


def test_failed_run_exits_with_error_and_can_be_resumed(
    spark, warehouse, tmp_path, command
):
    initial_calls = [
        make_search_call(1, 1, make_page(1, 2)),
        make_search_call(2, 2, "{}", status=401),
    ]
    write_inputs(
        spark, tmp_path / "first", search_responses=initial_calls, estimate_responses=[]
    )
    with pytest.raises(SystemExit, match="run_id=1 .* call_no=2 .* http_status=401"):
        command("extract", "--saved", tmp_path / "first")

    resume_calls = [
        make_search_call(3, 2, make_page(1, 2, first=1)),
        make_search_call(4, 1, make_page(5, 5), run=2),
    ]
    write_inputs(
        spark,
        tmp_path,
        search_responses=resume_calls,
        estimate_responses=[make_estimate_call(1, 0, {})],
    )
    assert "complete" in command("extract", "--saved", tmp_path, "--resume", 1)
    assert collect_sorted_rows(warehouse.read(BRONZE_FACTORS), "factor_id") == [
        ("f0",),
        ("f1",),
    ]
