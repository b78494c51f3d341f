"""Test the CLI end to end, from initializing a warehouse with existing data to exporting prices."""

import itertools

import pytest

from closebook.cli import main
from tests.build import (
    RUN_AT,
    make_bar,
    write_data_dir,
    day,
    make_history_page,
    with_sequential_ids,
    make_response,
)
from tests.compare import rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_cli_runs_pipeline_end_to_end(run, warehouse, tmp_path):
    payloads = [
        make_response("securities_v2", 1, {"securities": [{"id": "a"}]}),
        make_history_page(2, "a", [make_bar(None, "2024-11-01")]),
    ]
    input_dir = write_data_dir(
        tmp_path / "data",
        raw_payloads=with_sequential_ids("payload_id", payloads),
        feed_bars=[make_bar("a", "2024-10-31", bar_id=1, close=1)],
        price_patches=[
            make_bar("a", "2024-11-01", patch_id=1, set_columns=["close"], close=2)
        ],
    )
    warehouse_args = ("--warehouse", warehouse.root)
    nightly_args = (
        "nightly",
        *warehouse_args,
        "--input",
        f"{input_dir}/raw_payloads.parquet",
        "--run-at",
        RUN_AT.isoformat(),
    )
    run("adopt", *warehouse_args, "--data", input_dir)
    run(
        "refresh-masters",
        *warehouse_args,
        "--input",
        f"{input_dir}/raw_payloads.parquet",
    )
    run(*nightly_args, "--dry-run")
    assert rows(warehouse.read("security_prices")) == []
    run(*nightly_args)
    run("insert-bars", *warehouse_args, "--input", f"{input_dir}/feed_bars.parquet")
    run(
        "stream",
        "patches",
        *warehouse_args,
        "--input",
        f"{input_dir}/price_patches.parquet",
    )
    run("compact", "security_prices", *warehouse_args)
    run("export-prices", *warehouse_args, "--output", tmp_path / "out")
    (exported_file,) = (tmp_path / "out").glob("*.csv")
    assert [line.split(",")[9] for line in exported_file.read_text().splitlines()] == [
        "close",
        "1.000000",
        "2.000000",
    ]


def test_fetch_windows_slices_and_reports_reflect_current_warehouse_state(
    spark, run, warehouse, tmp_path
):
    payloads = [
        make_response("securities_v2", 1, {"securities": [{"id": "listed"}]}),
        *(
            make_history_page(2 + n, secid, [make_bar(None, "2024-11-04", close=3)])
            for n, secid in enumerate(["listed", "gone"])
        ),
    ]
    input_dir = write_data_dir(
        tmp_path / "data",
        securities=[{"secid": "gone"}],
        raw_payloads=with_sequential_ids("payload_id", payloads),
    )
    output_dirs = (str(tmp_path / f"result-{number}") for number in itertools.count())

    def run_and_read(*args):
        run(
            *args,
            "--warehouse",
            warehouse.root,
            "--save-to",
            output_dir := next(output_dirs),
        )
        return spark.read.parquet(output_dir)

    run("adopt", "--warehouse", warehouse.root, "--data", input_dir)
    run_at_args = ("--run-at", RUN_AT.isoformat())
    assert rows(run_and_read("plan-fetches", *run_at_args), "secid", "route") == [
        ("gone", "range")
    ]
    next_fetch_plan = run_and_read(
        "cycle", "--input", f"{input_dir}/raw_payloads.parquet", *run_at_args
    )
    assert rows(next_fetch_plan) == [
        ("listed", day("2024-11-05"), day("2024-11-05"), False, "snapshot")
    ]
    assert rows(run_and_read("plan-fetches", *run_at_args), "secid", "route") == [
        ("listed", "skip")
    ]
    sliced = run_and_read(
        "slice",
        "security_prices",
        "--columns",
        "close",
        "secid",
        "--where",
        '{"date": "2024-11-04"}',
    )
    assert rows(sliced) == [("listed", 3)]
    assert rows(run_and_read("report", "coverage"), "secid", "n_bars") == [
        ("listed", 1)
    ]
    for invalid_args in (["nothing"], ["securities", "--columns", "nothing"]):
        with pytest.raises(ValueError, match="nothing"):
            run_and_read("slice", *invalid_args)


def test_convert_history_reads_tsv_files(run, tmp_path, capsys):
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "na.tsv").write_text(
        "Symbol\tDatetime\tclose\nNA\t2024-01-02 05:00:00\t11300\n"
    )
    listings = tmp_path / "listings.tsv"
    listings.write_text("Exchange\tName\tSymbol\nNYSE\tSome Bank\tNA\n")
    run(
        "convert-history",
        "--input",
        tmp_path / "history",
        "--listings",
        listings,
        "--output",
        tmp_path / "out",
    )
    assert "1.13" in capsys.readouterr().out


def test_query_runs_by_name(run, data_dir, capsys):
    run("query", "plan_fetch_windows", "--data", data_dir)
    assert "start_date" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", "nothing", "--data", data_dir)
