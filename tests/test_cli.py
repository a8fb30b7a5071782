"""End-to-end CLI tests that check exit codes and printed tables using synthetic input files."""

import pyarrow.parquet as pq
import pytest

from marketframe.cli import main
from tests.building import make_arrow_table, make_feed_row

STOCKS_YAML = (
    "stocks: [{symbol: M&M.X, company_name: Mills, sector: Tools, exchange: X}]"
)
PRICES_CSV = (
    "Date,Open,High,Low,Close,Volume\n2024-01-01,1,9,1,8,100\n2024-01-02,1,9,1,9,200\n"
)


@pytest.fixture
def command(store):
    return lambda name, *options: main(
        [name, "--store", store.root, *map(str, options)]
    )


def test_run_check_dashboard_and_sql_commands(command, tmp_path, capsys):
    (tmp_path / "stocks.yaml").write_text(STOCKS_YAML)
    (tmp_path / "M&M.X.csv").write_text(PRICES_CSV)
    vendor_args = ["--vendor-url", tmp_path.as_uri() + "/{symbol}.csv"]
    instrument_args = ["--instruments", tmp_path / "stocks.yaml"]
    for run_time in ("2024-01-01T14:00", "2024-01-02T14:00"):
        assert (
            command(
                "run",
                *instrument_args,
                *vendor_args,
                "--incremental",
                "--run-time",
                run_time
            )
            == 0
        )
    assert command("check", "--run-time", "2024-01-10") == 1

    command(
        "dashboard", "--sector", "Tools", "--start", "2024-01-02", "--end", "2024-01-02"
    )
    stdout = capsys.readouterr().out
    assert "12.50%" in stdout and "MA (7d)" in stdout

    statement = """
        SELECT sum(volume) * 7 FROM fact_daily_prices
        WHERE trade_date >= :start AND array_contains(:symbols, symbol)"""
    command(
        "sql",
        statement,
        "--date",
        "start",
        "2024-01-02",
        "--list",
        "symbols",
        "A",
        "M&M.X",
    )
    assert "1400" in capsys.readouterr().out


def test_file_import_and_stream_write_to_same_landing_table(command, store, tmp_path):
    for folder in ("files", "inbox"):
        (tmp_path / folder).mkdir()
    (tmp_path / "files" / "^A B.csv").write_text(PRICES_CSV)
    bars = make_arrow_table(
        "feed_bars", [make_feed_row("^A B", 2, 5.0), make_feed_row("^A B", 3, 6.0)]
    )
    pq.write_table(bars, tmp_path / "inbox" / "1.parquet")
    command("import-files", tmp_path / "files")
    command("stream", "land-feed", tmp_path / "inbox")
    command("compact")
    assert [row.close for row in store.landing.read().orderBy("id").collect()] == [
        8,
        9,
        6,
    ]


def test_predefined_query_writes_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "symbol_health", "--data", awkward_dir, "--output", output]) == 0
    )
    assert "healthy" in spark.read.parquet(output).columns
