import pytest

from tests.grids import Grid, make_location, make_reading, make_tariff
from tests.helpers import collect_sorted_rows
from voltloom import cli
from voltloom.queries.index import QUERIES
from voltloom.streaming.watermarked import TRIP_BURSTS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*argv):
        cli.main(argv)
        return capsys.readouterr().out

    return run_cli


def test_update_then_query_warehouse(spark, run, landing_dir, warehouse, tmp_path):
    readings = [make_reading(1, 1, 0), make_reading(None, 1, 0)]
    Grid(
        readings, locations=[make_location(1)], tariffs=[make_tariff("A", 150.0)]
    ).land(landing_dir)
    update_args = ("update", "--landing", landing_dir, "--storage", warehouse.root)
    data_args = ("--data", warehouse.root)
    output_path = str(tmp_path / "result")

    with pytest.raises(SystemExit, match="valid_meter_id"):
        run(*update_args)
    assert "billing_by_area" in run(
        *update_args, "--set-aside", "--live", "trip_bursts"
    )
    assert warehouse.has(TRIP_BURSTS)

    run(
        "query",
        "area_period_cost",
        "--area",
        "harb",
        "--output",
        output_path,
        *data_args
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "total_cost_naira") == [
        (3.0,)
    ]
    assert "Harbour" in run("sql", "SELECT area_name FROM billing_summary", *data_args)
    assert "3 naira" in run("ask", "What did Harbour pay today?", *data_args)

    with pytest.raises(SystemExit, match="tariffs lies in the landing area"):
        run("query", "dim_tariffs", "--storage", warehouse.root, *data_args)
    assert "150.0" in run(
        "query", "snapshot_scan", "--table", "dim_tariffs", *data_args
    )


def test_list_prints_one_line_description_per_query(run):
    lines = run("list").splitlines()

    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_rejects_unsupported_query_option(run):
    with pytest.raises(SystemExit, match="total_energy takes no area"):
        run("query", "total_energy", "--data", "anywhere", "--area", "Harbour")
