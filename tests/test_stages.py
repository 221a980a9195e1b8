"""Test the transform and load stages from CSV files to SQL views, including through the CLI."""

from pathlib import Path

import pandas as pd
import pytest

from gridmart import catalog, cli
from gridmart.plans import load
from gridmart.sources import layouts
from gridmart.warehouse.model import FACT_OUTAGES
from tests.comparison import collect_rows
from tests.made_up import make_consumption_report, outage_report


def write_raw_csv_files(
    output_dir: Path, plain: bool = False, **reports: list[dict]
) -> str:
    """Write one CSV file per feed with pandas to mimic a typical user export."""
    output_dir.mkdir(exist_ok=True)
    for feed in layouts.FEEDS:
        columns = (feed.plain if plain else feed.raw).names
        pd.DataFrame(reports.get(feed.name), columns=columns).to_csv(
            output_dir / f"{feed.name}.csv", index=False
        )
    return str(output_dir)


def test_cli_loads_plain_csv_files_with_default_disco_registry(spark, tmp_path, capsys):
    kano = dict(disco="Kano DisCo")
    raw_dir = write_raw_csv_files(
        tmp_path / "raw",
        plain=True,
        consumption=[make_consumption_report(1, **kano)],
        outages=[
            outage_report(1, **kano),
            outage_report(1, mwh_lost=6.0, **kano),
            outage_report(2),
        ],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "answer")
    cli.main(
        [
            "consolidate",
            "--raw",
            raw_dir,
            "--clean",
            str(tmp_path / "clean"),
            "--warehouse",
            warehouse_dir,
        ]
    )
    assert "1000.00" in capsys.readouterr().out
    sql = "SELECT disco_name, region, total_outages FROM vw_outage_saidi_saifi"
    cli.main(["sql", "--warehouse", warehouse_dir, sql, "--output", output_dir])
    assert collect_rows(spark.read.parquet(output_dir)) == [
        ("Kano DisCo", "North West", 1)
    ]
    cli.main(["report", "band_compliance", "--warehouse", warehouse_dir])
    assert "|Kano DisCo|Band B   |16.0     |1         |0 " in capsys.readouterr().out


def test_cli_rejects_registry_with_duplicate_discos(spark, tmp_path):
    registry_path = tmp_path / "discos.csv"
    registry_path.write_text(
        "disco_name,region\nAlpha DisCo,North\nAlpha DisCo,South\n"
    )
    with pytest.raises(SystemExit, match="'Alpha DisCo' more than once"):
        cli.main(
            [
                "transform",
                "--raw",
                "raw",
                "--clean",
                "clean",
                "--discos",
                str(registry_path),
            ]
        )


def test_cli_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.QUERIES)
    assert all(line.endswith(".") for line in lines)
