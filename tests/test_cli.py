import re
from pathlib import Path

import pytest

from epiloom import cli
from tests.comparing import collect_tuples
from tests.feeds import (
    HEADER,
    case_row,
    county_row,
    day,
    mobility_row,
    make_timestamp,
    write_feeds,
)


def test_every_job_has_help_entry_and_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.jobs().items())


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(
        cli.jobs()
    )


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["county_case_forecast", "feeds", "--cutoff", "2020-03-08"]
    ).cutoff == day(7)
    assert parse(["county_outlook", "feeds", "--origin", "2020-03-08"]).origin == day(7)
    assert parse(["outbreak_clusters", "feeds", "--radius-km", "2.5"]).radius_km == 2.5
    assert parse(["full_refresh", "feeds", "--no-resume"]).resume is False
    with pytest.raises(SystemExit):
        parse(["world_cases", "feeds", "--rows", "many"])


def test_save_option_writes_result_as_parquet(spark, odd_dir, tmp_path):
    cli.main(
        ["world_cases", odd_dir, "--rows", "3", "--save", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_builds_cleans_and_queries_warehouse_in_separate_steps(
    warehouse, tmp_path, capsys
):
    data_dir = write_feeds(
        tmp_path, county_raw=[county_row("7", "Alder", "TX", "48", day(0), 31)]
    )
    cli.main(["county_model_build", data_dir, "--output", warehouse.root, "--strict"])
    cli.main(["clean", warehouse.root, "state", "--trial"])
    assert not warehouse.exists("counties.state_dim_clean")
    for _ in range(2):
        cli.main(["clean", warehouse.root, "state"])
    capsys.readouterr()

    cli.main(
        ["sql", warehouse.root, "SELECT * FROM epiloom_views.v_tx_cases_by_county"]
    )
    assert "|2020-03-01| Alder|       31|" in capsys.readouterr().out
    cli.main(["superseded", warehouse.root])
    assert (
        capsys.readouterr().out
        == f"{warehouse.root}/counties/state_dim_clean/v000001\n"
    )


def test_load_csv_accepts_arbitrary_schema(warehouse, tmp_path):
    (tmp_path / "people.csv").write_text("county,people\nAlder,1200\n")
    cli.main(
        ["load_csv", warehouse.root, str(tmp_path / "people.csv"), "staging.people"]
    )
    staged_df = warehouse.table("staging.people")
    assert collect_tuples(staged_df) == [("Alder", 1200, "people.csv", 0, 0)]


def test_clean_reports_missing_upstream_table(warehouse):
    with pytest.raises(SystemExit, match="counties.state_dim has not been written"):
        cli.main(["clean", warehouse.root, "state"])


def test_csv_delivery_and_case_correction_propagate_to_view(spark, warehouse, tmp_path):
    update_metadata = {"received_at": make_timestamp(5)}
    data_dir = write_feeds(
        tmp_path,
        case_raw=[case_row(None, "Norland", day(0), 5)],
        case_updates=[
            case_row(None, "Norland", day(0), 8, update_id=1, **update_metadata),
            case_row("New", "Norland", day(1), 2, update_id=2, **update_metadata),
        ],
        mobility_raw=[mobility_row("NO", "Norland", None, None, day(0), workplaces=-1)],
    )
    (tmp_path / "mobility_csv").mkdir()
    csv_content = f"{HEADER}\nNO,Norland,New,,2020-03-02,,,,,-7,3"
    (tmp_path / "mobility_csv" / "a.csv").write_text(csv_content)
    expected = [(day(1), "Norland", 2, -7.0, 3.0), (day(0), "Norland", 8, -1.0, None)]
    for job in ("late_data_refresh", "full_refresh"):
        cli.main([job, data_dir, "--output", warehouse.root])
        assert collect_tuples(spark.table("epiloom_views.v_world_cross")) == expected
    report_path = str(tmp_path / "report")
    cli.main(
        [
            "world_cases_vs_mobility",
            "nowhere",
            "--output",
            warehouse.root,
            "--save",
            report_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(report_path)) == expected
