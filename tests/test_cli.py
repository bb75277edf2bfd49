import pytest

from morrow.cli import JOBS, main, parse_settings
from morrow.sources.tables import load_table
from tests.support import at, day


@pytest.mark.parametrize(
    ("job", "assignments", "expected"),
    [
        (
            "arma_backtest_run",
            ["order=1,1,0", "window=252"],
            {"order": (1, 1, 0), "window": 252},
        ),
        ("history_sufficiency_check", ["strict=true"], {"strict": True}),
        ("closes_load", ["start=2020-01-01"], {"start": day("2020-01-01")}),
    ],
)
def test_parse_settings_casts_to_declared_types(job, assignments, expected):
    assert parse_settings(JOBS[job], assignments) == expected


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_is_written_to_output_dir(odd_feeds, out):
    main(
        [
            "series_edge_rows",
            odd_feeds,
            "--output-dir",
            out.path,
            "--set",
            "head=1",
            "--set",
            "tail=0",
        ]
    )
    assert {row.t for row in load_table(out / "series_edge_rows").collect()} == {0}
