from datetime import date

import pytest

from playshelf import cli
from playshelf.operators.factorization import MllibSolver
from playshelf.operators.least_squares import FitSettings
from playshelf.plans import quality_sql
from tests.comparing import assert_same_rows, run_sql


def test_parses_options_by_parameter_type():
    parse = cli.build_parser().parse_args
    search_args = parse(
        "rank_grid_search --data-dir data --ranks 8 30 --solver mllib".split()
    )
    assert (
        search_args.ranks,
        search_args.solver,
        search_args.output_dir,
        search_args.n_folds,
    ) == ([8, 30], MllibSolver, None, 3)
    trials = parse(
        "export_tune_and_train --data-dir data --trials rank=8 alpha=2.5,seed=1".split()
    ).trials
    assert trials == [FitSettings(rank=8), FitSettings(alpha=2.5, seed=1)]
    backfill_args = parse(
        "daily_trending_backfill --data-dir data --first-date 2024-03-01".split()
    )
    assert backfill_args.first_date == date(2024, 3, 1)
    assert parse(
        "extract_from_database --url u --table t --jdbc-options a=b=c".split()
    ).jdbc_options == [("a", "b=c")]


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert f"usage: playshelf {name}" in capsys.readouterr().out


def test_runs_job_and_writes_result(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "--save-to",
            output_path,
            "threshold_sensitivity",
            "--data-dir",
            awkward_dir,
            "--thresholds",
            "5",
            "60",
        ]
    )
    expected = run_sql(
        awkward_dir, f"FROM ({quality_sql.MATRIX_SIZES}) WHERE min_minutes IN (5, 60)"
    )
    assert_same_rows(spark.read.parquet(output_path).toArrow(), expected)
