import tempfile

from greenwatch.__main__ import find_job, main


def test_show_prints_a_job(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["show", "weekly_mean", f"{data_root}/sf0.001", "--year", "2026", "--rows", "2", "--out", out])
    printed = capsys.readouterr().out
    assert "week_of_year" in printed and "only showing top 2 rows" in printed


def test_unknown_job_is_refused():
    try:
        find_job("no_such_job")
    except SystemExit as stop:
        assert "unknown job" in str(stop)
    else:
        raise AssertionError("expected a refusal")
