"""The command line finds every job and runs one."""

from caretally.__main__ import describe, jobs, main


def test_catalogue_lists_jobs_with_descriptions():
    catalogue = jobs()
    for name in ("clean_reports", "monthly_covid_trend", "refresh_tables",
                 "stream_upsert_raw_table", "metric_imputation_model"):
        assert name in catalogue
    assert all(describe(n, f) for n, f in catalogue.items())


def test_run_one_job(spark, sf0001, capsys):
    assert main(["hospital_subtypes", sf0001]) == 0
    assert "hospital_subtypes:" in capsys.readouterr().out
