"""Audits of the raw reports against their reference SQL, plus laws."""

import pytest

from caretally.plans import audits as A
from caretally.plans import common

from support import assert_same_rows, spark_rows, sql_rows

CASES = [
    (A.run_week_parse_failures, A.WEEK_PARSE_FAILURES_SQL),
    (A.run_identifier_cast_failures, A.IDENTIFIER_CAST_FAILURES_SQL),
    (A.run_unknown_state_codes, A.UNKNOWN_STATE_CODES_SQL),
    (A.run_duplicate_report_audit, A.DUPLICATE_REPORT_AUDIT_SQL),
    (A.run_dedupe_reports, A.DEDUPE_REPORTS_SQL),
    (A.run_quarantine_invalid_reports, A.QUARANTINE_INVALID_REPORTS_SQL),
    (A.run_hospital_first_last_report, A.HOSPITAL_FIRST_LAST_REPORT_SQL),
    (A.run_hospital_identity_conflicts, A.HOSPITAL_IDENTITY_CONFLICTS_SQL),
    (A.run_namesake_hospitals, A.NAMESAKE_HOSPITALS_SQL),
    (A.run_over_capacity_reports, A.OVER_CAPACITY_REPORTS_SQL),
    (A.run_sentinel_rate_by_hospital, A.SENTINEL_RATE_BY_HOSPITAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), sql_rows(data_dir, sql), job.__name__)


def test_dedupe_is_idempotent_and_covers_every_row(spark, odd):
    raw = common.raw_reports(spark, odd)
    once = A.dedupe_reports(raw)
    assert once.count() == A.dedupe_reports(once).count()
    assert once.subtract(raw).count() == 0
    assert raw.subtract(once).count() == 0


def test_quarantine_splits_every_row(spark, odd):
    from caretally.sources.store import TableStore

    store = TableStore.default(spark, "quarantine_case")
    raw = common.raw_reports(spark, odd)
    rejected = A.quarantine_invalid_reports(raw, common.lookup(spark, odd), store=store)
    assert rejected.count() + store.table("valid_reports").read().count() == raw.count()
    assert store.table("quarantined_reports").read().columns == raw.columns + ["reason"]
