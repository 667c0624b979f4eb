"""Queries that SQL can state, compared row for row with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import diff, duckdb_rows, spark_rows
from conftest import data_dir
from spanscape.functions.names import OPERATION_PARTS_SQL, SPLIT_OPERATION_NAME_SQL
from spanscape.functions.time import EPOCH_MILLIS_SQL
from spanscape.operators.offsets import CONSUMER_LAG_SQL, CURRENT_COMMITTED_OFFSETS_SQL
from spanscape.operators.quality import REDELIVERED_MESSAGES_SQL
from spanscape.operators.records import KEY_BY_TOKEN_SQL, SPANS_TO_RECORDS_SQL, VALIDATE_SPANS_SQL
from spanscape.plans import jobs
from spanscape.sources.registry import RESOLVE_WRITER_SCHEMAS_SQL, WRITER_SCHEMA_USAGE_SQL
from spanscape.sources.samples import LOAD_RECORD_SAMPLES_SQL

CASES = [
    (jobs.spans_to_records_job, SPANS_TO_RECORDS_SQL),
    (jobs.validate_spans_job, VALIDATE_SPANS_SQL),
    (jobs.epoch_millis_job, EPOCH_MILLIS_SQL),
    (jobs.operation_parts_job, OPERATION_PARTS_SQL),
    (jobs.split_operation_name_job, SPLIT_OPERATION_NAME_SQL),
    (jobs.key_by_token_job, KEY_BY_TOKEN_SQL),
    (jobs.load_record_samples_job, LOAD_RECORD_SAMPLES_SQL),
    (jobs.current_committed_offsets_job, CURRENT_COMMITTED_OFFSETS_SQL),
    (jobs.consumer_lag_job, CONSUMER_LAG_SQL),
    (jobs.resolve_writer_schemas_job, RESOLVE_WRITER_SCHEMAS_SQL),
    (jobs.writer_schema_usage_job, WRITER_SCHEMA_USAGE_SQL),
    (jobs.redelivered_messages_job, REDELIVERED_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    path = data_dir(folder)
    got = spark_rows(job(spark, path))
    want = duckdb_rows(sql, path)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)
