"""Tests that retrying a task after a mid-task failure does not lose or duplicate rows."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from quaymart.llm.archives.warc import read_warc, write_warc
from quaymart.llm.sharding import shuffle_into_shards
from tests.comparing import collect_sorted_rows


def inject_task_failures(df):
    """Return the same rows, but make tasks fail partway through their first attempt."""

    @F.udf("boolean")
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 700 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return True

    return df.filter(fail_on_first_attempt("id"))


def test_shuffle_is_deterministic_across_task_retries(spark):
    df = spark.range(0, 4000, 1, 4)
    expected, actual = (
        collect_sorted_rows(shuffle_into_shards(input_df, 3, stored=True))
        for input_df in (df, inject_task_failures(df))
    )
    assert actual == expected


def test_warc_records_are_written_exactly_once_across_task_retries(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    records_df = inject_task_failures(spark.range(0, 4000, 1, 4)).selectExpr(
        "string(id) AS record_id", "NULL AS head", "'x' AS payload"
    )
    write_warc(records_df, str(tmp_path))
    assert sorted(
        int(record_id)
        for (record_id,) in collect_sorted_rows(
            read_warc(spark, str(tmp_path)), "record_id"
        )
    ) == list(range(4000))
