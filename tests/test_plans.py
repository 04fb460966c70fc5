"""Physical plan checks: filters reach the scan, no Cartesian products, no Python in
expression-only jobs."""

import datetime as dt

import pytest

from rillet.plans import edits, words
from tests.helpers import shuffled_rows

EDIT = "edit_id long, user string, ts timestamp, channel string, title string, byte_diff int"


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    edits.bot_edit_share_job, edits.channel_edit_totals_job, edits.chained_agg_job,
    edits.largest_edit_job,
     words.document_word_count_job,
])
def test_expression_only_jobs_stay_in_jvm(spark, data_root, job):
    plan = physical(job(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_edit_jobs_prune_columns(spark, data_root):
    plan = physical(edits.channel_edit_totals_job(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<edit_id:bigint,channel:string,byte_diff:int>" in plan or \
        "struct<edit_id:bigint,channel:string,byte_diff:int>" in plan


def test_editor_sessions_shuffle_the_edits_once(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(k, "ann", start + dt.timedelta(seconds=k), "en", "Tea", 1) for k in range(200)], EDIT) \
        .write.parquet(f"{tmp_path}/edits")
    sessions = edits.editor_sessions(spark.read.parquet(f"{tmp_path}/edits"))
    assert [r["edits"] for r in sessions.collect()] == [200]
    assert [n for n in shuffled_rows(sessions) if n >= 200] == [200]


def test_editor_sessions_with_repeated_edits_and_missing_values(spark):
    def at(minute):
        return dt.datetime(2026, 3, 2, 10) + dt.timedelta(minutes=minute)

    rows = [(1, "ann", at(50), "en", "Tea", 5), (1, "ann", at(50), "en", "Tea", 5), (2, "ann", at(80), "en", "Tea", -2),
            (3, "ann", at(111), None, "Tea", 1), (4, "ann", None, "en", "Tea", 7), (5, "ann", None, "en", "Milk", None),
            (6, None, at(0), "en", "Tea", 1), (7, None, at(500), "en", "Tea", 1), (8, "", at(0), "en", None, None)]
    got = edits.editor_sessions(spark.createDataFrame(rows, EDIT)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("ann", at(50), at(80), 2, 1, 3), ("ann", at(111), at(111), 1, 1, 1), ("ann", None, None, 2, 2, 7),
        (None, at(0), at(500), 2, 1, 2), ("", at(0), at(0), 1, 1, None)], key=str)
    assert edits.editor_sessions(spark.createDataFrame([], EDIT)).collect() == []
