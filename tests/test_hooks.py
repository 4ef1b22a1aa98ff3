"""User extension points on small tables."""

import pytest

from rowfreight.plans import hooks_jobs


def test_source_reads_a_folder_of_part_files(spark, tmp_path):
    rows = [(f"j{i}", f"Job {i}", "csv", "contacts", 10) for i in range(5)]
    jobs = spark.createDataFrame(
        rows, "job_id string, job_name string, source_type string, target_entity string, batch_size int"
    )
    jobs.repartition(3).write.parquet(f"{tmp_path}/jobs.parquet")
    out = hooks_jobs.custom_source(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in out) == [(*r, 5) for r in rows]


def test_source_refuses_missing_settings(spark):
    with pytest.raises(ValueError, match="path"):
        hooks_jobs.job_settings(spark, {})
