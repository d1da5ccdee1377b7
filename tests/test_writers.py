"""Table writers: reruns leave the written tables unchanged."""

import tempfile

from loadscope.plans import jobs


def test_ingest_writer_rerun_loads_each_file_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="loadscope-ingest-")
    for _ in range(2):
        jobs.write_reading_files(spark, folder, f"{out}/readings", f"{out}/quarantine")
    typed = spark.read.parquet(f"{out}/readings")
    assert typed.count() == jobs.ingest_reading_files(spark, folder).count()
    assert typed.select("file_name", "line_no").distinct().count() == typed.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == jobs.quarantine_reading_lines(spark, folder).count()
