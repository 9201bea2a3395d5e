"""Jobs give the same result however their table is stored, and odd texts are judged exactly."""

import pytest
from pyspark.sql import functions as F

from framelake.functions.kafka import decimal_id
from framelake.plans import landing, profiles
from framelake.sources import workspace
from framelake.streaming import jobs


@pytest.fixture()
def in_three_files(spark, sf0001, scratch):
    for name in ("schemas", "topic_configs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/envelopes.parquet").repartition(3).write.parquet(f"{scratch}/envelopes.parquet")
    return scratch


@pytest.mark.parametrize("job", [jobs.archive_raw_envelopes, jobs.land_event_struct_gzip, jobs.minute_counts_stream])
def test_streams_read_a_table_of_many_files(spark, sf0001, in_three_files, job):
    one, three = job(spark, sf0001), job(spark, in_three_files)
    assert one.count() > 0
    assert one.exceptAll(three).isEmpty() and three.exceptAll(one).isEmpty()


def test_planning_a_report_starts_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning")
    profiles.approx_hot_keys(spark, sf0001)
    started = [j for j in tracker.getJobIdsForGroup("planning")]
    spark.sparkContext.setJobGroup("", "")
    assert len(started) <= 1  # reading a file's schema may take one


def test_an_id_does_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([("4242",), ("4242\n",), ("4242\r\n",), ("-7",)], "t string")
    assert [r[0] for r in rows.select(decimal_id(F.col("t"))).collect()] == [4242, None, None, -7]


def test_text_after_an_object_is_not_json(spark):
    # Lines made up for this test.
    lines = ['{"id":1,"message":"a"}', '{"id":1,"message":"a"}] garbage', '{"id":1,"message":"a"},{"id":2}', '{"id":1,"message":"a"},"x"', ""]
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string")
    found = {r["line_no"]: r["error"] for r in landing.parse_landed_lines(rows).collect()}
    assert found == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json"}


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = type("Conf", (), {"get": staticmethod(lambda key, default: default)})()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.checkpoint_root(Session())
