"""Hourly publishing that stops when too much is refused, against plain Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from framelake.plans import decode_jobs, gated, publish
from framelake.sources import tables
from framelake.sources.versions import VersionedTables


def expected(outbox, refused, limit, sent_before=()):
    hour = lambda r: r.created_at.replace(minute=0, second=0, microsecond=0)
    queued = Counter(map(hour, outbox))
    bad = Counter(hour(r) for r in outbox if r.outbox_seq in refused)
    rows, stopped = [], False
    for h in sorted(queued):
        if h in sent_before:
            status = "sent"
        elif stopped:
            status = "waiting"
        else:
            stopped = 100 * bad[h] > limit * queued[h]
            status = "stopped" if stopped else "sent"
        rows.append((h, queued[h], bad[h], queued[h] - bad[h] if status == "sent" else 0, status))
    return rows


@pytest.mark.parametrize("limit", [10, 40, 100])
def test_hours_until_one_is_refused(spark, odd, scratch, limit):
    outbox = tables.read_table(spark, odd, "outbox").collect()
    refused = {r.outbox_seq for r in publish.require_fields(spark, odd).collect() if not r.valid}
    got = gated.publish_outbox_gated(spark, odd, limit, os.path.join(scratch, "run"))
    assert sorted(map(tuple, got.collect())) == expected(outbox, refused, limit)


def test_a_later_run_goes_on_where_one_stopped(spark, sf001, scratch):
    configs, schemas, catalog = tables.read_topic_configs(spark, sf001), tables.read_schemas(spark, sf001), decode_jobs.load_catalog(spark, sf001)
    data = VersionedTables(spark, os.path.join(scratch, "data"))
    good = tables.read_table(spark, sf001, "outbox").where("id is not null and message is not null").limit(400)
    publish.check_outbox(good, configs).where("valid").select(good.columns).write.parquet(os.path.join(scratch, "outbox"))
    outbox = spark.read.parquet(os.path.join(scratch, "outbox"))
    middle = outbox.agg(F.percentile_approx("created_at", 0.5)).first()[0]
    broken = outbox.withColumn("message", F.when(F.col("created_at") < F.lit(middle), F.col("message")))  # made-up fault
    job = lambda rows: gated.publish_hours(rows, configs, schemas, catalog, data)
    first = job(broken).groupBy("status").count().collect()
    assert {r.status for r in first} == {"sent", "stopped", "waiting"}
    before = data.read()["published"].count()
    assert 0 < before < outbox.count()
    assert {r.status for r in job(outbox).collect()} == {"sent"}
    assert job(outbox).agg(F.sum("sent")).first()[0] == outbox.count()
    framed = publish.frame_outbox(publish.check_outbox(outbox, configs), catalog, configs, schemas)
    assert_same_rows(rows_of_spark(data.read()["published"]), rows_of_spark(framed.select(data.read()["published"].columns)))
