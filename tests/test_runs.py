"""Runs that fail, are repeated or overlap with readers: nothing twice, nothing by halves."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from framelake.plans import decode_jobs, landing, versioned
from framelake.sources import tables, versions, workspace
from framelake.sources.versions import VersionedTables
from framelake.streaming import jobs as streaming


def numbers(spark, *ns):
    return spark.createDataFrame([(n,) for n in ns], "n int").repartition(3)


def held(read, name="a"):
    return sorted(r.n for r in read[name].collect()) if name in read else []


def test_runs_show_up_whole_and_once(spark, scratch):
    data = VersionedTables(spark, os.path.join(scratch, "data"))
    assert data.read() == {} and not data.merge()
    first = data.begin("1")
    first.write("a", numbers(spark, 1, 2))
    assert data.read() == {}  # between two writes
    failed, first = first, data.begin("1")  # the run died; it is repeated
    first.write("a", numbers(spark, 1, 2))
    first.write("b", numbers(spark, 9))
    assert first.commit() and not failed.commit()
    assert held(data.read()) == [1, 2] and held(data.read(), "b") == [9]
    second = data.begin("2")
    second.write("a", numbers(spark, 3))
    assert second.commit()
    reader = data.read()
    assert data.merge()
    assert reader["a"].count() == 3  # a reader under way keeps its files
    third = data.begin("3")
    third.write("a", numbers(spark, 4))
    assert third.commit()
    assert [held(data.read(x)) for x in ("0", "1", "2", "3", None)] == [[], [1, 2], [1, 2, 3], [1, 2, 3, 4], [1, 2, 3, 4]]
    assert len(data.read("2")["a"].inputFiles()) == 1 and held(data.read("2"), "b") == [9]


def test_merging_a_large_table_makes_several_files(spark, scratch, monkeypatch):
    data = VersionedTables(spark, os.path.join(scratch, "data"))
    for run in ("1", "2"):
        new = data.begin(run)
        new.write("large", spark.range(4000).selectExpr("cast(id as int) n").repartition(4))
        new.write("small", numbers(spark, int(run)))
        assert new.commit()
    monkeypatch.setattr(versions, "FILE_BYTES", 10_000)
    assert data.merge()
    merged = data.read()
    assert 1 < len(merged["large"].inputFiles()) < 8 and len(merged["small"].inputFiles()) == 1
    assert held(merged, "large") == sorted([*range(4000)] * 2) and held(merged, "small") == [1, 2]


def test_reading_many_runs_looks_into_no_files(spark, scratch):
    data = VersionedTables(spark, os.path.join(scratch, "data"))
    for n in range(4):
        run = data.begin(str(n))
        run.write("a", numbers(spark, n))
        assert run.commit()
    spark.sparkContext.setJobGroup("reading", "")
    try:
        read = data.read()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("reading")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert len(jobs) == 1  # the manifests'
    assert held(read) == [0, 1, 2, 3]
    # Runs that noted no columns, or that have other ones.
    path = os.path.join(scratch, "elsewhere")
    spark.createDataFrame([(4, "x")], "n int, more string").write.parquet(path)
    late = data.begin("4")
    late.add("a", path)
    assert late.commit()
    assert sorted((r.n, r.more) for r in data.read()["a"].collect()) == [(0, None), (1, None), (2, None), (3, None), (4, "x")]
    assert data.merge() and held(data.read()) == [0, 1, 2, 3, 4] and data.read()["a"].columns == ["n", "more"]


def test_daily_runs_of_the_log(spark, odd, scratch):
    env, catalog = tables.read_envelopes(spark, odd), decode_jobs.load_catalog(spark, odd)
    data = VersionedTables(spark, os.path.join(scratch, "data"))
    some = versioned.land_days(env.where(F.col("timestamp") < "2026-03-06"), catalog, data)
    rest = versioned.land_days(env, catalog, data)
    assert some and rest and not set(some) & set(rest) and versioned.land_days(env, catalog, data) == []
    data.merge(2)
    records = decode_jobs.decode_records(env, catalog).withColumn("table_name", F.when(F.col("error").isNull(), "records").otherwise("rejects"))
    gone = env.where("value is null").selectExpr("topic", "partition", "offset", "null as id", "null as message", "null as error", "'deletes' as table_name")
    place = env.select("topic", "partition", "offset", "key", F.to_date("timestamp").alias("run_date")).distinct()
    expected = records.unionByName(gone).distinct().join(place, ["topic", "partition", "offset"])
    for day in (None, dt.date(2026, 3, 4), dt.date(2026, 3, 9), dt.date(2020, 1, 1)):
        got = versioned.landed_rows(data, day)
        assert_same_rows(rows_of_spark(got), rows_of_spark(expected.where(F.lit(True) if day is None else F.col("run_date") <= F.lit(day)).select(got.columns)))


def test_repeated_appends_add_nothing(spark, odd, scratch, monkeypatch):
    env, catalog = tables.read_envelopes(spark, odd), decode_jobs.load_catalog(spark, odd)
    dataset, quarantine = os.path.join(scratch, "records"), os.path.join(scratch, "quarantine")
    first, second = landing.offset_slices(env, 2)
    landing.append_run(first, catalog, dataset, quarantine, "one")
    before = sorted(os.listdir(dataset))
    land_once = workspace.land_once

    def failing(spark, write, folder, name):
        if folder == quarantine:
            raise OSError("made-up failure between the two writes")
        land_once(spark, write, folder, name)

    monkeypatch.setattr(workspace, "land_once", failing)
    with pytest.raises(OSError):
        landing.append_run(second, catalog, dataset, quarantine, "two")
    monkeypatch.undo()
    for name, part in (("two", second), ("two", second), ("one", first)):
        landing.append_run(part, catalog, dataset, quarantine, name)
    assert set(before) <= set(os.listdir(dataset))  # earlier files stay as they are
    decoded = decode_jobs.decode_records(env, catalog)
    assert_same_rows(rows_of_spark(spark.read.schema("id bigint, message string").json(dataset)), rows_of_spark(decoded.where("error is null").select("id", "message")))
    assert spark.read.parquet(quarantine).count() == decoded.where("error is not null").count()


def test_files_move_on_after_a_failure(spark, scratch):
    folder = os.path.join(scratch, "flat")
    write = lambda path: numbers(spark, 1, 2, 3, 4, 5, 6).write.mode("overwrite").parquet(path)
    workspace.land_once(spark, write, folder, "b0")
    # As if the job had died while it was moving files: one is back where it came from.
    moved = next(f for f in sorted(os.listdir(folder)) if f.startswith("b0-"))
    os.rename(os.path.join(folder, moved), os.path.join(folder, "_staged", "b0", moved.removeprefix("b0-")))
    assert spark.read.parquet(folder).count() < 6
    workspace.land_once(spark, write, folder, "b0")
    assert sorted(r.n for r in spark.read.parquet(folder).collect()) == [1, 2, 3, 4, 5, 6]


def test_landed_events_have_one_column(spark, odd, scratch):
    landed = streaming.land_event_struct_gzip(spark, odd, os.path.join(scratch, "run"))
    assert spark.read.parquet(os.path.join(scratch, "run", "events")).columns == landed.columns == ["Event"]


def test_caller_code_leaves_nothing_when_a_partition_fails(spark, odd, scratch):
    source, run, broken = os.path.join(scratch, "log"), os.path.join(scratch, "run"), os.path.join(scratch, "broken")
    tables.read_envelopes(spark, odd).repartition(3, "offset").write.parquet(source)
    catalog = decode_jobs.load_catalog(spark, odd)
    open(broken, "w").close()

    def shout(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for n, batch in enumerate(batches):
            yield pa.record_batch([pc.utf8_upper(batch["message"])], ["shout"])
        if os.path.exists(broken):
            raise RuntimeError("made-up failure after the records were written")

    job = lambda: streaming.write_batches(tables.stream_envelope_archive(spark, source), catalog, run, code=shout, columns="shout string")
    with pytest.raises(Exception, match="made-up failure"):
        job()
    with pytest.raises(Exception):
        spark.read.parquet(os.path.join(run, "batches")).count()
    os.remove(broken)
    got = spark.read.parquet(job()).select("shout")
    expected = decode_jobs.decode_records(tables.read_envelopes(spark, odd), catalog).where("error is null")
    assert got.count() == expected.count() and got.exceptAll(expected.select(F.upper("message"))).count() < got.count() / 10  # letters like ß differ


def test_console_lines_are_printed(spark, odd, scratch):
    console = os.path.join(scratch, "console")

    def echo(line):
        with open(console, "a") as out:
            out.write(line.replace("\n", " ").replace("\r", " ") + "\n")

    got = streaming.land_message_text(spark, odd, run_dir=os.path.join(scratch, "run"), echo=echo)
    with open(console, newline="\n") as lines:
        printed = lines.read().split("\n")[:-1]
    assert len(printed) == got.count() and all(x.startswith("received: ") for x in printed)
