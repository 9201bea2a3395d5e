"""Restored topics, replays for consumer groups and purged landing files, against plain Python."""

import os
from collections import defaultdict
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from framelake.plans import decode_jobs, purge, replay, restore
from framelake.sources import tables
from framelake.sources.versions import VersionedTables


def last_commits(spark, folder):
    commits = sorted(tables.read_table(spark, folder, "committed_offsets").collect(), key=lambda r: (r.committed_at, r.commit_seq))
    return {(r.group_id, r.topic, r.partition): r.offset for r in commits}


def held_offsets(spark, folder):
    held = defaultdict(set)
    for r in tables.read_envelopes(spark, folder).select("topic", "partition", "offset").collect():
        held[r.topic, r.partition].add(r.offset)
    return held


def test_restored_topics_keep_their_order_and_groups_their_unread_records(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(restore, "STRETCH_BITS", 5)  # many stretches in a small table
    out = os.path.join(scratch, "restored")
    rows = restore.restore_topic_from_archive(spark, odd, out)
    held = held_offsets(spark, odd)
    expected = {(*at, k, offset) for at, own in held.items() for k, offset in enumerate(sorted(own))}
    got = rows.select("topic", "partition", "offset", "source_offset").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    source = tables.read_envelopes(spark, odd).select("topic", "partition", F.col("offset").alias("source_offset"), "key", "value", "timestamp", "timestampType")
    assert rows.drop("offset").exceptAll(source).count() == 0
    for path in (os.path.join(out, "records", f) for f in os.listdir(os.path.join(out, "records")) if f.endswith(".parquet")):
        inside = [tuple(r) for r in spark.read.parquet(path).coalesce(1).select("topic", "partition", "offset").collect()]
        assert inside == sorted(inside)
    positions = {tuple(r)[:3]: r.position for r in spark.read.parquet(os.path.join(out, "positions")).collect()}
    assert positions == {k: None if p is None else sum(o < p for o in held[k[1:]]) for k, p in last_commits(spark, odd).items()}
    again = restore.renumbered(rows.drop("source_offset"))
    assert again.where("offset <> source_offset").count() == 0


@pytest.mark.parametrize("limit", [None, 900])
def test_groups_get_each_unread_record_once_over_stops_and_restarts(spark, odd, scratch, limit):
    env, commits = tables.read_envelopes(spark, odd), tables.read_table(spark, odd, "committed_offsets")
    catalog, data = decode_jobs.load_catalog(spark, odd), VersionedTables(spark, os.path.join(scratch, "data"))
    middle = env.agg(F.percentile_approx("offset", 0.5)).first()[0]
    if limit is None:
        assert replay.replay(env.where(F.col("offset") < middle), commits, catalog, data) == 1  # the rest arrives later
    else:
        assert replay.replay(env, commits, catalog, data, limit, most_batches=1) == 1
        most = data.read()["records"].select("topic", "partition", "offset").distinct().count()
        assert 0 < most <= limit
        limit *= 5
    data.begin("000000000001").write("records", data.read()["records"])  # a batch that was stopped before its commit
    assert replay.replay(env, commits, catalog, data, limit) >= 1
    assert replay.replay(env, commits, catalog, data, limit) == 0
    got = data.read()["records"].collect()
    held = held_offsets(spark, odd)
    expected = {(*k, o) for k, p in last_commits(spark, odd).items() if p is not None for o in held[k[1:]] if o >= p}
    assert len(got) == len(expected) and {(r.group_id, r.topic, r.partition, r.offset) for r in got} == expected
    decoded = {(r.topic, r.partition, r.offset): (r.id, r.message, r.error) for r in decode_jobs.decode_by_id(spark, odd).collect()}
    assert all((r.id, r.message, r.error) == decoded.get((r.topic, r.partition, r.offset), (None, None, None)) for r in got)


@pytest.mark.parametrize("line, ids", [
    ('{"id":5,"message":"m"}', [5]), ('{"ID":" 005\\n","id":7}', [5, 7]), ('{"id":1,"id":2}', [1, 2]), ('{"id":50e-1}', [5]),
    ('{"id":5.5,"Id":"5.0"}', []), ('{"a":{"id":5}}', []), ('{"id":1e99999999999999999999}', []), ('{"id":9223372036854775808}', []), ("{}", []),
    ('{"id":true,"iD":null}', []), ("", None), (None, None), ("[5]", None), ('{"id":5', None), ('{"id":NaN}', None), ("{'id':5}", None), ('{"id":5} {}', None),
    ('{"id":' + "[" * 200_000 + "]" * 200_000 + "}", None),
])
def test_ids_of_made_up_lines(line, ids):
    assert purge.ids_of_line(line) == ids


def test_lines_about_deleted_ids_go_and_all_others_stay(spark, odd, scratch):
    out = os.path.join(scratch, "purged")
    actions = {(r.file_path, r.line_no): r.action for r in purge.purge_deleted_from_landing(spark, odd, out).collect()}
    env, catalog = tables.read_envelopes(spark, odd), decode_jobs.load_catalog(spark, odd)
    events = [(r.timestamp, r.topic, r.partition, r.offset, r.id, False) for r in decode_jobs.typed_records(env, catalog, "timestamp").collect() if r.id is not None]
    for r in env.where("value is null and key is not null").collect():
        text = bytes(r.key).decode("utf-8", "replace")
        if text.removeprefix("-").isascii() and text.removeprefix("-").isdigit() and -(2**63) <= int(text) < 2**63:
            events.append((r.timestamp, r.topic, r.partition, r.offset, int(text), True))
    deleted = {e[4]: e[5] for e in sorted(events)}
    lines = tables.read_table(spark, odd, "json_landing").collect()
    kept = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r.file_path, r.line_no)):
        ids = purge.ids_of_line(r.line)
        action = "review" if ids is None else "remove" if any(deleted.get(i) for i in ids) else "keep"
        assert actions[r.file_path, r.line_no] == action
        if action != "remove":
            kept[r.file_path].append(r.line)
    assert len(actions) == len(lines) and set(actions.values()) == {"keep", "remove", "review"}
    written = defaultdict(bytes)
    for folder, _, files in sorted(os.walk(os.path.join(out, "files"))):
        for name in sorted(f for f in files if f.startswith("part-")):
            with open(os.path.join(folder, name), "rb") as file:
                written[unquote(os.path.basename(folder).removeprefix("file_path="))] += file.read()
    assert written == {path: "".join(x + "\n" for x in own).encode() for path, own in kept.items()}
