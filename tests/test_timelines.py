"""Timelines, consumer lag and merged landing files against plain Python."""

import os
from collections import defaultdict

import pytest

from compare import assert_same_rows, rows_of_spark
from framelake.plans import decode_jobs, landing, log_jobs, timelines
from framelake.sources import tables


@pytest.fixture(params=["sf0001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_message_periods(spark, data_dir):
    events = log_jobs.upsert_events(tables.read_envelopes(spark, data_dir), decode_jobs.load_catalog(spark, data_dir))
    moments = {}
    for e in events.collect():
        order = (e.topic, e.partition, e.offset)
        if (e.id, e.timestamp) not in moments or moments[e.id, e.timestamp][0] < order:
            moments[e.id, e.timestamp] = (order, None if e.deleted else e.message)
    by_id = defaultdict(list)
    for (entity, at), (_, message) in sorted(moments.items(), key=lambda x: x[0]):
        if not by_id[entity] or by_id[entity][-1][1] != message:
            by_id[entity].append((at, message))
    expected = [
        (entity, message, str(at), str(nxt[0]) if nxt else None)
        for entity, states in by_id.items()
        for (at, message), nxt in zip(states, [*states[1:], None])
        if message is not None
    ]
    got = [(r.id, r.message, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in timelines.entity_history(spark, data_dir).collect()]
    assert_same_rows(sorted(got, key=repr), sorted(expected, key=repr))
    current = {(r[0], r[1]) for r in got if r[3] is None}
    assert current == {(r.id, r.message) for r in log_jobs.upsert_latest_by_id(spark, data_dir).collect()}


def test_enriched_as_of(spark, data_dir):
    env, catalog = tables.read_envelopes(spark, data_dir), decode_jobs.load_catalog(spark, data_dir)
    typed = decode_jobs.typed_records(env, catalog, "timestamp").where("topic = 'topic' AND NOT cast_failed").collect()
    evolved = decode_jobs.flatten_records(env, catalog).where("topic = 'evolved'").collect()
    known = defaultdict(list)
    for r in evolved:
        known[r.id].append((r.timestamp, r.partition, r.offset, r.source, r.tag))
    expected = set()
    for r in typed:
        match = max((k for k in known[r.id] if k[0] <= r.timestamp), key=lambda k: k[:3], default=(None,) * 5)
        expected.add((r.partition, r.offset, str(r.timestamp), r.id, r.message, match[3], match[4], str(match[0])))
    got = [(*r[:2], str(r.timestamp), *r[3:7], str(r.matched_at)) for r in timelines.enrich_topic_as_of(spark, data_dir).collect()]
    assert_same_rows(sorted(got, key=repr), sorted(expected, key=repr))


def test_merged_landing_files(spark, data_dir, scratch):
    out = os.path.join(scratch, "merged")
    got = rows_of_spark(landing.compact_json_landing(spark, data_dir, out))
    dropped = {r.file_path for r in landing.json_landing_duplicate_files(spark, data_dir).collect()}
    folders = defaultdict(list)
    for r in sorted(tables.read_table(spark, data_dir, "json_landing").collect(), key=lambda r: (r.file_path.encode(), r.line_no)):
        if r.file_path not in dropped:
            folders[r.file_path.rsplit("/", 1)[0]].append((r.line, r.file_path, r.line_no))
    expected = [(folder, i, *line) for folder, lines in folders.items() for i, line in enumerate(lines, 1)]
    assert_same_rows(got, sorted(expected, key=repr))
    written = []
    for folder, _, names in os.walk(os.path.join(out, "files")):
        parts = [n for n in names if n.startswith("part-")]
        assert len(parts) <= 1
        for name in parts:
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                written.append(f.read())
    assert sorted(written) == sorted("".join(line + "\n" for line, *_ in lines) for lines in folders.values())
