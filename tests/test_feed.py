"""Raw messages become typed responses; whatever can't be read is set aside unchanged."""

import json
from collections import Counter
from datetime import datetime

import pytest

from callscope import jobs
from callscope.plans.feed import RESPONSE_FEED_INGEST_SQL, response_feed_ingest
from callscope.schemas import SCHEMAS
from callscope.sources.tables import SupportTables
from tests.compare import assert_same_rows

RECEIVED = datetime(2024, 3, 1)


def ingest(spark, tmp_path, payloads):
    feed = spark.createDataFrame([(i, RECEIVED, p) for i, p in enumerate(payloads)], SCHEMAS["ivr_response_feed"]).repartition(3)
    t = SupportTables.from_frames(spark, {"ivr_response_feed": feed})
    typed = response_feed_ingest(t, str(tmp_path / "typed"), str(tmp_path / "bad")).collect()
    return {r.id: r for r in typed}, Counter(r.payload for r in spark.read.parquet(str(tmp_path / "bad")).collect())


def test_only_single_json_objects_with_a_whole_id_are_read(spark, tmp_path):
    # Messages made up for this test.
    bad = [None, "", " ", "null", "7", "upstream timeout", '{"id": 1', '[{"id": 1}]', '{"id": 1} rest', '{"id": 1}, {"id": 2}',
           '{"id": 1}]', '{"id": 1}, [', '{"id": 1}{"id": 2}', "{'id': 1}", '{"id": 1.5}', '{"id": "1"}', '{"id": null}',
           '{"Id": 1}', "{}", '{"id": true}', '{"id": 1, "ivr": "\\u09"}', '{"id": NaN}']
    good, found = ingest(spark, tmp_path, [*bad, ' {"id": 5, "extra": {"id": 6}} \n', '{"id": -3}'])
    assert found == Counter(bad) and set(good) == {5, -3}


def test_newest_version_then_latest_delivery_counts(spark, tmp_path):
    message = lambda i, ivr, **more: json.dumps({"id": i, "ivr": ivr, **more})
    payloads = [message(1, "new", version=3), message(1, "old", version=2), message(2, "first"), message(2, "second", version=0),
                message(3, "kept", version=1), message(3, "absent", version=None)]
    newest = {1: "new", 2: "second", 3: "kept"}
    for n, again in enumerate((payloads, [*payloads, payloads[0]], payloads[3:] + payloads[:2])):
        good, _ = ingest(spark, tmp_path / str(n), again)
        assert {i: r.ivr for i, r in good.items()} == newest


def test_values_are_taken_as_they_are_written(spark, tmp_path):
    info = {"channel": "in\"bound", "user_city": "कार", "device": {"channel": "x"}}
    base = {"order_id": 9_000_000_000, "Ivr": "no", "queue_name": "", "response_ts": "2024-03-01T02:00:00.5+05:30"}
    payloads = [json.dumps({"id": 1, **base, "caller_info": info}), json.dumps({"id": 2, **base, "caller_info": json.dumps(info)}, ensure_ascii=False),
                json.dumps({"id": 3, "caller_info": "not an object", "response_ts": "2024-03-01T02:00:00"}), '{"id": 4, "caller_info": ["channel"]}']
    good, _ = ingest(spark, tmp_path, payloads)
    for i in (1, 2):
        assert tuple(good[i])[1:] == (None, None, 9_000_000_000, None, None, None, "", 'in"bound', "कार", None, datetime(2024, 2, 29, 20, 30, 0, 500_000))
    assert all(value is None for i in (3, 4) for value in tuple(good[i])[1:])


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_whole_feed(spark, sf_dir, duck, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert assert_same_rows(jobs.response_feed_ingest(spark, sf_dir), duck, RESPONSE_FEED_INGEST_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
