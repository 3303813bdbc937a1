"""Executor-side fetching through an injected transport.

The transport below is a made-up stand-in for the weather service.
"""

import json
import sys
import urllib.parse

from pyspark import cloudpickle

from obsflow.sources.fetch import fetch_observations, request_url
from obsflow.sources.responses import dedup_responses

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flaky_transport(url, timeout):
    q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    lat = float(q["latitude"][0])
    assert q["current"] == ["temperature_2m,relative_humidity_2m,wind_speed_10m"]
    if lat < 0:
        return 503, None, "HTTP 503"
    return 200, json.dumps({"latitude": lat, "current": {"time": "2024-11-01T00:00", "temperature_2m": 1.5}}), None


def test_every_valid_location_is_requested_once_or_retried(spark, scratch_dir):
    locations = spark.createDataFrame(
        [(1, "Alder", 10.0, 20.0), (2, "Birch", -10.0, 20.0), (3, None, 5.0, 5.0), (4, "Cedar", 95.0, 0.0),
         (5, "Dogwood", 0.0, 0.0)],
        "location_id long, city string, latitude double, longitude double",
    )
    landed = fetch_observations(spark, locations, "http://weather.invalid/v1", run_id=7,
                                landing_path=f"{scratch_dir}/landing", transport=flaky_transport,
                                partitions=3, max_attempts=2)
    rows = landed.collect()
    by_loc = {}
    for r in rows:
        by_loc.setdefault(r.location_id, []).append(r)
    assert sorted(by_loc) == [1, 2, 5]
    assert [r.status for r in by_loc[2]] == [503, 503]
    assert len(by_loc[1]) == 1 and by_loc[1][0].status == 200 and by_loc[1][0].run_id == 7
    assert len({r.response_id for r in rows}) == len(rows)
    again = landed.collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    # The run is started again: its answers join the earlier ones, and none counts as a copy.
    both = fetch_observations(spark, locations, "http://weather.invalid/v1", run_id=7, landing_path=f"{scratch_dir}/landing",
                              transport=flaky_transport, max_attempts=2)
    assert dedup_responses(both).count() == both.count() == 2 * len(rows)


def test_request_url_carries_coordinates():
    url = request_url("http://weather.invalid/v1", 1.5, -2.25)
    q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    assert q["latitude"] == ["1.5"] and q["longitude"] == ["-2.25"]
