"""Polling the weather service from executors.

Valid locations are spread over ``partitions`` tasks and each task requests current
conditions for its places through a transport (one HTTP GET per place by default).
Every attempt becomes one response row: status, body, error text and the time the
answer arrived. The rows are landed once as Parquet, and later steps read the landed
copy, so re-running an action never repeats the requests.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import RESPONSES
from obsflow.session import configure, ensure_on_executors
from obsflow.sources.locations import valid_locations

# Readings requested from the service for the current conditions.
CURRENT_READINGS = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")

Transport = Callable[[str, float], "tuple[int | None, str | None, str | None]"]


def request_url(base_url: str, latitude: float, longitude: float, readings=CURRENT_READINGS) -> str:
    query = urllib.parse.urlencode(
        {"latitude": latitude, "longitude": longitude, "current": ",".join(readings)}
    )
    return f"{base_url}?{query}"


def http_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One GET; returns (status, body, error). A timeout or dropped connection gives no status."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body, str(err)
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def response_id(run_id: int, call: str, location_id: int, attempt: int) -> int:
    """An id for one attempt. ``call`` sets apart the calls for a run that was started again; a
    task repeated within a call gives its attempts the same ids."""
    return xxhash.xxh64_intdigest(f"{run_id}:{call}:{location_id}:{attempt}") & 0x7FFF_FFFF_FFFF_FFFF


def _fetcher(base_url: str, run_id: int, call: str, transport: Transport, timeout: float, max_attempts: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places in batches:
            rows = []
            for loc in places.itertuples(index=False):
                url = request_url(base_url, loc.latitude, loc.longitude)
                for attempt in range(1, max_attempts + 1):
                    status, body, error = transport(url, timeout)
                    rows.append({
                        "response_id": response_id(run_id, call, loc.location_id, attempt),
                        "run_id": run_id,
                        "location_id": loc.location_id,
                        "city": loc.city,
                        "latitude": loc.latitude,
                        "longitude": loc.longitude,
                        "status": status,
                        "body": body,
                        "error": error,
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None),
                    })
                    if status == 200:
                        break
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSES.fields])

    return fetch


def fetch_observations(
    spark: SparkSession,
    locations: DataFrame,
    base_url: str,
    run_id: int,
    landing_path: str,
    transport: Transport = http_transport,
    partitions: int | None = None,
    timeout: float = 30.0,
    max_attempts: int = 1,
) -> DataFrame:
    """Request every valid location in parallel and land one row per attempt.

    ``partitions`` caps the number of concurrent requests (one task per partition).
    Returns the run's landed rows read back from ``landing_path``; a run started again adds its
    answers to those it has.
    """
    configure(spark)
    ensure_on_executors(spark)
    places = valid_locations(locations)
    n = partitions or spark.sparkContext.defaultParallelism
    fetched = places.repartition(n).mapInPandas(
        _fetcher(base_url, run_id, uuid.uuid4().hex, transport, timeout, max_attempts), RESPONSES
    )
    fetched.write.mode("append").parquet(f"{landing_path.rstrip('/')}/run_id={run_id}")
    return spark.read.schema(RESPONSES).parquet(f"{landing_path.rstrip('/')}/run_id={run_id}")


def land_answers(spark: SparkSession, locations: DataFrame, runs: list[int], service: Callable[[DataFrame], DataFrame], landing: str) -> DataFrame:
    """Ask ``service`` for every valid location once in each of ``runs`` and land the answers.

    ``service`` takes all requests (``run_id`` and the location's columns) and returns a
    response row for each, so answers may come from a recording or a bulk interface as well
    as from single requests. Returns the landed rows, read back from the new folder ``landing``.
    """
    configure(spark)
    requests = valid_locations(locations).withColumn("run_id", F.explode(F.array(*[F.lit(r).cast("bigint") for r in runs])))
    service(requests).select(*[F.col(f.name).cast(f.dataType) for f in RESPONSES.fields]).write.parquet(landing)
    return spark.read.schema(RESPONSES).parquet(landing)
