"""Fetching request rows on executors.

``fetch_payloads`` sends every request row through a caller-supplied transport
inside ``mapInPandas``: each task handles a batch of requests, so the number of
partitions bounds the concurrency against the controller. One failure never
stops the run; it is recorded as a status and failure kind. Credentials stay in
the transport object, never in a table or a plan.

Fetching is not repeatable work (a retried task or a second action would send
the requests again), so ``store_payloads`` writes the result once and reads it
back; everything downstream reads the stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_FIELDS = "http_status int, error_kind string, body string, fetched_at timestamp"

# Responses leave a task once their bodies have about this many characters together.
BATCH_CHARS = 4_000_000

# A transport takes (route, start_ms, end_ms) and returns (http status, body).
# It raises ConnectionError or TimeoutError for transport failures.
Transport = Callable[[str, "int | None", "int | None"], "tuple[int, str | None]"]


def _call(transport: Transport, route: str, start, end, retries: int = 0, pause_s: float = 0.0) -> tuple:
    """One request; connection failures and timeouts are retried ``retries``
    times, ``pause_s`` apart."""
    import time

    for attempt in range(retries + 1):
        result = _call_once(transport, route, start, end)
        if result[1] not in ("connection", "timeout") or attempt == retries:
            return result
        time.sleep(pause_s)
    return result


def _call_once(transport: Transport, route: str, start, end) -> tuple:
    try:
        status, body = transport(route, None if pd.isna(start) else int(start),
                                 None if pd.isna(end) else int(end))
        kind = None if status == 200 else "http"
        return int(status), kind, body
    except ConnectionError:
        return None, "connection", None
    except TimeoutError:
        return None, "timeout", None
    except Exception:
        return None, "unexpected", None


def fetch_payloads(requests: DataFrame, transport: Transport, partitions: int | None = None,
                   retries: int = 0, pause_s: float = 0.0) -> DataFrame:
    """Fetch each request row; returns the request columns plus status, failure
    kind, body and fetch time.

    ``partitions`` bounds how many requests run at once (one stream of
    requests per task); ``pause_s`` paces requests within a task and spaces
    retries of connection failures and timeouts.
    """
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in requests.schema.fields)}, " \
             f"{PAYLOAD_FIELDS}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time

        def answered(requests: pd.DataFrame, results: list[tuple]) -> pd.DataFrame:
            out = requests.copy()
            out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["error_kind"] = [r[1] for r in results]
            out["body"] = [r[2] for r in results]
            out["fetched_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
            return out

        for batch in batches:
            results, first, chars = [], 0, 0
            for at, (r, s, e) in enumerate(zip(batch["route"], batch.get("start_ms", [None] * len(batch)),
                                               batch.get("end_ms", [None] * len(batch)))):
                results.append(_call(transport, r, s, e, retries, pause_s))
                chars += len(results[-1][2] or "")
                if chars >= BATCH_CHARS:
                    yield answered(batch.iloc[first:at + 1], results)
                    results, first, chars = [], at + 1, 0
                if pause_s:
                    time.sleep(pause_s)
            if results:
                yield answered(batch.iloc[first:], results)

    import sys

    from apmlake.session import ship_by_value

    ship_by_value(sys.modules[__name__], sys.modules[getattr(transport, "__module__", __name__)])
    spread = requests.repartition(partitions, "route") if partitions else requests
    return spread.mapInPandas(run, schema)


def store_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Write fetched payloads once, with a request id, and read them back."""
    numbered = payloads.withColumn("request_id", F.monotonically_increasing_id())
    numbered.write.mode("errorifexists").parquet(path)
    return payloads.sparkSession.read.parquet(path)


class HttpTransport:
    """A plain HTTP transport for a controller base URL.

    ``headers`` carries authentication (for example a bearer token); it lives
    only in this object, which is shipped to executors with the task.
    """

    def __init__(self, base_url: str, headers: dict[str, str] | None = None, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.headers = dict(headers or {})
        self.timeout = timeout

    def __call__(self, route: str, start_ms=None, end_ms=None):
        import socket
        import urllib.error
        import urllib.request

        url = self.base_url + route
        if start_ms is not None and end_ms is not None and "time-range-type=" not in route:
            sep = "&" if "?" in url else "?"
            url += f"{sep}time-range-type=BETWEEN_TIMES&start-time={start_ms}&end-time={end_ms}"
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="ignore")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="ignore")
        except (urllib.error.URLError, ConnectionError) as err:
            raise ConnectionError(str(err)) from err
        except socket.timeout as err:
            raise TimeoutError(str(err)) from err
