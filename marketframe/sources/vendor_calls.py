"""Calling a flaky, rate-limited vendor from many tasks at once."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.functions.dates import parse_date_prefix
from marketframe.functions.series import split_batches
from marketframe.schemas import DOUBLE, INT, VENDOR_RESPONSES, extend_schema

CALL_RESULTS = extend_schema(VENDOR_RESPONSES, attempts=INT, backoff_seconds=DOUBLE)

# A task hands its answers on in pieces of this size instead of holding them all.
_RESPONSES_PER_BATCH = 256


class VendorResponse(NamedTuple):
    """A vendor's frame: `(field, ticker)` per column, and `(stamp, cells)` per bar."""

    header: Sequence[Any]
    frame: Sequence[Any]
    response_id: int | None = None


# Called with a request row and the number of the attempt. It may raise, or answer with nothing.
VendorClient = Callable[[Mapping[str, Any], int], VendorResponse | None]


@dataclass(frozen=True)
class CallPolicy:
    """How hard and how fast to call.

    The wait after attempt n is n times `backoff_seconds`, and `pause_seconds` separate two symbols
    on one connection. `connections` tasks call at once (None: one per input partition), and
    together make at most `calls_per_second`. Speculative execution would add to that rate.
    """

    max_attempts: int = 3
    backoff_seconds: float = 3.0
    pause_seconds: float = 1.0
    connections: int | None = 8
    calls_per_second: float | None = None
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")
        if self.calls_per_second and not self.connections:
            raise ValueError(
                "A rate limit needs a fixed number of connections to share it"
            )

    @property
    def seconds_between_calls(self) -> float:
        """One connection's share of the rate limit."""
        return (
            self.connections / self.calls_per_second if self.calls_per_second else 0.0
        )


def call_vendor(
    requests: DataFrame, client: VendorClient, policy: CallPolicy
) -> DataFrame:
    """One row per request with the vendor's final answer; errors and empty answers are retried.

    Running out of attempts is no failure: the frame is then null, and `error_text` has the last
    attempt's error, if any. Every action calls the vendor anew, so write the result before use.
    """
    arrow_schema = to_arrow_schema(CALL_RESULTS)

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = _Connection(client, policy)
        for piece in split_batches(batches, _RESPONSES_PER_BATCH):
            answers = [connection.fetch(request) for request in piece.to_pylist()]
            yield pa.RecordBatch.from_pylist(answers, arrow_schema)

    if policy.connections:
        requests = requests.repartition(policy.connections, "symbol")
    return requests.mapInArrow(serve, CALL_RESULTS)


def summarize_responses(results: DataFrame) -> DataFrame:
    """Per symbol: whether it was `answered` or stayed `empty`, what that took, and what came."""
    dates = F.transform("frame", lambda bar: parse_date_prefix(bar["stamp"]))
    return results.select(
        "symbol",
        F.when(F.col("frame").isNull(), "empty").otherwise("answered").alias("status"),
        "attempts",
        F.round("backoff_seconds").cast("int").alias("backoff_seconds"),
        "response_id",
        F.coalesce(F.array_size("frame"), F.lit(0)).alias("frame_rows"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
        "error_text",
    )


def recorded_requests(responses: DataFrame, max_attempts: int) -> DataFrame:
    """One request per symbol for `replay`, with the recorded answers that its calls can reach."""
    call_no = F.row_number().over(Window.partitionBy("symbol").orderBy("response_id"))
    answer = F.struct("call_no", "response_id", "error_text", "header", "frame")
    return (
        responses.withColumn("call_no", call_no)
        .where(F.col("call_no") <= max_attempts)
        .groupBy("symbol")
        .agg(F.collect_list(answer).alias("recorded"))
    )


def replay(request: Mapping[str, Any], attempt: int) -> VendorResponse | None:
    """A client that answers as the vendor once did, to try a policy on recorded traffic."""
    for answer in request["recorded"]:
        if answer["call_no"] == attempt:
            if answer["error_text"] is not None:
                raise ConnectionError(answer["error_text"])
            return VendorResponse(
                answer["header"], answer["frame"], answer["response_id"]
            )
    return None


class _Connection:
    """One task's line to the vendor."""

    def __init__(self, client: VendorClient, policy: CallPolicy) -> None:
        self._client = client
        self._policy = policy
        self._last_call: float | None = None

    def fetch(self, request: Mapping[str, Any]) -> dict[str, Any]:
        backed_off = 0.0
        for attempt in range(1, self._policy.max_attempts + 1):
            backoff = (attempt - 1) * self._policy.backoff_seconds
            backed_off += backoff
            self._wait(backoff if attempt > 1 else self._policy.pause_seconds)
            outcome = self._call(request, attempt)
            if "frame" in outcome:
                break
        return outcome | {
            "symbol": request["symbol"],
            "received_at": datetime.now(UTC),
            "attempts": attempt,
            "backoff_seconds": backed_off,
        }

    def _call(self, request: Mapping[str, Any], attempt: int) -> dict[str, Any]:
        try:
            answer = self._client(request, attempt)
            return answer._asdict() if answer and answer.frame else {}
        except Exception as error:
            return {"error_text": f"{type(error).__name__}: {error}"}

    def _wait(self, at_least: float) -> None:
        if self._last_call is not None:
            turn = self._last_call + self._policy.seconds_between_calls
            self._policy.sleep(max(at_least, turn - time.monotonic()))
        self._last_call = time.monotonic()
