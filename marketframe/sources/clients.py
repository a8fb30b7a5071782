"""Built-in vendor clients. Any function with the same signature can be used as a client."""

import io
from collections.abc import Callable, Mapping
from typing import Any
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd

from marketframe.sources.vendor_calls import VendorResponse, VendorClient

Download = Callable[[str, str, str], pd.DataFrame | None]


def frame_client(download: Download) -> VendorClient:
    """Create a client for market data packages that return a date-indexed pandas DataFrame.

    `download(symbol, start, end)` receives ISO dates, with `end` exclusive. Its result may have
    two-level MultiIndex columns and a timezone-aware index.
    """

    def client(request: Mapping[str, Any], attempt: int) -> VendorResponse | None:
        pdf = download(
            request["symbol"], request["request_start"], request["request_end"]
        )
        if pdf is None or pdf.empty:
            return None
        header = [
            (
                (str(name[0]), str(name[1]))
                if isinstance(name, tuple)
                else (str(name), None)
            )
            for name in pdf.columns
        ]
        values = pd.to_numeric(pdf.to_numpy().ravel(), errors="coerce").astype(float)
        bars = zip(map(str, pdf.index), values.reshape(pdf.shape).tolist(), strict=True)
        return VendorResponse(header, list(bars))

    return client


def csv_client(url_template: str, timeout_seconds: float = 30.0) -> VendorClient:
    """Create a client for a service that returns CSV with a `Date` column.

    `{symbol}`, `{start}` and `{end}` (exclusive) in the URL are substituted for each request.
    """

    def download(symbol: str, start: str, end: str) -> pd.DataFrame | None:
        url = url_template.format(symbol=quote(symbol, safe=""), start=start, end=end)
        with urlopen(url, timeout=timeout_seconds) as response:
            body = response.read()
        return pd.read_csv(io.BytesIO(body), index_col="Date") if body.strip() else None

    return frame_client(download)
