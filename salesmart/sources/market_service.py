"""The market-data service: live over HTTP, or from recorded answers. Both give rows in the RESPONSE layout."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.columns import conform_to_schema
from salesmart.operators.joins import lookup_join
from salesmart.schemas import RESPONSE_SCHEMA, to_ddl

INTRADAY_ENDPOINT = "intraday"
OVERVIEW = "overview"

# The query parameters that select each endpoint, besides the symbol and the key.
ENDPOINT_PARAMETERS = {
    INTRADAY_ENDPOINT: {
        "function": "TIME_SERIES_INTRADAY",
        "interval": "5min",
        "outputsize": "full",
        "datatype": "json",
    },
    OVERVIEW: {"function": "OVERVIEW"},
}

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "symbol": "string",
        "http_status": "int32",
        "body": "string",
        "fetched_at": "timestamp[us]",
    }
)

# An answer can run to megabytes.
_RESPONSES_PER_BATCH = 32


class MarketService(Protocol):
    """Anything that answers requests for symbols."""

    def fetch(self, endpoint: str, symbols: DataFrame) -> DataFrame:
        """The answers for a ``symbol`` column without repeats. Store them before use: each action asks again."""


@dataclass(frozen=True)
class RecordedService:
    """Answers from a table of earlier responses, to reprocess them or to work without a network."""

    responses: DataFrame

    def fetch(self, endpoint: str, symbols: DataFrame) -> DataFrame:
        answers = self.responses.filter(F.col("endpoint") == endpoint)
        return lookup_join(answers, symbols, ["symbol"], "left_semi").select(
            *RESPONSE_SCHEMA
        )


@dataclass(frozen=True)
class HttpService:
    """Requests each symbol from the executors, on ``connections`` tasks that pause between requests.

    A refusal is recorded with its status and a network failure with none; neither stops other symbols.
    ``open_url`` can be replaced, for instance by an opener that uses a proxy.
    """

    url: str
    api_key: str = field(repr=False)
    connections: int = 4
    timeout_seconds: float = 30.0
    pause_seconds: float = 0.0
    endpoints: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ENDPOINT_PARAMETERS
    )
    open_url: Callable = field(default=urlopen, repr=False)

    def fetch(self, endpoint: str, symbols: DataFrame) -> DataFrame:
        def request_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), _RESPONSES_PER_BATCH):
                    some = batch["symbol"][
                        first : first + _RESPONSES_PER_BATCH
                    ].to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        [self._answer(endpoint, symbol) for symbol in some],
                        _RESPONSE_ARROW_SCHEMA,
                    )

        requests = symbols.select("symbol").repartition(self.connections, "symbol")
        answers = requests.mapInArrow(
            request_all,
            to_ddl(
                {name: RESPONSE_SCHEMA[name] for name in _RESPONSE_ARROW_SCHEMA.names}
            ),
        )
        # A hash of the request and its time stays unique when the answers of several fetches are kept together.
        response_id = F.shiftrightunsigned(
            F.xxhash64("endpoint", "symbol", "fetched_at"), 1
        )
        return conform_to_schema(
            answers.withColumn("endpoint", F.lit(endpoint)).withColumn(
                "response_id", response_id
            ),
            RESPONSE_SCHEMA,
        )

    def _answer(self, endpoint: str, symbol: str) -> dict:
        status, body = self._request(endpoint, symbol)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        time.sleep(self.pause_seconds)
        return {
            "symbol": symbol,
            "http_status": status,
            "body": body,
            "fetched_at": now,
        }

    def _request(self, endpoint: str, symbol: str) -> tuple[int | None, str | None]:
        query = urlencode(
            {**self.endpoints[endpoint], "symbol": symbol, "apikey": self.api_key}
        )
        try:
            with self._open(f"{self.url}?{query}") as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, HTTPException):
            return None, None

    def _open(self, url: str):
        try:
            return self.open_url(url, timeout=self.timeout_seconds)
        except HTTPError as refusal:
            return refusal
