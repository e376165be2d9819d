"""Download export files from URLs on the executors."""

from __future__ import annotations

import http.client
import logging
import sys
import time
import urllib.request
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtrail.storage.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def download(
    urls: DataFrame,
    url_column: str = "url",
    binary: bool = False,
    schemes: Sequence[str] = ("https", "http"),
    attempts: int = 3,
    timeout: float = 60,
) -> DataFrame:
    """Download each distinct URL in ``url_column`` as one raw file row. ``file_id`` is a hash of the URL.

    The content is text or bytes, or null if the download failed; the error is in the executor log. A ``LandingTable``
    quarantines failed downloads permanently, so filter them out before loading to retry them later. The result is
    materialized, so rereading it does not download again. A URL whose scheme is not in ``schemes`` raises an error.
    """
    parallelism = urls.sparkSession.sparkContext.defaultParallelism
    distinct_urls = (
        urls.select(F.col(url_column).alias("file_name"))
        .dropna()
        .distinct()
        .repartition(parallelism)
    )
    fetch_all = partial(_fetch_all, schemes=schemes, attempts=attempts, timeout=timeout)
    files = materialize(
        distinct_urls.mapInArrow(fetch_all, "file_name string, content binary")
    )
    content = F.col("content") if binary else F.col("content").cast("string")
    return files.select(F.xxhash64("file_name").alias("file_id"), "file_name", content)


def _fetch_all(
    batches: Iterable[pa.RecordBatch],
    schemes: Sequence[str],
    attempts: int,
    timeout: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for url in batch["file_name"].to_pylist():
            if urlsplit(url).scheme not in schemes:
                raise ValueError(
                    f"{url} does not start with one of the schemes {', '.join(schemes)}"
                )
            content = pa.array([_fetch(url, attempts, timeout)], pa.binary())
            yield pa.record_batch({"file_name": [url], "content": content})


def _fetch(url: str, attempts: int, timeout: float) -> bytes | None:
    for attempt in range(attempts):
        time.sleep(2**attempt - 1)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read()
        except (OSError, http.client.HTTPException) as error:
            # Do not log the query string: it contains credentials in a signed URL.
            logging.getLogger(__name__).warning(
                "could not fetch %s: %s", url.partition("?")[0], error
            )
    return None
