"""Test the job that writes an indexed extract of a crawl."""

import gzip
import random
from functools import wraps

from pyspark.sql import functions as F

from placeweave.jobs.extract import read_extract, run_extract_job
from placeweave.workspace import BATCH_BYTES
from tests.helpers import assert_rows, rows
from tests.made_up import record

# Synthetic pages. The last is large enough to use all four bytes of the gzip trailer's size field.
MATCHING_RECORDS = [
    record("http://a.example.au/", body) for body in (*"abcdé", "x" * (17 << 20))
]
NON_AU_RECORD = record("http://b.example.com/", "other")


def to_warc_bytes(*pages: str) -> bytes:
    return "".join("WARC/1.0" + page for page in pages).encode()


def test_arrow_udf_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    arrow_udf = F.arrow_udf

    def enforce_batch_limit(func):
        @wraps(func)
        def wrapper(batch):
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return func(batch)

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(return_type)(
            enforce_batch_limit(func)
        ),
    )
    bodies = (random.Random(n).randbytes(20_000).hex() for n in range(200))
    pages = [record("http://a.example.au/", body) for body in bodies]
    (tmp_path / "a.wet").write_bytes(to_warc_bytes(*pages))
    spark.conf.unset(BATCH_BYTES)
    index_df = run_extract_job(spark, f"{tmp_path}/a.wet", f"{tmp_path}/out")
    spark.conf.unset(BATCH_BYTES)
    assert_rows(read_extract(index_df, f"{tmp_path}/out").select("content"), zip(pages))
