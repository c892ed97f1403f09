import os

import pyarrow.parquet as pq

from sward.sources.tables import relative_image_path
from sward.streaming.arrivals import  stream_image_arrivals


def test_registered_stream_is_idempotent(spark, mid_dir):
    a = sorted(tuple(r) for r in stream_image_arrivals(spark, mid_dir).collect())
    b = sorted(tuple(r) for r in stream_image_arrivals(spark, mid_dir).collect())
    assert a == b and len({r[0] for r in a}) == len(a)
