"""Streaming review ingestion equals the batch extraction however pages arrive, across restarts.

Review ids below are made up for the tests.
"""

import json
import os
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from claimlens.operators import reviews as R
from claimlens.streaming import reviews as SR

T0 = datetime.fromisoformat("2026-03-01T10:00:00")
T1 = datetime.fromisoformat("2026-03-05T10:00:00")


def _body(product, page, n, tag=""):
    reviews = [{"id": f"{product}{page}{tag}-{i}", "rating": 1 + i % 5, "text": f"t{i}"} for i in range(n)]
    return json.dumps({"data": {"reviews": {"reviews": reviews}}})


# Arrival in five files, one micro-batch each.
ARRIVALS = [
    [("A", 0, T0, _body("A", 0, 50)), ("B", 2, T0, _body("B", 2, 3))],
    # C's body is truncated JSON, made up for the test.
    [("A", 1, T0, _body("A", 1, 2)), ("A", 1, T0, _body("A", 1, 2)), ("C", 0, T0, '{"data": {"revi')],
    [("B", 0, T0, _body("B", 0, 50)), ("A", 2, T0, _body("A", 2, 50)), ("A", 1, T0, _body("A", 1, 2))],
    [("B", 1, T0, _body("B", 1, 5))],  # an earlier page of B lands after its later page
    [("A", 1, T1, _body("A", 1, 50, "r"))],  # page 1 of A refetched, now full
]


def _write_file(folder, i, rows):
    table = pa.table({
        "queried_product_id": [r[0] for r in rows],
        "page_no": pa.array([r[1] for r in rows], pa.int32()),
        "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
        "body": [r[3] for r in rows],
    })
    path = os.path.join(folder, f"part-{i}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _worklist(spark):
    return spark.createDataFrame([("A", 10, 1), ("B", 10, 2), ("C", 10, 3)], "model_code string, review_count int, pos long")


def _run(spark, src, state, out):
    stream = spark.readStream.schema(SR.PAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    SR.ingest_review_stream(spark, stream, state, out).awaitTermination()


def _batch_result(spark):
    rows = [r for batch in ARRIVALS for r in batch]
    pages = spark.createDataFrame(rows, SR.PAGE_SCHEMA)
    return [tuple(r) for r in R.extract_reviews(_worklist(spark), pages).orderBy(*R.ORDER_COLUMNS)
            .select(*R.RAW_REVIEW_COLUMNS).collect()]


def test_stream_equals_batch_across_restart(spark, work):
    root = f"{work}/stream-{uuid.uuid4().hex}"
    src, state, out = f"{root}/src", f"{root}/state", f"{root}/out"
    os.makedirs(src)
    for i, rows in enumerate(ARRIVALS[:3]):
        _write_file(src, i, rows)
    _run(spark, src, state, out)
    first = [tuple(r) for r in SR.read_ingested(spark, out, _worklist(spark)).collect()]
    # B has no short page yet among pages 0 and 2 before page 1 lands: pages 0..2 count, page 2 short.
    assert {r[2] for r in first if r[0] == "B"} == {f"B0-{i}" for i in range(50)} | {f"B2-{i}" for i in range(3)}

    for i, rows in enumerate(ARRIVALS[3:], start=3):
        _write_file(src, i, rows)
    _run(spark, src, state, out)  # resumes from the checkpoint: only the new files are read
    got = [tuple(r) for r in SR.read_ingested(spark, out, _worklist(spark)).collect()]
    want = _batch_result(spark)
    assert got == want
    ids = [r[2] for r in got]
    assert len(ids) == len(set(ids))
    assert not any(i.startswith("B2-") for i in ids)  # dropped once the earlier short page landed
    assert sum(i.startswith("A1r-") for i in ids) == 50  # the refetch replaced the short page


def test_replayed_batch_is_idempotent(spark, work):
    root = f"{work}/stream-{uuid.uuid4().hex}"
    src, state, out = f"{root}/src", f"{root}/state", f"{root}/out"
    os.makedirs(src)
    for i, rows in enumerate(ARRIVALS):
        _write_file(src, i, rows)
    _run(spark, src, state, out)
    once = [tuple(r) for r in SR.read_ingested(spark, out, _worklist(spark)).collect()]
    # Writing batch 0 again, as a replay after a failure would, changes nothing.
    pages = spark.createDataFrame(ARRIVALS[0], SR.PAGE_SCHEMA)
    parsed = SR.parse_pages(pages)
    parsed.select(*SR.PAGE_KEYS, "n_reviews").write.mode("overwrite").parquet(f"{out}/index/batch=0")
    R.flatten(R.review_elements(parsed)).write.mode("overwrite").parquet(f"{out}/reviews/batch=0")
    again = [tuple(r) for r in SR.read_ingested(spark, out, _worklist(spark)).collect()]
    assert again == once == _batch_result(spark)
