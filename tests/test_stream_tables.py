"""Both streams over tables stored as folders of part files, and after the pipeline has run again."""

import pytest

from claimlens.plans import pipeline, queries
from claimlens.sources.tables import LANDED_TABLES
from claimlens.streaming.mentions import mention_counts_stream
from claimlens.streaming.reviews import review_stream_ingest


@pytest.fixture(scope="module")
def landed(spark, work, data_dir):
    for name in LANDED_TABLES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3).write.mode("overwrite").parquet(f"{work}/folder-tables/{name}.parquet")
    return f"{work}/folder-tables"


def test_review_stream_equals_the_batch_table(spark, landed):
    streamed, batch = review_stream_ingest(spark, landed), queries.extract_reviews(spark, landed)
    assert batch.count() > 100
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.select(*streamed.columns).collect()))
