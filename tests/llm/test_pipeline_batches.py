import pyarrow as pa

import corpus_pipeline
from tests.support.sessions import create_isolated_session


def test_packing_limits_arrow_batch_size(spark):
    session = create_isolated_session(spark, {})
    docs_df = session.range(2000, numPartitions=1)
    docs_df = docs_df.selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")
    corpus_pipeline.pack(session, docs_df, "")

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    batch_stats = docs_df.mapInArrow(measure_batches, "rows long, size long").collect()
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) < 5 << 20
