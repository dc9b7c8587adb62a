from leadyield.session import SHUFFLE_PARTITIONS
from leadyield.sources.warehouse import Warehouse
from leadyield.streaming.ingest import lead_outcomes_job
from tests.support.sessions import create_isolated_session


def test_state_partitions_are_capped_as_file_count_grows(spark, tmp_path):
    session = create_isolated_session(spark, {SHUFFLE_PARTITIONS: "600"})
    job = lead_outcomes_job(Warehouse(session, str(tmp_path)))
    partition_counts = [
        job._sized_for(num_files).settings[SHUFFLE_PARTITIONS]
        for num_files in (16, 160, 960)
    ]
    assert partition_counts == ["16", "32", "32"]
