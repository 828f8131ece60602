from pathlib import Path
from urllib.parse import urlparse

from ridecast.llm.tables import select_by_row_key, row_key, bloom_prefilter, workspace
from ridecast.session import materialize


def test_select_by_row_key_shuffles_documents_once(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.read.parquet(f"{small_dir}/documents.parquet")
    plan = (
        select_by_row_key(docs_df, materialize(docs_df.select(row_key())), row_key())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10)
    filtered_df = bloom_prefilter(spark.range(100_000), keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 10_100


def test_workspace_deletes_files_on_exit(spark):
    with workspace(spark) as store:
        files = [Path(urlparse(uri).path) for uri in store(spark.range(3)).inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
