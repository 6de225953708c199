"""The command line runs a job and stores its result."""

from aerolume.__main__ import job_names, main
from tests.support import tables_dir


def test_cli_lists_jobs_and_writes_result(spark, tmp_path):
    assert {"top_routes", "route_monthly", "monthly_refresh", "feed_landing"} <= set(job_names())
    out = str(tmp_path / "top")
    main(["top_routes", tables_dir("sf0.001"), out])
    from aerolume import jobs

    assert spark.read.parquet(out).count() == jobs.top_routes(spark, tables_dir("sf0.001")).count() > 0
    json_out = str(tmp_path / "market")
    main(["market_monthly", tables_dir("sf0.001"), json_out, "--format", "json"])
    assert spark.read.json(json_out).count() > 0
