import os

from ledgerframe.__main__ import jobs, main


def test_job_list_covers_plans():
    names = jobs()
    assert {"transfer_replay_balances", "holder_change_merge", "counter_state_stream", "country_code_lookup"} <= set(names)
    assert "country_report" not in names


def test_run_one_job(spark, data_root, tmp_path):
    out = str(tmp_path / "view")
    assert main(["holder_view", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["customer_id", "name", "balance"]
