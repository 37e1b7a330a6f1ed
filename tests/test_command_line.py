"""The command line lists every (spark, data_dir) job and rejects unknown ones."""

from __future__ import annotations

from tabprice.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    assert {"clean_listings", "train_price_model", "score_requests", "score_request_stream"} <= set(listed)


def test_rejects_unknown_job(capsys):
    assert main(["no_such_job", "/nowhere", "/nowhere"]) == 2
