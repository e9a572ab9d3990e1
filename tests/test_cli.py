from fleetpulse.__main__ import main


def test_run_prints_a_job_result(spark, sf001, capsys):
    assert main(["run", "failure_kpis", sf001, "--show", "5"]) == 0
    assert "failure_events" in capsys.readouterr().out
    assert main(["run", "no_such_job", sf001]) == 2
