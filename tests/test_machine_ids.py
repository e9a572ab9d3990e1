from fleetpulse.plans.machine_ids import corrected, reconcile_machine_ids


def test_correcting_twice_finds_nothing_more(spark):
    equip = spark.createDataFrame([("A-1",), ("B-1",), ("b-1",)], "machine_id string")
    rows = spark.createDataFrame([(1, " a-1"), (2, "A-1"), (3, "B-1 "), (4, None), (5, "C")], "n int, machine_id string")
    matches = reconcile_machine_ids({"log": rows}, equip)
    assert {tuple(r) for r in matches.collect()} == {
        ("log", " a-1", 1, 1, "A-1"), ("log", "B-1 ", 1, 2, None), ("log", "C", 1, 0, None)
    }
    fixed = corrected(rows, "log", matches)
    assert {tuple(r) for r in fixed.collect()} == {(1, "A-1"), (2, "A-1"), (3, "B-1 "), (4, None), (5, "C")}
    assert reconcile_machine_ids({"log": fixed}, equip).where("candidates = 1").count() == 0
