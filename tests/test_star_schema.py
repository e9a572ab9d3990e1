import os

import pytest

from fleetpulse.plans.ingest import ingest_store
from fleetpulse.plans.quality import quality_audit
from fleetpulse.plans.star_schema import KEYS, run_star_schema_load, star_schema_store
from fleetpulse.sources.tables import FleetTables


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_published_tables_break_no_rule(spark, data_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {data_set} tables")
    report = {row.table_name: row for row in run_star_schema_load(spark, folder).collect()}
    assert set(report) == set(KEYS)
    store, loads = star_schema_store(spark), ingest_store(spark)
    published = {name: store.read(name) for name in KEYS}
    for name, row in report.items():
        assert row.rows_loaded == row.rows_orphaned + row.rows_duplicated + row.rows_published == loads.read(name).count()
        assert published[name].count() == row.rows_published
        aside = {r.rejected_rule: r["count"] for r in store.read(f"{name}_set_aside").groupBy("rejected_rule").count().collect()}
        assert (aside.get("orphan", 0), aside.get("duplicate", 0)) == (row.rows_orphaned, row.rows_duplicated)
    assert report["failure_labels"].rows_orphaned + report["sensor_telemetry"].rows_orphaned > 0
    tables = FleetTables(*[published[n] for n in ("equipment_master", "sensor_telemetry", "failure_labels", "maintenance_log")])
    assert all(row.violations == 0 for row in quality_audit(tables).collect())
