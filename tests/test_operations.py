import pytest
from tripflow.plans import operations


def ingest_small_months(spark, tables):
    """Months of the test tables stay below the size a landed file normally needs."""
    return operations.ingest_missing_months(spark, tables, min_landed_bytes=0)


def test_size_gate_boundaries(spark):
    sizes = spark.createDataFrame(
        [("2016-02", 0), ("2016-03", 999_999), ("2016-04", 1_000_000), ("2016-05", 1_000_001)],
        "batch_month string, size_bytes bigint")
    got = {r.batch_month: (r.needs_ingest, r.passes_check)
           for r in operations.audit_months(spark, sizes).collect()}
    assert got["2016-01"] == (True, None)
    assert got["2016-02"] == (True, False)
    assert got["2016-03"] == (True, False)
    assert got["2016-04"] == (True, True)
    assert got["2016-05"] == (False, True)
    assert len(got) == 12


def test_ingest_fails_below_landed_size_limit(spark, tiny):
    with pytest.raises(RuntimeError, match="below"):
        operations.ingest_missing_months(spark, tiny, min_landed_bytes=10**12)


def test_run_month_entry_counts(spark, tiny):
    rows = {r.stage: r.row_count for r in operations.run_month_entry(spark, tiny, min_landed_bytes=0).collect()}
    from tripflow.plans import monthly
    assert rows["cleaned"] == monthly.clean_month(spark, tiny).count()
    assert rows["zone_hours"] == monthly.roll_up_month(spark, tiny).count()
    assert rows["raw"] >= rows["cleaned"] >= rows["zone_hours"]


def test_run_month_entry_rejects_bad_month_before_reading(spark):
    for bad in ["2016-3", "2016-13", " 2016-03", "2016-03\n"]:
        with pytest.raises(ValueError):
            operations.run_month_entry(spark, "/nonexistent", bad)
    assert operations.main(["/nonexistent"]) == 1
    assert operations.main(["/nonexistent", "2016-3"]) == 1
