"""Job that computes all data quality profiles for a raw table."""

from pyspark.sql import DataFrame

from meterlab.operators import quality
from meterlab.operators.gaps import MAX_GAP_ROWS
from meterlab.operators.ranks import sort_within_groups
from meterlab.plans import cleaning
from meterlab.schema import CLEAN_TABLE, DAY, METER, RAW_TABLE
from meterlab.sources.inputs import conform_readings
from meterlab.sources.warehouse import Warehouse


def clean_and_profile(
    warehouse: Warehouse, readings: DataFrame | None = None, max_gap: int = MAX_GAP_ROWS
) -> dict[str, DataFrame]:
    """Publish the clean table, then write the quality profiles and per-meter ``findings``.

    ``readings`` defaults to the previously loaded raw table. The overview and missing-value counts
    use the raw data; all other profiles use the clean data. Returns the stored tables by name.
    """
    raw = (
        warehouse.readings(RAW_TABLE).read()
        if readings is None
        else conform_readings(readings)
    )
    cleaning.run_cleaning(raw, warehouse, max_gap)
    clean = warehouse.readings(CLEAN_TABLE).read()
    tables = warehouse.write_all(
        {
            "readings_overview": quality.summarize_readings(raw),
            "missing_profile": quality.missing_profile(raw),
            "daily_missing": sort_within_groups(quality.daily_missing(raw), METER, DAY),
            "worst_missing_days": sort_within_groups(
                quality.worst_missing_days(raw), METER, "position"
            ),
            "fill_audit": quality.audit_gap_filling(clean),
            "range_violations": quality.count_range_violations(clean),
            "reconciliation_check": quality.reconcile_submeters(clean),
            "unmetered_stats": quality.compute_unmetered_stats(clean),
            "submeter_coverage": quality.compute_submeter_coverage(clean),
            "quality_log": quality.build_quality_log(clean, max_gap),
            "flagged_readings": quality.find_rule_violations(clean),
        }
    )
    return tables | {
        "findings": warehouse.write("findings", quality.summarize_findings(tables))
    }
