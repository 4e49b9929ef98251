"""Data quality checks for raw and cleaned readings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import any_of, alias_columns, percent, stack, total
from meterlab.functions.calendar import month_label, month_start
from meterlab.functions.energy import all_rules, range_rules
from meterlab.functions.rounding import round_half_even
from meterlab.operators.gaps import MAX_GAP_ROWS
from meterlab.operators.ranks import describe, top_n_per_group
from meterlab.operators.spine import fill_calendar
from meterlab.schema import (
    DAY,
    MEASURES,
    METER,
    MONTH,
    POWER,
    READING_KEY,
    TS,
    UNMETERED,
    WAS_FILLED,
)


def summarize_readings(readings: DataFrame) -> DataFrame:
    """Return each meter's row count, time range and number of rows with null power."""
    return readings.groupBy(METER).agg(
        F.count("*").alias("n_rows"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        _count_missing(POWER).alias("missing"),
    )


def preview_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by meter, time and values, regardless of storage order."""
    return readings.orderBy(
        *(F.asc_nulls_last(column) for column in readings.columns)
    ).limit(n)


def missing_profile(readings: DataFrame) -> DataFrame:
    """Compute the null count and percentage for each meter and measure."""
    counts = readings.groupBy(METER).agg(
        F.count("*").alias("n_rows"),
        *(_count_missing(name).alias(name) for name in MEASURES),
    )
    missing_pct = round_half_even(percent(F.col("missing_rows"), F.col("n_rows")), 2)
    return (
        counts.unpivot([METER, "n_rows"], list(MEASURES), "column_name", "missing_rows")
        .withColumn("missing_pct", missing_pct)
        .drop("n_rows")
    )


def daily_missing(readings: DataFrame) -> DataFrame:
    """Count null power values per day over each meter's date range, including days without rows."""
    return fill_calendar(_count_missing_by_day(readings), [METER], DAY, "day")


def worst_missing_days(readings: DataFrame, n: int = 15) -> DataFrame:
    """Return each meter's ``n`` days with the most null power values, earliest first on ties."""
    daily_counts = _count_missing_by_day(readings.filter(F.col(POWER).isNull()))
    return top_n_per_group(
        daily_counts, [METER], [F.desc("missing_rows"), F.asc(DAY)], n
    )


def audit_gap_filling(clean_readings: DataFrame) -> DataFrame:
    """Count each meter's rows with null power before and after gap filling."""
    return clean_readings.groupBy(METER).agg(*alias_columns(missing_counts()))


def audit_monthly_gap_filling(clean_readings: DataFrame) -> DataFrame:
    """Compute total, still-missing and filled row counts and energy per meter and month."""
    monthly = clean_readings.groupBy(METER, month_start(TS).alias(MONTH)).agg(
        F.count("*").alias("n_rows"),
        _count_missing(POWER).alias("missing_rows"),
        F.count_if(WAS_FILLED).alias("filled_rows"),
        (total("total_wh") / 1000).alias("total_kwh"),
    )
    return monthly.withColumn(MONTH, month_label(MONTH))


def count_range_violations(clean_readings: DataFrame) -> DataFrame:
    """Count violations per meter and range rule, including zero counts."""
    rules = range_rules()
    counts = clean_readings.groupBy(METER).agg(
        *(F.count(value).alias(rule) for rule, value in rules.items())
    )
    return counts.unpivot(METER, list(rules), "rule", "n_rows")


def find_rule_violations(
    readings: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Return one row per reading and violated rule, with the invalid value. Supports streaming."""
    rules = rules or all_rules()
    return (
        readings.filter(any_of(value.isNotNull() for value in rules.values()))
        .select(*READING_KEY, stack(rules, "rule", "value"))
        .filter(F.col("value").isNotNull())
    )


def reconcile_submeters(clean_readings: DataFrame) -> DataFrame:
    """Compute each meter's count and percentage of rows whose sub-meter sum exceeds the total."""
    negative_count = F.count_if(F.col(UNMETERED) < 0)
    return clean_readings.groupBy(METER).agg(
        negative_count.alias("negative_rows"),
        round_half_even(percent(negative_count, F.count("*")), 3).alias("negative_pct"),
    )


def compute_unmetered_stats(clean_readings: DataFrame) -> DataFrame:
    """Compute summary statistics for each meter's unmetered energy, with exact quartiles."""
    return describe(clean_readings, [METER], F.col(UNMETERED))


def compute_submeter_coverage(clean_readings: DataFrame) -> DataFrame:
    """Compute the sub-metered and unmetered percentages of each meter's energy."""
    covered_pct = percent(total("submeter_sum_wh"), total("total_wh"))
    return clean_readings.groupBy(METER).agg(
        round_half_even(covered_pct, 1).alias("covered_pct"),
        round_half_even(100 - covered_pct, 1).alias("unmetered_pct"),
    )


def build_quality_log(
    clean_readings: DataFrame, max_gap: int = MAX_GAP_ROWS
) -> DataFrame:
    """Build a log with the finding, decision and rationale for each meter and issue type."""
    out_of_range = any_of(value.isNotNull() for value in range_rules().values())
    counts = clean_readings.groupBy(METER).agg(
        F.count("*").alias("meter_rows"),
        missing_counts()["missing_before"].alias("missing_readings"),
        F.count_if(out_of_range).alias("out_of_range"),
        F.count_if(F.col(UNMETERED) < 0).alias("unreconciled"),
    )
    entries = [
        _log_entry(
            "missing_readings",
            finding="arrived without active power",
            decision=f"Estimate gaps of up to {max_gap} rows by interpolation, and no others.",
            rationale="Neighbours say much about a few minutes, but nothing about an outage.",
        ),
        _log_entry(
            "out_of_range",
            finding="have an implausible voltage or a negative power or sub-meter",
            decision="Keep these rows unchanged and list them for review.",
            rationale="They may show a real supply or meter fault, which dropping would hide.",
        ),
        _log_entry(
            "unreconciled",
            finding="show more energy on the circuits than for the whole home",
            decision="Keep these rows and their negative remainder, and list them for review.",
            rationale="The meters round differently, and clipping the remainder would bias totals.",
        ),
    ]
    return counts.select(METER, F.inline(F.array(*entries)))


def summarize_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each meter's main quality metrics from the profiling ``tables``, keyed by query name."""
    issues = (
        tables["quality_log"]
        .groupBy(METER)
        .pivot("issue", ["out_of_range", "unreconciled"])
    )
    metric_dfs = [
        tables["worst_missing_days"]
        .filter("position = 1")
        .selectExpr(METER, f"{DAY} AS worst_day"),
        tables["fill_audit"].select(METER, "missing_after"),
        issues.sum("n_rows").toDF(METER, "out_of_range_rows", "unreconciled_rows"),
        tables["unmetered_stats"].selectExpr(METER, "p50 AS median_unmetered_wh"),
        tables["submeter_coverage"].select(METER, "covered_pct"),
    ]
    overview = tables["readings_overview"].selectExpr(
        METER, "n_rows", "missing AS missing_rows"
    )
    return reduce(lambda acc, df: acc.join(df, METER, "left"), metric_dfs, overview)


def missing_counts() -> dict[str, Column]:
    """Return aggregates over cleaned readings that count null power before and after filling."""
    missing_after = _count_missing(POWER)
    return {
        "missing_before": missing_after + F.count_if(WAS_FILLED),
        "missing_after": missing_after,
    }


def _log_entry(issue: str, finding: str, decision: str, rationale: str) -> Column:
    return F.struct(
        F.lit(issue).alias("issue"),
        F.col(issue).alias("n_rows"),
        percent(F.col(issue), F.col("meter_rows")).alias("pct"),
        F.format_string(f"%d of %d readings {finding}.", issue, "meter_rows").alias(
            "finding"
        ),
        F.lit(decision).alias("decision"),
        F.lit(rationale).alias("rationale"),
    )


def _count_missing(measure: str) -> Column:
    return F.count_if(F.col(measure).isNull())


def _count_missing_by_day(readings: DataFrame) -> DataFrame:
    grouped = readings.groupBy(METER, F.to_date(TS).alias(DAY))
    return grouped.agg(_count_missing(POWER).alias("missing_rows"))
