"""Energy bills per home under a flat rate, a time-of-use tariff or the home's own contract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import total
from meterlab.functions.rounding import round_for_comparison, round_half_even
from meterlab.functions.tariffs import STANDARD_TARIFF, TARIFF_COLUMNS, Tariff
from meterlab.operators.ranks import top_n_per_group
from meterlab.operators.series import cumulative_frame
from meterlab.operators.spine import fill_calendar
from meterlab.operators.usage import (
    energy_cost,
    aggregate_by_hour,
    aggregate_by_month,
    circuit_kwh,
    kwh,
)
from meterlab.schema import DAY, HOUR, METER, SUB_METERS, TS, UNMETERED, YEAR

FULL_YEARS = (2007, 2009)


def tag_readings(
    clean_readings: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Split each clean reading's kWh by circuit and tariff band, with 0 in the inactive band."""
    energy_kwh = F.col("total_wh") / 1000
    is_peak = tariff.is_peak(F.hour(TS))
    return clean_readings.select(
        METER,
        TS,
        energy_kwh.alias("kwh"),
        *(
            (F.col(name) / 1000).alias(f"sub{n}_kwh")
            for n, name in enumerate(SUB_METERS, 1)
        ),
        (F.col(UNMETERED) / 1000).alias("unmetered_kwh"),
        is_peak.alias("is_peak"),
        F.when(is_peak, energy_kwh).otherwise(0.0).alias("peak_kwh"),
        F.when(~is_peak, energy_kwh).otherwise(0.0).alias("offpeak_kwh"),
    )


def peak_time_share(usage: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Return the share of each meter's readings in each tariff band, by count rather than energy."""
    band_counts = usage.groupBy(METER, tariff.is_peak().alias("is_peak")).agg(
        F.sum("n_rows").alias("n")
    )
    shares = band_counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(METER))
    )
    return shares.select(
        METER, "is_peak", round_half_even(F.col("share"), 3).alias("proportion")
    )


def yearly_bills(
    usage: DataFrame, tariff: Tariff = STANDARD_TARIFF, circuit: str | None = None
) -> DataFrame:
    """Compute unrounded energy and bills for every year from a meter's first to its last.

    If ``circuit`` is given, its peak-hour energy is added as ``shiftable_kwh``.
    """
    is_peak = tariff.is_peak()
    shiftable_aggs = (
        [circuit_kwh(circuit, is_peak).alias("shiftable_kwh")] if circuit else []
    )
    yearly = usage.groupBy(METER, F.trunc(DAY, "year").alias(YEAR)).agg(
        kwh().alias("kwh"),
        kwh(is_peak).alias("peak_kwh"),
        kwh(~is_peak).alias("offpeak_kwh"),
        (kwh() * tariff.flat_rate).alias("flat_bill_eur"),
        energy_cost(tariff).alias("tou_bill_eur"),
        *shiftable_aggs,
    )
    return fill_calendar(yearly, [METER], YEAR, "year").withColumn(YEAR, F.year(YEAR))


def annual_bills(usage: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add the time-of-use minus flat-rate difference to :func:`yearly_bills`, then round."""
    bills = yearly_bills(usage, tariff).withColumn(
        "tou_vs_flat_eur", F.col("tou_bill_eur") - F.col("flat_bill_eur")
    )
    metric_cols = [column for column in bills.columns if column not in (METER, YEAR)]
    return bills.withColumns(
        {name: round_half_even(F.col(name), 1) for name in metric_cols}
    )


def full_year_bills(
    usage: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    year_range: tuple[int, int] = FULL_YEARS,
) -> DataFrame:
    """Return unrounded flat-rate and time-of-use bills for the inclusive ``year_range``."""
    bills = yearly_bills(usage, tariff).filter(F.col(YEAR).between(*year_range))
    return bills.select(METER, YEAR, "flat_bill_eur", "tou_bill_eur")


def find_cheapest_tariffs(
    usage: DataFrame, tariffs: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` cheapest tariffs for each meter and year, breaking ties by lowest id.

    Each year is pre-aggregated to 24 hour-of-day totals before the join to hourly tariff rates.
    """
    tariff = Tariff.from_columns()
    hourly_rates = tariffs.withColumn(
        HOUR, F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select("tariff_id", "tariff_name", HOUR, tariff.rate().alias("rate"))
    bills = (
        usage.filter(F.col("n_power") > 0)
        .groupBy(METER, F.year(DAY).alias(YEAR), HOUR)
        .agg(kwh().alias("kwh"))
        .repartition(METER, YEAR)
        .join(hourly_rates, HOUR)
        .groupBy(METER, YEAR, "tariff_id", "tariff_name")
        .agg(F.sum(F.col("kwh") * F.col("rate")).alias("bill_eur"))
    )
    order_by = [round_for_comparison(F.col("bill_eur")), F.col("tariff_id")]
    return top_n_per_group(bills, [METER, YEAR], order_by, n).select(
        METER, YEAR, "position", "tariff_id", "tariff_name", "bill_eur"
    )


def compute_contract_bills(
    usage: DataFrame, switches: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compute monthly bills using the tariff in effect for each home on each day.

    Energy before the first switch, or under a switch to an unknown tariff, is reported as unpriced.
    The as-of join unions switches with each meter's hourly usage and forward-fills the tariff.
    """
    contracts = (
        switches.groupBy(METER, F.col("valid_from").alias(DAY))
        .agg(F.max_by("tariff_id", "switch_id").alias("tariff_id"))
        .join(tariffs, "tariff_id", "left")
        .select(METER, DAY, F.struct(*TARIFF_COLUMNS).alias("terms"))
    )
    meter_window = Window.partitionBy(METER).orderBy(DAY, F.asc_nulls_first(HOUR))
    hourly = (
        aggregate_by_hour(usage.select(METER, DAY, HOUR, "kw_sum"))
        .unionByName(contracts, allowMissingColumns=True)
        .withColumn(
            "terms",
            F.last("terms", ignorenulls=True).over(cumulative_frame(meter_window)),
        )
        .filter(F.col(HOUR).isNotNull())
        .select(METER, DAY, HOUR, "kw_sum", "terms.*")
    )
    rate = Tariff.from_columns().rate()
    return aggregate_by_month(
        hourly,
        kwh(rate.isNotNull()).alias("priced_kwh"),
        kwh(rate.isNull()).alias("unpriced_kwh"),
        total(F.col("kw_sum") / 60 * rate).alias("bill_eur"),
    )


def compute_restated_bills(
    usage: DataFrame, tariff: Tariff = STANDARD_TARIFF, min_change: float = 0.01
) -> DataFrame:
    """Return the monthly bills that change by at least ``min_change``.

    ``usage`` is the output of ``updates.usage_before_and_after``.
    """
    cost = F.col("kw_sum") / 60 * tariff.rate()
    bill_aggs = (
        total(cost, F.col(version)).alias(f"bill_{version}_eur")
        for version in ("before", "after")
    )
    change = round_for_comparison(F.col("bill_after_eur") - F.col("bill_before_eur"))
    return aggregate_by_month(usage, *bill_aggs).filter(F.abs(change) >= min_change)
