"""Fleet-wide analyses of usage data: district totals, tariff design and peer comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import HOURS_PER_DAY
from meterlab.functions.rounding import round_for_comparison
from meterlab.functions.tariffs import STANDARD_TARIFF, Tariff
from meterlab.operators.joins import salted_join
from meterlab.operators.ranks import quantile, rank_distinct_values
from meterlab.operators.usage import energy_cost, aggregate_by_month, kwh, mean_kw
from meterlab.runtime import materialize
from meterlab.schema import DAY, DISTRICT, HOUR, METER, MONTH, YEAR


def compute_energy_rollup(
    usage: DataFrame, meters: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate energy, cost and reporting meter counts by district and month, with all subtotals.

    Meters without a known district are grouped under a null district id; ``all_districts`` and
    ``all_months`` distinguish subtotal rows from that group.
    """
    metrics = {
        "total_kwh": kwh(),
        "peak_kwh": kwh(tariff.is_peak()),
        "cost_eur": energy_cost(tariff),
    }
    return (
        aggregate_by_month(
            usage, *(metric.alias(name) for name, metric in metrics.items())
        )
        .join(meters.select(METER, DISTRICT), METER, "left")
        .cube(DISTRICT, MONTH)
        .agg(
            (F.grouping(DISTRICT) == 1).alias("all_districts"),
            (F.grouping(MONTH) == 1).alias("all_months"),
            F.count_distinct(METER).alias("n_meters"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select("all_districts", "all_months", DISTRICT, MONTH, "n_meters", *metrics)
    )


def sweep_peak_windows(usage: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute the fleet's cost at the tariff's rates for each of the 300 possible peak windows."""
    hourly_totals = usage.groupBy(HOUR).agg(kwh().alias("kwh"))
    profile = hourly_totals.agg(
        F.sort_array(F.collect_list(F.struct(HOUR, "kwh"))).alias("profile")
    )
    candidate = Tariff(peak_start=F.col("peak_start"), peak_end=F.col("peak_end"))

    def sum_band_kwh(is_peak: bool) -> Column:
        band_hours = F.filter(
            "profile", lambda hour: candidate.is_peak(hour[HOUR]) == is_peak
        )
        return F.aggregate(band_hours, F.lit(0.0), lambda acc, hour: acc + hour["kwh"])

    max_end_hour = F.lit(HOURS_PER_DAY)
    return (
        profile.withColumn(
            "peak_start", F.explode(F.sequence(F.lit(0), max_end_hour - 1))
        )
        .withColumn(
            "peak_end", F.explode(F.sequence(F.col("peak_start") + 1, max_end_hour))
        )
        .withColumns(
            {"peak_kwh": sum_band_kwh(True), "offpeak_kwh": sum_band_kwh(False)}
        )
        .withColumn("cost_eur", tariff.cost(F.col("peak_kwh"), F.col("offpeak_kwh")))
        .drop("profile")
    )


def compare_to_peers(usage: DataFrame, meters: DataFrame) -> DataFrame:
    """Rank meters by ascending mean power within each dwelling type and year."""
    dwelling = F.coalesce(
        F.nullif(F.lower(F.trim("dwelling")), F.lit("")), F.lit("unknown")
    )
    yearly_means = materialize(
        usage.filter(F.col("n_power") > 0)
        .groupBy(METER, F.year(DAY).alias(YEAR))
        .agg(mean_kw().alias("avg_kw"))
        .join(meters, METER, "left")
        .select(METER, YEAR, dwelling.alias("dwelling"), "avg_kw")
    )
    peer_keys = ["dwelling", YEAR]
    ranked_values = rank_distinct_values(yearly_means, peer_keys, F.col("avg_kw"))
    peer_stats = ranked_values.groupBy(peer_keys).agg(
        F.sum("n").alias("n_peers"), quantile(0.5).alias("peer_median_kw")
    )
    ranks = ranked_values.groupBy(
        *peer_keys, round_for_comparison(F.col("value")).alias("level")
    ).agg((F.min("weight_before") + 1).alias("position"))
    enriched = yearly_means.withColumn("level", round_for_comparison(F.col("avg_kw")))
    enriched = salted_join(enriched, peer_stats, peer_keys, "inner", spread_by=[METER])
    enriched = salted_join(
        enriched, ranks, [*peer_keys, "level"], "inner", spread_by=[METER]
    )
    return enriched.select(
        *yearly_means.columns, "n_peers", "peer_median_kw", "position"
    )
