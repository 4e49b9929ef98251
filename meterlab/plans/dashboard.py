"""Data layer for the energy dashboard. Rendering is left to the front end."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from meterlab.operators import panels
from meterlab.operators.date_ranges import FleetRange, Selection
from meterlab.operators.usage import compute_hourly_usage
from meterlab.runtime import cached
from meterlab.sources.warehouse import Warehouse

DEFAULT_SELECTION = FleetRange()


class Dashboard:
    """Reads the clean data once, then serves any number of selections from cached hourly usage.

    Use it as a context manager, which releases the cache on exit::

        with Dashboard(clean_readings) as dashboard:
            dashboard.panels(FleetRange(start, end, tariff))["kpis"].show()
    """

    def __init__(self, clean_readings: DataFrame) -> None:
        self._usage = compute_hourly_usage(clean_readings)
        self._resources = ExitStack()

    def __enter__(self) -> "Dashboard":
        self._resources.enter_context(cached(self._usage))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._resources.close()

    def panels(self, selection: Selection = DEFAULT_SELECTION) -> dict[str, DataFrame]:
        """Return a DataFrame for each panel, plus each meter's selectable date range."""
        return {
            "kpis": panels.compute_kpis(self._usage, selection),
            "daily_energy": panels.compute_daily_energy(self._usage, selection),
            "load_curve": panels.load_curve(self._usage, selection),
            "circuit_breakdown": panels.compute_circuit_breakdown(
                self._usage, selection
            ),
            "hourly_by_day_type": panels.hourly_by_day_type(self._usage, selection),
            "selectable_dates": panels.get_date_bounds(self._usage),
        }

    def export(
        self, output: Warehouse, selection: Selection = DEFAULT_SELECTION
    ) -> dict[str, DataFrame]:
        """Write all :meth:`panels` and return the stored tables."""
        return output.write_all(self.panels(selection))
