"""Column names and the declared schemas of the input tables."""

METER = "meter_id"
DISTRICT = "district_id"
TS = "reading_ts"
READING_KEY = [METER, TS]

YEAR = "year"
MONTH = "month"
DAY = "day"
HOUR = "hour_of_day"

# The seven measures of a reading, in schema order.
POWER = "global_active_power"  # kW
REACTIVE_POWER = "global_reactive_power"  # kW
VOLTAGE = "voltage"  # V
CURRENT = "global_intensity"  # A
KITCHEN = "sub_metering_1"  # Wh
LAUNDRY = "sub_metering_2"  # Wh
WATER_HEATER = "sub_metering_3"  # Wh, air conditioning included

SUB_METERS = (KITCHEN, LAUNDRY, WATER_HEATER)
MEASURES = (POWER, REACTIVE_POWER, VOLTAGE, CURRENT, *SUB_METERS)
ENERGY_MEASURES = (POWER, *SUB_METERS)

UNMETERED = "unmetered_wh"
WAS_FILLED = "was_filled"

# Maps each circuit's output label to its watt-hour column.
METERED_CIRCUITS = {
    "kitchen": KITCHEN,
    "laundry": LAUNDRY,
    "water_heater_ac": WATER_HEATER,
}
CIRCUITS = {**METERED_CIRCUITS, "unmetered": UNMETERED}

RAW_TABLE = "power_readings"
CLEAN_TABLE = "power_readings_clean"

_MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURES)
_TARIFF_FIELDS = "peak_rate double, off_peak_rate double, peak_start int, peak_end int"

TABLE_SCHEMAS = {
    RAW_TABLE: f"meter_id bigint, reading_ts timestamp_ntz, {_MEASURE_FIELDS}",
    "meter_file_lines": "file_id bigint, line_no bigint, meter_id bigint, line_text string",
    "reading_updates": (
        "update_id bigint, meter_id bigint, reading_ts timestamp_ntz, "
        f"received_ts timestamp_ntz, withdrawn boolean, {_MEASURE_FIELDS}"
    ),
    "meters": "meter_id bigint, district_id bigint, dwelling string, electric_heating boolean",
    "tariffs": f"tariff_id bigint, tariff_name string, {_TARIFF_FIELDS}",
    "tariff_switches": "switch_id bigint, meter_id bigint, valid_from date, tariff_id bigint",
    "dashboard_requests": (
        f"request_id bigint, meter_id bigint, start_date date, end_date date, {_TARIFF_FIELDS}"
    ),
    "report_requests": "report_id bigint, meter_id bigint, month_arg string",
}
