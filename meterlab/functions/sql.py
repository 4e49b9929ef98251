"""SQL functions for ad hoc queries over the published tables."""

from pyspark.sql import SparkSession

# Supported strftime codes and their Spark SQL expressions. For %w, Sunday is 0.
_STRFTIME_CODES = {
    "%Y": "lpad(year(moment), 4, '0')",
    "%m": "lpad(month(moment), 2, '0')",
    "%d": "lpad(day(moment), 2, '0')",
    "%H": "lpad(hour(moment), 2, '0')",
    "%M": "lpad(minute(moment), 2, '0')",
    "%S": "lpad(second(moment), 2, '0')",
    "%w": "string(dayofweek(moment) - 1)",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``strftime(pattern, moment)`` as a temporary SQL function.

    Unlike ``date_format``, it does not shift timestamps in a DST gap of the session time zone.
    """
    sql_expr = "pattern"
    for code, replacement in _STRFTIME_CODES.items():
        sql_expr = f"replace({sql_expr}, '{code}', {replacement})"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, moment TIMESTAMP_NTZ) "
        f"RETURNS STRING RETURN {sql_expr}"
    )
