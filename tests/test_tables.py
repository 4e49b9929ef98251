from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlab.plans.upkeep import compact_table
from meterlab.runtime import get_checkpoint_dir
from meterlab.schema import MEASURES, POWER, RAW_TABLE, TABLE_SCHEMAS, TS
from meterlab.sources import monthly_table, storage
from meterlab.sources.inputs import conform_readings
from meterlab.sources.scratch import temporary_tables
from meterlab.sources.warehouse import Warehouse
from tests.builders import at, make_df, readings, make_series, collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.faults import stopped_at


@pytest.fixture
def two_months(spark):
    return readings(spark, make_series([1, 2, 3], "2008-02-29 23:58"))


@pytest.fixture
def table(warehouse, two_months):
    table = warehouse.readings(RAW_TABLE)
    table.overwrite(two_months)
    return table


def powers(df):
    return [power for _, power in collect_sorted_tuples(df, TS, POWER)]


def test_new_table_is_empty_with_declared_schema(spark, warehouse):
    table = warehouse.readings(RAW_TABLE)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(TABLE_SCHEMAS[RAW_TABLE])
    assert_same_rows(table.read(), readings(spark, []))


def test_reading_one_month_prunes_other_partitions(table, two_months):
    assert_same_rows(table.read(), two_months)
    assert [
        "month=2008-03" in path for path in table.read(["2008-03"]).inputFiles()
    ] == [True]


def test_table_supports_append_upsert_delete_and_overwrite(spark, table, two_months):
    table.append(readings(spark, make_series([4], "2008-03-02")))
    table.upsert(readings(spark, make_series([30, 31], "2008-03-01")))
    assert powers(table.read()) == [1, 2, 30, 31, 4]
    table.change(readings(spark, []), removed=table.read(["2008-03"]))
    assert powers(table.read()) == [1, 2]
    table.append(readings(spark, make_series([5], "2008-03-02")))
    assert powers(table.read()) == [1, 2, 5]
    table.overwrite(two_months)
    assert powers(table.read()) == [1, 2, 3]


def test_upsert_auto_compacts_month_exceeding_folder_limit(spark, table, monkeypatch):
    monkeypatch.setattr(monthly_table, "MAX_FOLDERS_PER_MONTH", 3)
    for power in (10, 20):
        table.upsert(readings(spark, make_series([power], "2008-03-01")))
    assert powers(table.read()) == [1, 2, 20]
    assert [table.snapshot().changes(month) for month in ("2008-02", "2008-03")] == [
        [0],
        [3],
    ]


def test_read_days_pushes_down_timestamp_filters(spark, table, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)
    df = table.read_days(
        monthly_table.distinct_meter_days(
            readings(spark, make_series([0], "2008-02-29"))
        )
    )
    df.explain()
    assert "GreaterThanOrEqual(reading_ts,2008-02-29T00:00)" in capsys.readouterr().out
    assert powers(df) == [1, 2]


def test_interrupted_compaction_recovers_to_plain_parquet_without_deleting_files(
    spark, warehouse, table
):
    table.upsert(readings(spark, make_series([30, 31], "2008-03-01")))
    with stopped_at(storage, "create_json"):
        compact_table(warehouse, RAW_TABLE)
    with stopped_at(storage, "move", call=2):
        compact_table(warehouse, RAW_TABLE)
    with stopped_at(storage, "create_json"):
        table.append(readings(spark, make_series([99])))
    assert powers(table.read()) == [1, 2, 30, 31]

    def list_parquet_files():
        return {
            file.name
            for file in Path(warehouse.root).glob(f"{RAW_TABLE}*/**/*.parquet")
        }

    files_before = list_parquet_files()
    assert powers(compact_table(warehouse, RAW_TABLE)) == [1, 2, 30, 31]
    assert powers(spark.table(RAW_TABLE)) == [1, 2, 30, 31]
    assert sorted(pd.read_parquet(table.path)[POWER]) == [1, 2, 30, 31]
    assert list_parquet_files() == files_before
    assert not table.unused_folders()


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        POWER, F.raise_error("disk full").cast("double")
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert powers(table.read()) == [1, 2, 3]


def test_compaction_preserves_rows_and_last_batch_id(spark, table):
    replace(table, batch_id=0).append(readings(spark, make_series([4], "2008-03-02")))
    table.compact()
    assert powers(table.read()) == [1, 2, 3, 4]
    assert table.snapshot().partitions() == [(0, "2008-02"), (2, "2008-03")]
    assert table.snapshot().last_batch == 0


def test_published_table_can_be_queried_by_name(spark, warehouse, table):
    warehouse.publish(RAW_TABLE)
    assert powers(
        spark.sql("SELECT * FROM power_readings WHERE month = '2008-02'")
    ) == [1, 2]


def test_republishing_points_catalog_table_to_current_version(spark, warehouse, table):
    spark.sql("CREATE DATABASE IF NOT EXISTS metering")
    catalog_warehouse = replace(warehouse, database="metering")
    catalog_warehouse.publish(RAW_TABLE)
    table.upsert(readings(spark, make_series([30], "2008-03-01")))
    catalog_warehouse.publish(RAW_TABLE)
    assert powers(spark.newSession().table("metering.power_readings")) == [1, 2, 30]


def test_publish_does_not_drop_managed_table(spark, warehouse, table, two_months):
    spark.sql("CREATE DATABASE IF NOT EXISTS occupied")
    two_months.write.saveAsTable("occupied.power_readings")
    with pytest.raises(ValueError, match="not an external table"):
        replace(warehouse, database="occupied").publish(RAW_TABLE)
    assert spark.table("occupied.power_readings").count() == 3


def test_result_tables_round_trip_through_csv(warehouse, two_months):
    assert_same_rows(
        replace(warehouse, file_format="csv").write("copy", two_months), two_months
    )


def test_external_readings_are_conformed_to_schema(spark):
    schema = ", ".join([*(f"{name} double" for name in MEASURES), "reading_ts string"])
    external_df = make_df(
        spark, schema, [(1.5, *[float("nan")] * 6, "2008-03-30 02:30:00.000000")]
    )
    assert_same_rows(
        conform_readings(external_df),
        readings(spark, [(0, at("2008-03-30 02:30"), 1.5)]),
    )


def test_reads_pandas_parquet_with_datetime_index(spark, tmp_path):
    index = pd.DatetimeIndex(
        ["2008-03-30 02:30:00.000001"], name=TS, dtype="datetime64[ns]"
    )
    pd.DataFrame(dict.fromkeys(MEASURES, 1.0), index).to_parquet(
        tmp_path / "household.parquet"
    )
    external_df = spark.read.parquet(str(tmp_path / "household.parquet"))
    assert collect_sorted_tuples(conform_readings(external_df)) == [
        (0, index[0], *[1.0] * 7)
    ]


def test_scratch_warehouses_use_unique_paths_under_checkpoint_dir(spark):
    first_root, second_root = (Warehouse.scratch(spark, "test").root for _ in range(2))
    assert first_root != second_root
    assert first_root.startswith(spark.sparkContext.getCheckpointDir())


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materialize:
        temp_df = materialize(spark.range(3))
        assert temp_df.count() == 3
    assert not any(storage.exists(spark, file) for file in temp_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
