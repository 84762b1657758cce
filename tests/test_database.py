"""Tests for publishing over JDBC to an embedded, in-process database."""

from __future__ import annotations
from math import inf

import pytest
from py4j.protocol import Py4JJavaError
from roadmart.plans.build import MARTS, build_models
from roadmart.plans.store import merge_staged
from roadmart.runtime import create_small_dataframe
from roadmart.sources.database import SETTING_PREFIX, TableExport, get_session_database
from roadmart.sources.schemas import OBSERVATIONS_SCHEMA
from tests.compare import assert_rows
from tests.made_up import write_datasets
from tests.settings import settings


@pytest.fixture
def database(spark):
    return get_session_database(spark)


def test_publish_is_atomic_and_drops_staging_tables(spark, database):
    def make_overwrite_export(df) -> TableExport:
        return TableExport("whole", df, df.columns, replace_all=True)

    first_df = spark.range(0, 2)
    second_df = spark.range(1, 3)
    database.publish(
        [TableExport("keyed", first_df, ["id"]), make_overwrite_export(first_df)]
    )
    with pytest.raises(Py4JJavaError, match="other"):
        database.publish(
            [
                TableExport("keyed", second_df, ["id"]),
                make_overwrite_export(second_df.toDF("other")),
            ]
        )
    assert_rows(database.read("keyed"), [(0,), (1,)])
    assert_rows(database.read("whole"), [(0,), (1,)])

    duplicated_df = second_df.union(second_df)
    database.publish(
        [
            TableExport("keyed", duplicated_df, ["id"]),
            make_overwrite_export(duplicated_df),
        ]
    )
    assert_rows(database.read("keyed", ['"id" < 1', '"id" >= 1']), [(0,), (1,), (2,)])
    assert_rows(database.read("whole"), [(1,), (2,)])
    tables_df = (
        database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'").select("TABLENAME")
    )
    assert_rows(tables_df, [("KEYED",), ("WHOLE",)])


def test_database_is_configured_from_session_settings(spark):
    # The URL and password are dummy values for this test.
    conf = {
        f"{SETTING_PREFIX}.url": "jdbc:postgresql://reports.invalid/roads",
        f"{SETTING_PREFIX}.password": "fake",
    }
    with settings(spark, conf):
        database = get_session_database(spark)
    assert database.url.endswith("/roads") and database.properties == {
        "password": "fake"
    }
    assert "fake" not in repr(database)


def test_unsupported_value_is_stored_as_null_and_reported(spark, database, caplog):
    df = create_small_dataframe(
        spark, "id int, rain double", [{"id": 1, "rain": inf}, {"id": 2, "rain": 1e308}]
    )
    assert database.publish([TableExport("rainfall", df, ["id"])]) == {"rainfall": 1}
    assert "1 rows of rainfall" in caplog.text
    assert_rows(database.read("rainfall"), [(1, None), (2, 1e308)])


@pytest.mark.parametrize("values", [[(1, 1), (1, 2)], [(1, None)], [(None, 1)]])
def test_database_enforces_key_and_not_null_constraints(spark, database, values):
    def publish(rows: list[tuple]) -> None:
        database.publish(
            [
                TableExport(
                    "counts",
                    spark.createDataFrame(rows, "id int, volume int"),
                    ["id"],
                    ["volume"],
                )
            ]
        )

    publish([(0, 0)])
    with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
        publish(values)
    assert_rows(database.read("counts"), [(0, 0)])
