"""Tests that the initial load avoids unnecessary per-row work."""

from collections import ChainMap
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chartferry.operators.columns import ensure_columns
from chartferry.plans import appointments, lists
from chartferry.schema.source import SOURCE_TABLES
from chartferry.scratch import stage
from tests.comparison import to_multiset
from tests.scans import measure_shuffle
from tests.test_catch_up import capture_staged_dfs

ROWS = 50_000


def with_source_table(run, table_name, df):
    staged_df = stage(ensure_columns(df, SOURCE_TABLES[table_name].columns))
    return replace(run, source=ChainMap({table_name: staged_df}, run.source))


def test_new_appointments_are_staged_without_derived_or_constant_columns(
    make_run, monkeypatch
):
    visit = {
        "appointment_id": 7,
        "start_at": datetime(2020, 3, 4, 5, 6),
        "appointmentstatus_id": 1,
    }
    run = make_run(appointment=[visit])
    staged_dfs = capture_staged_dfs(monkeypatch, appointments)
    loaded_df = appointments.load_appointments(run)
    expected = {
        "src_appointment_id": "7",
        "appointment_date": date(2020, 3, 4),
        "start_time": datetime(1970, 2, 1, 5, 6),
        "appointment_status_id": 4,
        "doctor_id": run.settings.doctor_id,
        "created_at": run.settings.run_time,
    }
    assert to_multiset(loaded_df.select(*expected)) == to_multiset(
        [tuple(expected.values())]
    )
    assert [expected.keys() & set(df.columns) for df in staged_dfs] == [set()]


@pytest.mark.usefixtures("like_a_cluster")
def test_loading_few_insurers_does_not_shuffle_full_address_table(spark, make_run):
    carriers = [
        {"id": n, "carrier": f"c{n}", "address_id": a}
        for n, a in enumerate([5, -1, None])
    ]
    addresses = spark.range(ROWS).selectExpr(
        "id AS address_id", "sha2(string(id), 256) address1"
    )
    run = with_source_table(make_run(insurance=carriers), "address", addresses)
    assert measure_shuffle(spark, lambda: lists.load_insurers(run)).rows < ROWS / 100
    loaded_df = run.target["insurance_companies"].select("name", F.length("address1"))
    assert to_multiset(loaded_df) == to_multiset(
        [("c0", 64), ("c1", None), ("c2", None)]
    )


def test_titles_are_deduplicated_before_cleaning(spark, make_run, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    clean_title = lists.clean_title
    counting_udf = F.udf(
        lambda title: call_count.add(1) or title, "string", useArrow=False
    )
    monkeypatch.setattr(
        lists, "clean_title", lambda title: clean_title(counting_udf(title))
    )
    persons = spark.range(ROWS).selectExpr(
        "array('Dr.', 'Dr', 'Ms', NULL)[int(id % 4)] AS salute"
    )
    inserted_df = lists.load_titles(with_source_table(make_run(), "person", persons))
    assert to_multiset(inserted_df.select("name")) == to_multiset(
        [("",), ("Dr",), ("Ms",)]
    )
    assert call_count.value < ROWS / 100
