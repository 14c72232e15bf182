"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from roadlake.plans.definitions import discover_queries
from roadlake.sources.alerts import decode_valid_alerts
from roadlake.sources.deliveries import characteristics_lines, good_lines
from roadlake.sources.tables import read_table
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, awkward_dir))


def test_main_report_prunes_columns_pushes_down_filters_and_avoids_python_udfs(plan):
    plan_text = plan("dearest_departments")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == {
        "num_acc:bigint,dep:string,atm:int",
        "num_acc:bigint,catv:string",
        "file_id:bigint,folder:string,xml_text:string",
    }
    assert re.search(r"PushedFilters: .*EqualTo\(folder,2024-01-08\)", plan_text)
    assert plan_text.count("from_xml(") == 1
    assert "TakeOrderedAndProject" in plan_text
    assert not re.search("Python|Arrow|Pandas", plan_text)


def test_filters_on_parsed_values_do_not_reparse_input(spark, awkward_dir):
    alerts_plan = get_physical_plan(
        decode_valid_alerts(read_table(spark, awkward_dir, "alert_messages"))
    )
    assert alerts_plan.count("from_json(StructField(timestamp") == 1

    lines_plan = get_physical_plan(
        good_lines(characteristics_lines(read_table(spark, awkward_dir, "raw_files")))
    )
    assert not re.search(r"Condition : .*(split|regexp_replace)\(", lines_plan)
    assert "StringStartsWith(file_path,gouv_accidents/)" in lines_plan


@pytest.mark.parametrize("name", ["cheapest_stations", "top_accident_communes"])
def test_top_n_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "accidents_by_department",
        "accident_link_audit",
        "alert_accident_match",
        "collision_partners",
        "fuel_price_outliers",
        "price_at_accident",
        "sensor_spikes",
    ],
)
def test_large_inputs_are_not_broadcast_or_cross_joined(plan, name):
    assert not re.search("Broadcast|CartesianProduct", plan(name))
