"""Check the physical plans that Spark would use for tables too large to broadcast."""

import re

from addrecon.queries import runs, steps
from tests.compare import get_physical_plan, find_table_scans


def test_run_stays_in_jvm_and_scans_each_authority_table_once(spark, messy_dir, plans):
    plans.append(get_physical_plan(runs.address_update_run(spark, messy_dir)))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", "".join(plans))
    assert (
        len(find_table_scans(plans, "lot_xref"))
        == len(find_table_scans(plans, "authority_address"))
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_dir, plans):
    steps.match_addresses(spark, messy_dir)
    pushed_filters = {
        "reg_change_event": "GreaterThan(create_date,2023-11-03T00:00)",
        "reg_property": "EqualTo(create_user,ADAPTER)",
        "reg_address": "IsNull(house_no_1)",
        "reg_lot": "IsNull(end_date)",
        "reg_property_lot": "IsNull(end_date)",
        "lot_xref": "Not(EqualTo(propid,0))",
        "authority_address": "EqualTo(principaladdresstype,1)",
    }
    for table, predicate in pushed_filters.items():
        assert any(predicate in scan for scan in find_table_scans(plans, table)), table
    (address_scan,), (authority_scan,) = find_table_scans(
        plans, "reg_address"
    ), find_table_scans(plans, "authority_address")
    assert "building_name" not in address_scan and "roadname" not in authority_scan


def test_run_and_undo_do_not_broadcast_on_string_keys(spark, messy_dir, plans):
    plans.append(get_physical_plan(runs.undo_address_update(spark, messy_dir)))
    join_keys = re.findall(r"HashedRelationBroadcastMode\(List\((.*)", "".join(plans))
    assert join_keys and not [
        key for key in join_keys if re.match(r"input\[\d+, string", key)
    ]
