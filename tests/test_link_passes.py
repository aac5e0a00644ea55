"""Counting matches per link requires a single scan of the records."""

from dataclasses import replace

from addrecon.operators import matching
from addrecon.queries.common import DEFAULT_SETTINGS, load_register_and_lookup
from addrecon.sources.extract import table_path
from tests.compare import get_physical_plan, find_table_scans


def test_link_record_counts_scan_records_once(spark, messy_dir, tmp_path, plans):
    _, lookup = load_register_and_lookup(spark, messy_dir, DEFAULT_SETTINGS, ())
    path = table_path(str(tmp_path), "found")
    lookup.records.write.parquet(path)
    lookup = replace(lookup, records=spark.read.parquet(path))
    plans.append(get_physical_plan(matching.get_links_with_record_counts(lookup)))
    assert len(find_table_scans(plans, "found")) == 1
