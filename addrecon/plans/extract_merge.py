"""Merge a newer extract of the register into an output directory."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators import merging
from addrecon.plans.outputs import RunOutputs
from addrecon.session import run_concurrently
from addrecon.sources.commits import (
    SOURCE_TABLE_NAMES,
    Commit,
    RunConflict,
    compute_extract_signature,
)
from addrecon.sources.extract import REGISTER_TABLES, check_schemas, read_tables
from addrecon.sources.scratch import stage

log = logging.getLogger(__name__)


def merge_extract(
    outputs: RunOutputs, input_dir: str, *, refuse_older: bool = False
) -> Commit:
    """Merge an extract's inserts, updates and deletes, preserving non-conflicting corrections.

    Each address's merge action is written to ``outputs.merges``, and corrections overridden by a
    source edit to ``outputs.conflicts``, both under the commit name. Returns the commit that
    merged the extract. Merging the same files again is a no-op.

    Args:
        outputs: The output directory. If it has no commits, the extract becomes the initial one.
        input_dir: The extract to merge.
        refuse_older: Whether to raise ``RunConflict`` if the extract's latest timestamp is before
            the previous extract's. Merging it would revert everything entered since then.
    """
    spark, commits = outputs.spark, outputs.register
    signature = compute_extract_signature(spark, input_dir)
    if commits.names() and signature in commits.get().extracts:
        return next(
            commit for commit in commits.since() if signature in commit.extracts
        )
    tables = [REGISTER_TABLES[table] for table in SOURCE_TABLE_NAMES]
    check_schemas(spark, input_dir, tables)
    if not commits.names():
        commits.start(input_dir)
        return commits.get()

    head = commits.get()
    commit_name = f"merge_{head.number + 1}_{signature}"
    addresses, properties = read_tables(spark, input_dir, *tables)
    base_addresses, base_properties = (
        head.tables[table].read() for table in SOURCE_TABLE_NAMES.values()
    )
    if refuse_older and _get_latest_timestamp(
        addresses, properties
    ) < _get_latest_timestamp(base_addresses, base_properties):
        raise RunConflict(
            f"{input_dir} is older than the last extract; merge it first to use it"
        )
    address_diff = merging.compare_addresses(base_addresses, addresses, head.addresses)
    address_diff = outputs.merges.publish(address_diff, commit_name)
    address_changes, (source_property_changes, merged_property_changes), _ = (
        run_concurrently(
            spark,
            [
                lambda: stage(
                    merging.get_address_changes(address_diff, addresses),
                    "merged_addresses",
                ),
                lambda: merging.get_property_changes(
                    base_properties, properties, head.properties, address_diff
                ),
                lambda: outputs.conflicts.publish(
                    merging.conflicts(address_diff, addresses, head.addresses),
                    commit_name,
                ),
            ],
        )
    )
    changes = {
        "addresses": address_changes,
        "properties": merged_property_changes,
        SOURCE_TABLE_NAMES["addresses"]: address_changes,
        SOURCE_TABLE_NAMES["properties"]: source_property_changes,
    }
    commit = commits.commit(
        commit_name, "merge", changes, after=head.name, extract=signature
    )
    log.info("%s was taken in as %s", input_dir, commit_name)
    return commit


def _get_latest_timestamp(addresses: DataFrame, properties: DataFrame) -> datetime:
    """Return the latest address update or property creation time, or ``datetime.min`` if none."""
    timestamps = addresses.select("update_date").union(properties.select("create_date"))
    return timestamps.agg(F.max("update_date")).first()[0] or datetime.min
