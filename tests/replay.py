"""Compute the expected results of a sequence of writers by replaying their SQL definitions."""

import shutil

import pyarrow.parquet as pq

from addrecon.queries.definitions import load_sql_definition
from addrecon.schemas import ADDRESS_VALUES, SCHEMAS
from addrecon.sources.extract import table_path
from tests.compare import run_duckdb_query
from tests.extracts import make_arrow_table


class SqlReplay:
    """A working copy of an extract whose tables can be overwritten between SQL queries."""

    def __init__(self, data_dir, folder):
        self.folder = str(folder)
        for table in SCHEMAS:
            shutil.copyfile(table_path(data_dir, table), table_path(self.folder, table))

    def table(self, table):
        rows = pq.read_table(table_path(self.folder, table)).to_pylist()
        return {row[SCHEMAS[table].names[0]]: row for row in rows}

    def store(self, table, rows):
        rows = [{name: row.get(name) for name in SCHEMAS[table].names} for row in rows]
        pq.write_table(make_arrow_table(table, rows), table_path(self.folder, table))

    def update(self, table, rows_by_key):
        self.store(table, (self.table(table) | rows_by_key).values())

    def rows(self, query_name, day="2024-02-01"):
        columns, rows = run_duckdb_query(
            self.folder, load_sql_definition(query_name).replace("2024-02-01", day)
        )
        return [dict(zip(columns, row)) for row in rows]

    def keyed(self, query_name, key_column="address_id", day="2024-02-01"):
        return {row[key_column]: row for row in self.rows(query_name, day)}

    def revised(self, day):
        """Return the address rows that a run on the given day would change."""
        before = self.table("reg_address")
        after = self.keyed("publish_addresses", day=day)
        return {key: row for key, row in after.items() if row != before[key]}

    def described(self):
        """Map each address ID to its version, suburb ID and label."""
        labels = self.keyed("address_labels")
        return {
            key: (row["version_no"], row["suburb_id"], labels[key]["address"])
            for key, row in self.table("reg_address").items()
        }


def expected_commit_sequence(replay, assigned_address_ids):
    """Yield each commit's expected rows, given the address ID the split assigned to each property."""

    def commit(commit_number, addresses, moved_properties=()):
        replay.update("reg_address", addresses)
        address_details = replay.described()
        for key, row in replay.table("reg_property").items():
            if key in moved_properties or row["address_id"] in addresses:
                yield commit_number, key, row["address_id"], *address_details.get(
                    row["address_id"], [None] * 3
                )

    properties = replay.table("reg_property")
    yield from commit(0, {}, properties)

    in_place_updates = replay.revised("2024-02-01")
    updates = replay.keyed("address_updates", "property_id")
    split_addresses, moved_properties = {}, {}
    for key, move in replay.keyed("address_moves", "property_id").items():
        if move["action"] == "MOVED":
            split_addresses[assigned_address_ids[key]] = updates[key] | {
                "address_id": assigned_address_ids[key],
                "version_no": 1,
            }
            moved_properties[key] = properties[key] | {
                "address_id": assigned_address_ids[key]
            }
        else:
            split_addresses[assigned_address_ids[key]] = in_place_updates[
                move["old_address_id"]
            ]
    replay.update("reg_property", moved_properties)
    yield from commit(1, split_addresses, moved_properties)

    before = replay.table("reg_address")
    run_updates = replay.revised("2024-02-15")
    resolved = replay.keyed("publish_resolved_exceptions", day="2024-02-15")
    yield from commit(2, run_updates)
    yield from commit(3, resolved)
    later_updates = replay.revised("2024-02-29")
    yield from commit(4, later_updates)
    yield from commit(
        5,
        {
            key: before[key]
            for key in run_updates.keys() - resolved.keys() - later_updates.keys()
        },
    )


def expected_recheck(replay):
    """Yield each candidate property's expected outcomes and address after a run and a recheck."""

    def get_outcomes():
        return {
            row["property_id"]: row["outcome"]
            for row in replay.rows("classify_matches")
        }

    candidates = replay.keyed("select_candidates", "property_id")
    previous = get_outcomes()
    published = replay.keyed("publish_addresses")
    replay.store("lot_xref", replay.rows("refresh_xref_snapshot"))
    replay.store("authority_address", replay.rows("upsert_authority_snapshot"))
    current, corrected = get_outcomes(), {}
    updates = sorted(replay.rows("address_updates"), key=lambda row: row["property_id"])
    for key, update in {row["address_id"]: row for row in updates}.items():
        stored = {
            name: None if value == "" else value
            for name, value in published[key].items()
        }
        if any(update[name] != stored[name] for name in ADDRESS_VALUES):
            corrected[key] = (
                stored | update | {"version_no": (stored["version_no"] or 0) + 1}
            )
    replay.update("reg_address", published | corrected)
    address_details = replay.described()
    for key, row in candidates.items():
        address_id = row["address_id"]
        outcome_pair = (
            outcomes.get(key, "UNMATCHED") for outcomes in (previous, current)
        )
        yield key, address_id, *outcome_pair, address_id in corrected, *address_details[
            address_id
        ]
