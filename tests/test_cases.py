"""Hand-computed test cases for ties, nulls and boundary values in the reports. All data is synthetic.

Each case populates a small extract and returns the columns to compare and the expected rows.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from addrecon.queries.catalog import QUERIES
from tests.compare import to_multiset
from tests.extracts import (
    AGENCY,
    AS_OF,
    OTHER_AGENCY,
    ExtractBuilder,
    make_response_body,
    days_ago,
    make_response_row,
)

CASES = {}
NOTE = "(Multiple Addresses)"
ONE_MICROSECOND = timedelta(microseconds=1)


def case(build):
    """Register a case for the query of the same name."""
    CASES[build.__name__] = build
    return build


def properties(extract, count):
    return [extract.add_property(property_id) for property_id in range(1, count + 1)]


def share_address(first, *others):
    for other in others:
        other.property.update(address_id=first.number)


def log(extract, body, **columns):
    response_id = len(extract.rows["service_response"]) + 1
    return extract.add(
        "service_response", **make_response_row(response_id, body, **columns)
    )


@case
def match_addresses(extract):
    two_lots, two_parties, shared_propid, unmatched_unit, unit_zero = properties(
        extract, 5
    )
    two_lots.add_lot()
    two_parties.add_holder(None)
    two_parties.add_record()
    shared_propid.xref.update(propid=2)
    unmatched_unit.xref.update(sppropid=77)
    unit_zero.xref.update(sppropid=0)
    unit_zero.record.update(sppropid=0)
    rows = [(1, 1, 1, 1), *[(2, 2, 4, 6)] * 4, *[(3, 2, 2, 6)] * 2, (5, 0, 1, 1)]
    return "property_id unique_id property_id_count unique_id_count", rows


@case
def match_indicator(extract):
    matched, masked_by_match, unmatched, also_unmatched = properties(extract, 4)
    matched.add_record()
    masked_by_match.add_holder(AGENCY)
    for prop in (masked_by_match, unmatched, also_unmatched):
        prop.xref.update(propid=0)
    share_address(matched, masked_by_match)
    share_address(unmatched, also_unmatched)
    return "*", [(1, "both", 3, 2, 1), (3, "left_only", 2, 0, 0)]


@case
def merge_compatible_matches(extract):
    missing_fields, two_parties, different_case, padded, _single_match = properties(
        extract, 5
    )
    missing_fields.add_record(roadname="", housenumberfirst=None, unitnumber=0)
    two_parties.add_holder(OTHER_AGENCY)
    different_case.add_record(roadname="Gorse")
    padded.add_record(roadname="GORSE ")
    rows = [(1, 2, 10, "GORSE", 0), (2, 1, 10, "GORSE", None)]
    return "property_id record_count housenumberfirst roadname unitnumber", rows


@case
def propose_number_ranges(extract):
    number_range, same_number, no_number, no_type, two_parties = properties(extract, 5)
    number_range.add_record(housenumberfirst=4, housenumbersecond=16, roadname="gorse")
    same_number.add_record(unitnumber=2)
    no_number.add_record(housenumberfirst=None)
    no_type.add_record(roadtype="")
    two_parties.add_holder(None)
    note_rows = [
        (property_id, 2, None, None, None, None, NOTE) for property_id in (3, 4)
    ]
    range_rows = [
        (1, 2, 4, 16, "GORSE", "STREET", None),
        (2, 2, 10, None, "GORSE", "STREET", None),
    ]
    return "*", range_rows + note_rows


@case
def ambiguity_causes(extract):
    different_addresses, duplicated, two_parties, two_xrefs, _single_match = properties(
        extract, 5
    )
    different_addresses.add_record(roadname="Gorse")
    duplicated.add_record(buildingname="")
    two_parties.add_holder(None)
    two_xrefs.add_lot()[2].update(sppropid=4)
    return "*", [
        (1, 2, 1, 2, 2, "DIFFERENT_ADDRESSES"),
        (2, 2, 1, 2, 1, "DUPLICATE_RECORDS"),
        (3, 2, 2, 1, 1, "SEVERAL_PARTIES"),
        (4, 2, 1, 1, 1, "SEVERAL_XREFS"),
    ]


@case
def unmatched_causes(extract):
    no_xref, no_propid, no_record, no_principal, unmatched_unit, _matched = properties(
        extract, 6
    )
    no_xref.xref.update(ptlotsecpn="dp/1//75")
    no_propid.xref.update(propid=0)
    no_record.record.update(propid=None)
    no_principal.record.update(principaladdresstype=None)
    extract.add("lot_xref", ptlotsecpn="DP/4//75", propid=None)
    unmatched_unit.record.update(sppropid=50)
    causes = ["NO_XREF", "NO_PROPID", "NO_RECORD", "NO_PRINCIPAL", "UNIQUE_ID_MISS"]
    return "*", [
        (f"DP/{lot_no}//75", 1, cause) for lot_no, cause in enumerate(causes, start=1)
    ]


@case
def party_outcome_cube(extract):
    two_parties, unmatched = properties(extract, 2)
    two_parties.add_holder(None)
    unmatched.xref.update(propid=None)
    share_address(two_parties, unmatched)
    return "*", [
        ("party_outcome", "Parks", "AMBIGUOUS_MATCH", 1, 1, 1),
        ("party_outcome", "Private Party", "AMBIGUOUS_MATCH", 1, 1, 1),
        ("party_outcome", "Parks", "UNMATCHED", 1, 1, 1),
        ("party", "Parks", "*", 2, 1, 2),
        ("party", "Private Party", "*", 1, 1, 1),
        ("outcome", "*", "AMBIGUOUS_MATCH", 1, 1, 1),
        ("outcome", "*", "UNMATCHED", 1, 1, 1),
        ("total", "*", "*", 2, 1, 2),
    ]


@case
def shared_address_conflicts(extract):
    first, second, last_writer, expired, consistent, different_case, _unshared = (
        properties(extract, 7)
    )
    share_address(first, second, last_writer, expired)
    share_address(consistent, different_case)
    last_writer.record.update(housenumberfirst=None)
    expired.property.update(end_date=AS_OF)
    different_case.record.update(roadname="gorse")
    return "*", [(1, 3, 3, 2, 2, 4), (5, 2, 6, 1, 0, 2)]


@case
def auto_created_exclusions(extract):
    manual, expired, too_old, undated, no_suburb, no_holder, no_lot, selected = (
        properties(extract, 8)
    )
    manual.property.update(create_user=None, end_date=AS_OF)
    expired.property.update(end_date=days_ago(-99), create_date=None)
    too_old.property.update(create_date=days_ago(90))
    undated.property.update(create_date=None)
    no_suburb.address.update(suburb_id=99)
    no_holder.holder.update(end_date=AS_OF)
    no_lot.lot.update(end_date=AS_OF)
    selected.property.update(create_date=days_ago(90) + ONE_MICROSECOND)
    extract.add("reg_property_lot", **selected.link)
    reasons = ["NOT_AUTOMATIC", "EXPIRED", "NOT_RECENT", "NOT_RECENT", "NO_SUBURB"]
    rows = [
        (property_id, reason, 1, 1)
        for property_id, reason in enumerate(reasons, start=1)
    ]
    return "*", [
        *rows,
        (6, "NO_HOLDER", 0, 1),
        (7, "NO_LOT", 1, 0),
        (8, "SELECTED", 1, 1),
    ]


@case
def documented_candidates(extract):
    _baseline, at_cutoff, after_cutoff, unknown_suburb, with_dealing, blank_dealing = (
        properties(extract, 6)
    )
    at_cutoff.property.update(create_date=datetime(2023, 11, 1))
    after_cutoff.property.update(create_date=datetime(2023, 11, 1) + ONE_MICROSECOND)
    extract.add("reg_suburb", suburb_id=9, name=" unknown ")
    unknown_suburb.address.update(house_no_1=1, suburb_id=9)
    for prop, dealing_no in ((with_dealing, "D1"), (blank_dealing, "")):
        prop.property.update(create_user=None)
        prop.add_dealing(dealing_no=dealing_no, create_date=days_ago(999))
    return "*", [
        (1, 1, True, False, False, True, True),
        (3, 3, True, False, False, True, False),
        (4, 4, False, True, False, True, False),
        (5, 5, True, False, True, False, False),
    ]


@case
def backfill_all_history(extract):
    undated, after_cutoff, at_cutoff = properties(extract, 3)
    undated.property.update(create_date=None)
    for prop, offset in (
        (after_cutoff, ONE_MICROSECOND),
        (at_cutoff, 0 * ONE_MICROSECOND),
    ):
        prop.holder.update(agency_id=None)
        prop.add_dealing(create_date=datetime(2011, 6, 1) + offset)
    return "property_id outcome", [
        (1, "VALID"),
        *[(2, "AMBIGUOUS_MATCH")] * 2,
        (3, "VALID"),
    ]


@case
def repeat_run(extract):
    completed, still_incomplete, aged_out = properties(extract, 3)
    completed.address.update(version_no=None)
    for prop in (still_incomplete, aged_out):
        prop.record.update(housenumberfirst=None, roadname=None)
    aged_out.property.update(create_date=days_ago(83))
    rows = [
        (1, 1, 0, 1, AS_OF, False),
        (2, 1, 1, 3, days_ago(-7), True),
        (3, 1, 0, 2, AS_OF, True),
    ]
    return "*", rows


@case
def run_from_responses(extract):
    corrected, bad_record, bad_lot, bad_duplicate, bad_suburb, _unrequested = props = (
        properties(extract, 6)
    )
    log(
        extract,
        make_response_body(
            *(prop.xref for prop in props[:5]), exceededTransferLimit=True
        ),
    )
    log(extract, make_response_body(bad_lot.xref | {"propid": "n/a"}))
    malformed_fields = {"housenumberfirst": "12A"}
    records = [
        corrected.record,
        bad_record.record | malformed_fields,
        bad_lot.record,
        bad_duplicate.record,
    ]
    records += [
        bad_duplicate.add_record() | malformed_fields,
        bad_suburb.record | {"postcode": "x"},
    ]
    log(extract, make_response_body(*records), layer="address")
    log(
        extract,
        make_response_body(corrected.record | malformed_fields),
        layer="address",
        sent_at=days_ago(20),
    )
    rows = [
        (1, "VALID"),
        (2, "BAD_FEATURE"),
        (3, "BAD_FEATURE"),
        *[(4, "AMBIGUOUS_MATCH")] * 2,
    ]
    return "property_id outcome", [*rows, (5, "SUBURB_NOT_MATCHED")]


@case
def upsert_authority_snapshot(extract):
    _retained, unchanged, cleared = properties(extract, 3)
    first_batch = [
        unchanged.record | {"council": ""},
        {"objectid": 3, "roadname": "EARLY"},
        {"roadname": "X"},
    ]
    last_batch = [cleared.record, {"objectid": 3}, {"objectid": 9, "roadname": "NEW"}]
    for records in (first_batch, last_batch):
        log(extract, make_response_body(*records), layer="address")
    rows = [(1, "GORSE", "KEPT"), (2, "GORSE", "UNCHANGED"), (3, None, "UPDATED")]
    return "objectid roadname action", [*rows, (9, "NEW", "INSERTED")]


@case
def lookup_gaps(extract):
    answered, *_ = properties(extract, 4)
    log(
        extract,
        make_response_body(answered.xref),
        where_clause="ptlotsecpn in ('DP/1//75')",
    )
    log(extract, "", where_clause="ptlotsecpn in ('DP/1//75','DP/2//75','DP/3//75')")
    log(
        extract,
        make_response_body(exceededTransferLimit=True),
        where_clause="ptlotsecpn in ('DP/3//75')",
    )
    return "lookup_key gap responses", [
        ("DP/2//75", "UNANSWERED", 1),
        ("DP/3//75", "PARTIAL", 2),
        ("DP/4//75", "NEVER_ASKED", 0),
        ("1", "NEVER_ASKED", 0),
    ]


@case
def register_integrity_audit(extract):
    (prop,) = properties(extract, 1)
    prop.lot.update(end_date=AS_OF)
    prop.add_holder(3)
    prop.add_dealing(responsibility_change_type_id=AGENCY)
    for lot_id in (None, 8, 8, 9):
        extract.add("reg_property_lot", property_id=1, lot_id=lot_id)
    valid_foreign_keys = "address_id suburb_id responsibility_change_event_id".split()
    valid_foreign_keys += ["from_responsibility_id", "to_responsibility_id"]
    return "column_name row_count null_rows dangling_rows dangling_values", [
        *((name, 1, 0, 0, 0) for name in valid_foreign_keys),
        ("property_id", 5, 0, 0, 0),
        ("lot_id", 5, 1, 3, 2),
        ("property_id", 2, 0, 0, 0),
        ("agency_id", 2, 0, 1, 1),
        ("responsibility_change_type_id", 1, 0, 1, 1),
    ]


@case
def incomplete_backlog(extract):
    aged_out, undated, recent, shared_address, blank_lot_no, complete = properties(
        extract, 6
    )
    extract.add("reg_suburb", suburb_id=3)
    aged_out.property.update(create_date=days_ago(90))
    undated.property.update(create_date=None)
    recent.address.update(suburb_id=1, road_1_name="")
    share_address(recent, shared_address)
    blank_lot_no.address.update(lot_no=" ")
    complete.address.update(suburb_id=3, house_no_1=0)
    return "*", [
        (2, 3, 2, 2 / 3, 1, days_ago(90), 1),
        (1, 2, 2, 1.0, 0, days_ago(10), 1),
        (3, 1, 0, 0.0, 0, None, 3),
    ]


@case
def daily_window_load(extract):
    props = properties(extract, 4)
    for prop, create_date in zip(
        props, [days_ago(90), days_ago(89), AS_OF - ONE_MICROSECOND, AS_OF]
    ):
        prop.property.update(create_date=create_date)
    share_address(props[1], props[3])
    days = [date(2023, 11, 3), date(2023, 11, 4), date(2024, 1, 31), date(2024, 2, 1)]
    return "*", list(zip(days, [1, 1, 1, 1], [1, 2, 3, 3], [1, 2, 3, 2]))


@case
def lot_coverage(extract):
    in_both_sources, expired_lot = properties(extract, 2)
    expired_lot.lot.update(end_date=AS_OF)
    extract.add("reg_lot", **in_both_sources.lot | {"lot_id": 8})
    extract.add("reg_lot", lot_id=9)
    for propid in (1, 0, None, None):
        extract.add("lot_xref", ptlotsecpn="DP/1//75", propid=propid)
    extract.add("lot_xref", ptlotsecpn="", propid=5)
    return "*", [
        ("DP/1//75", "both", 2, 3, 1),
        ("DP/2//75", "authority_only", 0, 1, 1),
        ("///", "register_only", 1, 0, 0),
    ]


@case
def repair_lot_keys(extract):
    padded, all_zeros, no_propid, _exact_match = properties(extract, 4)
    padded.lot.update(plan_type=" dp", lot_no="001")
    extract.add("lot_xref", ptlotsecpn="DP/01//75", propid=9)
    all_zeros.lot.update(lot_no="00")
    all_zeros.xref.update(ptlotsecpn="DP/0//75")
    no_propid.xref.update(ptlotsecpn="dp/3//75", propid=0)
    return "*", [(1, " dp/001//75", "DP/01//75", 2), (2, "DP/00//75", "DP/0//75", 1)]


@case
def property_authority_links(extract):
    two_lots, shared_propid, id_collision, expired = properties(extract, 4)
    two_lots.add_lot()
    two_lots.add_record()
    extract.add("reg_property_lot", **two_lots.link)
    shared_propid.xref.update(propid=1)
    id_collision.xref.update(sppropid=3)
    expired.property.update(end_date=AS_OF)
    return "*", [(1, 1, 2, 2, 2), (1, 5, 2, 2, 2), (2, 1, 1, 2, 2), (2, 5, 1, 2, 2)]


@case
def address_drift(extract):
    _unchanged, different_numbers, missing_fields, ambiguous = props = properties(
        extract, 4
    )
    for prop in props:
        prop.address.update(
            house_no_1=10, road_1_name=" gorse ", road_1_type="Street", suburb_id=1
        )
    different_numbers.address.update(house_no_1=None, unit_no=0)
    missing_fields.address.update(suburb_id=None, road_1_type=" ")
    ambiguous.add_record(roadname="MILL")
    return "*", [
        (2, 2, 2, True, False, False, True, False),
        (3, 3, 3, False, False, True, False, True),
    ]


@case
def duplicate_principal_records(extract):
    near_duplicate, exact_duplicate = properties(extract, 2)
    near_duplicate.add_record(roadname=" gorse", buildingname=" ")
    near_duplicate.add_record(sppropid=0)
    near_duplicate.add_record(principaladdresstype=2)
    extract.add("authority_address", **exact_duplicate.record)
    return "*", [(1, 1, 2), (3, 1, 2)]


@case
def unknown_type_values(extract):
    repeated_type, alias, lowercase = properties(extract, 3)
    repeated_type.record.update(roadtype="st", secondroadtype="ST", leveltype="")
    alias.record.update(unittype="U", roadtype="ROAD ")
    lowercase.record.update(unittype="u", propid=None)
    rows = [("road_type", "ROAD ", 1, 1, 1), ("road_type", "ST", 1, 1, 2)]
    return "*", [*rows, ("unit_type", "U", 1, 0, 1)]


@case
def agency_acquisitions_disposals(extract):
    for row_id, agency in enumerate([AGENCY, None, None, 99]):
        extract.add("reg_responsibility", responsibility_id=row_id, agency_id=agency)
    transfers = [
        (1, 0, AS_OF - ONE_MICROSECOND),
        (0, 3, AS_OF),
        (1, 2, AS_OF),
        (0, 8, AS_OF),
        (0, 1, None),
    ]
    for row_id, (source, target, create_date) in enumerate(transfers):
        event = {"responsibility_change_event_id": row_id}
        extract.add(
            "reg_change_event", **event, create_date=create_date, dealing_no="D1"
        )
        change = {
            **event,
            "from_responsibility_id": source,
            "to_responsibility_id": target,
        }
        extract.rows["reg_change"] += [change, change]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    return "*", [
        (AGENCY, january, 1, 0, 1),
        (AGENCY, february, 0, 1, 0),
        (99, february, 1, 0, 1),
    ]


@case
def stream_transacted_candidates(extract):
    with_dealing, _no_dealing = properties(extract, 2)
    with_dealing.holder.update(agency_id=None)
    for days in (90, 89, 1):
        with_dealing.add_dealing(create_date=days_ago(days))
    extract.rows["reg_change"] *= 2
    return "*", [(1, "Private Party", "DP/1//75", 1, 2, days_ago(89), days_ago(1))]


@case
def stream_new_property_repair(extract):
    superseded, last_writer, two_parties, invalid = properties(extract, 4)
    share_address(superseded, last_writer)
    superseded.address.update(version_no=None, building_name="Old")
    last_writer.record.update(housenumberfirst=12)
    two_parties.add_holder(None)
    invalid.record.update(postcode=None)
    columns = "address_id house_no_1 building_name version_no update_date"
    return columns, [(1, 12, None, 2, AS_OF)]


@case
def stream_authority_changes(extract):
    for days, *road_names in [(1, "B", None), (3, "A"), (2, "A"), (1, None), (4, "a")]:
        features = [{"objectid": 7, "roadname": name} for name in road_names]
        log(
            extract,
            make_response_body(*features, {"roadname": "X"}),
            layer="address",
            sent_at=days_ago(days),
        )
    extract.rows["service_response"] *= 2
    return "*", [(7, 6, days_ago(4), days_ago(1), None, None, None, 3)]


@case
def stream_service_health(extract):
    log(extract, None, sent_at=AS_OF - ONE_MICROSECOND, status_code=None)
    log(extract, make_response_body(), sent_at=AS_OF, attempt=2, elapsed_ms=10)
    extract.add("service_response", **log(extract, "{}", sent_at=AS_OF, elapsed_ms=15))
    hour_before = AS_OF - timedelta(hours=1)
    return "*", [
        ("lot", hour_before, 1, 0, 1, None, None),
        ("lot", AS_OF, 2, 1, 1, 12.5, 15),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, request):
    """Run the selected cases concurrently, mapping each name to a future of (actual, expected) rows."""

    def run_case(name, data_dir):
        extract = ExtractBuilder().with_lists()
        columns, expected = CASES[name](extract)
        actual_df = QUERIES[name](spark, extract.write(data_dir)).select(
            *columns.split()
        )
        return to_multiset(actual_df.collect()), to_multiset(expected)

    items = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual == expected
