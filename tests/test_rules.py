"""Business rules of an address update run. Each case modifies an otherwise repairable property."""

from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest

from addrecon.plans.address_update import run_address_update
from addrecon.queries.common import DEFAULT_SETTINGS
from tests.compare import index_by_key
from tests.extracts import AGENCY, AS_OF, OTHER_AGENCY, ExtractBuilder, days_ago

SKIPPED, UNMATCHED = [], ["UNMATCHED"]
AMBIGUOUS = ["AMBIGUOUS_MATCH"] * 2
NO_SUBURB = ["SUBURB_NOT_MATCHED"]
BAD_TYPE = ["INVALID_TYPE"]


def record(**attributes):
    return lambda p: p.record.update(attributes)


def qualify_by_dealing_only(**overrides):
    def mutate(p):
        p.property.update(create_date=days_ago(999), end_date=days_ago(1))
        p.add_dealing(**overrides)

    return mutate


def private_and_dealt(p):
    p.holder.update(agency_id=None)
    p.add_dealing()


# Maps each case to (mutation of the repairable property, expected address values).
UPDATED = {
    "usual": (
        record(),
        {
            "house_no_1": 10,
            "road_1_name": "Gorse",
            "road_1_type": "Street",
            "suburb_id": 1,
            "address_type_id": 3,
            "version_no": 2,
            "update_date": AS_OF,
        },
    ),
    "expired, with an unsettled dealing": (qualify_by_dealing_only(), {}),
    "two lots with the same ids": (lambda p: p.add_lot(), {"version_no": 2}),
    "a second lot that is unknown": (
        lambda p: p.add_lot()[2].update(ptlotsecpn="?"),
        {},
    ),
    "the same holder twice": (lambda p: p.add_holder(AGENCY), {"version_no": 2}),
    "a second record that is not principal": (
        lambda p: p.add_record(principaladdresstype=2),
        {},
    ),
    "no road": (
        record(roadname="", roadtype=None),
        {"road_1_name": None, "address_type_id": 6},
    ),
    "a stored building is erased": (
        lambda p: p.address.update(building_name="Depot"),
        {"building_name": None},
    ),
    "no stored version": (
        lambda p: p.address.update(version_no=None),
        {"version_no": 1},
    ),
    "an apostrophe in a padded suburb": (
        record(suburbname="O'DARA", postcode=8001),
        {"suburb_id": 2},
    ),
    "a type listed in two cases": (record(roadtype="ROAD"), {"road_1_type": "Road"}),
    "a listed unit type": (
        record(unittype="FLAT", unitnumber=1),
        {"unit_type": "Flat"},
    ),
    "the unit alias": (record(unittype="U", unitnumber=1), {"unit_type": "Unit"}),
    "unit zero without a type": (
        record(unitnumber=0),
        {"unit_type": "Unit", "unit_no": 0},
    ),
    "a listed level type": (
        record(leveltype="floor", levelnumber="G"),
        {"level_type": "Floor"},
    ),
    "a level without a type": (
        record(levelnumber="03"),
        {"level_type": "Level", "level_no": "03"},
    ),
}

# Maps each case to (mutation of the repairable property, expected reason for each report row).
UNCHANGED_CASES = {
    "created exactly a window ago": (
        lambda p: p.property.update(create_date=days_ago(90)),
        SKIPPED,
    ),
    "created by a lookalike user": (
        lambda p: p.property.update(create_user="ADAPTER "),
        SKIPPED,
    ),
    "a lot number as its address": (lambda p: p.address.update(lot_no="7"), SKIPPED),
    "an ended lot": (lambda p: p.lot.update(end_date=days_ago(-9)), SKIPPED),
    "an ended link": (lambda p: p.link.update(end_date=days_ago(1)), SKIPPED),
    "a dealing that settles at the run time": (
        qualify_by_dealing_only(settlement_date=AS_OF),
        SKIPPED,
    ),
    "a dealing settled as history starts": (
        qualify_by_dealing_only(settlement_date=datetime(2011, 6, 1)),
        SKIPPED,
    ),
    "a dealing without a number": (qualify_by_dealing_only(dealing_no=""), SKIPPED),
    "a dealing whose type is an agency": (
        qualify_by_dealing_only(responsibility_change_type_id=AGENCY),
        SKIPPED,
    ),
    "propid zero": (lambda p: p.xref.update(propid=0), UNMATCHED),
    "a strata id that no record has": (
        lambda p: p.xref.update(sppropid=9999),
        UNMATCHED,
    ),
    "two records with the same text": (lambda p: p.add_record(), AMBIGUOUS),
    "two parties": (lambda p: p.add_holder(OTHER_AGENCY), AMBIGUOUS),
    "a private holder under both rules": (private_and_dealt, AMBIGUOUS),
    "no suburb name": (record(suburbname=None), NO_SUBURB),
    "no postcode and a bad type": (record(postcode=None, roadtype="XX"), NO_SUBURB),
    "a bad second road type": (record(secondroadtype="XX"), BAD_TYPE),
    "the unit alias in lower case": (record(unittype="u", unitnumber=1), BAD_TYPE),
    "a unit type without a number": (record(unittype="FLAT"), BAD_TYPE),
    "the unit alias as a level": (record(leveltype="U", levelnumber="1"), BAD_TYPE),
    "a level type without a number": (
        record(leveltype="FLOOR", levelnumber=""),
        BAD_TYPE,
    ),
}

NUMBERS = {
    case: property_id
    for property_id, case in enumerate(UPDATED | UNCHANGED_CASES, start=1)
}
SHARED_ADDRESS_ID = 500


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    extract = ExtractBuilder().with_lists()
    for case, (mutate, _) in (UPDATED | UNCHANGED_CASES).items():
        mutate(extract.add_property(NUMBERS[case]))
    for property_id in (SHARED_ADDRESS_ID + 1, SHARED_ADDRESS_ID):
        shared_address_property = extract.add_property(property_id)
        shared_address_property.property.update(address_id=SHARED_ADDRESS_ID)
        shared_address_property.record.update(housenumberfirst=property_id)
    base_dir = tmp_path_factory.mktemp("rules")
    outputs = run_address_update(
        spark, extract.write(base_dir), str(base_dir / "out"), DEFAULT_SETTINGS
    ).outputs
    exceptions = outputs.exceptions.read().collect()
    reported = [(row.address_id, row.exception_reason) for row in exceptions]
    reported += [
        (row.address_id, "UNMATCHED") for row in outputs.unmatched.read().collect()
    ]
    return SimpleNamespace(
        addresses=index_by_key(outputs.register.get().addresses, "address_id"),
        exceptions=exceptions,
        reported=reported,
        summary=outputs.run_log.read().first(),
    )


def get_reported_reasons(run, case):
    return [
        reason for address_id, reason in run.reported if address_id == NUMBERS[case]
    ]


@pytest.mark.parametrize("case", UPDATED)
def test_address_is_updated(run, case):
    expected = {"update_user": "PYTHON", **UPDATED[case][1]}
    assert {
        column: run.addresses[NUMBERS[case]][column] for column in expected
    } == expected
    assert get_reported_reasons(run, case) == []


@pytest.mark.parametrize("case", UNCHANGED_CASES)
def test_address_is_unchanged(run, case):
    assert run.addresses[NUMBERS[case]].version_no == 1
    assert get_reported_reasons(run, case) == UNCHANGED_CASES[case][1]


def test_shared_address_uses_highest_property_id_and_increments_version_per_update(run):
    assert (
        run.addresses[SHARED_ADDRESS_ID].house_no_1,
        run.addresses[SHARED_ADDRESS_ID].version_no,
    ) == (SHARED_ADDRESS_ID + 1, 3)


def test_exceptions_include_raw_authority_record(run):
    (row,) = [
        row
        for row in run.exceptions
        if row.property_id == NUMBERS["a bad second road type"]
    ]
    assert (row[0], row.roadname, row.secondroadtype, len(row)) == (
        "INVALID_TYPE",
        "GORSE",
        "XX",
        64,
    )


def test_summary_counts_updates_per_row_so_shared_address_lowers_residual(run):
    outcome_counts = Counter(
        reasons[0] for _, reasons in UNCHANGED_CASES.values() if reasons
    )
    unmatched_count = outcome_counts.pop("UNMATCHED")
    assert run.summary.updated == len(UPDATED) + 2
    assert run.summary.exception_addresses == outcome_counts.total()
    assert (run.summary.unmatched_addresses, run.summary.unmatched_residual) == (
        unmatched_count,
        unmatched_count - 1,
    )
