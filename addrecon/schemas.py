"""Input table schemas and the column groups used by the business rules."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_COMPONENT_TYPES = {
    "house_no_1_prefix": TEXT,
    "house_no_1": BIGINT,
    "house_no_1_suffix": TEXT,
    "house_no_2_prefix": TEXT,
    "house_no_2": BIGINT,
    "house_no_2_suffix": TEXT,
    "road_1_name": TEXT,
    "road_1_type": TEXT,
    "road_1_suffix": TEXT,
    "road_2_name": TEXT,
    "road_2_type": TEXT,
    "road_2_suffix": TEXT,
    "unit_type": TEXT,
    "unit_no_prefix": TEXT,
    "unit_no": BIGINT,
    "unit_no_suffix": TEXT,
    "level_type": TEXT,
    "level_no_prefix": TEXT,
    "level_no": TEXT,
    "level_no_suffix": TEXT,
    "building_name": TEXT,
    "location_descriptor": TEXT,
}

SCHEMAS = {
    "reg_property": _table(
        property_id=BIGINT,
        property_no=TEXT,
        address_id=BIGINT,
        create_date=TIME,
        create_user=TEXT,
        end_date=TIME,
    ),
    "reg_address": _table(
        address_id=BIGINT,
        lot_no=TEXT,
        **_COMPONENT_TYPES,
        suburb_id=BIGINT,
        address_type_id=INT,
        version_no=BIGINT,
        update_user=TEXT,
        update_date=TIME,
    ),
    "reg_suburb": _table(suburb_id=BIGINT, name=TEXT, postcode=INT),
    "reg_code": _table(code_id=BIGINT, kind=TEXT, name=TEXT),
    "reg_lot": _table(
        lot_id=BIGINT,
        plan_type=TEXT,
        lot_no=TEXT,
        section_no=TEXT,
        plan_no=TEXT,
        end_date=TIME,
    ),
    "reg_property_lot": _table(property_id=BIGINT, lot_id=BIGINT, end_date=TIME),
    "reg_responsibility": _table(
        responsibility_id=BIGINT, property_id=BIGINT, agency_id=BIGINT, end_date=TIME
    ),
    "reg_change": _table(
        responsibility_change_event_id=BIGINT,
        from_responsibility_id=BIGINT,
        to_responsibility_id=BIGINT,
    ),
    "reg_change_event": _table(
        responsibility_change_event_id=BIGINT,
        responsibility_change_type_id=BIGINT,
        create_date=TIME,
        settlement_date=TIME,
        dealing_no=TEXT,
    ),
    "lot_xref": _table(ptlotsecpn=TEXT, propid=BIGINT, sppropid=BIGINT),
    # Column names and order match the authority's source schema.
    "authority_address": _table(
        objectid=BIGINT,
        createdate=BIGINT,
        authorityid=BIGINT,
        addresstype=INT,
        ruraladdress=INT,
        principaladdresstype=INT,
        addressstringtype=INT,
        principaladdresssiteoid=BIGINT,
        officialaddressstringoid=BIGINT,
        roadside=INT,
        housenumberfirstprefix=TEXT,
        housenumberfirst=BIGINT,
        housenumberfirstsuffix=TEXT,
        housenumbersecondprefix=TEXT,
        housenumbersecond=BIGINT,
        housenumbersecondsuffix=TEXT,
        roadname=TEXT,
        roadtype=TEXT,
        roadsuffix=TEXT,
        unittype=TEXT,
        unitnumberprefix=TEXT,
        unitnumber=BIGINT,
        unitnumbersuffix=TEXT,
        leveltype=TEXT,
        levelnumberprefix=TEXT,
        levelnumber=TEXT,
        levelnumbersuffix=TEXT,
        addresssitename=TEXT,
        buildingname=TEXT,
        locationdescription=TEXT,
        privatestreetname=TEXT,
        privatestreettype=TEXT,
        privatestreetsuffix=TEXT,
        secondroadname=TEXT,
        secondroadtype=TEXT,
        secondroadsuffix=TEXT,
        suburbname=TEXT,
        state=TEXT,
        postcode=INT,
        council=TEXT,
        deliverypointid=BIGINT,
        deliverypointbarcode=TEXT,
        addressconfidence=INT,
        contributororigin=INT,
        contributorid=TEXT,
        contributoralignment=INT,
        routeoid=BIGINT,
        gnafprimarysiteid=BIGINT,
        containment=INT,
        propid=BIGINT,
        sppropid=BIGINT,
    ),
    "service_response": _table(
        response_id=BIGINT,
        request_id=BIGINT,
        layer=TEXT,
        attempt=INT,
        sent_at=TIME,
        where_clause=TEXT,
        status_code=INT,
        elapsed_ms=BIGINT,
        body=TEXT,
    ),
}

XREF_COLUMNS = tuple(SCHEMAS["lot_xref"].names)
AUTHORITY_COLUMNS = tuple(SCHEMAS["authority_address"].names)

#: The register address components that an update overwrites.
COMPONENTS = tuple(_COMPONENT_TYPES)

#: All columns that an update derives from an authority record.
ADDRESS_VALUES = (*COMPONENTS, "suburb_id", "address_type_id")

#: The location attributes of an authority record.
ADDRESS_ATTRIBUTES = (
    "housenumberfirstprefix",
    "housenumberfirst",
    "housenumberfirstsuffix",
    "housenumbersecondprefix",
    "housenumbersecond",
    "housenumbersecondsuffix",
    "roadname",
    "roadtype",
    "roadsuffix",
    "unittype",
    "unitnumberprefix",
    "unitnumber",
    "unitnumbersuffix",
    "leveltype",
    "levelnumberprefix",
    "levelnumber",
    "levelnumbersuffix",
    "buildingname",
    "locationdescription",
    "secondroadname",
    "secondroadtype",
    "secondroadsuffix",
    "suburbname",
    "postcode",
)

#: The columns of the staged candidates and of the unmatched report.
CANDIDATE_COLUMNS = (
    "property_id",
    "property_no",
    "current_responsible_party",
    "property_status",
    "address_id",
    "address",
    "suburb_and_postcode",
    "ptlotsecpn",
)


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of a schema's string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
