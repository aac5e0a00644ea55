"""Builders for small test extracts. All names, addresses and responses are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.schemas import SCHEMAS

AS_OF = DEFAULT_SETTINGS.as_of

# This local time does not exist in the test session's time zone: it falls in the DST gap.
DST_GAP_TIME = datetime(2023, 10, 1, 2, 30)

AGENCY, OTHER_AGENCY, CHANGE_TYPE = 1, 2, 3


def days_ago(days):
    return AS_OF - timedelta(days=days)


def make_arrow_table(table, rows):
    """Build an Arrow table from row dicts, filling omitted columns with null."""
    unknown_columns = {name for row in rows for name in row} - set(SCHEMAS[table].names)
    assert not unknown_columns, f"{table} has no {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_df(spark, table, *rows):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_response_body(*features, **extra_fields):
    """Build the JSON body of a service response, with one feature per attribute dict."""
    return json.dumps(
        {"features": [{"attributes": feature} for feature in features], **extra_fields}
    )


def make_response_row(response_id, body, **overrides):
    """Build a response log row, defaulting to a first-attempt lot lookup with status 200."""
    defaults = {
        "request_id": response_id,
        "layer": "lot",
        "attempt": 1,
        "sent_at": days_ago(9),
        "where_clause": "",
        "status_code": 200,
    }
    return {"response_id": response_id, "body": body, **defaults, **overrides}


class ExtractBuilder:
    """Accumulates test rows for each table and writes them as a Parquet extract."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}

    def add(self, table, **row):
        self.rows[table].append(row)
        return row

    def write(self, output_dir):
        for table, rows in self.rows.items():
            pq.write_table(
                make_arrow_table(table, rows), output_dir / f"{table}.parquet"
            )
        return str(output_dir)

    def with_lists(self):
        """Populate the lookup tables with two suburbs and a few codes."""
        self.add("reg_suburb", suburb_id=1, name="Velnith", postcode=8000)
        self.add("reg_suburb", suburb_id=2, name="O'Dara  ", postcode=8001)
        codes = [("agency", "Parks"), ("agency", "Roads"), ("change_type", "Sale")]
        codes += [
            ("road_type", "Street"),
            ("road_type", "Road"),
            ("road_type", "ROAD"),
            ("road_type", None),
        ]
        codes += [
            ("unit_type", "Unit"),
            ("unit_type", "Flat"),
            ("level_type", "Level"),
            ("level_type", "Floor"),
        ]
        for code_id, (kind, name) in enumerate(codes, start=1):
            self.add("reg_code", code_id=code_id, kind=kind, name=name)
        return self

    def add_property(self, number):
        """Add a property that a run repairs to 10 Gorse Street, with ``number`` as all its ids."""
        return RepairableProperty(self, number)


class RepairableProperty:
    """The source rows for one repairable property, which tests can modify or extend."""

    def __init__(self, extract, number):
        self.extract, self.number = extract, number
        self.property = extract.add(
            "reg_property",
            property_id=number,
            address_id=number,
            create_date=days_ago(10),
            create_user="ADAPTER",
        )
        self.address = extract.add(
            "reg_address", address_id=number, suburb_id=2, version_no=1
        )
        self.holder = self.add_holder(AGENCY)
        self.lot, self.link, self.xref = self.add_lot()
        self.record = self.add_record()

    def add_holder(self, agency_id):
        return self.extract.add(
            "reg_responsibility",
            responsibility_id=self._next_id("reg_responsibility"),
            property_id=self.number,
            agency_id=agency_id,
        )

    def add_lot(self):
        lot_id = self._next_id("reg_lot")
        return (
            self.extract.add(
                "reg_lot",
                lot_id=lot_id,
                plan_type="DP",
                lot_no=str(lot_id),
                plan_no="75",
            ),
            self.extract.add(
                "reg_property_lot", property_id=self.number, lot_id=lot_id
            ),
            self.extract.add(
                "lot_xref", ptlotsecpn=f"DP/{lot_id}//75", propid=self.number
            ),
        )

    def add_record(self, **overrides):
        defaults = {
            "principaladdresstype": 1,
            "housenumberfirst": 10,
            "roadname": "GORSE",
            "roadtype": "STREET",
            "suburbname": "VELNITH",
            "postcode": 8000,
            "propid": self.number,
        }
        return self.extract.add(
            "authority_address",
            objectid=self._next_id("authority_address"),
            **defaults | overrides,
        )

    def add_dealing(self, **overrides):
        event_key = {
            "responsibility_change_event_id": self._next_id("reg_change_event")
        }
        responsibility_id = self.holder["responsibility_id"]
        self.extract.add(
            "reg_change",
            **event_key,
            from_responsibility_id=responsibility_id,
            to_responsibility_id=responsibility_id,
        )
        defaults = {
            "responsibility_change_type_id": CHANGE_TYPE,
            "create_date": days_ago(5),
            "dealing_no": "D1",
        }
        return self.extract.add("reg_change_event", **event_key, **defaults | overrides)

    def _next_id(self, table):
        return len(self.extract.rows[table]) + 1


def make_fuzzed_extract(seed, size=240):
    """Generate random tables of low-cardinality values. Only primary keys are guaranteed valid."""
    rng = _FuzzRandom(seed, size)
    extract = ExtractBuilder().with_lists()
    _add_fuzzed_lookup_tables(extract)
    _add_fuzzed_register(extract, rng)
    _add_fuzzed_authority(extract, rng)
    _add_fuzzed_responses(extract, rng)
    for table in (
        "reg_property_lot",
        "reg_change",
        "lot_xref",
        "authority_address",
        "service_response",
    ):
        extract.rows[table] += rng.choices(extract.rows[table], k=size // 8)
    for rows in extract.rows.values():
        rng.shuffle(rows)
    return extract


_ROAD_NAMES = (
    "GORSEFIELD",
    "GORSEFIELDS",
    "Gorsefeld",
    " gorsefield ",
    "ÉLA'S 1ST-MCVEL",
    "ELA'S 1ST-MCVEL",
    "A",
    " ",
)
_TIMESTAMPS = (
    days_ago(90),
    days_ago(89.5),
    days_ago(91),
    days_ago(100),
    days_ago(200),
    days_ago(-3),
    AS_OF,
    DST_GAP_TIME,
    datetime(2011, 6, 1),
)


class _FuzzRandom(random.Random):
    def __init__(self, seed, size):
        super().__init__(seed)
        self.ids = range(size)

    def mostly(self, default, *edge_cases, chance=0.15):
        """Return None or an edge case with probability ``chance``, otherwise ``default``."""
        return self.choice((None, *edge_cases)) if self.random() < chance else default

    def near(self, number):
        """Return ``number``, or occasionally a nearby ID, the hot key 1, a dangling ID or None."""
        return self.mostly(number, number - 1, number - 1, number + 2, 1, -7)

    def time(self):
        return self.mostly(days_ago(self.randint(1, 30)), *_TIMESTAMPS, chance=0.3)

    def end(self, chance=0.12):
        return self.mostly(None, *_TIMESTAMPS, chance=chance)


def _add_fuzzed_lookup_tables(extract):
    suburbs = [
        (0, "Unknown", 0),
        (3, "VELNITH", 8000),
        (4, "Velnith", 8002),
        (5, None, 8000),
        (6, "", 8000),
    ]
    suburbs += [
        (7, "  ", 8000),
        (8, "Éla", None),
        (9, "Élar", 0),
        (10, " unknown", 8000),
        (-1, "Below", 8000),
    ]
    for suburb_id, name, postcode in suburbs:
        extract.add("reg_suburb", suburb_id=suburb_id, name=name, postcode=postcode)
    for code_id, name in enumerate(["Parks", "", None, "Private Party"], start=20):
        extract.add("reg_code", code_id=code_id, kind="agency", name=name)


def _add_fuzzed_register(extract, rng):
    for n in rng.ids:
        extract.add(
            "reg_property",
            property_id=n,
            property_no=rng.mostly(f"P{n}", ""),
            address_id=rng.near(n),
            create_date=rng.time(),
            create_user=rng.mostly("ADAPTER", "adapter", "ADAPTER ", ""),
            end_date=rng.end(0.2),
        )
        address = extract.add(
            "reg_address",
            address_id=n,
            suburb_id=rng.mostly(1, *range(-1, 12), chance=0.5),
            version_no=rng.mostly(2),
            update_user=rng.mostly("CLERK", "", "PYTHON"),
            update_date=rng.time(),
        )
        for field in SCHEMAS["reg_address"][1:24]:
            edge_cases = (
                ("", " ", "x'\n")
                if field.dataType.simpleString() == "string"
                else (0, 3)
            )
            address[field.name] = rng.mostly(None, *edge_cases, chance=0.06)
        if rng.random() < 0.3:
            address.update(
                house_no_1=rng.randint(1, 2),
                road_1_name=rng.choice(_ROAD_NAMES),
                road_1_type=rng.choice(("Street", "road", "Way")),
            )
        extract.add(
            "reg_lot",
            lot_id=n,
            plan_type=rng.mostly("DP", "dp", "", chance=0.08),
            lot_no=rng.mostly(str(n), f"00{n}", f"{n} ", str(n - 12)),
            section_no=rng.mostly(None, ""),
            plan_no=rng.mostly(str(n % 12), "", chance=0.04),
            end_date=rng.end(0.05),
        )
        extract.add(
            "reg_property_lot",
            property_id=rng.near(n),
            lot_id=rng.near(n),
            end_date=rng.end(),
        )
        extract.add(
            "reg_property_lot",
            property_id=n,
            lot_id=n + rng.randint(-2, 2),
            end_date=rng.end(0.8),
        )
        for responsibility_id, end_probability in ((2 * n, 0.1), (2 * n + 1, 0.95)):
            extract.add(
                "reg_responsibility",
                responsibility_id=responsibility_id,
                property_id=rng.near(n),
                agency_id=rng.mostly(AGENCY, 2, 3, 20, 21, 22, 23, 99, chance=0.5),
                end_date=rng.end(end_probability),
            )
        extract.add(
            "reg_change",
            responsibility_change_event_id=rng.near(n),
            from_responsibility_id=rng.near(2 * n + rng.choice((1, -2, -2, 2))),
            to_responsibility_id=rng.near(2 * n),
        )
        extract.add(
            "reg_change_event",
            responsibility_change_event_id=n,
            responsibility_change_type_id=rng.mostly(CHANGE_TYPE, AGENCY, 99),
            create_date=rng.time(),
            settlement_date=rng.time(),
            dealing_no=rng.mostly("D1", "", " "),
        )


def _add_fuzzed_authority(extract, rng):
    for objectid, n in enumerate(
        [*rng.ids, *rng.choices(rng.ids, k=len(rng.ids) // 4)]
    ):
        strata_id = n + 1 if n % 7 == 0 else None
        lot_key = rng.mostly(
            f"DP/{n}//{n % 12}", "", f" dp/0{n}//{n % 12}", chance=0.08
        )
        extract.add(
            "lot_xref",
            ptlotsecpn=lot_key,
            propid=rng.near(n),
            sppropid=rng.mostly(strata_id, 0, n, chance=0.1),
        )
        record = extract.add("authority_address", objectid=objectid)
        for field in SCHEMAS["authority_address"][1:]:
            edge_cases = (
                ("", "", " ", 'öx-y\\"')
                if field.dataType.simpleString() == "string"
                else (0, 3)
            )
            record[field.name] = rng.mostly(None, *edge_cases, chance=0.03)
        record.update(
            propid=rng.near(n),
            sppropid=rng.mostly(strata_id, 0, n, chance=0.1),
            principaladdresstype=rng.mostly(1, 2),
            housenumberfirst=rng.mostly(1, 2, 5, chance=0.3),
            roadname=rng.mostly(_ROAD_NAMES[0], *_ROAD_NAMES, "", chance=0.3),
            roadtype=rng.mostly("STREET", "road", "ST", "st", "RD", "", chance=0.25),
            unittype=rng.mostly(None, "U", "u", "flat", ""),
            unitnumber=rng.mostly(None, 0, 3),
            leveltype=rng.mostly(None, "floor", "L", chance=0.05),
            levelnumber=rng.mostly(None, "03", ""),
            suburbname=rng.mostly(
                "VELNITH",
                "o'dara",
                "VELNITH ",
                "VELNIT",
                "ÉLAR",
                "ELA",
                "UNKNOWN",
                "BELOW",
                "",
                " ",
            ),
            postcode=rng.mostly(8000, 8001, 8002, 0),
        )


def _add_fuzzed_responses(extract, rng):
    for n in rng.ids:
        layer, table = rng.choice(
            (("lot", "lot_xref"), ("address", "authority_address"))
        )
        rows = rng.choices(extract.rows[table], k=rng.randint(1, 8))
        if layer == "lot":
            where_clause = "ptlotsecpn in ({})".format(
                ",".join(f"'{row['ptlotsecpn']}'" for row in rows)
            )
        else:
            where_clause = "propid in ({}) and principaladdresstype = 1".format(
                ",".join(str(row["propid"] or 0) for row in rows)
            )
        features = [_apply_schema_drift(row, rng) for row in rows if rng.random() < 0.9]
        valid_body = make_response_body(*features)
        invalid_bodies = (
            "",
            "<html>Down</html>",
            '{"error": {}}',
            valid_body[:-2],
            valid_body + "x",
            f"[{valid_body}]",
            make_response_body(*features, exceededTransferLimit=True),
        )
        sent_at = DST_GAP_TIME + timedelta(
            days=rng.choice((0, 0, 7, 9)), minutes=5 * rng.randint(-20, 20)
        )
        extract.add(
            "service_response",
            **make_response_row(
                n,
                rng.mostly(valid_body, *invalid_bodies, chance=0.25),
                request_id=rng.near(n // 2),
                layer=layer,
                attempt=rng.randint(1, 3),
                sent_at=sent_at,
                where_clause=where_clause,
                status_code=rng.mostly(200, 503),
                elapsed_ms=rng.mostly(rng.randint(1, 900)),
            ),
        )


def _apply_schema_drift(row, rng):
    """Convert a row to feature attributes, simulating schema drift in the service."""
    feature = {
        name: value
        for name, value in row.items()
        if value is not None or rng.random() < 0.5
    }
    for name, value in row.items():
        if isinstance(value, int):
            feature[name] = rng.mostly(
                value,
                float(value),
                value + 0.7,
                str(value),
                f"{value}.9",
                f"{value}A",
                value + 1,
                "",
                2**70,
                chance=0.08,
            )
    return {**feature, "extra": [1]}
