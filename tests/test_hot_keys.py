"""Joins with a hot key on both sides produce no more intermediate rows than the result needs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from addrecon.operators import crosswalk, lineage, matching, similarity, skew, unions
from addrecon.operators.diagnosis import ambiguity_causes
from addrecon.operators.lookup import AuthoritySnapshot, look_up
from addrecon.operators.suburbs import infer_from_neighbours
from addrecon.queries.catalog import QUERIES
from addrecon.schemas import ADDRESS_ATTRIBUTES, SCHEMAS
from addrecon.sources.extract import Register
from tests.compare import to_multiset, get_reference_rows

HOT_KEY_ROWS = 20_000


@pytest.fixture
def products(configure, monkeypatch):
    """Return a function that lists per-partition row counts for each many-to-many join so far."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joins = []

    def recording_join(left, right, keys):
        joins.append(skew.join_many(left, right, keys))
        return joins[-1]

    for module in (crosswalk, lineage, matching, similarity, unions):
        monkeypatch.setattr(module, "join_many", recording_join)
    return lambda: [count_rows_per_partition(joined_df) for joined_df in joins]


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def table(spark):
    """Return a factory that builds tables from SQL over a row ``id``; omitted columns are null."""

    def make_table(name, row_count=HOT_KEY_ROWS, /, **columns):
        select_exprs = (f"{sql} AS {column}" for column, sql in columns.items())
        return spark.range(row_count).selectExpr("id", *select_exprs).to(SCHEMAS[name])

    return make_table


def candidates(spark, lot_keys):
    return spark.range(HOT_KEY_ROWS).selectExpr(
        "id AS property_id",
        "'Parks' AS current_responsible_party",
        "id AS address_id",
        f"explode(array({lot_keys})) AS ptlotsecpn",
    )


def test_hot_lot_key_does_not_fan_out_to_unmatched_ids(spark, table, products):
    authority = AuthoritySnapshot(
        table("lot_xref", ptlotsecpn="'///'", propid="id + 1"),
        table("authority_address", 1, objectid=1, propid=1, principaladdresstype=1),
    )
    register = replace(
        Register.from_reader(table),
        properties=table("reg_property", property_id="id", address_id="id"),
        property_lots=table("reg_property_lot", property_id="id", lot_id=1),
        lots=table("reg_lot", 1, lot_id=1),
    )
    assert (
        matching.links(look_up(candidates(spark, "'///'"), authority, ())).count()
        == HOT_KEY_ROWS
    )
    assert crosswalk.build_property_links(register, authority).count() == HOT_KEY_ROWS
    assert list(map(sum, products())) == [HOT_KEY_ROWS] * 3


def test_required_cross_product_is_distributed_across_partitions(
    spark, table, products, monkeypatch
):
    monkeypatch.setattr(skew, "CELL_ROWS", 10_000)
    authority = AuthoritySnapshot(
        table("lot_xref", 100, ptlotsecpn="'///'", propid="id + 1"),
        table(
            "authority_address",
            100,
            objectid="id",
            propid="id + 1",
            principaladdresstype=1,
        ),
    )
    matching.links(look_up(candidates(spark, "'///'"), authority, ()))
    repeated_df = skew.repeat_rows(
        spark.range(1).selectExpr("id", f"{100 * HOT_KEY_ROWS}L AS n"), "n"
    )
    for partition_sizes in (*products(), count_rows_per_partition(repeated_df)):
        assert (
            sum(partition_sizes) == 100 * HOT_KEY_ROWS
            and max(partition_sizes) < 40 * HOT_KEY_ROWS
        )


def test_addresses_shared_by_two_hot_ids_are_counted_once(spark, table, products):
    # Every property maps to ids 1 and 2, which have the same addresses, and to one unique id.
    authority = AuthoritySnapshot(
        table(
            "lot_xref", HOT_KEY_ROWS + 2, ptlotsecpn="string(id - 2)", propid="id + 1"
        ),
        table(
            "authority_address",
            3 * HOT_KEY_ROWS,
            objectid="id",
            propid=f"IF(id < {HOT_KEY_ROWS}, id + 3, id DIV {HOT_KEY_ROWS})",
            housenumberfirst=f"id % {HOT_KEY_ROWS}",
            principaladdresstype=1,
        ),
    )
    lookup = look_up(
        candidates(spark, "'-2', '-1', string(id)"), authority, ADDRESS_ATTRIBUTES
    )
    causes_df = ambiguity_causes(lookup).groupBy("records", "addresses").count()
    assert causes_df.collect() == [(2 * HOT_KEY_ROWS + 1, HOT_KEY_ROWS, HOT_KEY_ROWS)]
    assert list(map(sum, products())) == [3 * HOT_KEY_ROWS, HOT_KEY_ROWS, HOT_KEY_ROWS]


def test_neighbour_votes_are_deduplicated_across_three_large_plans(table, products):
    # Every property has a lot on each of three large plans, and one on a two-property plan.
    register = replace(
        Register.from_reader(table),
        properties=table("reg_property", property_id="id", address_id="id % 2"),
        addresses=table("reg_address", 2, address_id="id", suburb_id="id"),
        suburbs=table("reg_suburb", 1, suburb_id=1, name="'Velnith'"),
        property_lots=table(
            "reg_property_lot", 4 * HOT_KEY_ROWS, property_id="id DIV 4", lot_id="id"
        ),
        lots=table(
            "reg_lot",
            4 * HOT_KEY_ROWS,
            lot_id="id",
            plan_type="'DP'",
            plan_no="string(IF(id % 4 = 0, -(id DIV 8), id % 4))",
        ),
    )
    inferred_df = infer_from_neighbours(register).groupBy("neighbours", "votes").count()
    assert inferred_df.collect() == [(HOT_KEY_ROWS / 2,) * 3]
    assert max(map(sum, products())) <= HOT_KEY_ROWS


def test_properties_sharing_a_lot_are_joined_only_in_date_order(table, products):
    # Lot links of current properties end before those of expired ones, except for the
    # earliest (id 1) and the latest (id 0).
    day_expr = "CASE id WHEN 1 THEN 1 WHEN 0 THEN 9 ELSE 2 + int(id % 2) END"
    link_end_expr = (
        f"make_timestamp_ntz(1969, 12, {day_expr}, 0, 0, 0) + INTERVAL 29 DAYS"
    )
    property_end_expr = "IF(id % 2 = 1, TIMESTAMP_NTZ '2020-01-01', NULL)"
    successors_df = lineage.find_successors(
        table("reg_property", property_id="id", end_date=property_end_expr),
        table("reg_property_lot", property_id="id", lot_id=1, end_date=link_end_expr),
    )
    expected = [(1, n, 1) for n in range(2, HOT_KEY_ROWS, 2)] + [
        (n, 0, 1) for n in range(1, HOT_KEY_ROWS, 2)
    ]
    assert to_multiset(successors_df.collect()) == to_multiset(expected)
    assert max(map(sum, products())) <= HOT_KEY_ROWS


def test_names_sharing_a_signature_are_compared_across_partitions(
    table, products, monkeypatch
):
    monkeypatch.setattr(skew, "CELL_ROWS", 1000)
    suffix_expr = "decode(unhex(hex(20000 + id)), 'UTF-16BE')"
    records_df = table(
        "authority_address",
        500,
        objectid="id",
        postcode=1,
        roadname=f"'MILLPOND' || {suffix_expr}",
    )
    names_df = records_df.selectExpr("roadname AS name")
    assert similarity.similar_road_names(records_df).count() == 500 * 499 / 2
    assert (
        similarity.edit_distance_join(names_df, names_df.toDF("target"), 1).count()
        == 500 * 500
    )
    assert all(
        max(partition_sizes) < 0.4 * sum(partition_sizes)
        for partition_sizes in products()
    )


@pytest.mark.parametrize(
    "name", ["ambiguity_causes", "infer_unknown_suburbs", "successor_properties"]
)
def test_results_are_unchanged_when_most_keys_are_treated_as_hot(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr(unions, "FEW_PARTNERS", 2)
    monkeypatch.setattr(lineage, "FEW_PARTNERS", 0)
    assert to_multiset(QUERIES[name](spark, messy_dir).collect()) == to_multiset(
        get_reference_rows(messy_dir, name)
    )
