"""Tests comparing similarity searches with brute-force pairwise results on near-duplicate names."""

import random

import pytest
from pyspark.sql import functions as F

from addrecon.operators import similarity
from addrecon.queries import quality
from tests.compare import to_multiset, get_reference_rows
from tests.extracts import ExtractBuilder, make_df


def generate_names_df(spark, seed, column):
    """Generate short names from a three-character alphabet, skewed towards block 0."""
    rng = random.Random(seed)
    rows = [
        {
            "name": "".join(rng.choices("AÉ😀", k=rng.randint(1, 9))),
            "postcode": rng.choice((0, rng.randrange(20))),
        }
        for _ in range(300)
    ]
    return (
        make_df(spark, "reg_suburb", *rows)
        .selectExpr(f"name AS {column}", "postcode AS block")
        .distinct()
    )


def reference_similarity_join(probes_df, targets_df, max_edits):
    pairs_df = (
        probes_df.join(targets_df, "block")
        if "block" in probes_df.columns
        else probes_df.crossJoin(targets_df)
    )
    return pairs_df.withColumn("distance", F.levenshtein("name", "target")).filter(
        f"distance <= {max_edits}"
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    probes_df = generate_names_df(spark, 1, "name").drop("block").distinct()
    targets_df = generate_names_df(spark, 2, "target").drop("block").distinct()
    actual_df = similarity.edit_distance_join(probes_df, targets_df, max_edits)
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_similarity_join(probes_df, targets_df, max_edits).collect()
    )


def test_edit_distance_join_with_skewed_blocks(spark):
    probes_df = generate_names_df(spark, 1, "name")
    targets_df = generate_names_df(spark, 2, "target")
    actual_df = similarity.edit_distance_join(probes_df, targets_df, 2, "block")
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_similarity_join(probes_df, targets_df, 2).collect()
    )


def test_similar_road_names_across_name_lengths(spark, tmp_path):
    rng = random.Random(4)
    names = ["AA", "AAA", "AB", "ABA", "BAB"]
    for length in range(3, 2 * similarity.LONG_NAME_LENGTH):
        name = "".join(rng.choices("ABCDEFGHIJKLMNOPQRÉ ", k=length))
        names += [
            name,
            name + "X",
            name[length // 5 :],
            name[: -length // 3],
            name[: -length // 4],
        ]
    extract = ExtractBuilder()
    for objectid, name in enumerate(names):
        extract.add(
            "authority_address", objectid=objectid, roadname=name, postcode=8000
        )
    data_dir = extract.write(tmp_path)
    assert to_multiset(
        quality.similar_road_names(spark, data_dir).collect()
    ) == to_multiset(get_reference_rows(data_dir, "similar_road_names"))


def test_suburb_inference_counts_neighbours_once_across_overlapping_plans(
    spark, tmp_path
):
    rng = random.Random(5)
    extract = ExtractBuilder().with_lists()
    for plan_no in range(25):
        extract.add("reg_lot", lot_id=plan_no, plan_type="DP", plan_no=str(plan_no))
    for i in range(200):
        extract.add("reg_property", property_id=i, address_id=i)
        extract.add("reg_address", address_id=i, suburb_id=rng.choice((1, 2, None)))
        for _ in range(rng.randrange(6)):
            extract.add(
                "reg_property_lot",
                property_id=i,
                lot_id=rng.choice((0, rng.randrange(25), rng.randrange(25))),
            )
    data_dir = extract.write(tmp_path)
    assert to_multiset(
        quality.infer_unknown_suburbs(spark, data_dir).collect()
    ) == to_multiset(get_reference_rows(data_dir, "infer_unknown_suburbs"))
