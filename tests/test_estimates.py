"""Validate sketches, samples and models against exact results and held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil
from statistics import mean

from pyspark.sql import functions as F

from addrecon.operators import capacity, models, reports
from addrecon.queries import exceptions, quality, service
from tests.compare import (
    to_multiset,
    index_by_key,
    get_reference_rows,
    run_duckdb_query,
)
from tests.extracts import ExtractBuilder, make_df


def test_lookup_volume_is_close_to_the_exact_count(spark, data_dir):
    _, exact_counts = run_duckdb_query(
        data_dir,
        """SELECT coalesce(holder, 'all'), count(DISTINCT key)
           FROM (SELECT coalesce(agency_id::VARCHAR, 'private') AS holder,
                        concat(plan_type, '/', lot_no, '/', section_no, '/', plan_no) AS key
                 FROM reg_responsibility r
                 JOIN reg_property_lot p USING (property_id) JOIN reg_lot l USING (lot_id)
                 WHERE coalesce(r.end_date, p.end_date, l.end_date) IS NULL)
           GROUP BY ROLLUP (holder)""",
    )
    estimates = index_by_key(service.approx_lookup_volume(spark, data_dir), "holder")
    assert len(estimates) == len(exact_counts)
    for holder, key_count in exact_counts:
        assert abs(estimates[holder].lot_keys - key_count) <= max(2, 0.05 * key_count)
        assert estimates[holder].requests == ceil(estimates[holder].lot_keys / 200)


def test_latency_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    _, responses = run_duckdb_query(
        data_dir,
        "SELECT DISTINCT response_id, layer, where_clause, elapsed_ms FROM service_response",
    )
    latencies_by_group = defaultdict(list)
    for _, layer, where_clause, elapsed_ms in responses:
        key_count = where_clause.count(",") + 1
        if elapsed_ms is not None:
            latencies_by_group[
                layer,
                "1-9" if key_count < 10 else "10-199" if key_count < 200 else "200+",
            ].append(elapsed_ms)
    rows = service.approx_latency_quantiles(spark, data_dir).collect()
    assert {(row.layer, row.size_band): row.responses for row in rows} == {
        key: len(latencies) for key, latencies in latencies_by_group.items()
    }
    for row in rows:
        latencies = sorted(latencies_by_group[row.layer, row.size_band])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            ranks = [
                rank
                for rank, latency in enumerate(latencies, start=1)
                if latency == value
            ]
            assert (
                min(abs(rank - quantile * len(latencies)) for rank in ranks)
                <= 0.005 * len(latencies) + 1
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    propid_expr = """CASE WHEN id % 100 = 0 THEN 7 WHEN id % 250 = 1 THEN 8 WHEN id % 4 = 2 THEN -9
                     ELSE id + 10 END"""
    df = spark.range(total, numPartitions=5).selectExpr(
        f"explode(array({propid_expr}, 0, NULL)) AS propid"
    )
    hot_keys = index_by_key(capacity.find_hot_keys(layer=df), "propid")
    assert hot_keys.keys() == {7, -9}
    for key, count in ((7, total // 100), (-9, total // 4)):
        assert (
            hot_keys[key].total_rows == total
            and abs(hot_keys[key].estimated_rows - count) <= total / 1000
        )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    decisions_df = spark.range(10_000).selectExpr(
        "id AS property_id", "'VALID' AS outcome"
    )
    sampled_rows = reports.sample_per_outcome(decisions_df).collect()
    assert to_multiset(sampled_rows) == to_multiset(
        reports.sample_per_outcome(
            decisions_df.orderBy(F.desc("property_id"))
        ).collect()
    )
    assert 4000 < mean(row.property_id for row in sampled_rows) < 6000


def test_match_model_ranks_every_link_and_beats_chance_on_held_out_properties(
    spark, sample_dir
):
    rows = quality.rank_ambiguous_matches(spark, sample_dir).collect()
    links = get_reference_rows(
        sample_dir,
        "property_authority_links",
        "property_id, objectid, records_of_property",
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        link[:2] for link in links if link[2] > 1
    )

    rank_by_property = Counter()
    for row in sorted(rows, key=lambda row: (-row.score, row.objectid)):
        rank_by_property[row.property_id] += 1
        assert row.choice == rank_by_property[row.property_id] and 0 <= row.score <= 1
        assert row.split == (
            "unlabelled"
            if row.label is None
            else "train" if row.property_id % 5 else "test"
        )

    negative_scores, positive_scores = (
        sorted(row.score for row in rows if row.split == "test" and row.label == label)
        for label in (0, 1)
    )
    roc_auc = mean(
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score in positive_scores
    ) / len(negative_scores)
    assert roc_auc > 0.65


def test_match_model_returns_neutral_scores_for_single_class_training_data(
    spark, tmp_path
):
    extract = ExtractBuilder()
    for property_id, house_number in ((1, 99), (5, 10), (6, None)):
        repairable = extract.add_property(property_id)
        repairable.address.update(house_no_1=house_number, road_1_name=" gorse")
        repairable.add_record(housenumberfirst=None)
    rows = (
        quality.rank_ambiguous_matches(spark, extract.write(tmp_path))
        .orderBy("objectid")
        .collect()
    )
    assert [row.label for row in rows] == [0, 0, 1, 0, None, None]
    assert [(row.score, row.choice) for row in rows] == [(0.5, 1), (0.5, 2)] * 3


def test_suburb_model_beats_most_frequent_suburb_per_postcode_baseline(
    spark, sample_dir
):
    rows = index_by_key(
        quality.predict_missing_suburb(spark, sample_dir), "objectid"
    ).values()
    _, records = run_duckdb_query(
        sample_dir,
        """SELECT objectid, (postcode, council, roadname, roadtype, routeoid)
           FROM authority_address WHERE principaladdresstype = 1""",
    )
    features = dict(records)
    labels = dict(
        get_reference_rows(
            sample_dir, "resolve_suburbs", "objectid, nullif(suburb_id, 0)"
        )
    )
    assert {row.objectid: row.label for row in rows} == {
        objectid: labels[objectid] for objectid in features
    }
    assert len(
        {
            (features[row.objectid], row.predicted_suburb_id, row.confidence)
            for row in rows
        }
    ) == len(set(features.values()))

    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert {row.predicted_suburb_id for row in rows} <= {row.label for row in train}
    assert all(0 <= row.confidence <= 1 for row in rows)
    label_counts = Counter((features[row.objectid][0], row.label) for row in train)
    mode_by_postcode = dict(
        sorted(label_counts, key=lambda pair: (label_counts[pair], -pair[1]))
    )
    baseline_correct = sum(
        row.label == mode_by_postcode.get(features[row.objectid][0]) for row in test
    )
    assert sum(row.label == row.predicted_suburb_id for row in test) > baseline_correct


def test_suburb_model_does_not_train_on_held_out_rows(spark):
    suburbs_df = make_df(
        spark, "reg_suburb", *ExtractBuilder().with_lists().rows["reg_suburb"]
    )
    held_out_row = {
        "objectid": 5,
        "principaladdresstype": 1,
        "suburbname": "O'DARA",
        "postcode": 8001,
    }
    training_row = {
        "objectid": 1,
        "principaladdresstype": 1,
        "suburbname": "VELNITH",
        "postcode": 8000,
    }
    unlabelled_row = {"objectid": 2, "principaladdresstype": 1}
    for records, expected in (
        ([held_out_row, unlabelled_row], None),
        ([held_out_row, unlabelled_row, training_row], 1),
    ):
        predictions_df = models.predict_suburbs(
            make_df(spark, "authority_address", *records), suburbs_df
        )
        assert [row.predicted_suburb_id for row in predictions_df.collect()] == [
            expected
        ] * len(records)
