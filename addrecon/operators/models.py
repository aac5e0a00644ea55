"""Match ranking and suburb prediction models, trained on known addresses with a 20% holdout."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import is_principal
from addrecon.functions.text import normalize_text
from addrecon.operators.skew import join_summary, with_rank
from addrecon.operators.validation import with_suburb
from addrecon.sources.scratch import stage

#: The record attributes required to compute ``MATCH_FEATURES`` and the labels.
MATCH_ATTRIBUTES = (
    "addresstype",
    "ruraladdress",
    "addressstringtype",
    "addressconfidence",
    "containment",
    "deliverypointid",
    "housenumberfirst",
    "roadname",
    "unitnumber",
)

#: Per-link features of the match model. None uses the stored address, which provides the label.
MATCH_FEATURES = {
    "is_primary": "addresstype = 1",
    "is_secondary": "addresstype = 2",
    "is_rural": "ruraladdress = 1",
    "has_usual_form": "addressstringtype = 1",
    "has_best_confidence": "addressconfidence = 1",
    "has_good_confidence": "addressconfidence = 2",
    "is_contained": "containment = 1",
    "lacks_delivery_point": "deliverypointid IS NULL",
    "lacks_street": "housenumberfirst IS NULL OR roadname IS NULL",
    "lacks_unit": "unitnumber IS NULL",
    "log_lot_keys": "ln(lot_keys)",
    "share_of_property": "1 / records_of_property",
    "log_records": "ln(records_of_property)",
    "share_of_record": "1 / properties_of_record",
}

#: The feature combinations from which the suburb model learns rules. The last always applies.
SUBURB_CONTEXTS = (
    ("postcode", "roadname"),
    ("council", "roadname", "roadtype"),
    ("routeoid",),
    ("postcode",),
    ("council",),
    (),
)

#: Smoothing term added to a rule's example count, so rules with low support get lower confidence.
CONFIDENCE_DISCOUNT = 0.25


def rank_matches(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Score and rank the records of each property with multiple records, by logistic regression.

    Where the property already has a street address, a record is labelled 1 if it has the same
    number and road, else 0. Unless the training set contains both classes, every score is 0.5.

    Args:
        links: The result of ``crosswalk.build_property_links`` with the ``MATCH_ATTRIBUTES``.
        addresses: The register's address table.
    """
    stored_addresses = addresses.select(
        "address_id", "house_no_1", normalize_text("road_1_name").alias("stored_road")
    ).dropna()
    is_same_address = F.expr("house_no_1 <=> housenumberfirst") & normalize_text(
        "roadname"
    ).eqNullSafe(F.col("stored_road"))
    examples = (
        links.filter("records_of_property > 1")
        .join(stored_addresses, "address_id", "left")
        .withColumn(
            "label", F.when(F.isnotnull("house_no_1"), is_same_address.cast("int"))
        )
        .select(
            "property_id",
            "objectid",
            "label",
            _train_test_split("property_id"),
            *(
                F.expr(f"nvl(double({sql}), 0) AS {name}")
                for name, sql in MATCH_FEATURES.items()
            ),
        )
    )
    examples = stage(examples, "match_examples")
    score = F.round(
        _fit_logistic_regression(examples.filter("split = 'train'")), 6
    ).alias("score")
    scored = examples.select("property_id", "objectid", "label", "split", score)
    return with_rank(
        scored, ["property_id"], [F.desc("score"), F.asc("objectid")], "choice"
    )


def predict_suburbs(records: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Predict each principal record's suburb from its postcode, council and road.

    The suburb name is never a feature. The model is a decision list (Yarowsky, ACL 1994). Each
    context seen in training, such as one road in one postcode, becomes a rule that predicts its
    most frequent suburb. Each record uses the applicable rule with the highest confidence.
    Training is a count aggregation, and the model remains a DataFrame.
    """
    feature_columns = ("postcode", "council", "roadname", "roadtype", "routeoid")
    examples = (
        with_suburb(records.filter(is_principal()), suburbs)
        .withColumns(
            {name: normalize_text(name) for name in ("council", "roadname", "roadtype")}
        )
        .withColumn("label", F.expr("IF(suburb_valid, suburb_id, NULL)"))
        .select("objectid", "label", _train_test_split("objectid"), *feature_columns)
    )
    examples = stage(
        examples.distinct().withColumn("inputs", _hash_features(feature_columns)),
        "suburb_examples",
    )
    example_counts = (
        examples.groupBy(
            "inputs",
            *feature_columns,
            F.expr("IF(split = 'train', label, NULL) AS taught"),
        )
        .count()
        .withColumn("contexts", F.array(*map(_context_key, SUBURB_CONTEXTS)))
    )
    example_counts = stage(example_counts.drop(*feature_columns), "suburb_cases")
    example_counts = example_counts.withColumn("context", F.explode("contexts")).filter(
        "context IS NOT NULL"
    )
    rules = (
        example_counts.filter("taught IS NOT NULL")
        .groupBy("context", "taught")
        .agg(F.sum("count").alias("votes"))
        .groupBy("context")
        .agg(
            F.expr("min(struct(-votes, taught)).taught AS suburb_id"),
            F.expr(f"max(votes) / (sum(votes) + {CONFIDENCE_DISCOUNT}D) AS confidence"),
        )
    )
    predictions = (
        join_summary(example_counts.select("inputs", "context"), rules, ["context"])
        .groupBy("inputs")
        .agg(
            F.expr(
                "min(struct(-confidence, suburb_id)).suburb_id AS predicted_suburb_id"
            ),
            F.expr("max(confidence) AS confidence"),
        )
    )
    return join_summary(examples, predictions, ["inputs"], "left").select(
        "objectid", "label", "split", "predicted_suburb_id", "confidence"
    )


def _fit_logistic_regression(train: DataFrame) -> Column:
    """Fit the model and return the probability of label 1 as an expression over the features.

    The features have low cardinality, so identical examples are first aggregated into weighted
    rows and each optimiser iteration scans only those.
    """
    features = F.array(*MATCH_FEATURES).alias("features")
    example_counts = stage(train.groupBy("label", features).count(), "match_training")
    if not example_counts.selectExpr("min(label) < max(label)").first()[0]:
        return F.lit(0.5)
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = regression.fit(
        example_counts.withColumn("features", array_to_vector("features"))
    )
    weights = zip(model.coefficients.toArray().tolist(), MATCH_FEATURES, strict=True)
    log_odds = sum(
        (weight * F.col(name) for weight, name in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def _train_test_split(key: str) -> Column:
    return F.expr(f"""CASE WHEN label IS NULL THEN 'unlabelled'
                 WHEN {key} % 5 = 0 THEN 'test'
                 ELSE 'train' END AS split""")


def _hash_features(names: tuple[str, ...]) -> Column:
    """Hash the names and values of the given feature columns into a compact key."""
    named_values = "".join(f", '{name}', {name}" for name in names)
    return F.expr(f"xxhash64('inputs'{named_values})")


def _context_key(names: tuple[str, ...]) -> Column:
    """Return the hash key of a context, or null if any of its features is null."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names) or "true"
    return F.when(F.expr(all_not_null), _hash_features(names))
