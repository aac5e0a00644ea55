"""Large responses are received, logged and read in chunks. All test responses are synthetic."""

from addrecon.operators.requests import LOT_LAYER
from addrecon.operators.responses import count_attempts_per_key
from addrecon.sources.lookup_log import LOG_SCHEMA, LoggedLookups
from addrecon.sources.pacing import InstantClock
from addrecon.sources.service import LookupService, ServiceResponse

FEATURES = [
    f'{{"attributes":{{"ptlotsecpn":"a","propid":{propid}}}}}' for propid in (1, 2, 3)
]
RESPONSE_CHUNKS = [
    '{"features":[' + FEATURES[0],
    "," + FEATURES[1],
    "," + FEATURES[2] + "]}",
]


def run_chunked_lookup(spark, log_dir):
    """Query a service whose first response times out midway. Return the lookups and the result."""
    chunks, attempts = RESPONSE_CHUNKS, []

    def stream_body():
        yield chunks[0].replace("1", "9") if len(attempts) == 1 else chunks[0]
        yield chunks[1]
        if len(attempts) == 1:
            raise TimeoutError
        yield chunks[2]

    def fetch(layer, params):
        attempts.append(params)
        return ServiceResponse(200, stream_body())

    service = LookupService(fetch, connections=1, clock=InstantClock())
    lookups = LoggedLookups(spark, service, str(log_dir))
    return lookups, lookups.lot_xref(spark.sql("SELECT 'a' AS ptlotsecpn"))


def test_only_fully_received_responses_produce_rows(spark, tmp_path):
    lookups, xref_df = run_chunked_lookup(spark, tmp_path)
    assert sorted(row.propid for row in xref_df.collect()) == [1, 2, 3]
    assert lookups.log().schema == LOG_SCHEMA
    failed, complete = lookups.log().orderBy("attempt").collect()
    assert failed.body.endswith("TimeoutError()") and complete.body == "".join(
        RESPONSE_CHUNKS
    )


def test_chunked_response_is_counted_once(spark, tmp_path):
    lookups, xref_df = run_chunked_lookup(spark, tmp_path)
    (row,) = count_attempts_per_key(
        lookups.log_in_pieces(), xref_df, LOT_LAYER
    ).collect()
    assert (row.answers, row.failures, row.rows_found) == (1, 1, 3)
