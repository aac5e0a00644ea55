"""Build authority snapshots for an entire register from the live lookup service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.functions.keys import has_propid
from addrecon.operators.lots import get_current_lots
from addrecon.schemas import XREF_COLUMNS
from addrecon.sources.extract import table_path
from addrecon.sources.lookup_log import LoggedLookups, Service, ServiceError
from addrecon.sources.published import PublishedTable


def get_harvest_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return the table of completed harvests in an output folder."""
    return PublishedTable(spark, f"{output_dir}/authority")


def harvest_snapshots(
    lots: DataFrame, service: Service, output_dir: str, run_id: str
) -> str:
    """Look up all current lots and their propids, and return the snapshot folder.

    The folder is an extract containing ``lot_xref`` and ``authority_address``, so a run can use it
    as its authority. Records are deduplicated, and each carries the ``request_id`` of a complete
    response that contained it. The ``requests`` table lists the requests sent. All three tables are
    published atomically, and only when every response is complete. To resume an interrupted
    harvest, rerun it with the same run id.
    """
    spark = lots.sparkSession
    harvest_table = get_harvest_table(spark, output_dir)
    if run_id in harvest_table.labels():
        return harvest_table.folder(run_id)
    lookups = LoggedLookups(
        spark, service, f"{output_dir}/harvest_lookups/run_id={run_id}"
    )
    xref = lookups.lot_xref(get_current_lots(lots))
    records = lookups.principal_addresses(xref.filter(has_propid()))
    if null_id_row := records.filter("objectid IS NULL").select("request_id").first():
        raise ServiceError(
            f"address request {null_id_row.request_id}: a record has no objectid"
        )
    latest_record = F.max_by(F.struct(*records.columns), "request_id").alias("record")
    # Repartition first, or map-side aggregation would sort all the wide rows for minimal reduction.
    by_objectid = records.repartition("objectid").groupBy("objectid")
    tables = {
        "lot_xref": xref.select(*XREF_COLUMNS).distinct(),
        "authority_address": by_objectid.agg(latest_record).select("record.*"),
        "requests": lookups.requests(),
    }
    with harvest_table.publishing(run_id) as folder:
        for table, df in tables.items():
            df.write.parquet(table_path(folder, table))
    return harvest_table.folder(run_id)
