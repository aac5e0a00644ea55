"""Records of a skewed propid are split across tasks well before they would overload one."""

from addrecon.operators.lookup import AuthoritySnapshot, find_records
from addrecon.schemas import SCHEMAS
from addrecon.sources.extract import table_path
from tests.compare import get_physical_plan


def test_large_estate_lookup_uses_skew_join(spark, tmp_path, no_broadcasts):
    # The descriptions are synthetic: 30 MB of hash digests that do not compress.
    skewed_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "id AS objectid",
        "IF(id < 100, id + 1, 7) AS propid",
        "1 AS principaladdresstype",
        "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS locationdescription",
    )
    for table in ("lot_xref", "authority_address"):
        skewed_df.to(SCHEMAS[table]).write.parquet(table_path(str(tmp_path), table))
    authority = AuthoritySnapshot.read(spark, str(tmp_path))
    records_df = find_records(authority.xref, authority, ["locationdescription"])
    count_df = records_df.selectExpr("count(locationdescription)")
    assert count_df.collect() == [(120_000,)]
    assert "skew=true" in get_physical_plan(count_df)
