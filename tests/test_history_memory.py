"""Peak memory for an output directory's history query does not grow with the commit count."""

from addrecon.plans.outputs import RunOutputs
from tests.compare import get_physical_plan


def test_per_commit_joins_are_not_combined_in_one_plan(spark, messy_dir, tmp_path):
    outputs = RunOutputs(spark, str(tmp_path))
    commits = outputs.register
    commits.start(messy_dir)
    initial_commit = commits.get()
    for name in ("second", "third"):
        commits.commit(
            name,
            "test",
            {"addresses": initial_commit.addresses},
            after=commits.get().name,
        )

    history_df = outputs.property_history()
    with_address_count = initial_commit.properties.join(
        initial_commit.addresses, "address_id"
    ).count()
    expected = {
        initial_commit.name: initial_commit.properties.count(),
        "second": with_address_count,
        "third": with_address_count,
    }
    assert dict(history_df.groupBy("commit").count().collect()) == expected
    assert get_physical_plan(history_df).count("Join") == 1
