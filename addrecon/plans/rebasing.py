"""Rebase a run onto the latest commit after a concurrent writer has committed first.

Such a run selected its candidates from a stale version of the register. Its changes cannot simply
be applied to the new version: an address may since have been repaired or restored, a property
moved, or a row version incremented. The run is therefore re-executed under the same id, with the
same result as running the two writers serially. Its earlier reports are unpublished, but no files
are deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count
from typing import TypeVar

from addrecon.plans.extract_merge import merge_extract
from addrecon.plans.outputs import RunOutputs
from addrecon.settings import RunSettings
from addrecon.sources.commits import RunConflict

T = TypeVar("T")

#: Maximum number of attempts before a run fails on conflicts with concurrent writers.
MAX_REBASE_ATTEMPTS = 3

log = logging.getLogger(__name__)


def rebase_run(outputs: RunOutputs, input_dir: str, settings: RunSettings) -> bool:
    """Rebase a stale run so that it restarts from the latest commit. Return whether it was stale.

    Its extract is merged first, as for a new run. A run that explicitly chose an earlier base is
    rejected, because only its operator can decide whether to roll back the newer commits too.
    No other process may still be working on the run.
    """
    run_id = settings.run_id
    if not outputs.is_overtaken(run_id):
        return False
    claim = outputs.claim(run_id, settings.digest)
    if claim.base != claim.head:
        raise RunConflict(
            f"run {run_id} chose to start from {claim.base}; start a new run"
        )
    merge_extract(outputs, input_dir, refuse_older=True)
    claim = outputs.reclaim(run_id)
    log.info("run %s was overtaken and begins again on %s", run_id, claim.base)
    return True


def retry_with_rebase(
    run_job: Callable[[], T],
    outputs: RunOutputs,
    input_dir: str,
    settings: RunSettings,
    tries: int = MAX_REBASE_ATTEMPTS,
) -> T:
    """Call ``run_job`` and return its result, rebasing and retrying after a concurrent commit.

    Args:
        run_job: Starts or resumes a run, a split or the publishing step with these settings.
        outputs: The output tables that the job writes to.
        input_dir: The extract that the job reads.
        settings: The job's settings.
        tries: Maximum number of attempts. The final attempt's ``RunConflict`` is re-raised, and
            any other error propagates immediately.
    """
    for attempt in count(1):
        rebase_run(outputs, input_dir, settings)
        try:
            return run_job()
        except RunConflict:
            if attempt >= tries or not outputs.is_overtaken(settings.run_id):
                raise
