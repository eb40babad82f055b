"""Fault injection that crashes a job at each of its writes."""

import itertools
from collections.abc import Callable
from unittest.mock import patch

from skillboard.sources.folder import HadoopDirectory

_CRASH_MESSAGE = "simulated power cut"


def run_with_crashes(job: Callable[[], object], exempt_table: str | None = None) -> int:
    """Rerun `job` with injected crashes until it completes, and return the crash count.

    Attempts alternate between crashing just before and just after their first load is committed,
    so a job that resumes correctly crashes before and after every write. Writes to
    `exempt_table`, which the job repeats intentionally, never trigger a crash.
    """
    original_rename = HadoopDirectory.rename
    for crash_count in itertools.count():

        def inject_crash(
            directory: HadoopDirectory,
            src: str,
            dst: str,
            after_commit: bool = crash_count % 2 == 1,
        ) -> None:
            if directory._root.getName() == exempt_table:
                return original_rename(directory, src, dst)
            if after_commit:
                original_rename(directory, src, dst)
            raise OSError(_CRASH_MESSAGE)

        assert crash_count < 40, "the job repeats a write instead of resuming"
        with patch.object(HadoopDirectory, "rename", inject_crash):
            try:
                job()
            except Exception as error:
                if _CRASH_MESSAGE not in str(error):
                    raise
            else:
                return crash_count
