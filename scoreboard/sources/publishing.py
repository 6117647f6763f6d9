"""All-or-nothing directory replacement using the write-audit-publish pattern.

New data is written and validated in a staging directory. A journal is then written and each part
is moved into place. A failure before the journal write leaves the live data unchanged; after it,
the next writer completes the commit. Replaced versions are kept under `_previous` for rollback.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from scoreboard.sources import files


@dataclass(frozen=True)
class Publication:
    """A named, reusable transaction that replaces selected directories under `root`."""

    spark: SparkSession
    root: str
    name: str

    @contextmanager
    def draft(self, parts: Sequence[str]) -> Iterator[str]:
        """Yield a staging directory and publish its `parts` to the root if the block succeeds."""
        self.finish()
        version = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        )
        with files.temporary_folder(self.spark, f"{self.root}/_drafts") as staging_dir:
            yield staging_dir
            # From here on, the staged data must survive a crash so that the commit can be resumed.
            files.move(self.spark, staging_dir, self._approved(version))
        files.write_json(
            self.spark, self._journal, {"version": version, "parts": list(parts)}
        )
        self.finish()

    def is_unfinished(self) -> bool:
        """Return whether a commit is pending, in which case old and new parts may be mixed."""
        return bool(files.read_json(self.spark, self._journal))

    def finish(self) -> None:
        """Complete any pending commit by moving its remaining staged parts into place."""
        journal = files.read_json(self.spark, self._journal)
        if not journal:
            return
        for part in journal["parts"]:
            staged = f"{self._approved(journal['version'])}/{part}"
            target = f"{self.root}/{part}"
            if files.exists(self.spark, staged):
                if files.exists(self.spark, target):
                    files.move(
                        self.spark,
                        target,
                        f"{self._previous(journal['version'])}/{part}",
                    )
                files.move(self.spark, staged, target)
        files.write_json(self.spark, self._journal, None)

    @property
    def _journal(self) -> str:
        return f"{self.root}/_drafts/{self.name}.json"

    def _previous(self, version: str) -> str:
        return f"{self.root}/_previous/{version}"

    def _approved(self, version: str) -> str:
        return f"{self._previous(version)}/incoming"
