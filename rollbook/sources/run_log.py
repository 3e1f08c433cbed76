"""An append-only log of job activity for every run."""

import json
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame

from rollbook.operators.frames import create_literal_df
from rollbook.sources.folders import Folder

SUCCESS = "SUCCESS"
ERROR = "ERROR"
WARNING = "WARNING"
INFO = "INFO"
REJECTED = "REJECTED"

_SCHEMA = (
    "run_id string, job string, status string, row_count bigint, message string, "
    "seconds double, logged_at timestamp, settings string"
)


class RunLog:
    """Writes one small JSON file per entry, so logging needs no Spark job and works if jobs fail."""

    def __init__(self, warehouse_root: Folder, run_id: str, settings: str) -> None:
        self.run_id = run_id
        self._settings = settings
        self._all_runs = warehouse_root / "run_log"
        self._this_run = self._all_runs / f"run-{quote(run_id, safe='')}"

    def add(
        self,
        job: str,
        status: str,
        row_count: int | None = None,
        message: str | None = None,
        seconds: float | None = None,
    ) -> None:
        """Append an entry for this run."""
        now = datetime.now(timezone.utc)
        entry = {
            "run_id": self.run_id,
            "job": job,
            "status": status,
            "row_count": row_count,
            "message": message,
            "seconds": seconds,
            "logged_at": now.isoformat(),
            "settings": self._settings,
        }
        file_name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        self._this_run.publish_text(file_name, json.dumps(entry))

    def finished_jobs(self) -> set[str]:
        """Return the jobs that have succeeded in this run, including before a restart."""
        entries = [
            json.loads(self._this_run.read_text(name))
            for name in self._this_run.names()
        ]
        for entry in entries:
            if entry["settings"] != self._settings:
                raise ValueError(
                    f"Run {self.run_id} has other settings: {entry['settings']}"
                )
        return {entry["job"] for entry in entries if entry["status"] == SUCCESS}

    def entries(self) -> DataFrame:
        """Return the log entries for all runs."""
        spark = self._all_runs.spark
        if not self._all_runs.exists():
            return create_literal_df(spark, [], _SCHEMA)
        return spark.read.json(self._all_runs.path, _SCHEMA, recursiveFileLookup=True)
