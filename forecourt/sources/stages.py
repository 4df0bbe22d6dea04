"""Checkpoint the completed stages of a job so that a rerun can skip them."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from forecourt.frames import Record
from forecourt.sources.storage import Journal, as_json_value

log = logging.getLogger(__name__)


class StageRunner:
    """Runs the stages of one job. ``ran`` lists the stages that this instance executed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.ran: list[str] = []

    def _journal(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._path}/{name}")

    def outputs(self, name: str) -> Record:
        """Return the outputs of a completed stage."""
        last_run = self._journal(name).latest()
        if last_run is None:
            raise FileNotFoundError(f"the stage {name} has not run in {self._path}")
        return last_run["outputs"]

    def run(self, name: str, inputs: Record, action: Callable[[], Record]) -> Record:
        """Run ``action`` unless it last completed with the same inputs, and return its outputs."""
        journal = self._journal(name)
        last_run = journal.latest()
        if last_run and last_run["inputs"] == as_json_value(inputs):
            log.info("stage %s is up to date", name)
        else:
            journal.append({"inputs": inputs, "outputs": action()})
            self.ran.append(name)
        return self.outputs(name)
