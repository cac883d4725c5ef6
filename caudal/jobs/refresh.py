"""Restartable, on-demand retraining pipeline from the raw sources to the published table.

Each stage commits its output with a fingerprint of its inputs. A stage is skipped if its stored
fingerprint matches the current one, and is rerun otherwise.
"""

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.numbers import sum_or_zero
from caudal.functions.risk import HIGH
from caudal.jobs.master import write_master
from caudal.jobs.publish import publish, published_table
from caudal.jobs.scoring import results_table, score_master
from caudal.plans.analyses import sum_excess_volume
from caudal.plans.master import SOURCE_TABLES
from caudal.plans.scoring import ScoringConfig
from caudal.sources.datasets import Dataset
from caudal.sources.exports import CsvExport
from caudal.sources.tables import LoadId, Table

STAGES = ("master", "results", "published")

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a refresh stage fails. The previously published table is left intact."""


class Refresh:
    """Pipeline that writes a dataset's master, results and published `anomalias` to one folder."""

    def __init__(
        self, data: Dataset, folder: str, settings: ScoringConfig = ScoringConfig()
    ):
        self.data = data
        self.folder = folder
        self.settings = settings
        self.master = CsvExport(data.spark, f"{folder}/master")
        self.results = results_table(data.spark, folder)
        self.published = published_table(data.spark, f"{folder}/anomalias")

    def run(
        self, until: str = STAGES[-1], run_time: datetime | None = None
    ) -> list[str]:
        """Run the stale stages up to and including `until`, and return their names."""
        spark = self.data.spark

        def run_scoring(load_id: LoadId) -> None:
            score_master(
                spark, self.master.path, self.folder, self.settings, load=load_id
            )

        source_fingerprint = _fingerprint(self._source_files())
        model_fingerprint = _fingerprint((source_fingerprint, self.settings))
        stages: list[tuple[CsvExport | Table, LoadId, Callable[[LoadId], object]]] = [
            (
                self.master,
                source_fingerprint,
                lambda load_id: write_master(self.data, self.master.path, load_id),
            ),
            (self.results, model_fingerprint, run_scoring),
            (
                self.published,
                model_fingerprint,
                lambda load_id: publish(
                    self.results.read(), self.published, run_time, load_id
                ),
            ),
        ]
        executed_stages = []
        for name, (output, load_id, run_stage) in zip(
            STAGES[: STAGES.index(until) + 1], stages
        ):
            if output.last_load() == load_id.name:
                log.info("Stage %s is up to date", name)
                continue
            try:
                run_stage(load_id)
            except Exception as error:
                raise StageFailed(f"Stage {name} failed: {error}") from error
            log.info("Stage %s is finished", name)
            executed_stages.append(name)
        return executed_stages

    def figures(self, tariff: float) -> DataFrame:
        """Aggregate the published table into a single row of dashboard metrics."""
        return self.published.read().agg(
            F.count("*").alias("zones"),
            F.count_if("es_anomalia").alias("anomalies"),
            F.count_if(F.col("riesgo") == HIGH).alias("critical_alerts"),
            sum_or_zero("consumo_total").alias("consumo_total"),
            sum_excess_volume().alias("m3_exceso"),
            (sum_excess_volume() * tariff).alias("dinero_exceso"),
        )

    def _source_files(self) -> tuple:
        """Return a digest of source file paths, sizes and mtimes without reading file contents."""
        paths = [path for path in map(self.data.locate, SOURCE_TABLES) if path]
        if not paths:
            return ()
        reader = self.data.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        return tuple(reader.load(paths).selectExpr("count(*)", digest_expr).first())


def _fingerprint(inputs: object) -> LoadId:
    return LoadId(hashlib.sha256(repr(inputs).encode()).hexdigest()[:24])
