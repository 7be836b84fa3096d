"""Numbered iterates of a loop, each materialised in the shared checkpoint folder.

Every iterate is materialised by one job that also returns, through ``observe``, the scalars the
next step needs (dangling mass, totals, changes). The job ends in a reliable ``checkpoint()``:
the rows go to the folder named by ``spark.checkpoint.dir`` and the iterate becomes a leaf of
the next step's plan. So every step's plan has the same size however many steps ran before, and
a lost executor costs at most the current step.

A ``durable`` store instead writes each iterate as a parquet table ``folder/step=<k>``; a
stopped run finds the committed steps there and resumes after the last one.
"""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkrank import storage

_STEP_DIR = re.compile(r"^step=(\d+)$")


class StepStore:
    """Iterates of one run, by step number."""

    def __init__(self, spark: SparkSession, folder: str, *, durable: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.durable = durable
        self._frames: dict[int, DataFrame] = {}

    def path(self, step: int) -> str:
        return f"{self.folder}/step={step:05d}"

    def save(
        self,
        df: DataFrame,
        step: int,
        metrics: dict[str, Column] | None = None,
        columns: list[str] | None = None,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialise iterate ``step``; returns it and the ``metrics`` observed over ``df``.

        Only ``columns`` (all when omitted) are kept.
        """
        obs = None
        if metrics:
            obs = Observation(f"step-{step}-{uuid.uuid4().hex}")
            df = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
        if columns:
            df = df.select(*columns)
        if self.durable:
            df.write.mode("overwrite").parquet(self.path(step))
            frame = self.read(step)
        else:
            frame = df.checkpoint(eager=True)
        self._frames[step] = frame
        return frame, (dict(obs.get) if obs is not None else {})

    def read(self, step: int) -> DataFrame:
        """A stored iterate; a durable store can read steps of an earlier run."""
        if step in self._frames:
            return self._frames[step]
        return self.spark.read.parquet(self.path(step))

    def completed_steps(self) -> list[int]:
        """Steps of a durable store whose write committed, in ascending order."""
        steps = []
        for name in storage.list_children(self.spark, self.folder):
            m = _STEP_DIR.match(name)
            if m and storage.is_complete_table(self.spark, f"{self.folder}/{name}"):
                steps.append(int(m.group(1)))
        return sorted(steps)

    def discard(self, step: int) -> None:
        """Forget an iterate that no later step needs; tables of a durable store stay."""
        self._frames.pop(step, None)
