"""Narrowing any job to chosen buildings, design stages and a premises model version."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.operators import catalog as C
from storeys.sources import Tables


class ChosenTables(Tables):
    """The tables of ``source``, with the models and sales rows of the chosen scopes only.

    Jobs take it in place of a path.  ``buildings`` are ids and ``stages``
    stage titles; None stands for all.  ``version`` is the version index of the
    premises models to report, None for the newest.  Values are joined to the
    chosen models' calculations, so those of other buildings never reach a
    pivot.  Names and locations stay whole: they only describe what was chosen.
    """

    def __init__(self, source: Tables, buildings: Sequence[str] | None = None,
                 stages: Sequence[str] | None = None, version: int | None = None):
        super().__init__(source.spark, source.path)
        self.source = source
        self.buildings = None if buildings is None else sorted(set(buildings))
        self.titles = None if stages is None else sorted({s.strip() for s in stages})
        self.premise_version = source.premise_version if version is None else version

    @property
    def identity(self) -> str:
        chosen = (self.buildings, self.titles, self.premise_version)
        return self.source.identity + (f" {chosen}" if any(c is not None for c in chosen) else "")

    @cached_property
    def scopes(self) -> DataFrame:
        """(model_stage_id, construction_object_id) of the chosen buildings and stages."""
        scopes = C.stage_scopes(self.source.model_stages, self.source.stages)
        if self.buildings is not None:
            scopes = scopes.where(F.col("construction_object_id").isin(self.buildings))
        if self.titles is not None:
            scopes = scopes.where(F.col("stage").isin(self.titles))
        return scopes.select("model_stage_id", "construction_object_id")

    def _read(self, name: str) -> DataFrame:
        table = getattr(self.source, name)
        key = {"models": "model_stage_id", "model_stages": "model_stage_id",
               "crm_lots": "construction_object_id"}.get(name)
        if key is None or (self.buildings is None and self.titles is None):
            return table
        return table.join(self.scopes.select(key), key, "left_semi").select(*table.columns)
