"""Stored norms after models are added, replaced and dropped, against a fresh run."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeys.plans.norms import norms_update
from storeys.plans.volumes import floor_norms
from storeys.sources.tables import Tables

from building import write_building


class Changed(Tables):
    """The building's tables with some calculations missing or with other values."""

    def __init__(self, spark, path, without=(), doubled=False):
        super().__init__(spark, path)
        self.without, self.doubled = without, doubled

    def _read(self, name):
        table = super()._read(name)
        if name == "calcs":
            return table.where(~F.col("calc_id").isin(*self.without))
        if name == "param_values" and self.doubled:
            return table.where("calc_id <> 'calc-vol-A'").unionByName(
                table.where("calc_id = 'calc-vol-B'").withColumn("model_version_element_id", F.lit("another")))
        return table


def stored(df):
    return sorted(((*r[:4], r["norm"], r["floors"]) for r in df.collect() if r["norm"] is not None), key=str)


def before(df):
    return sorted(((*r[:4], r["old_norm"], r["old_floors"]) for r in df.collect() if r["old_norm"] is not None), key=str)


def fresh(spark, tables):
    return sorted((tuple(r) for r in floor_norms(spark, tables).collect()), key=str)


def test_updated_norms_equal_a_fresh_run(spark, tmp_path):
    path, store = write_building(spark), str(tmp_path / "norms")
    only_a = Changed(spark, path, without=["calc-vol-B"])
    first = norms_update(spark, only_a, store)
    assert stored(first) == fresh(spark, only_a) and before(first) == []
    # A model is added, then nothing changes, then the first one drops out.
    both = norms_update(spark, path, store)
    assert before(both) == stored(first) and stored(both) == fresh(spark, path) != stored(first)
    again = norms_update(spark, path, store)
    assert before(again) == stored(again) == stored(both)
    only_b = Changed(spark, path, without=["calc-vol-A"])
    assert stored(norms_update(spark, only_b, store)) == fresh(spark, only_b)


def test_sums_of_known_calculations_are_not_read_again(spark, tmp_path):
    path, store = write_building(spark), str(tmp_path / "norms")
    first = norms_update(spark, path, store)
    # The values of known calculations are gone or changed, which an update does not notice.
    assert stored(norms_update(spark, Changed(spark, path, doubled=True), store)) == stored(first)


def test_each_set_of_tables_has_its_own_store(spark):
    one, other = write_building(spark), write_building(spark)
    assert stored(norms_update(spark, one)) == before(norms_update(spark, one))
    assert before(norms_update(spark, other)) == []
