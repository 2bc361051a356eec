"""storeys: portfolio-wide building-model reporting on Spark.

The package turns the entity-attribute-value (EAV) parameter rows of
building information models into typed tables of room parts and structural
elements, and computes area, lot, indicator, bill-of-quantities, floor-norm,
data-quality and sales-reconciliation reports for every building and design
stage in one Spark job.

Layout:

* ``sources``   -- reading the model catalog and sales tables, CSV stacking,
  snapshots and report sinks.
* ``functions`` -- reusable column expressions (number parsing, floor labels,
  rule tables, exact sums).
* ``operators`` -- DataFrame -> DataFrame building blocks: catalog
  resolution, EAV pivots, premises reports, volume reports, quality logs.
* ``plans``     -- named jobs taking ``(spark, path)`` that read the tables
  under ``path`` and compose operators; bundles that write several reports.
* ``streaming`` -- incremental refresh of the reports as new calculations
  arrive.
"""

__version__ = "0.1.0"
