"""Reading the model catalog, parameter values, locations, spec and sales tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base path.
Reads are lazy: Catalyst prunes the columns a report needs and pushes its
filters into the Parquet scan, so a report touching three columns of
``param_values`` reads only those three.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables of the model catalog, values, locations, take-off spec and sales.
TABLE_NAMES = (
    "stages",
    "construction_objects",
    "model_stages",
    "models",
    "model_versions",
    "calcs",
    "params",
    "param_values",
    "object_sections",
    "object_floors",
    "takeoff_spec",
    "crm_lots",
)


# Declared schemas: reads bind columns by name and skip schema inference.
SCHEMAS = {
    "stages": "stage_id string, title string, codifier string, model_stage_order bigint",
    "construction_objects": "construction_object_id string, name string, code string, release_name string, "
                            "created_at timestamp, address string",
    "model_stages": "model_stage_id string, stage_id string, construction_object_id string",
    "models": "model_id string, model_stage_id string, company_id string, name string, model_type string, "
              "sw string, upload_type string, created_at timestamp, is_archived boolean, "
              "archived_at timestamp, is_deleted boolean",
    "model_versions": "model_version_id string, model_id string, version_index bigint, model_path string, "
                      "total_elements_count bigint, elements_count bigint, description string, "
                      "created_at timestamp, updated_at timestamp",
    "calcs": "calc_id string, model_version_id string, created_at timestamp, recognized boolean",
    "params": "param_id string, family string, title string",
    "param_values": "value_id string, calc_id string, model_version_element_id string, param_id string, "
                    "value string",
    "object_sections": "construction_object_section_id string, construction_object_id string, title string, "
                       "section_type_id string, section_type string, is_parking boolean",
    "object_floors": "construction_object_floor_id string, construction_object_section_id string, "
                     "title string, floor_type_id string, floor_type string, is_parking boolean",
    "takeoff_spec": "element_class string, measures string, group_keys string",
    "crm_lots": "crm_id bigint, construction_object_id string, code string, label string, kind string, "
                "section_no int, floor int, lot_index int, rooms int, total_area double, indoor_area double, "
                "balcony_area double, loggia_area double, terrace_area double, sales_type string, "
                "flat_type string, exported_at timestamp",
}


def schema(name: str) -> StructType:
    """The declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as ``<path>/<name>.parquet`` with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{path.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily read tables under one base path, one attribute per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Version index of the premises models to report; None for the newest.
        self.premise_version: int | None = None

    @property
    def identity(self) -> str:
        """A text that differs between sets of tables with different rows."""
        return self.path.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            df = self._read(name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    @cached_property
    def version_count(self) -> int:
        """Rows of ``model_versions``: an upper bound on chosen calculations.

        Each chosen calculation is the newest of one kept version, so their
        number never exceeds this count; Parquet answers it from metadata.
        """
        return self.model_versions.count()

    @cached_property
    def calc_count(self) -> int:
        """Rows of ``calcs``, for jobs that read every calculation."""
        return self.calcs.count()
