"""The same tables read from a relational database over JDBC.

Every job accepts a :class:`JdbcTables` where it takes a path.  Reads keep
the declared column types, filters and column selections are pushed to the
database, and a large table is read by several tasks when it is given a list
of predicates that split it (for instance one range of a numeric key, or one
hash bucket of the calculation id, per predicate).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeys.sources.tables import Tables, schema


class JdbcTables(Tables):
    """Tables of one database.

    ``names`` maps a table name to the database's (default: the same name);
    ``splits`` maps a table name to predicates, one read task each.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str],
                 names: Mapping[str, str] | None = None,
                 splits: Mapping[str, Sequence[str]] | None = None):
        super().__init__(spark, url)
        self.url = url
        self.properties = dict(properties)
        self.names = dict(names or {})
        self.splits = dict(splits or {})

    def _read(self, name: str) -> DataFrame:
        table = self.names.get(name, name)
        predicates = self.splits.get(name)
        if predicates:
            df = self.spark.read.jdbc(self.url, table, predicates=list(predicates), properties=self.properties)
        else:
            df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        declared = schema(name)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
