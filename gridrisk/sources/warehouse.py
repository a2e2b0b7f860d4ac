"""Manage the warehouse's landing tables, staging views and models in the Spark catalog.

Every table is an external Parquet table. Replacing one writes a new version to a separate directory
and then updates the table location, so readers never see a partial write and a table can be rebuilt
from itself. This module never deletes data files; ``superseded_folders`` lists the directories that
a retention policy may remove.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from gridrisk import schemas
from gridrisk.session import create_literal_df, run_concurrently
from gridrisk.sources.batches import BatchStore
from gridrisk.sources.files import FileStore
from gridrisk.sources.history import HistoryTable

HISTORY_TABLE = "fact_station_status"
LANDING_SCHEMA = "public"
MODEL_SCHEMAS = ("staging", "gold")


class Relation(NamedTuple):
    """A table or view definition. A view selects from table ``over``, filtered by ``where``."""

    schema: str
    columns: StructType
    over: str | None = None
    where: str = "true"


RELATIONS = {
    "ev_stations": Relation("public", schemas.STATIONS),
    "weather": Relation("public", schemas.WEATHER),
    "stg_ev": Relation(
        "staging", schemas.STAGED_STATIONS, "ev_stations", schemas.VALID_STATION_FILTER
    ),
    "stg_weather": Relation("staging", schemas.WEATHER, "weather"),
    "dim_station": Relation("gold", schemas.DIM_STATION),
    "dim_weather": Relation("gold", schemas.DIM_WEATHER),
    "fct_risk": Relation("gold", schemas.RISK),
    HISTORY_TABLE: Relation("gold", schemas.HISTORY),
}

# An attached table version contains only this file, which stores the path to its data.
_POINTER_FILE = "_LOCATION"
_INVENTORY_SCHEMA = """
    schema_name string, table_name string, kind string, column_count int, row_count bigint
"""


class Warehouse:
    """The relations stored under ``root``, in catalog schemas whose names start with ``prefix``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._files = FileStore(spark)
        self.spark, self.root, self.prefix = spark, self._files.absolute(root), prefix
        self._generation = self._files.last_number(f"{root}/generation-")

    @property
    def home(self) -> str:
        """The current generation's directory, containing all data written since the last reset."""
        return f"{self.root}/generation-{self._generation}"

    def open(self) -> "Warehouse":
        """Create the schemas and landing tables, and sync the catalog with storage."""
        for schema in (LANDING_SCHEMA, *MODEL_SCHEMAS):
            self._create_schema(schema)
        table_names = [
            name for name, relation in RELATIONS.items() if not relation.over
        ]
        run_concurrently(
            self.spark, [partial(self._register, name) for name in table_names]
        )
        for name in RELATIONS.keys() - table_names:
            if not self.exists(name):
                self.create_view(name)
        return self

    def full_name(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a relation."""
        return f"`{self.prefix}{RELATIONS[name].schema}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Return whether a relation exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.full_name(name))

    def history(self) -> HistoryTable:
        """Return the status history table."""
        return HistoryTable(self.spark, self._folder(HISTORY_TABLE))

    def replace(self, name: str, df: DataFrame) -> None:
        """Validate ``df`` against a table's declared schema and replace the table's contents."""
        self._versions(name).write(
            schemas.conform_to_schema(df, RELATIONS[name].columns)
        )
        self._register(name)

    def attach(self, name: str, path: str) -> None:
        """Point a table at an existing Parquet dataset without copying or modifying the data."""
        schemas.conform_to_schema(
            self.spark.read.parquet(path), RELATIONS[name].columns
        )
        versions = self._versions(name)
        version_dir = versions.path(versions.next_number())
        self._files.write_text(
            f"{version_dir}/{_POINTER_FILE}", self._files.absolute(path)
        )
        self._files.mark_complete(version_dir)
        self._register(name)

    def append_history(self, scored_df: DataFrame) -> None:
        """Append the rows of runs that are not yet in the status history."""
        self._register_history(first_batch=self.history().append_newer(scored_df))

    def create_view(self, name: str) -> None:
        """Create or replace a staging view that reflects its landing table's current contents."""
        view = RELATIONS[name]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} AS "
            f"SELECT {', '.join(view.columns.names)} FROM {self.full_name(view.over)} "
            f"WHERE {view.where}"
        )

    def inventory(self) -> DataFrame:
        """Verify that every relation exists, and return its kind, column count and row count."""
        if missing := [name for name in RELATIONS if not self.exists(name)]:
            raise LookupError(f"The warehouse lacks: {', '.join(missing)}")
        tables = {
            name: self.table(name).drop("batch", "scored_date") for name in RELATIONS
        }
        count_dfs = (df.select(lit(name), count("*")) for name, df in tables.items())
        row_counts = dict(reduce(DataFrame.union, count_dfs).collect())
        rows = [
            (
                RELATIONS[name].schema,
                name,
                self._kind(name),
                len(df.columns),
                row_counts[name],
            )
            for name, df in tables.items()
        ]
        return create_literal_df(self.spark, rows, _INVENTORY_SCHEMA)

    def unregister(self) -> None:
        """Drop the landing tables and model schemas from the catalog, keeping their data files."""
        for schema in filter(self._owns, MODEL_SCHEMAS):
            self.spark.sql(f"DROP SCHEMA `{self.prefix}{schema}` CASCADE")
        if self._owns(LANDING_SCHEMA):
            for name, relation in RELATIONS.items():
                if relation.schema == LANDING_SCHEMA:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")
            landing_schema = f"`{self.prefix}{LANDING_SCHEMA}`"
            if (
                self.spark.sql(f"SHOW TABLES IN {landing_schema}")
                .filter("NOT isTemporary")
                .isEmpty()
            ):
                self.spark.sql(f"DROP SCHEMA {landing_schema}")

    def reset(self) -> None:
        """Start a new generation with empty landing tables, no models and no history."""
        self.unregister()
        self._generation += 1
        self._files.make_folder(self.home)
        self.open()

    def superseded_folders(self) -> list[str]:
        """List the directories of old generations and table versions that are no longer in use."""
        paths = [
            f"{self.root}/generation-{generation}"
            for generation in range(self._generation)
        ]
        for name in sorted(RELATIONS.keys() - {HISTORY_TABLE}):
            versions = self._versions(name)
            paths += map(versions.path, versions.numbers()[:-1])
        return [path for path in paths if self._files.exists(path)]

    def _folder(self, name: str) -> str:
        return f"{self.home}/{RELATIONS[name].schema}/{name}"

    def _versions(self, name: str) -> BatchStore:
        return BatchStore(self.spark, self._folder(name), RELATIONS[name].columns)

    def _kind(self, name: str) -> str:
        is_view = self.spark.catalog.getTable(self.full_name(name)).tableType == "VIEW"
        return "view" if is_view else "table"

    def _owner_note(self) -> str:
        return f"gridrisk warehouse at {self.root}"

    def _owns(self, schema: str) -> bool:
        catalog = self.spark.catalog
        name = f"{self.prefix}{schema}"
        return (
            catalog.databaseExists(name)
            and catalog.getDatabase(name).description == self._owner_note()
        )

    def _create_schema(self, schema: str) -> None:
        # Spark deletes a schema's location when it is dropped, so table data is stored elsewhere.
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.prefix}{schema}` "
            f"COMMENT {_quote_sql_string(self._owner_note())} "
            f"LOCATION {_quote_sql_string(f'{self.root}/catalog/{schema}')}"
        )
        if not self._owns(schema):
            raise ValueError(
                f"Schema {self.prefix}{schema} is taken; choose another prefix."
            )

    def _register(self, name: str) -> None:
        if name == HISTORY_TABLE:
            self._register_history()
            return
        versions = self._versions(name)
        if version_ids := versions.numbers():
            version_dir = versions.path(version_ids[-1])
            location = (
                self._files.read_text(f"{version_dir}/{_POINTER_FILE}") or version_dir
            )
        elif RELATIONS[name].schema == LANDING_SCHEMA:
            location = f"{self._folder(name)}/empty"
            self._files.make_folder(location)
        else:
            return
        if self.exists(name):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} SET LOCATION {_quote_sql_string(location)}"
            )
        else:
            self.spark.sql(
                f"CREATE TABLE {self.full_name(name)} ({RELATIONS[name].columns.toDDL()}) "
                f"USING parquet LOCATION {_quote_sql_string(location)}"
            )

    def _register_history(self, first_batch: int = 0) -> None:
        history = self.history()
        table_name = self.full_name(HISTORY_TABLE)
        if not self._files.exists(history.root):
            return
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schemas.HISTORY.toDDL()}) USING parquet "
            f"PARTITIONED BY (batch bigint, scored_date date) LOCATION {_quote_sql_string(history.root)}"
        )
        partition_specs = " ".join(
            f"PARTITION (batch = {batch_id}, scored_date = '{scored_date}')"
            for batch_id, scored_date in history.partitions()
            if batch_id >= first_batch
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )


def _quote_sql_string(text: str) -> str:
    """Quote text as a SQL string literal, for statements that cannot be parameterized."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
