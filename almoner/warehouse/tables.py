"""Access to a stored warehouse's tables, run log and calendar."""

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.operators.lookup import lookup
from almoner.operators.merge import UNKNOWN_KEY, Table
from almoner.ops.run_log import RunLog
from almoner.sources.scratch import new_scratch_path
from almoner.sources.store import Snapshot, TableStore
from almoner.sources.tables import create_single_row_df, conform_to_schema
from almoner.warehouse.calendar import Calendar
from almoner.warehouse.model import DIM_DATE, DIMENSIONS, FACTS


class Warehouse:
    """The warehouse stored in ``folder``. Opening it performs no writes."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = Calendar()
    ):
        self.spark = spark
        self.calendar = calendar
        self.store = TableStore(spark, folder)
        self.log = RunLog(spark, f"{self.store.folder}/etl_run_log")
        self._pinned: dict[str, Snapshot] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        warehouse.create_tables()
        return warehouse

    def create_tables(self) -> None:
        """Create the dimension and fact tables that do not exist yet."""
        self.store.create(
            {table.name: table.columns for table in (DIM_DATE, *DIMENSIONS, *FACTS)}
        )

    def pinned(self, *snapshots: Snapshot) -> "Warehouse":
        """Return a copy that reads the given table snapshots, published or not, instead of the current ones."""
        pinned_warehouse = copy(self)
        pinned_warehouse._pinned = self._pinned | {
            snapshot.table: snapshot for snapshot in snapshots
        }
        return pinned_warehouse

    def read(self, table: Table) -> DataFrame:
        """Read a table's pinned or current snapshot. A dimension not yet loaded contains only its Unknown member."""
        snapshot = self._pinned.get(table.name) or self.store.snapshot(table.name)
        if table.unknown and not snapshot.paths:
            return conform_to_schema(
                create_single_row_df(self.spark, **table.unknown), snapshot.columns
            )
        return self.store.scan(snapshot)

    def members(self, table: Table) -> DataFrame:
        """Read a table, excluding its Unknown member if it has one."""
        df = self.read(table)
        return (
            df.where(col(table.key or table.grain[0]) != UNKNOWN_KEY)
            if table.unknown
            else df
        )

    def with_key(
        self, df: DataFrame, dimension: Table, profile: DataFrame | None = None
    ) -> DataFrame:
        """Add the dimension's surrogate key to ``df`` by business key, using -1 for unmatched rows. See ``lookup``."""
        (business_key,) = dimension.grain
        key_mapping = self.read(dimension).select(business_key, dimension.key)
        return lookup(df, key_mapping, business_key, profile).fillna(
            {dimension.key: UNKNOWN_KEY}
        )
