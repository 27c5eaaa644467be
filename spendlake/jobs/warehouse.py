"""Load requests into a star schema for a data warehouse or reporting tool."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendlake import schema
from spendlake.functions.measures import total
from spendlake.session import run_concurrently
from spendlake.sources.day_table import DayTable
from spendlake.sources.files import Folder
from spendlake.sources.journal import Journal
from spendlake.sources.scratch import staged
from spendlake.sources.versioned_table import VersionedTable

# Maps each dimension to the request column that holds its natural key.
DIMENSIONS = {
    "user": "user_name",
    "model": "model",
    "source": "source_app",
    "session": "session_id",
}

FACT_SCHEMA = StructType(
    [StructField(f"{name}_key", LongType()) for name in DIMENSIONS]
    + [field for field in schema.REQUESTS if field.name not in DIMENSIONS.values()]
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a request matches zero or multiple dimension members; no facts are loaded."""


class Warehouse:
    """A fact table partitioned by `log_date` and four dimension tables, all append-only."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.facts = DayTable(spark, (folder / "facts").path, FACT_SCHEMA)
        self.dimensions = {
            name: VersionedTable(spark, (folder / name).path) for name in DIMENSIONS
        }
        self._journal = Journal(folder / "_journal")

    def applied_loads(self) -> list[int]:
        """Return the IDs of completed loads in the order they were applied."""
        return self._journal.read().get("applied", [])

    def load(self, load_id: int, requests: DataFrame) -> bool:
        """Append requests under `load_id`, or return False if that load was already applied.

        Existing facts are not read and surrogate keys never change. A failed load is safe to retry.
        """
        if load_id in self.applied_loads():
            return False
        dim_tasks = [
            partial(self._add_members, name, load_id, requests) for name in DIMENSIONS
        ]
        run_concurrently(requests.sparkSession, dim_tasks)

        keyed_df = requests
        for name, column in DIMENSIONS.items():
            dim_df = self.dimensions[name].read().select("member_name", "member_key")
            keyed_df = keyed_df.join(
                dim_df.toDF(column, f"{name}_key"), column, "left"
            ).drop(column)
        with staged(keyed_df) as facts_df:
            is_unmatched = F.exists(
                F.array(*(f"{name}_key" for name in DIMENSIONS)), F.isnull
            )
            num_rows, num_unmatched = facts_df.agg(
                F.count("*"), F.count_if(is_unmatched)
            ).first()
            if num_unmatched or num_rows != requests.count():
                raise ReferentialIntegrityError(
                    f"load {load_id} does not find one member for each key"
                )
            self.facts.append_batch(facts_df, f"load {load_id}", 0)
        self._journal.update({"applied": [*self.applied_loads(), load_id]})
        return True

    def member_totals(self) -> DataFrame:
        """Return request, token and cost totals for every member of every dimension."""
        key_columns = [F.col(f"{name}_key").alias(name) for name in DIMENSIONS]
        totals_df = (
            self.facts.read()
            .unpivot(
                ["total_tokens", "cost_usd"],
                key_columns,
                "dimension_name",
                "member_key",
            )
            .groupBy("dimension_name", "member_key")
            .agg(
                F.count("*").alias("requests"),
                total("total_tokens").alias("total_tokens"),
                total("cost_usd").alias("cost_usd"),
            )
        )
        dim_dfs = [
            table.read().select(F.lit(name).alias("dimension_name"), "*")
            for name, table in self.dimensions.items()
        ]
        members_df = reduce(DataFrame.union, dim_dfs)
        joined_df = members_df.join(
            totals_df, ["dimension_name", "member_key"], "left"
        ).fillna(0)
        return joined_df.select(
            *members_df.columns, "requests", "total_tokens", "cost_usd"
        )

    def _add_members(self, name: str, load_id: int, requests: DataFrame) -> None:
        table = self.dimensions[name]
        table.create_if_missing(schema.MEMBERS)
        existing_df = table.read()
        max_key = existing_df.agg(F.coalesce(F.max("member_key"), F.lit(0))).scalar()
        # Keys are generated per task, so they have gaps. They are nondeterministic until written.
        surrogate_key = (max_key + 1 + F.monotonically_increasing_id()).alias(
            "member_key"
        )
        names_df = (
            requests.select(F.col(DIMENSIONS[name]).alias("member_name"))
            .dropna()
            .distinct()
        )
        new_members_df = names_df.join(existing_df, "member_name", "left_anti")
        first_load = F.lit(load_id).cast("bigint").alias("first_load")
        table.append(new_members_df.select("member_name", surrogate_key, first_load))
