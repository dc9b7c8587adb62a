"""The three bridge tables, each exploding a list column into one row per lead and item."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leadyield.functions.lists import distinct_items, tagged_items
from leadyield.operators.lists import add_surrogate_key, explode_list, natural_key
from leadyield.plans.staging import LEADS
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse


@dataclass(frozen=True)
class BridgeTable:
    """A bridge table that explodes the staged ``list_column`` into the item column ``kind``."""

    name: str
    kind: str
    list_column: str

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"lead_{self.kind}_id"

    def items(self) -> Column:
        """Return the distinct items in a lead's list column, without joining to the bridge."""
        return distinct_items(col(self.list_column))

    def build(self, leads_df: DataFrame) -> DataFrame:
        """Build the bridge rows from staged leads.

        The surrogate key hashes the raw token, including brackets. It therefore depends on the
        item's position, and an item repeated in the middle of a list produces duplicate keys.
        """
        exploded_df = explode_list(leads_df, "lead_id", self.list_column, self.kind)
        keyed_df = add_surrogate_key(exploded_df, "lead_id", "piece", self.key)
        return keyed_df.select(self.key, "lead_id", self.kind)

    def unhashed_keys(self, leads_df: DataFrame) -> DataFrame:
        """Return the natural keys, which have the same duplicates as the hashes but are far shorter."""
        exploded_df = explode_list(leads_df, "lead_id", self.list_column, self.kind)
        return exploded_df.select(natural_key("lead_id", "piece").alias(self.key))

    def store(
        self, warehouse: Warehouse, leads_df: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Overwrite the bridge table with rows built from ``leads_df`` and return the stored table."""
        return self.store_rows(warehouse, self.build(leads_df), tag)

    def store_rows(
        self, warehouse: Warehouse, bridge_df: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Overwrite the bridge table, recording the current staged leads version as its watermark."""
        watermarks = {LEADS.name: warehouse.number(LEADS.name)}
        return warehouse.replace(
            self.name, bridge_df, key=self.key, tag=tag, marks=watermarks
        )

    def rebuild(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Rebuild the bridge table from the warehouse's current staged leads."""
        return self.store(warehouse, LEADS.current(warehouse, source))


CUISINES = BridgeTable("lead_cuisines_stg", "cuisine", "cuisine_types_json")
MARKETPLACES = BridgeTable(
    "lead_marketplaces_stg", "marketplace", "marketplaces_used_json"
)
ORDERING_TOOLS = BridgeTable(
    "lead_online_ordering_stg", "online_ordering", "online_ordering_used_json"
)
BRIDGES = (CUISINES, MARKETPLACES, ORDERING_TOOLS)


def lead_tags() -> Column:
    """Return the sorted, distinct items of a lead's three lists as tags like ``cuisine:Pizza``."""
    return tagged_items({bridge.kind: col(bridge.list_column) for bridge in BRIDGES})


def lead_cuisines(spark: SparkSession, source: str, target: Target = None) -> DataFrame:
    """Rebuild the bridge from leads to their cuisines, so that reports can filter by cuisine.

    Overwrites ``lead_cuisines_stg`` and returns one row per lead and list item.
    """
    return CUISINES.rebuild(open_warehouse(spark, target), source)


def lead_marketplaces(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the bridge from leads to the delivery marketplaces they use.

    Overwrites ``lead_marketplaces_stg`` and returns one row per lead and list item.
    """
    return MARKETPLACES.rebuild(open_warehouse(spark, target), source)


def lead_online_ordering(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the bridge from leads to the online ordering tools they use.

    Overwrites ``lead_online_ordering_stg`` and returns one row per lead and list item.
    """
    return ORDERING_TOOLS.rebuild(open_warehouse(spark, target), source)
