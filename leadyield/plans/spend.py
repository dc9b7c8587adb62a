"""The three acquisition cost lines and their monthly spend.

Both expense tables are normalized to *spend rows* with a common schema: ``month``, ``cost_line``,
``currency`` and ``amount``. Amounts are summed per month and cost line, regardless of currency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from leadyield.operators.rows import explode_variants, union_all
from leadyield.plans.staging import ADVERTISING, SALARIES, StagedTable
from leadyield.sources.warehouse import Warehouse, source_mart
from leadyield.terms import INBOUND, OUTBOUND

SPEND_TABLE = "monthly_spend"
# Column recording the spend table version in which a revision first took effect.
STORED_IN = "stored_in"


@dataclass(frozen=True)
class CostLine:
    """A monthly spend category, allocated to one channel's leads by ``weight`` or else evenly."""

    name: str
    channel: str
    weight: str | None

    @property
    def share(self) -> str:
        """Name of the column that holds a lead's allocated cost."""
        return f"{self.name}_cac"

    @property
    def carriers(self) -> Column:
        """Predicate matching the leads this cost is allocated to."""
        return col("sales_channel") == self.channel


ADVERTISING_LINE = CostLine("advertising", INBOUND, None)
INBOUND_SALARY = CostLine("inbound_salary", INBOUND, "activity_score")
OUTBOUND_SALARY = CostLine("outbound_salary", OUTBOUND, "activity_score")
COST_LINES = (ADVERTISING_LINE, INBOUND_SALARY, OUTBOUND_SALARY)

# Currency and amount columns for each cost line, keyed by staged expense table.
_EXPENSE_COLUMNS = {
    ADVERTISING: {ADVERTISING_LINE: ("currency", "advertising_amount")},
    SALARIES: {
        INBOUND_SALARY: ("inbound_currency", "inbound_amount"),
        OUTBOUND_SALARY: ("outbound_currency", "outbound_amount"),
    },
}
EXPENSE_TABLES = tuple(_EXPENSE_COLUMNS)


def cost_line_channel() -> Column:
    """Map a spend row's ``cost_line`` to the channel it is allocated to."""
    return coalesce(*(when(col("cost_line") == c.name, c.channel) for c in COST_LINES))


def spend_rows(expenses: Mapping[StagedTable, DataFrame]) -> DataFrame:
    """Unpivot staged expense tables into spend rows."""

    def unpivot_costs(table: StagedTable) -> Column:
        return explode_variants(
            {
                "cost_line": lit(line.name),
                "currency": col(currency),
                "amount": col(amount),
            }
            for line, (currency, amount) in _EXPENSE_COLUMNS[table].items()
        )

    return union_all(
        df.select("month", unpivot_costs(table)) for table, df in expenses.items()
    )


def load_spend(
    spark: SparkSession, source: str, expenses: Sequence[StagedTable] = EXPENSE_TABLES
) -> DataFrame:
    """Load spend rows from a source's expense tables, including revisions if it is a mart."""
    mart = source_mart(spark, source)
    if mart and _is_revised(mart):
        line_names = [
            line.name for table in expenses for line in _EXPENSE_COLUMNS[table]
        ]
        return mart.read(SPEND_TABLE).where(col("cost_line").isin(line_names))
    return spend_rows({table: table.load(spark, source) for table in expenses})


def current_spend(warehouse: Warehouse, source: str) -> DataFrame:
    """Return the warehouse's revised spend, falling back to its expense tables, then the source."""
    if _is_revised(warehouse):
        return warehouse.read(SPEND_TABLE)
    return spend_rows(
        {table: table.current(warehouse, source) for table in EXPENSE_TABLES}
    )


def store_spend(warehouse: Warehouse, spend: DataFrame) -> DataFrame:
    """Store revised spend. Restaging an expense table, as in a full refresh, invalidates it."""
    return warehouse.replace(SPEND_TABLE, spend, tag=_expense_versions(warehouse))


def revised_months(warehouse: Warehouse, since_version: int) -> list[date]:
    """Return the months whose spend was revised after the given spend table version."""
    if warehouse.number(SPEND_TABLE) <= since_version or not _is_revised(warehouse):
        return []
    revised = warehouse.read(SPEND_TABLE).where(col(STORED_IN) > since_version)
    return [row.month for row in revised.select("month").distinct().collect()]


def _is_revised(warehouse: Warehouse) -> bool:
    return warehouse.has_tag(SPEND_TABLE, _expense_versions(warehouse))


def _expense_versions(warehouse: Warehouse) -> str:
    versions = (warehouse.version(table.name) for table in EXPENSE_TABLES)
    return "expenses-" + "-".join(
        str(version.number if version else 0) for version in versions
    )
