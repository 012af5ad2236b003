"""Expose the models as plain DataFrames over a dataset, for reports that do not publish or persist tables."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import gold, silver
from tillhouse.operators.stages import materialize
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.dataset import Dataset


class ModelFrames:
    """One lazy DataFrame per model, so a report computes only the tables and columns it uses.

    Parsing order items is the most expensive step. Reports that read several models derived from them
    should set ``share_lines`` to materialize the parsed lines once.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: date | None = None,
        share_lines: bool = False,
    ) -> None:
        self._dataset = Dataset(spark, data_dir)
        self._as_of = as_of
        self._share_lines = share_lines

    def table(self, name: str) -> DataFrame:
        """Return an input table or model by name, mirroring the warehouse interface."""
        return (
            self._dataset.table(name) if name in INPUT_SCHEMAS else getattr(self, name)
        )

    @cached_property
    def stg_orders(self) -> DataFrame:
        return silver.stg_orders(self.table("raw_orders"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return silver.stg_products(self.table("raw_products"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return silver.stg_customers(self.table("raw_customers"))

    @cached_property
    def order_lines(self) -> DataFrame:
        lines = silver.order_lines(self.stg_orders)
        return materialize(lines) if self._share_lines else lines

    @cached_property
    def int_order_items(self) -> DataFrame:
        return silver.int_order_items(self.order_lines, self.stg_products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.stg_customers, self.stg_orders, self._as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.stg_products, self.order_lines)

    @cached_property
    def order_facts(self) -> DataFrame:
        return gold.order_facts(self.stg_orders, self.order_lines)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return gold.fct_orders(self.stg_orders, self.order_lines, self.stg_customers)

    @cached_property
    def mart_revenue_by_category(self) -> DataFrame:
        return gold.mart_revenue_by_category(self.int_order_items)
