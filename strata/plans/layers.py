"""The warehouse's layers over one folder of stored tables.

``Layers`` builds silver, the customer history and gold from the landing
logs and the quarantine of a warehouse folder. Each layer is built once per
``Layers`` object. With a ``stage_dir`` the silver tables and the history are
written there as Parquet and read back: that cuts the lineage (a lost
executor recomputes from the stored table, not from the raw logs) and lets the
gold joins count hot keys with a cheap column scan of stored tables.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from strata.operators import dimensional as G
from strata.operators.history import snapshot_history
from strata.operators.merge import candidates, silver
from strata.sources.tables import (read_bronze, read_pipeline_runs, read_quarantine, read_source)
from strata.spec import CUSTOMERS, ENTITIES


class Layers:
    def __init__(self, spark: SparkSession, folder: str, stage_dir: str | None = None,
                 rows_per_split: int | None = G.DEFAULT_ROWS_PER_SPLIT):
        self.spark = spark
        self.folder = folder
        self.stage_dir = stage_dir
        self.rows_per_split = rows_per_split
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def _once(self, name: str, build, stage: bool = False) -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                df = build()
                if stage and self.stage_dir:
                    path = os.path.join(self.stage_dir, name)
                    df.write.mode("overwrite").parquet(path)
                    df = self.spark.read.schema(df.schema).parquet(path)
                self._built[name] = df
            return self._built[name]

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written under ``stage_dir``, if there is one, and read back."""
        return self._once(name, lambda: df, stage=True)

    def prepare(self, *silver_names: str, history: bool = False) -> "Layers":
        """Build the named silver tables (and the history) concurrently.

        Each is an independent Spark job; submitting them from several
        threads lets the scheduler run their stages side by side instead of
        leaving cores idle between small jobs.
        """
        tasks = [lambda n=n: self.silver(n) for n in silver_names]
        if history:
            tasks.append(self.history)
        if len(tasks) > 1:
            with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
                for f in [pool.submit(t) for t in tasks]:
                    f.result()
        elif tasks:
            tasks[0]()
        return self

    # Stored inputs.
    def bronze(self, name: str) -> DataFrame:
        return self._once(f"bronze_{name}", lambda: read_bronze(self.spark, self.folder, name))

    def source(self, name: str) -> DataFrame:
        return self._once(f"src_{name}", lambda: read_source(self.spark, self.folder, name))

    def quarantine(self) -> DataFrame:
        return self._once("quarantine", lambda: read_quarantine(self.spark, self.folder))

    def pipeline_runs(self) -> DataFrame:
        return self._once("pipeline_runs", lambda: read_pipeline_runs(self.spark, self.folder))

    # Silver and history.
    def candidates(self, name: str) -> DataFrame:
        return candidates(self.bronze(name), self.quarantine(), ENTITIES[name])

    def silver(self, name: str) -> DataFrame:
        return self._once(f"silver_{name}",
                          lambda: silver(self.bronze(name), self.quarantine(), ENTITIES[name]), stage=True)

    def history(self) -> DataFrame:
        return self._once("customer_history",
                          lambda: snapshot_history(self.candidates(CUSTOMERS.name), CUSTOMERS.key), stage=True)

    # Gold.
    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: G.dim_date(self.spark))

    def dim_customer(self) -> DataFrame:
        return self._once("dim_customer", lambda: G.dim_customer(self.history()), stage=True)

    def dim_product(self) -> DataFrame:
        return self._once("dim_product", lambda: G.dim_product(self.silver("products")), stage=True)

    def fct_orders(self) -> DataFrame:
        self.prepare("orders", "shipments", history=True)
        return self._once("fct_orders", lambda: G.fct_orders(
            self.silver("orders"), self.silver("shipments"), self.history(), rows_per_split=self.rows_per_split),
            stage=True)

    def fct_order_items(self) -> DataFrame:
        self.prepare("order_items", "orders", "products", history=True)
        return self._once("fct_order_items", lambda: G.fct_order_items(
            self.silver("order_items"), self.silver("orders"), self.silver("products"), self.history(),
            rows_per_split=self.rows_per_split), stage=True)

    def prepare_all(self) -> "Layers":
        """Build every silver table, the history, then the dimensions and facts, concurrently per level."""
        self.prepare("customers", "products", "orders", "order_items", "shipments", history=True)
        with ThreadPoolExecutor(max_workers=4) as pool:
            for f in [pool.submit(t) for t in (self.dim_customer, self.dim_product, self.fct_orders,
                                                self.fct_order_items)]:
                f.result()
        return self
