"""Loading the fact table in numbered batches, so that an interrupted load can be resumed."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, zeroifnull

from cardlens.functions.exact import money_sum
from cardlens.functions.row_rules import fact_rules, passes_rules
from cardlens.operators.numbering import get_max_id, with_sequential_ids
from cardlens.plans.refresh import UnpublishedStar
from cardlens.plans.resuming import plan_once
from cardlens.quality.staging import rejected_rows
from cardlens.schema import FACT_TABLE, MONEY
from cardlens.sources import scratch
from cardlens.sources.warehouse import Warehouse
from cardlens.star.facts import fact_columns, with_dimension_ids
from cardlens.star.model import Star

BATCH_ROWS = 50_000
ROWS_PER_JOB = 500_000_000

log = logging.getLogger(__name__)


class BatchLoad:
    """Resumable initial load of a warehouse, in batches of staging rows ordered by transaction number.

    All state needed to resume is persisted: ``fact_load_plan`` assigns every staging row to a batch, and the
    fact table records the last committed batch. Later batches are invisible to readers. Each batch is one
    partition of the fact table, which a retry overwrites. Many batches share one Spark job, so small batches
    do not serialise the load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        batch_rows: int = BATCH_ROWS,
        rows_per_job: int = ROWS_PER_JOB,
    ):
        self.warehouse = warehouse
        self.batch_rows = batch_rows
        self.batches_per_job = math.ceil(rows_per_job / batch_rows)
        self._plan = warehouse.table("fact_load_plan")
        self._facts = warehouse.table(FACT_TABLE)

    def run(self, staging_df: DataFrame) -> None:
        """Start or resume the load. This is a no-op once the load is complete."""
        num_batches = self.prepare(staging_df)
        for first_batch in range(
            self.complete_batches() + 1, num_batches + 1, self.batches_per_job
        ):
            last_batch = min(first_batch + self.batches_per_job - 1, num_batches)
            self.write_batches(first_batch, last_batch)
            self.mark_complete(last_batch)
            log.info(
                "Loaded batches %d to %d of %d", first_batch, last_batch, num_batches
            )

    @scratch.scope()
    def prepare(self, staging_df: DataFrame) -> int:
        """Write the dimensions and then the load plan, unless a plan exists. Return the number of batches.

        Fails if the staging rows differ from those the plan was built from.
        """
        has_started = (
            self._facts.exists() and self._facts.version().visible_through is not None
        )
        if (
            not has_started
            and self._facts.exists()
            and not self._facts.read().isEmpty()
        ):
            raise ValueError(
                f"{self._facts.name} has rows already; a batch load needs an empty warehouse"
            )
        plan_df = plan_once(self._plan, staging_df, self._planned_rows).rows
        if not has_started:
            self._facts.replace(
                plan_df.drop("gives_fact").limit(0), partition_by=["batch_no"]
            )
            self._facts.show_through(0)
        return get_max_id(plan_df, "batch_no")

    def write_batches(self, first_batch: int, last_batch: int) -> None:
        """Write the facts for an inclusive range of batches, overwriting any output from an earlier attempt."""
        facts_df = self._plan.read().filter(
            col("batch_no").between(first_batch, last_batch) & col("gives_fact")
        )
        self._facts.replace_partitions(facts_df.drop("gives_fact"), ["batch_no"])

    def mark_complete(self, last_batch: int) -> None:
        """Atomically commit all batches up to and including ``last_batch``."""
        self._facts.show_through(last_batch)

    def complete_batches(self) -> int:
        """Return the number of consecutive committed batches, starting from the first."""
        return self._facts.version().visible_through

    def star(self) -> Star:
        """Return the stored star schema, which exposes facts from committed batches only."""
        return Star.stored_in(self.warehouse)

    def report(self) -> DataFrame:
        """Return each batch's planned row count and transaction number range, and its loaded fact count and revenue."""
        planned_df = (
            self._plan.read()
            .groupBy("batch_no")
            .agg(
                count("*").alias("staging_rows"),
                F.min("trans_num").alias("first_trans_num"),
                F.max("trans_num").alias("last_trans_num"),
            )
        )
        loaded_df = (
            self.star()
            .facts.groupBy("batch_no")
            .agg(count("*").alias("fact_rows"), money_sum("amount").alias("revenue"))
        )
        return planned_df.join(loaded_df, "batch_no", "left").withColumns(
            {
                "fact_rows": zeroifnull("fact_rows"),
                "revenue": zeroifnull("revenue").cast(MONEY),
            }
        )

    def _planned_rows(self, staging_df: DataFrame) -> DataFrame:
        """Map every staging row to a candidate fact. Its id is its sort position, whichever run writes it."""
        draft_star = UnpublishedStar(self.warehouse)
        id_lookups = draft_star.add_dimensions(
            staging_df, rejected_rows(staging_df, fact_rules())
        )
        draft_star.publish()
        candidates_df = with_dimension_ids(staging_df, id_lookups).select(
            *fact_columns(), passes_rules(fact_rules()).alias("gives_fact")
        )
        numbered_df = with_sequential_ids(
            candidates_df, "transaction_id", ["trans_num", desc("gives_fact"), "amount"]
        )
        return numbered_df.withColumn(
            "batch_no", ceil(col("transaction_id") / self.batch_rows)
        )
