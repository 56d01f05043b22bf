"""End-to-end ingestion: plan, transform, merge into gold, and finally commit to the ledger.

All planned batches go through each step together, so the number of Spark jobs does not depend on the number of
batches. Every step is idempotent, and a batch is complete only once it is committed to the ledger. An interrupted
ingestion can therefore be resumed from any point by rerunning it under the same name.
"""

import math
import re
from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.feeds import TRANSFORMS, get_transform
from airtally.feeds.runs import FeedOutput
from airtally.feeds.transform import Transform
from airtally.functions.facts import exceeds_column_width
from airtally.intake.backfill import PLANNED_RUN_SCHEMA, build_ledger_entries, plan_runs
from airtally.intake.batches import (
    BATCH_KEY,
    validate_batches,
    filter_batches_by_input,
    find_invalid_files,
)
from airtally.jobs.publishing import publish, report_broken_quoting
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import split_by_range, rollup, union_all
from airtally.session import run_concurrently
from airtally.sources.landing_zone import FAULT_SCHEMA, Delivery, LandingZone
from airtally.specs import FeedSpecs
from airtally.storage import filesystem
from airtally.storage.lake import Lake
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import materialized, scratch_scope, materialize_to_parquet

# Approximate number of batches loaded and committed together as one wave. This limits both the work lost on failure
# and the size of the lookup tables joined to the raw rows.
BATCHES_PER_WAVE = 100_000

TOO_WIDE = "too_wide"


class Ingestion:
    """A named ingestion from a landing zone into a lake. All progress is persisted; none is kept in memory.

    With `check_widths`, a batch fails if any of its facts has a value that exceeds the width of its gold column.
    """

    def __init__(
        self,
        lake: Lake,
        zone: LandingZone,
        name: str,
        transforms: Mapping[str, Transform] = TRANSFORMS,
        check_widths: bool = False,
    ):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"An ingestion's name becomes a folder name, which {name!r} cannot be"
            )
        self.lake = lake
        self.zone = zone
        self.name = name
        self._check_widths = check_widths
        self._transforms = {
            spec.client_id: get_transform(spec, transforms) for spec in zone.specs
        }
        self._plan = ParquetTable(
            lake.spark, f"{lake.root}/plans/{name}", PLANNED_RUN_SCHEMA
        )
        self._failures = ParquetTable(
            lake.spark, f"{lake.root}/failures/{name}", FAULT_SCHEMA
        )

    def plan(
        self,
        object_keys: DataFrame | None = None,
        ledger_entries: DataFrame | None = None,
        match: str = "substring",
        lenient_headers: bool = False,
    ) -> Self:
        """List the landing zone, report batches that fail validation, and persist a plan of those that need to run.

        If `object_keys` is given, only batches with an input in its `object_key` column are considered. Batches are
        checked against `ledger_entries`, which defaults to the lake's ledger. An existing plan is left unchanged.
        """
        if not self._is_planned():
            with scratch_scope(self.lake.spark):
                batches = validate_batches(
                    self.zone.files(object_keys),
                    self.zone.specs,
                    match,
                    lenient_headers,
                )
                self.plan_batches(
                    materialize_to_parquet(self.zone.numbered(batches)),
                    ledger_entries,
                    object_keys,
                )
        return self

    def plan_batches(
        self,
        validated_batches: DataFrame,
        ledger_entries: DataFrame | None,
        object_keys: DataFrame | None = None,
    ) -> Self:
        """Like `plan`, but for batches that are already validated and numbered."""
        if not self._is_planned():
            ledger_entries = (
                self.lake.ledger.entries() if ledger_entries is None else ledger_entries
            )
            candidate_batches = (
                validated_batches
                if object_keys is None
                else filter_batches_by_input(validated_batches, object_keys)
            )
            run_concurrently(
                self.lake.spark,
                lambda: report_failed_batches(self.lake, validated_batches),
                lambda: self._plan.overwrite(
                    plan_runs(candidate_batches, ledger_entries, self.zone.specs)
                ),
            )
            filesystem.create_marker_file(
                self.lake.spark, f"{self._plan.path}/_PLANNED"
            )
        return self

    def planned(self) -> DataFrame:
        if not self._is_planned():
            raise ValueError(f"The lake holds no plan named {self.name!r}")
        return self._plan.read()

    def pending(self) -> DataFrame:
        """Return the planned runs that are not yet fully committed to the ledger."""
        planned_runs = self.planned()
        uncommitted_entries = self.lake.ledger.uncommitted(
            build_ledger_entries(planned_runs)
        )
        return null_safe_join(
            planned_runs, uncommitted_entries.select(*BATCH_KEY), BATCH_KEY, "left_semi"
        )

    def failures(self) -> DataFrame:
        """Return the errors of planned runs that were attempted and are still pending. The next plan retries them."""
        return null_safe_join(
            self._failures.read().distinct(),
            self.pending().select(*BATCH_KEY),
            BATCH_KEY,
            "left_semi",
        )

    def run(self, wave_batches: int = BATCHES_PER_WAVE) -> int:
        """Load and commit all pending runs, oldest first, and return the number that succeeded."""
        success_count = 0
        with materialized(self.pending()) as pending_runs:
            for wave in split_by_range(
                pending_runs, "batch_id", math.ceil(pending_runs.count() / wave_batches)
            ):
                with scratch_scope(self.lake.spark):
                    loaded_runs = self.load(wave)
                    success_count += run_concurrently(
                        self.lake.spark,
                        loaded_runs.count,
                        partial(self.commit, loaded_runs),
                    )[0]
        return success_count

    def load(self, runs: DataFrame) -> DataFrame:
        """Write the snapshots, curated facts, rejected rows and gold rows of planned runs, and return the loaded runs.

        A batch that is unreadable, has changed or exceeds a column width is reported, and none of its data is written.
        """
        client_ids = [
            row.client_id for row in runs.select("client_id").distinct().collect()
        ]
        if not client_ids:
            return runs
        delivery = self.zone.open(runs)
        if delivery.files is not None:
            report_broken_quoting(self.lake, delivery.files)
        transform_tasks = (
            partial(self._transform, client_id, delivery) for client_id in client_ids
        )
        output, errors = (
            FeedOutput.union(
                run_concurrently(self.lake.spark, *transform_tasks)
            ).of_runs(runs),
            delivery.faults,
        )
        if self._check_widths:
            output = output._replace(facts=materialize_to_parquet(output.facts))
            errors = union_all(errors, _find_oversized_batches(output.facts))
        if not errors.isEmpty():
            self._failures.append(errors)
            self.lake.notify(errors, F.col("kind"), "subject", "detail")
            runs, *valid_outputs = (
                null_safe_join(df, errors.select(*BATCH_KEY), BATCH_KEY, "left_anti")
                for df in (runs, *output)
            )
            output = FeedOutput(*valid_outputs)
        publish(
            self.lake,
            output,
            partial(
                self.lake.gold.load_in_any_order,
                date_clients=self.zone.specs.date_clients,
            ),
        )
        return runs

    def commit(self, runs: DataFrame) -> None:
        """Record loaded runs in the ledger."""
        self.lake.ledger.commit(build_ledger_entries(runs))

    def _is_planned(self) -> bool:
        return filesystem.exists(self.lake.spark, f"{self._plan.path}/_PLANNED")

    def _transform(self, client_id: str, delivery: Delivery) -> FeedOutput:
        return FeedOutput.of(
            client_id, self._transforms[client_id], delivery.feed(client_id)
        )


def report_failed_batches(lake: Lake, batches: DataFrame) -> None:
    """Record a notice for each invalid file in the batches that failed validation."""
    lake.notify(find_invalid_files(batches), F.col("fault"), "source_object", "detail")


def _find_oversized_batches(facts: DataFrame) -> DataFrame:
    oversized_by_batch = facts.filter(exceeds_column_width()).groupBy(
        *BATCH_KEY, F.col("source_file").alias("subject")
    )
    detail = F.format_string("%d facts exceed a column width", F.count("*"))
    return oversized_by_batch.agg(F.lit(TOO_WIDE).alias("kind"), detail.alias("detail"))


def with_stored_totals(lake: Lake, runs: DataFrame) -> DataFrame:
    """Add each run's current row counts in the lake's tables, and its total revenue in gold."""
    run_key = ["client_id", "run_id"]
    tables = {
        "fact_rows": lake.snapshots.read(),
        "curated_rows": lake.curated.read(),
        "quarantined_rows": lake.quarantine.read(),
        "ledger_rows": lake.ledger.entries(),
    }
    row_metrics = union_all(
        *(df.select(*run_key, F.lit(1).alias(name)) for name, df in tables.items()),
        lake.gold.read().select(
            *run_key,
            F.lit(1).alias("gold_rows"),
            F.col("revenue").alias("gold_revenue"),
        ),
    )
    metric_columns = row_metrics.columns[len(run_key) :]
    return null_safe_join(
        runs, rollup(row_metrics, run_key, metric_columns), run_key, "left"
    ).fillna(0, metric_columns)


def compute_ingestion_totals(lake: Lake, specs: FeedSpecs) -> DataFrame:
    """Compute ingestion totals per configured client from the ledger, history, quarantine and gold tables."""

    def aggregate_by_client(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy("client_id").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )

    committed_entries = lake.ledger.entries().filter(F.isnotnull("batch_id"))
    totals = lake.spark.range(1).select(
        F.explode(F.lit(specs.client_ids).cast("array<string>")).alias("client_id")
    )
    for client_metrics in (
        aggregate_by_client(
            committed_entries,
            committed_batches=F.count_distinct("batch_id"),
            ledger_rows=F.count("*"),
        ),
        aggregate_by_client(lake.curated.read(), curated_rows=F.count("*")),
        aggregate_by_client(lake.quarantine.read(), quarantined_rows=F.count("*")),
        aggregate_by_client(
            lake.gold.read(), gold_rows=F.count("*"), gold_revenue=F.sum("revenue")
        ),
    ):
        totals = totals.join(client_metrics, "client_id", "left")
    return totals.fillna(0)
