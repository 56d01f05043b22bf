"""Common output format for feed runs: facts with a shared schema, and rejects serialized for quarantine."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.feeds.transform import Inputs, Transform
from airtally.functions.text import ColumnOrName
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import repeat_rows, union_all

_SEQUENCE_BITS = 31


def make_run_number(timestamp: Column, sequence_no: Column | None = None) -> Column:
    """Build a `run_no` with the data's `timestamp` in epoch seconds as the high bits and `sequence_no` as the low bits.

    Uploads, pulls and manual runs share this numbering, so the latest data takes precedence regardless of source.
    Without a sequence number, the run sorts after all others in the same second.
    """
    timestamp_bits = F.shiftleft(F.unix_seconds(timestamp), _SEQUENCE_BITS)
    return (
        timestamp_bits + (1 << _SEQUENCE_BITS) - 1
        if sequence_no is None
        else timestamp_bits + sequence_no
    )


def make_batch_run_id(
    job_name: ColumnOrName, batch_id: ColumnOrName = "batch_id"
) -> Column:
    """Build the run ID for one batch of a job: `<job_name>-batch-<batch_id>`."""
    return F.concat_ws("-", job_name, F.lit("batch"), batch_id)


def extract_batch_id(run_id: ColumnOrName = "run_id") -> Column:
    """Extract the batch ID from a run ID built by `make_batch_run_id`, or return null for any other run ID."""
    return F.regexp_extract(run_id, r".*-batch-(-?\d+)", 1).try_cast("bigint")


def cells_to_json(columns: Sequence[str]) -> Column:
    """Serialize a row's raw columns as the JSON payload stored in quarantine."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


class FeedOutput(NamedTuple):
    """The runs of a job, with their facts and rejects. Each table has `client_id` and `batch_id`."""

    runs: DataFrame
    facts: DataFrame
    rejects: DataFrame

    @classmethod
    def of(cls, client_id: str, transform: Transform, inputs: Inputs) -> Self:
        """Apply a transform, with one run per batch of the main input."""
        payload = cells_to_json(transform.cell_columns(inputs)).alias("raw_payload")
        rejects_df = transform.counted_rejects(inputs).select(
            "batch_id", "reason", payload, "copies"
        )
        output = cls(
            runs=inputs[transform.main_type].select("batch_id").distinct(),
            facts=transform.facts(inputs).withColumn("run_no", F.col("batch_id")),
            rejects=repeat_rows(rejects_df, "copies"),
        )
        return output.map(lambda df: df.withColumn("client_id", F.lit(client_id)))

    @classmethod
    def union(cls, outputs: Iterable[Self]) -> Self:
        return cls(*(union_all(*dfs) for dfs in zip(*outputs)))

    def map(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        return type(self)(*map(func, self))

    def with_lineage(self, run_id: Column, source_file: Column) -> Self:
        return self.map(
            lambda df: df.withColumns({"run_id": run_id, "source_file": source_file})
        )

    def of_runs(self, runs_df: DataFrame) -> Self:
        """Keep only the batches in `runs_df`, and join in their `run_id` and `source_file`.

        Uses sort-merge joins instead of broadcast joins. Sorting clusters the rows of each run, so these long strings
        compress well in downstream files and shuffles.
        """
        join_keys = ["client_id", "batch_id"]
        lineage_df = runs_df.select(*join_keys, "run_id", "source_file")
        facts_df, rejects_df = (
            null_safe_join(df, lineage_df.hint("merge"), join_keys)
            for df in (self.facts, self.rejects)
        )
        return type(self)(lineage_df, facts_df, rejects_df)
