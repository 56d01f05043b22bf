"""Common interface for feed transforms."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import with_prefilter_flag
from airtally.operators.rows import filter_without_pushdown, repeat_rows
from airtally.specs import DEFAULT_OPTIONS, FeedOptions

# Raw DataFrames by file type. Each has a `batch_id`, and batches are processed independently.
Inputs = Mapping[str, DataFrame]

# Maps column names to CSV headers for a file type, or None if its rows are kept as `headers` and `cells` arrays.
Layout = Mapping[str, str] | None


def filter_reject_candidates(
    parsed_df: DataFrame,
    unmatched_keys_df: DataFrame,
    join_keys: Sequence[str],
    is_invalid: Column,
) -> DataFrame:
    """Keep rows that are invalid or have a key in `unmatched_keys_df`, without shuffling them. May keep false positives."""
    return filter_without_pushdown(
        with_prefilter_flag(parsed_df, unmatched_keys_df, join_keys, "_refused"),
        F.col("_refused") | is_invalid,
    ).drop("_refused")


@dataclass(frozen=True)
class Transform:
    """Transformation and validation rules for one feed, applied to any number of batches at once.

    `layouts` lists the file types that the feed reads, main input first. `make_suspects` is like `make_verdicts`
    but may omit rows that are not rejected, to avoid shuffling them when only the rejects are needed.
    """

    layouts: Mapping[str, Layout]
    make_facts: Callable[[Inputs, FeedOptions], DataFrame]
    make_verdicts: Callable[[Inputs, FeedOptions], DataFrame]
    options: FeedOptions = DEFAULT_OPTIONS
    make_suspects: Callable[[Inputs, FeedOptions], DataFrame] | None = None

    def facts(self, inputs: Inputs) -> DataFrame:
        """Return daily facts with their `batch_id`."""
        return self.make_facts(inputs, self.options)

    def screen(self, inputs: Inputs) -> DataFrame:
        """Return each row of the main input once, with its raw columns, parsed columns and validation result.

        `reason` is the rejection reason, or null if the row is not rejected. `copies` is the row's multiplicity in
        the quarantine or the facts, which accounts for join fan-out from duplicate lookup keys.
        """
        return self.make_verdicts(inputs, self.options)

    @property
    def main_type(self) -> str:
        return next(iter(self.layouts))

    def cell_columns(self, inputs: Inputs) -> list[str]:
        return [name for name in inputs[self.main_type].columns if name != "batch_id"]

    def counted_rejects(self, inputs: Inputs) -> DataFrame:
        """Return each rejected row once, with `batch_id`, `reason`, its raw columns and `copies`."""
        # Prefiltering reject candidates needs a separate pass over the input, which streaming does not support.
        can_prefilter = self.make_suspects and not inputs[self.main_type].isStreaming
        validated_df = (
            self.make_suspects(inputs, self.options)
            if can_prefilter
            else self.screen(inputs)
        )
        rejected_df = filter_without_pushdown(validated_df, F.isnotnull("reason"))
        return rejected_df.select(
            "batch_id", "reason", *self.cell_columns(inputs), "copies"
        )

    def rejects(self, inputs: Inputs) -> DataFrame:
        """Return each rejected row repeated `copies` times."""
        return repeat_rows(self.counted_rejects(inputs), "copies")
