"""Streaming jobs over raw sales rows. A feed batch may span any number of triggers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.audits.cells import select_sales_cells
from airtally.feeds import alpha
from airtally.feeds.runs import FeedOutput, make_batch_run_id
from airtally.functions.amounts import parse_amount
from airtally.functions.dates import parse_date
from airtally.operators.rows import conform_to_schema
from airtally.schemas import QUARANTINE
from airtally.storage.scratch import materialize_to_parquet
from airtally.streaming.base import KeyedTable, StreamJob


class AlphaFactStream(StreamJob):
    """Updates alpha's daily facts from a stream of orders, and appends rejected orders to a quarantine table."""

    name = "alpha_facts"
    _KEY = {"batch_id": "bigint", "fact_date": "date", "discount_code": "string"}

    @property
    def facts(self) -> KeyedTable:
        measures = dict.fromkeys(
            ("revenue", "order_count", "revenue_per_order"), "double"
        )
        return self._keyed_table("facts", {**self._KEY, **measures}, list(self._KEY))

    def quarantine(self) -> DataFrame:
        return self._appended("quarantine", QUARANTINE)

    def start(
        self, orders: DataFrame, codes: DataFrame, source: str, client_id: str = "alpha"
    ) -> list[StreamingQuery]:
        """Start the job. `orders` is streaming, `codes` is static, and `source` is the lineage of quarantined rows."""
        inputs = {
            "orders": orders,
            "codes": materialize_to_parquet(alpha.get_allowed_codes(codes)),
        }
        output = FeedOutput.of(client_id, alpha.TRANSFORM, inputs)
        rejects = output.with_lineage(
            make_batch_run_id("client_id"), F.lit(source)
        ).rejects
        return [
            self._on_each_trigger(alpha.facts(inputs), self.facts.update, "update"),
            self._append_to(conform_to_schema(rejects, QUARANTINE), "quarantine"),
        ]


class RejectMonitor(StreamJob):
    """Counts unparseable dates and amounts per batch, and recomputes an alert flag from the running totals."""

    name = "reject_monitor"
    _KEY = {"client_id": "string", "batch_id": "bigint"}

    @property
    def status(self) -> KeyedTable:
        count_schema = dict.fromkeys(
            ("row_count", "bad_dates", "bad_amounts", "bad_rows"), "bigint"
        )
        return self._keyed_table(
            "status", {**self._KEY, **count_schema, "alert": "boolean"}, list(self._KEY)
        )

    def start(
        self, sales: Mapping[str, DataFrame], alert_percent: int = 5
    ) -> list[StreamingQuery]:
        """Monitor the `sales` streams, keyed by client, and alert when bad rows exceed `alert_percent` of a batch."""
        flagged_df = select_sales_cells(sales).withColumns(
            {
                "bad_date": F.isnull(parse_date("date_text")),
                "bad_amount": F.isnull(parse_amount("amount_text")),
            }
        )
        counts_df = flagged_df.groupBy(*self._KEY).agg(
            F.count("*").alias("row_count"),
            F.count_if("bad_date").alias("bad_dates"),
            F.count_if("bad_amount").alias("bad_amounts"),
            F.count_if(F.col("bad_date") | F.col("bad_amount")).alias("bad_rows"),
        )
        status_df = counts_df.withColumn(
            "alert", F.col("bad_rows") * 100 > F.col("row_count") * alert_percent
        )
        return [self._on_each_trigger(status_df, self.status.update, "update")]
