"""Streaming jobs over storage notifications: routing, batch readiness checks and stalled file detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.object_keys import is_csv_key
from airtally.intake.batches import READY, WAITING
from airtally.intake.ledger import filter_successful
from airtally.intake.notifications import (
    DELIVERY_ORDER,
    parse_storage_events,
    route_records,
)
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import first_matching_label, union_all
from airtally.specs import FeedSpecs
from airtally.storage.scratch import materialized
from airtally.streaming.base import (
    AppendOnlyTable,
    KeyedTable,
    StreamJob,
    get_earliest_per_key,
)


def _route_csv_notifications(notifications: DataFrame, specs: FeedSpecs) -> DataFrame:
    return route_records(
        parse_storage_events(notifications).filter(is_csv_key("object_key")), specs
    )


class ArrivalStream(StreamJob):
    """Stores one arrival per version of a CSV file, deduplicating redeliveries across triggers and restarts."""

    name = "arrivals"
    _ARRIVAL = {
        **dict.fromkeys(
            (
                "run_id",
                "client_id",
                "folder",
                "bucket_name",
                "object_key",
                "identity_token",
            ),
            "string",
        ),
        "received_at": "timestamp",
    }

    @property
    def _versions(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.lake.spark, f"{self.folder}/versions", self._ARRIVAL, ["run_id"]
        )

    def start(self, notifications: DataFrame, specs: FeedSpecs) -> list[StreamingQuery]:
        def append_new_arrivals(updates_df: DataFrame, trigger_no: int) -> None:
            self._versions.update(updates_df.filter("is_new"), trigger_no)

        records = _route_csv_notifications(notifications, specs).select(*self._ARRIVAL)
        return [
            self._on_each_trigger(
                get_earliest_per_key(records, ["run_id"], ["received_at"]),
                append_new_arrivals,
                "update",
            )
        ]

    def arrivals(self) -> DataFrame:
        return self._versions.read().filter(F.isnotnull("client_id"))

    def set_aside(self) -> DataFrame:
        """Return the arrivals that do not match any configured client."""
        return self._versions.read().filter(F.isnull("client_id"))


class BatchReadinessStream(StreamJob):
    """Requests a run for each upload folder exactly once, when all of its required files have arrived.

    The state per folder is a file count and one timestamp per required pattern, regardless of the number of files.
    """

    name = "batch_gate"
    _FOLDER = ("client_id", "folder")
    _REQUEST = {"client_id": "string", "folder": "string", "ready_at": "timestamp"}
    _GATE = {
        **dict.fromkeys((*_FOLDER, "gate_state", "missing_patterns"), "string"),
        "file_count": "bigint",
        "ready_at": "timestamp",
    }

    @property
    def _folders(self) -> KeyedTable:
        progress_schema = {"supplied_at": "array<timestamp>", "was_ready": "boolean"}
        return self._keyed_table(
            "folders", {**self._GATE, **progress_schema}, self._FOLDER
        )

    @property
    def run_requests(self) -> KeyedTable:
        return self._keyed_table("run_requests", self._REQUEST, self._FOLDER)

    def gates(self) -> DataFrame:
        return self._folders.read().select(*self._GATE)

    def start(self, notifications: DataFrame, specs: FeedSpecs) -> list[StreamingQuery]:
        def update_readiness(changed_files: DataFrame, trigger_no: int) -> None:
            with materialized(changed_files) as files:
                previous_state = self._folders.look_up(files, before=trigger_no)
                self._folders.update(
                    self._with_files(previous_state, files, specs), trigger_no
                )
            is_newly_ready = (F.col("gate_state") == READY) & ~F.col("was_ready")
            self.run_requests.update(
                self._folders.changed_by(trigger_no).filter(is_newly_ready), trigger_no
            )

        file_key_cols = [*self._FOLDER, "object_key"]
        records = (
            _route_csv_notifications(notifications, specs)
            .filter(F.isnotnull("client_id"))
            .select(*file_key_cols, "received_at")
        )
        return [
            self._on_each_trigger(
                get_earliest_per_key(records, file_key_cols, ["received_at"]),
                update_readiness,
                "update",
            )
        ]

    def _with_files(
        self, folder_state: DataFrame, files: DataFrame, specs: FeedSpecs
    ) -> DataFrame:
        """Merge the files of one micro-batch into the state of their folders and return the updated state."""
        required_patterns = specs.setting("required_patterns")
        match_times = F.transform(
            required_patterns,
            lambda pattern: F.when(
                F.contains(F.lower("object_key"), pattern), F.col("received_at")
            ),
        )
        updates_df = files.withColumns(
            {"file_count": F.col("is_new").cast("bigint"), "supplied_at": match_times}
        )
        pattern_indices = range(max(len(spec.required_patterns) for spec in specs))
        merged_df = (
            union_all(folder_state, updates_df)
            .groupBy(*self._FOLDER)
            .agg(
                F.sum("file_count").alias("file_count"),
                F.array(
                    *(F.min(F.get("supplied_at", i)) for i in pattern_indices)
                ).alias("supplied_at"),
                (F.count("ready_at") > 0).alias("was_ready"),
            )
        )
        missing_patterns = F.filter(
            required_patterns, lambda _, i: F.isnull(F.get("supplied_at", i))
        )
        is_ready = F.col("missing_patterns") == ""
        return merged_df.withColumn(
            "missing_patterns", F.array_join(missing_patterns, ",")
        ).withColumns(
            {
                "gate_state": F.when(is_ready, READY).otherwise(WAITING),
                "ready_at": F.when(is_ready, F.array_max("supplied_at")),
            }
        )


class StalledArrivalMonitor(StreamJob):
    """Maintains a table of the arrivals whose content was not committed to the ledger within the deadline.

    A stream-stream join would pair every redelivery with every retry. Instead, each stream is reduced to its earliest
    row per key, and each trigger re-evaluates the arrivals for which either side changed.
    """

    name = "stalled_arrivals"
    _CONTENT = ("client_id", "file_hash")
    _SIGHTING = {
        **dict.fromkeys(("subject", "run_id", "object_key", *_CONTENT), "string"),
        "seen_at": "timestamp",
    }
    _VERDICT = {
        **dict.fromkeys(("run_id", "client_id", "object_key"), "string"),
        **dict.fromkeys(("received_at", "committed_at"), "timestamp"),
        "arrival_state": "string",
    }

    @property
    def _sightings(self) -> KeyedTable:
        """The earliest event per arrival, and the earliest commit per client and file hash (with a null `run_id`)."""
        return self._keyed_table("sightings", self._SIGHTING, ["subject"])

    @property
    def _verdicts(self) -> KeyedTable:
        return self._keyed_table("verdicts", self._VERDICT, ["run_id"])

    def start(
        self,
        notifications: DataFrame,
        ledger_entries: DataFrame,
        specs: FeedSpecs,
        deadline: timedelta = timedelta(hours=1),
    ) -> list[StreamingQuery]:
        records = route_records(parse_storage_events(notifications), specs).filter(
            F.isnotnull("client_id")
        )
        commits = filter_successful(ledger_entries).select(
            "client_id",
            F.col("content_hash").alias("file_hash"),
            F.col("updated_at").alias("received_at"),
        )
        events = union_all(
            records.withColumn("subject", F.col("run_id")),
            commits.withColumn("subject", F.to_json(F.array(*self._CONTENT))),
        )
        projected_events = events.select(
            "subject", "run_id", "object_key", *self._CONTENT, *DELIVERY_ORDER
        )
        earliest_events = get_earliest_per_key(
            projected_events, ["subject"], DELIVERY_ORDER
        )

        def update_arrival_states(updates_df: DataFrame, trigger_no: int) -> None:
            self._sightings.update(
                updates_df.withColumnRenamed("received_at", "seen_at"), trigger_no
            )
            content_keys = (
                self._sightings.changed_by(trigger_no).select(*self._CONTENT).distinct()
            )
            with materialized(self._sightings.keys_with(content_keys)) as event_keys:
                affected_events = null_safe_join(
                    self._sightings.look_up(event_keys),
                    content_keys,
                    self._CONTENT,
                    "left_semi",
                )
                self._verdicts.update(
                    self._changed_verdicts(affected_events, trigger_no, deadline),
                    trigger_no,
                )

        return [self._on_each_trigger(earliest_events, update_arrival_states, "update")]

    def stalled(self) -> DataFrame:
        """Return the arrivals that were committed after the deadline ("late") or are still uncommitted ("open")."""
        return (
            self._verdicts.read()
            .filter(F.isnotnull("arrival_state"))
            .drop("trigger_no")
        )

    def _changed_verdicts(
        self, events: DataFrame, trigger_no: int, deadline: timedelta
    ) -> DataFrame:
        arrivals = events.filter(F.isnotnull("run_id")).withColumnRenamed(
            "seen_at", "received_at"
        )
        commits = events.filter(F.isnull("run_id")).select(
            *self._CONTENT,
            F.col("seen_at").alias("committed_at"),
            F.col("trigger_no").alias("commit_trigger_no"),
        )
        joined_df = null_safe_join(arrivals, commits, self._CONTENT, "left")
        latency_micros = F.unix_micros("committed_at") - F.unix_micros("received_at")
        arrival_state = first_matching_label(
            {
                "open": F.isnull("committed_at"),
                "late": latency_micros > deadline // timedelta(microseconds=1),
            }
        )
        has_changed = F.greatest("trigger_no", "commit_trigger_no") == trigger_no
        return joined_df.filter(has_changed).withColumn("arrival_state", arrival_state)
