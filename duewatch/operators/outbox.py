"""Queue notices in an outbox table and post them to the mail endpoint."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from duewatch.functions.columns import isin_integers
from duewatch.operators.dispatch import (
    dispatch_log,
    is_sendable,
    succeeded,
    with_log_time,
)
from duewatch.operators.notices import deduplicate_notices
from duewatch.sources.json_files import message_json
from duewatch.sources.schemas import BIGINT, INT, TABLE_SCHEMAS, TEXT, struct_of
from duewatch.sources.small_frames import create_empty_df
from duewatch.sources.store import BatchTable
from duewatch.sources.webhook import Endpoint, post_messages
from duewatch.sources.workspace import matching_paths, materialize

MESSAGES_PER_TASK = 1000

# Committer v2 publishes each task's output on task commit, so it survives a later job failure.
_OUTPUT_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def build_messages(notices: DataFrame) -> DataFrame:
    """Build one JSON `message` payload for each distinct sendable notice."""
    sendable = notices.filter(is_sendable()).withColumn("message", message_json())
    return deduplicate_notices(sendable, "run_id", "message")


class Outbox:
    """Storage for queued messages and unsendable notices.

    A notice is queued once per `prior_attempts` value: once initially, and again only when a retry
    is requested after a new failure.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        id_schema = struct_of(notice_id=BIGINT, run_id=BIGINT)
        self.queued = BatchTable(
            spark,
            f"{base_path}/outbox",
            struct_of(id_schema, prior_attempts=INT, message=TEXT),
        )
        self.set_aside = BatchTable(
            spark, f"{base_path}/unsendable_notices", struct_of(id_schema, reason=TEXT)
        )

    def queue(self, notices: DataFrame, run_ids: Sequence[int] = ()) -> None:
        """Queue notices for their first attempt, and quarantine those missing a recipient or subject.

        Pass the notices' `run_ids` to limit the duplicate check to stored rows from those runs.
        """
        run_filter = isin_integers("run_id", run_ids) if run_ids else None
        self.queued.append_new(
            build_messages(notices).withColumn("prior_attempts", F.lit(0)),
            ["notice_id"],
            run_filter,
        )
        reason = (
            F.when(F.col("to_addr").isNull(), "no_recipient")
            .otherwise("no_subject")
            .alias("reason")
        )
        unsendable = (
            notices.filter(~is_sendable())
            .select("notice_id", "run_id", reason)
            .distinct()
        )
        self.set_aside.append_new(unsendable, ["notice_id"], run_filter)

    def queue_again(self, notices: DataFrame, attempts: DataFrame) -> None:
        """Queue retries for the notices in `attempts`, which supplies their `prior_attempts` counts."""
        self.queued.append_new(
            build_messages(notices).join(attempts, "notice_id"),
            ["notice_id", "prior_attempts"],
        )

    def read(self) -> DataFrame:
        """Return the message of every notice ever queued, deduplicated across attempts."""
        queued = self.queued.read()
        is_first_attempt = F.col("prior_attempts") == 0
        initial, retries = (
            queued.filter(cond).drop("prior_attempts")
            for cond in (is_first_attempt, ~is_first_attempt)
        )
        return initial.unionByName(
            retries.distinct().join(
                initial.select("notice_id"), "notice_id", "left_anti"
            )
        )


class Sender:
    """Posts messages to the mail endpoint and stores the responses in a Parquet directory."""

    def __init__(
        self, spark: SparkSession, path: str, notice_id_type: DataType = BIGINT
    ) -> None:
        field_types = {
            field.name: field.dataType for field in TABLE_SCHEMAS["dispatch_responses"]
        }
        self._spark, self._path = spark, path
        self._schema = struct_of(**{**field_types, "notice_id": notice_id_type})

    def responses(self) -> DataFrame:
        """Return all stored responses."""
        if not matching_paths(self._spark, self._path):
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)

    def send_and_log(self, notices: DataFrame, endpoint: Endpoint | None) -> DataFrame:
        """Send the sendable notices and return their dispatch log. Without an endpoint, this is a dry run."""
        if endpoint:
            self.send(build_messages(notices), endpoint)
        responses = (
            self.responses() if endpoint else create_empty_df(self._spark, self._schema)
        )
        entries = notices.filter(is_sendable()).withColumn(
            "simulate", F.lit(endpoint is None)
        )
        return with_log_time(dispatch_log(entries, responses))

    def send(
        self,
        messages: DataFrame,
        endpoint: Endpoint,
        messages_per_task: int = MESSAGES_PER_TASK,
    ) -> None:
        """Post each message once, skipping those that succeeded in an earlier call.

        Messages are sent in a single pass of small tasks, each committing its responses on completion.
        If the job is interrupted, only messages from in-flight tasks can be posted twice.
        """
        pending = materialize(
            messages.join(
                self.responses().filter(succeeded()), "notice_id", "left_anti"
            )
        )
        if pending_count := pending.count():
            responses = post_messages(
                pending,
                endpoint,
                max(endpoint.senders, ceil(pending_count / messages_per_task)),
            )
            responses.write.options(**_OUTPUT_COMMITTER_OPTIONS).parquet(
                self._path, mode="append"
            )
