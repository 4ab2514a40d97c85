"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of commits. Each commit is a regular Spark write to its own subdirectory and
becomes visible only once Spark writes `_SUCCESS` there. Nothing is overwritten or deleted, so readers
see a consistent snapshot from either before or after a write. Each commit has a label, such as a run id
or a streaming batch id, which lets a restarted job skip work it has already committed.

Commits are numbered sequentially. Each number has an empty marker file that is retained when the commit
expires, so a writer can find the latest commit without listing the others.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.functions.columns import isin_integers
from duewatch.scale.joins import null_safe_join, split_by_key_membership
from duewatch.scale.skew import get_shuffle_partitions
from duewatch.sources.schemas import INT, struct_of
from duewatch.sources.small_frames import create_literal_df, create_empty_df
from duewatch.sources.workspace import matching_paths, touch

_COMMIT = "commit"
_ATTEMPT = "attempt"
_NUMBERS = "_numbers"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"/{_COMMIT}=(?P<number>\d+)/{_ATTEMPT}=(?P<name>[0-9a-f]+-(?P<label>[^/]+))/_SUCCESS$"
)
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# Spark coalesces the partitions of a small write, leaving one task to open a file in every directory. Up to
# this many tasks, pin the partition count to prevent that; beyond it, small files would be the greater cost.
_UNMERGED_WRITE_TASKS = 200


class FileFormat(NamedTuple):
    """A Spark file format and its read and write options."""

    name: str
    options: Mapping[str, str]


PARQUET = FileFormat("parquet", {})
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false", "mode": "FAILFAST"})


class Commit(NamedTuple):
    """A completed write. `name` distinguishes it from failed attempts with the same commit number."""

    number: int
    label: str
    name: str


class _CommittedTable(ABC):
    """Base class that manages a table's commits and storage layout.

    Args:
        partition_by: columns to partition each commit's output directory by.
        cluster_by: columns to range-partition a commit's rows by. When prefixed with `partition_by`, they
            give a small partition one or two files and still split a large one across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format
        self._partition_by = partition_by
        self._cluster_by = cluster_by

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return self._find("*")

    def newest_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        number = self._newest_number()
        return self._numbered(number).label if number else None

    def read_newest(self) -> DataFrame:
        """Read the latest commit, including rows from any earlier commits compacted into it."""
        return self._rows([self._numbered(self._newest_number())])

    def labels(self) -> set[str]:
        """Return the labels of all completed commits."""
        return {commit.label for commit in self.commits()}

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded commits. They can be deleted once no query is reading them."""
        return [
            self._folder(commit)
            for commit in sorted(set(self.commits()) - set(self._live_commits()))
        ]

    @abstractmethod
    def _live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""

    def _find(self, number_glob: str) -> list[Commit]:
        markers = matching_paths(
            self._spark, f"{self._path}/{_COMMIT}={number_glob}/{_ATTEMPT}=*/_SUCCESS"
        )
        matches = filter(None, map(_COMMIT_FOLDER_PATTERN.search, markers))
        commits = sorted(
            Commit(int(match["number"]), match["label"], match["name"])
            for match in matches
        )
        if len({commit.number for commit in commits}) < len(commits):
            raise RuntimeError(
                f"two jobs wrote to {self._path} at once; keep only one commit of each number"
            )
        return commits

    def _numbered(self, number: int) -> Commit | None:
        return next(iter(self._find(f"{number:010d}")), None)

    def _newest_number(self) -> int:
        """Find the latest commit number (0 if none) by exponential and binary search over the marker files."""

        def is_unused(number: int) -> bool:
            return not matching_paths(self._spark, self._mark(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        if upper_bound == 1 and matching_paths(
            self._spark, f"{self._path}/{_COMMIT}=*"
        ):
            raise RuntimeError(
                f"{self._path} has commits but lacks the folder {_NUMBERS} that counts them"
            )
        last_started = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        return (
            last_started - 1
            if last_started and not self._numbered(last_started)
            else last_started
        )

    def _commit(self, df: DataFrame, label: str | None) -> Commit:
        number = self._newest_number() + 1
        attempt_id = uuid4().hex[:12]
        label = label or attempt_id
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', got {label!r}"
            )
        commit = Commit(number, label, f"{attempt_id}-{label}")
        touch(self._spark, self._mark(number))
        (
            self._clustered(df.select(*self._schema.names))
            .write.format(self._format.name)
            .options(**self._format.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self._partition_by)
            .save(self._folder(commit))
        )
        return commit

    def _clustered(self, df: DataFrame) -> DataFrame:
        if not self._cluster_by:
            return df
        num_partitions = get_shuffle_partitions(df)
        if num_partitions <= _UNMERGED_WRITE_TASKS:
            return df.repartitionByRange(num_partitions, *self._cluster_by)
        return df.repartitionByRange(*self._cluster_by)

    def _mark(self, number: int) -> str:
        return f"{self._path}/{_NUMBERS}/{number}"

    def _folder(self, commit: Commit) -> str:
        return f"{self._path}/{_COMMIT}={commit.number:010d}/{_ATTEMPT}={commit.name}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.format(self._format.name).options(
            **self._format.options
        )
        return (
            reader.schema(self._schema)
            .load(list(folders), basePath=self._path)
            .select(*self._schema.names)
        )

    def _rows(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan([self._folder(commit) for commit in commits])

    def _partition_folders(self, commit: Commit, values: Iterable) -> list[str]:
        """Return the commit's directories for the given values of the first partition column."""
        joined_values = ",".join(map(str, values))
        pattern = f"{self._folder(commit)}/{self._partition_by[0]}={{{joined_values}}}"
        return matching_paths(self._spark, pattern) if joined_values else []


class BatchTable(_CommittedTable):
    """A table written as a sequence of labelled batches."""

    def read(self, label: str | None = None) -> DataFrame:
        """Read all batches, or only the one with the given label. A table with no commits reads as empty."""
        return self._rows(
            [commit for commit in self._live_commits() if label in (None, commit.label)]
        )

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write a batch, superseding any earlier batch with the same label, and read it back."""
        return self._rows([self._commit(df, label)])

    def write_once(self, df: DataFrame, label: str) -> DataFrame:
        """Write a batch idempotently, skipping it if the label exists, and read the stored batch back."""
        return self.read(label) if label in self.labels() else self.write(df, label)

    def write_in_turn(self, df: DataFrame, label: str) -> DataFrame:
        """Like `write_once`, but check only the latest label, since a stream can replay only its last batch."""
        return (
            self.read_newest()
            if label == self.newest_label()
            else self.write(df, label)
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], existing_filter: Column | None = None
    ) -> DataFrame:
        """Append the rows whose keys are not yet in the table, and read them back.

        `existing_filter` limits which stored rows are checked for matching keys.
        """
        if self.newest_label():
            existing_df = (
                self.read()
                if existing_filter is None
                else self.read().filter(existing_filter)
            )
            df = null_safe_join(df, existing_df.select(*keys), keys, "left_anti")
        return self.write(df)

    def _live_commits(self) -> list[Commit]:
        return sorted({commit.label: commit for commit in self.commits()}.values())


class _MergeOnReadTable(_CommittedTable):
    """A table whose commits hold deltas that are merged at read time.

    Every 16th commit compacts the previous 15, every 256th the previous 255, and so on. The amortized
    write cost is thus roughly proportional to the delta size, and a read never has many commits to merge.
    """

    FAN_IN = 16

    def read(self) -> DataFrame:
        """Read the table with all changes applied."""
        commits = self._live_commits()
        return (
            self._combine([self._rows([commit]) for commit in commits])
            if len(commits) > 1
            else self._rows(commits)
        )

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Commit a batch of changes with one row per key, unless its label has already been applied."""
        if label is None or label not in self.labels():
            self._add_layer(changes_df, label)

    def apply_in_turn(self, changes_df: DataFrame, label: str) -> None:
        """Like `apply`, but check only the latest label, since a stream can replay only its last batch."""
        if label != self.newest_label():
            self._add_layer(changes_df, label)

    def _add_layer(self, changes_df: DataFrame, label: str | None) -> None:
        number = self._newest_number() + 1
        commits_to_compact = self._layers(number - 1, after=number - self._span(number))
        if commits_to_compact:
            changes_df = self._combine(
                [*(self._rows([commit]) for commit in commits_to_compact), changes_df]
            )
        self._commit(changes_df, label)

    def _span(self, number: int) -> int:
        """Return how many commits are compacted into commit `number`, including itself."""
        span = 1
        while number % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return span

    def _live_commits(self) -> list[Commit]:
        return self._layers(self._newest_number(), after=0)

    def _layers(self, number: int, after: int) -> list[Commit]:
        """Return the commits that cover the range (`after`, `number`] after compaction, oldest first."""
        layers = []
        while number > after:
            layers.insert(0, self._numbered(number))
            number -= self._span(number)
        return layers

    @abstractmethod
    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge two or more layers of changes, ordered oldest first, into one row per key."""


class KeyedTable(_MergeOnReadTable):
    """An upsert table that keeps the latest row for each key. Key matching is null-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self._keys = keys

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        # The oldest layer is the largest, so keep it out of the window and only join it against the changed keys.
        base_df, *deltas = (layer.select(*self._schema.names) for layer in layers)
        latest_df = deltas[0]
        if len(deltas) > 1:
            versioned = (
                layer.withColumn("_layer", F.lit(version))
                for version, layer in enumerate(deltas)
            )
            latest_first = Window.partitionBy(*self._keys).orderBy(F.desc("_layer"))
            ranked_df = reduce(DataFrame.unionByName, versioned).withColumn(
                "_age", F.row_number().over(latest_first)
            )
            latest_df = ranked_df.filter(F.col("_age") == 1).drop("_layer", "_age")
        candidate_df, unchanged_df = split_by_key_membership(
            base_df, reduce(DataFrame.unionByName, deltas), self._keys
        )
        unmatched_df = null_safe_join(
            candidate_df, latest_df.select(*self._keys), self._keys, "left_anti"
        )
        return unmatched_df.unionByName(unchanged_df).unionByName(latest_df)


class AggregateTable(_MergeOnReadTable):
    """A table of partial aggregates, which `add_up` merges into one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        add_up: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._add_up = add_up

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        return self._add_up(reduce(DataFrame.unionByName, layers))


class AppendOnlyTable(_MergeOnReadTable):
    """A partitioned, append-only table. Compaction keeps the number of files per partition low."""

    FAN_IN = 4

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._rows(self._live_commits())

    def read_partitions(self, values: Sequence) -> DataFrame:
        """Read the partitions with the given values, without listing files in other partitions."""
        commits = self._live_commits()
        return self._scan(
            [
                folder
                for commit in commits
                for folder in self._partition_folders(commit, values)
            ]
        )

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, layers).hint(
            "rebalance", *self._partition_by
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._cluster_by)


class RunTable(_CommittedTable):
    """A table partitioned by `run_id`, in which any set of runs can be replaced atomically.

    Args:
        row_keys: columns used to distribute a large run across several tasks. If empty, rows are written
            without repartitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        row_keys: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> None:
        layout = {
            "partition_by": ["run_id"],
            "cluster_by": ["run_id", *row_keys] if row_keys else (),
        }
        super().__init__(
            spark, f"{path}/rows", schema, file_format=file_format, **layout
        )
        index_schema = struct_of(run_id=schema["run_id"].dataType, stored_in=INT)
        self._index = KeyedTable(spark, f"{path}/runs", index_schema, ["run_id"])

    def replace(self, runs_df: DataFrame, df: DataFrame) -> DataFrame:
        """Replace the runs in `runs_df` with the rows in `df` and read them back. Runs with no rows become empty."""
        commit = self._commit(df, None)
        self._index.apply(
            runs_df.select("run_id", F.lit(commit.number).alias("stored_in"))
        )
        return self._rows([commit])

    def read(self) -> DataFrame:
        """Read the current rows of all runs without a shuffle, pruning superseded partitions."""
        commit_runs = self._runs_by_commit().items()
        dfs = [
            self._rows([commit]).filter(isin_integers("run_id", run_ids))
            for commit, run_ids in commit_runs
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._rows([])

    def read_runs(self, run_ids: Sequence[int]) -> DataFrame:
        """Read the current rows of the given runs, without listing files of other runs."""
        commit_runs = self._runs_by_commit(isin_integers("run_id", run_ids)).items()
        return self._scan(
            [
                folder
                for commit, ids in commit_runs
                for folder in self._partition_folders(commit, ids)
            ]
        )

    def _live_commits(self) -> list[Commit]:
        return sorted(self._runs_by_commit())

    def _runs_by_commit(
        self, run_filter: Column | str = "true"
    ) -> dict[Commit, list[int]]:
        """Group run ids by the commit that holds their current rows.

        The index is safe to collect: it has one row per run, so it grows with the schedule, not the data volume.
        """
        if not self._index.newest_label():
            return {}
        runs_by_number = defaultdict(list)
        for run_id, number in self._index.read().filter(run_filter).collect():
            runs_by_number[number].append(run_id)
        return {
            self._numbered(number): run_ids
            for number, run_ids in runs_by_number.items()
        }


class ChangedRuns(NamedTuple):
    """The ids of changed runs, as a list and as a DataFrame with a `run_id` column."""

    ids: list[int]
    frame: DataFrame


@contextmanager
def changed_runs(digests: DataFrame, path: str) -> Iterator[ChangedRuns]:
    """Yield the runs whose `digest` differs from the one stored at `path`, and save the new digests on success."""
    spark = digests.sparkSession
    digest_table = KeyedTable(spark, path, digests.schema, ["run_id"])
    changed_rows = digests.join(
        digest_table.read(), digests.columns, "left_anti"
    ).collect()
    changed_df = create_literal_df(spark, changed_rows, digests.schema).coalesce(1)
    yield ChangedRuns([run.run_id for run in changed_rows], changed_df)
    if changed_rows:
        digest_table.apply(changed_df)


def read_stored_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read the current rows of a `BatchTable`, or a `KeyedTable` if `keys` is given, inferring the schema."""
    raw_df = (
        spark.read.format(file_format.name).options(**file_format.options).load(path)
    )
    schema = raw_df.drop(_COMMIT, _ATTEMPT).schema
    if keys:
        return KeyedTable(spark, path, schema, keys, file_format=file_format).read()
    return BatchTable(spark, path, schema, file_format=file_format).read()
