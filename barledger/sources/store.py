"""A Parquet table store with atomic, crash-safe writes.

Parquet has no ``MERGE``, and an interrupted overwrite destroys the existing data. Each write
therefore goes to a new folder, committed only once complete (see ``barledger.sources.parts``).

Write cost is proportional to the change, a failure leaves the previous version intact, and each
DataFrame is a snapshot of the table at read time. A label is committed at most once per table,
which makes job restarts and micro-batch replays idempotent. A table has one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import accumulate, count, takewhile
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from barledger import schemas
from barledger.functions.frames import stack
from barledger.scaling.removal import remove_rows_by_key
from barledger.schemas import BAR_JOIN_KEY, SERIES_JOIN_KEY, TableSpec
from barledger.sources import tables
from barledger.sources.filesystem import Folder
from barledger.sources.parts import (
    APPEND,
    CLAIMS,
    DATED_PREFIX,
    FOLDED,
    FULL,
    LABEL_PATTERN,
    MARKERS,
    PART_NAME_PATTERN,
    PATCH,
    UPSERT,
    Contents,
    Part,
)

# Reads must resolve the latest upsert per key, so upserts are compacted in tiers of this size. A
# row is rewritten once per tier (each power of this number) rather than in every compaction.
FOLD_AFTER_UPSERTS = 16

_DEFINITION_FILE = "_store.json"
_METADATA_FILE = "_note.json"


class TableWrite(NamedTuple):
    """A pending write to a table: a ``FULL`` overwrite, an ``APPEND`` or an ``UPSERT``.

    An overwrite keeps the table's bucket count unless ``buckets`` is set. ``note`` is metadata
    stored with the data files. Set ``dealt`` to skip the shuffle if the rows are already
    repartitioned by period.
    """

    table: "Table"
    kind: str
    rows: DataFrame
    label: str | None = None
    buckets: int | None = None
    note: dict | None = None
    dealt: bool = False


class UncommittedPart(NamedTuple):
    """A fully written part, and the parts that were already committed when the write started."""

    part: Part
    predecessors: list[Part]


class Table:
    """A table in a store. Writes return the rows they wrote, read back from storage."""

    def __init__(self, store: "Store", spec: TableSpec):
        self.store = store
        self.spec = spec
        self._replaced_by = spec.group or spec.key

    def read(
        self, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the date range ``[since, until)``.

        Partitions outside the range are pruned.
        """
        return self._resolved(self.contents(), since, until)

    def read_before(self, label: str) -> DataFrame:
        """Read the snapshot immediately preceding the write with this label."""
        earlier_parts = takewhile(lambda part: part.label != label, self._parts())
        return self._resolved(self.contents(list(earlier_parts)))

    def unresolved(
        self, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Read without merging upserts. This avoids a join but may include superseded rows."""
        return self._scan(self.contents().folders, since, until)

    def contents(self, parts: list[Part] | None = None) -> Contents:
        """Return the folders in the current snapshot, or in the snapshot defined by ``parts``."""
        parts = self._parts() if parts is None else parts
        snapshot = self.store.adopted.get(self.spec.name, Contents([], []))
        if patch := next(
            (part for part in reversed(parts) if part.kind == PATCH), None
        ):
            path = self._path(patch.name)
            snapshot = Contents([*self._note_at(path)["kept"], path], [])
            parts = parts[parts.index(patch) + 1 :]
        for part in parts:
            snapshot = snapshot.after(part, self._path(part.name))
        return snapshot

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        return self._write(TableWrite(self, APPEND, df, label))

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(TableWrite(self, FULL, df, label))

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert by key or by group. Only ``df`` is written, and it must have one row per key."""
        return self._write(TableWrite(self, UPSERT, df, label))

    def remove(
        self,
        df: DataFrame,
        id_column: str,
        label: str | None = None,
        among: Column | None = None,
    ) -> None:
        """Delete rows from an append-only table, rewriting only the affected partitions.

        Unpartitioned folders are also rewritten. The high-water mark of ``id_column`` is saved
        (see ``highest``) so that IDs are never reused. ``among`` is an optional predicate that
        every row of ``df`` must satisfy; stored rows that do not satisfy it bypass the join.
        """
        retained_paths, rewrite_df = self._apart_from_periods_of(df)
        metadata = {"kept": retained_paths, id_column: self.highest(id_column)}
        self._write_without(
            TableWrite(self, PATCH, rewrite_df, label, note=metadata), df, among
        )

    def amend(
        self, without: DataFrame, adding: DataFrame, among: Column | None = None
    ) -> None:
        """Atomically delete the keys in ``without`` and insert the replacements in ``adding``.

        In a partitioned table, only partitions containing those keys or uncompacted upserts are
        rewritten. See ``remove`` for ``among``.
        """
        retained_paths, rewrite_df = self._apart_from_periods_of(without)
        write = TableWrite(
            self,
            PATCH if retained_paths else FULL,
            rewrite_df,
            note={"kept": retained_paths},
        )
        self._write_without(write, without, among, adding.select(self.spec.columns))

    def overlaid_with(self, df: DataFrame) -> DataFrame:
        """Return the table with ``df`` merged in, for a full overwrite when many rows change."""
        key = self.spec.key
        value_columns = ", ".join(name for name in self.spec.columns if name not in key)
        existing = self.read().selectExpr(*key, f"struct({value_columns}) AS old")
        joined = df.selectExpr(*key, f"struct({value_columns}) AS new").join(
            existing, key, "full"
        )
        return joined.selectExpr(*key, "coalesce(new, old) AS kept").selectExpr(
            *key, "kept.*"
        )

    def compact(self, buckets: int | None = None) -> None:
        """Compact all parts into one Parquet folder, sorted by key within each file.

        ``buckets`` buckets a bar table by series, in this and all later rewrites. Merges and
        windows then shuffle only the rows changed since. Pass 0 to disable bucketing.
        """
        if buckets and self.spec.key != BAR_JOIN_KEY:
            raise ValueError(
                f"{self.spec.name} is not keyed by bar, so buckets could be skewed"
            )
        sorted_df = self.read().sortWithinPartitions(self.spec.key)
        self._write(TableWrite(self, FULL, sorted_df, buckets=buckets))

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first, excluding upsert compactions."""
        return [
            part.label for part in self._parts() if not part.kind.startswith(FOLDED)
        ]

    def has(self, label: str) -> bool:
        return label in self.labels()

    def written(self, *labels: str) -> DataFrame:
        """Read the rows written under these labels, including audit columns (``remarks``)."""
        return self._rows_of([part for part in self._parts() if part.label in labels])

    def highest(self, id_column: str) -> int:
        """Return the high-water mark of a column that grows across appends, without a full scan."""
        for path in reversed(self.contents().settled):
            if (part := Part.at(path)) and part.kind == PATCH:
                return self._note_at(path)[id_column]
            max_row = (
                self._scan([path]).select(id_column).orderBy(desc(id_column)).first()
            )
            if max_row:
                return max_row[id_column]
        return 0

    def is_larger_than(self, threshold_bytes: int) -> bool:
        """Return whether the table's size exceeds the threshold, without running a Spark job."""
        sizes = (
            Folder(self.store.spark, path).size() for path in self.contents().folders
        )
        return any(total > threshold_bytes for total in accumulate(sizes))

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted parts for a retention job to delete between runs."""
        active_paths = set(self.contents().folders)
        part_names = filter(
            PART_NAME_PATTERN.fullmatch, self.store.folder.names(self.spec.name)
        )
        partially_active_paths = set(map(posixpath.dirname, active_paths))
        return [
            folder
            for path in map(self._path, part_names)
            for folder in (
                self._periods(path) if path in partially_active_paths else [path]
            )
            if folder not in active_paths
        ]

    def draft(self, write: TableWrite) -> UncommittedPart:
        """Write an uncommitted part, or return the existing part if the label is committed."""
        token = uuid.uuid4().hex[:12]
        label = write.label or token
        if not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label takes letters, digits, '_' and '-', not {label!r}"
            )
        parts = self._parts()
        for part in parts:
            if part.label == label:
                return UncommittedPart(part, parts)

        part_number = self._free_number(parts)
        snapshot = self.contents(parts)
        buckets = snapshot.buckets if write.buckets is None else write.buckets
        df = self._conformed(write.rows)
        kind = self._kind_to_store(write.kind, snapshot)
        if buckets and kind == FULL:
            part = Part(part_number, f"{FULL}-{buckets}", label, token)
            tables.write_bucketed(df, self._path(part.name), buckets)
        elif self._is_worth_partitioning(df):
            part = Part(part_number, kind, label, DATED_PREFIX + token)
            tables.write_partitioned(df, self._path(part.name), self.spec, write.dealt)
        else:
            part = Part(part_number, kind, label, token)
            df.write.parquet(self._path(part.name))
        if write.note:
            Folder(self.store.spark, self._path(part.name)).create(
                _METADATA_FILE, json.dumps(write.note)
            )
        return UncommittedPart(part, parts)

    def publish(self, pending: UncommittedPart) -> None:
        """Commit a part by exclusively claiming its number and then writing its commit marker."""
        if pending.part in pending.predecessors:
            return
        folder = self.store.folder
        claim_path = f"{self.spec.name}/{CLAIMS}/{pending.part.number}"
        if self._parts() != pending.predecessors or not folder.try_create(claim_path):
            raise RuntimeError(
                f"another job wrote {self.spec.name} meanwhile; try again"
            )
        folder.create(f"{self.spec.name}/{MARKERS}/{pending.part.name}")
        self.store.announce(self)
        recent_paths = self.contents([*pending.predecessors, pending.part]).upserts[
            -FOLD_AFTER_UPSERTS:
        ]
        upsert_counts = [Part.at(path).upserts for path in recent_paths]
        if (
            len(upsert_counts) == FOLD_AFTER_UPSERTS
            and upsert_counts[0] <= upsert_counts[-1]
        ):
            self._write(
                TableWrite(
                    self, f"{FOLDED}-{sum(upsert_counts)}", self._newest(recent_paths)
                )
            )

    def _resolved(self, snapshot: Contents, *date_bounds: Column | None) -> DataFrame:
        base_paths, upsert_paths, buckets = snapshot
        if buckets:
            base_df = tables.read_bucketed(
                self.store.spark, base_paths[0], self.spec.schema, buckets
            )
            base_df = self._between(base_df, *date_bounds)
        else:
            base_df = self._scan(base_paths, *date_bounds)
        if not upsert_paths:
            return base_df
        latest_upserts = self._newest(upsert_paths, *date_bounds)
        if self.spec.group:
            latest_upserts = latest_upserts.dropna(subset=self.spec.key)
        if buckets:
            latest_upserts = latest_upserts.repartition(buckets, *SERIES_JOIN_KEY)
        all_upserts = self._scan(upsert_paths, *date_bounds)
        return latest_upserts.unionByName(
            base_df.join(all_upserts, self._replaced_by, "left_anti")
        )

    def _apart_from_periods_of(self, df: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the partition paths unaffected by ``df`` or upserts, and the rows outside them."""
        snapshot = self.contents()
        folders = [
            folder for path in snapshot.settled for folder in self._periods(path)
        ]
        partitions = [
            path for path in folders if posixpath.basename(path).startswith("period=")
        ]
        if not partitions:
            return [], self._resolved(snapshot)
        changes = stack(df, self._scan(snapshot.upserts))
        periods = changes.select(tables.period_of_rows(self.spec)).distinct().collect()
        affected = {f"period={period}" for (period,) in periods}
        retained = {
            path for path in partitions if posixpath.basename(path) not in affected
        }
        return sorted(retained), self._resolved(
            snapshot._replace(settled=sorted(set(folders) - retained))
        )

    def _free_number(self, parts: list[Part]) -> str:
        """Return the next part number, skipping any claimed by a writer that never committed."""
        candidates = (
            f"{n:06d}" for n in count(int(parts[-1].number) + 1 if parts else 1)
        )
        claims_dir = f"{self.spec.name}/{CLAIMS}"
        return next(
            n for n in candidates if not self.store.folder.exists(f"{claims_dir}/{n}")
        )

    def _is_worth_partitioning(self, df: DataFrame) -> bool:
        """Return whether the table or its input is large enough to partition without tiny files."""
        if not self.spec.period:
            return False
        threshold_bytes = tables.small_table_bytes(self.store.spark)
        return (
            self.is_larger_than(threshold_bytes)
            or tables.input_bytes(df) >= threshold_bytes
        )

    def _periods(self, path: str) -> list[str]:
        """List a part's partition folders, or just ``path`` if it is not a partitioned part."""
        if not (part := Part.at(path)) or not part.is_dated:
            return [path]
        names = Folder(self.store.spark, path).names()
        return [f"{path}/{name}" for name in names if name.startswith("period=")]

    def _note_at(self, path: str) -> dict:
        return json.loads(Folder(self.store.spark, path).read_text(_METADATA_FILE))

    def _write(self, write: TableWrite) -> DataFrame:
        pending = self.draft(write)
        self.publish(pending)
        return self._rows_of([pending.part])

    def _write_without(
        self,
        write: TableWrite,
        delete_keys: DataFrame,
        among: Column | None,
        *adding: DataFrame,
    ) -> None:
        """Rewrite stored rows, dropping matches for ``delete_keys`` and inserting ``adding``."""
        if is_partitioned := self._is_worth_partitioning(write.rows):
            remaining_df = remove_rows_by_key(write.rows, delete_keys, self.spec, among)
            adding = [
                tables.dealt_by_period(df, self.spec).drop("period") for df in adding
            ]
        else:
            remaining_df = write.rows.join(delete_keys, self.spec.key, "left_anti")
        self._write(
            write._replace(rows=stack(remaining_df, *adding), dealt=is_partitioned)
        )

    def _kind_to_store(self, requested_kind: str, snapshot: Contents) -> str:
        """Return the part kind that is equivalent to ``requested_kind`` and cheapest to read."""
        if requested_kind == UPSERT and not snapshot.folders and not self.spec.group:
            return APPEND
        # Appending unbucketed files would break the bucketed layout.
        return (
            UPSERT if requested_kind == APPEND and snapshot.buckets else requested_kind
        )

    def _rows_of(self, parts: list[Part]) -> DataFrame:
        extended_table = self.store.table(
            replace(self.spec, types=self.spec.types | self.spec.remarks)
        )
        return extended_table._scan([self._path(part.name) for part in parts])

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, keeping any audit columns (``remarks``) it has."""
        audit_types = {
            name: dtype
            for name, dtype in self.spec.remarks.items()
            if name in df.columns
        }
        schema = schemas.build_struct_type(self.spec.types | audit_types)
        return df.selectExpr(*schema.names).to(schema)

    def _parts(self) -> list[Part]:
        names = self.store.folder.names(f"{self.spec.name}/{MARKERS}")
        return sorted(
            (Part(*name.split(".")) for name in names),
            key=lambda part: int(part.number),
        )

    def _newest(
        self, upsert_paths: list[str], *date_bounds: Column | None
    ) -> DataFrame:
        scans = [self._scan([path], *date_bounds) for path in upsert_paths]
        if len(scans) == 1:
            return scans[0]
        indexed_scans = [scan.withColumn("nth", lit(i)) for i, scan in enumerate(scans)]
        rank = F.rank().over(Window.partitionBy(self._replaced_by).orderBy(desc("nth")))
        return (
            stack(*indexed_scans)
            .withColumn("age", rank)
            .filter("age = 1")
            .drop("nth", "age")
        )

    def _path(self, name: str) -> str:
        return f"{self.store.root}/{self.spec.name}/{name}"

    def _scan(self, paths: list[str], *date_bounds: Column | None) -> DataFrame:
        """Union separate scans of unpartitioned parts, partitioned parts and any other folders."""
        spark = self.store.spark
        parts_by_path = dict(zip(paths, map(Part.at, paths)))
        unpartitioned = [
            path for path, part in parts_by_path.items() if part and not part.is_dated
        ]
        partitioned = [
            path for path, part in parts_by_path.items() if part and part.is_dated
        ]
        other_paths = [path for path, part in parts_by_path.items() if not part]
        path_groups = (
            list(filter(None, [unpartitioned, other_paths])) if paths else [[]]
        )
        scans = [
            tables.read_parquet(spark, group, self.spec.schema) for group in path_groups
        ]
        if partitioned:
            scans.append(tables.read_partitioned(spark, partitioned, self.spec))
        return stack(*[self._between(scan, *date_bounds) for scan in scans])

    def _between(
        self, df: DataFrame, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Filter to the date range ``[since, until)``, pruning partitions where possible."""
        period = self.spec.period
        is_partitioned = period and "period" in df.columns
        if since is not None:
            df = df.filter(col(period.column) >= since)
        if until is not None:
            df = df.filter(col(period.column) < until)
        if is_partitioned and since is not None:
            df = df.filter(df.period >= tables.period_number(since, period))
        if is_partitioned and until is not None:
            df = df.filter(df.period <= tables.period_number(until, period))
        return df.drop("period") if is_partitioned else df


class Store:
    """The seven core tables under one root path, plus any additional tables created by jobs."""

    # Maps each session to the store root it listens to and its post-write callback.
    _followed: WeakKeyDictionary = WeakKeyDictionary()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopt: Mapping[str, str | Contents] | None = None,
    ):
        """Open the store at ``root``, creating it with empty tables if it does not exist.

        ``adopt`` maps table names to existing Parquet data that initializes a new store. Those
        files are read in place and are never copied or modified.
        """
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.after_write: Callable[[Table], None] = lambda table: None
        self.adopted = self._define(_normalize_sources(adopt or {}))

        self.raw_bars = self.table(schemas.RAW_BARS)
        self.staged_bars = self.table(schemas.STAGED_BARS)
        self.curated_bars = self.table(schemas.CURATED_BARS)
        self.watermarks = self.table(schemas.WATERMARKS)
        self.watchlist = self.table(schemas.WATCHLIST)
        self.runs = self.table(schemas.RUNS)
        self.symbol_runs = self.table(schemas.SYMBOL_RUNS)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return Folder(spark, root).exists(_DEFINITION_FILE)

    def branch(
        self, root: str, specs: Sequence[TableSpec] = schemas.STORE_TABLES
    ) -> "Store":
        """Shallow-clone the given tables into a new store, for testing a job in isolation."""
        return Store(
            self.spark, root, {spec.name: self.table(spec).contents() for spec in specs}
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def follow(self, on_write: Callable[[Table], None]) -> None:
        """Register a callback for this session's writes under this root, from any ``Store``."""
        self._followed[self.spark] = self.root, on_write

    def announce(self, table: Table) -> None:
        root, on_write = self._followed.get(self.spark, (None, None))
        if root == self.root:
            on_write(table)
        self.after_write(table)

    def commit(self, *writes: TableWrite) -> None:
        """Run writes to different tables concurrently, and commit them in the given order.

        This keeps the cluster busy while any write has pending tasks, with the same failure
        guarantees as running the writes sequentially.
        """
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(write.table.draft), write
                )
                for write in writes
            ]
            for write, future in zip(writes, futures):
                write.table.publish(future.result())

    def obsolete_folders(self) -> list[str]:
        """Return ``Table.obsolete_folders`` for every table, including non-core tables."""
        table_names = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        all_tables = [
            self.table(TableSpec(name, key=[], types={})) for name in table_names
        ]
        return [path for table in all_tables for path in table.obsolete_folders()]

    def _define(self, adopt: dict[str, Contents]) -> dict[str, Contents]:
        """Initialize a new store or validate existing schemas, and return the adopted sources."""
        table_schemas = {
            spec.name: spec.schema.simpleString() for spec in schemas.STORE_TABLES
        }
        if not self.folder.exists(_DEFINITION_FILE):
            for name in table_schemas:
                self.folder.make(name)
            temp_file = f"{_DEFINITION_FILE}.{uuid.uuid4().hex}"
            self.folder.create(
                temp_file,
                json.dumps({"tables": table_schemas, "adopted": adopt}, indent=2),
            )
            self.folder.move(temp_file, _DEFINITION_FILE)
        definition = json.loads(self.folder.read_text(_DEFINITION_FILE))
        if definition["tables"] != table_schemas:
            raise ValueError(f"the store at {self.root} was created with other schemas")
        adopted = _normalize_sources(definition["adopted"])
        if adopt and adopt != adopted:
            raise ValueError(
                f"the store at {self.root} exists and cannot adopt other tables"
            )
        return adopted


def _normalize_sources(sources: Mapping[str, str | Sequence]) -> dict[str, Contents]:
    return {
        name: Contents([source], []) if isinstance(source, str) else Contents(*source)
        for name, source in sources.items()
    }
