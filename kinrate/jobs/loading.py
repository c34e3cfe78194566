"""Load input files into typed tables and quarantine invalid lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR
from kinrate.operators.joins import lookup_join
from kinrate.operators.ranking import number_rows
from kinrate.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_observed,
    scratch_scope,
)
from kinrate.sources.csv_lines import read_pairs, read_ratings
from kinrate.sources.lines import (
    HEADER,
    OK,
    LINEAGE_COLUMNS,
    LINEAGE_SCHEMA,
    Files,
    get_valid_lines,
    iter_filename_batches,
    get_rejected_lines,
    stat_files,
)
from kinrate.sources.manifest import (
    COPIED,
    EDITION,
    GROWN,
    REPLACED,
    UNTOUCHED,
    ChangedFileError,
    FileManifest,
)
from kinrate.sources.stored import StoredTable
from kinrate.sources.tables import FILES_PER_BATCH

QUARANTINE_SCHEMA = f"{LINEAGE_SCHEMA}, reason string, line string"
PAIR_SCHEMA = "user_id string, business_id string"

LOAD_REPORT = (*EDITION, "n_lines", "outcome")


@dataclass(frozen=True)
class LoadPolicy:
    """How rating files are loaded, and what to make of those that have been seen before.

    Files are committed ``files_per_batch`` at a time, in path order, so a retry resumes at the interrupted batch.
    With ``refuse_changed``, a file that was appended to or replaced fails the load before anything is written.
    With ``open_all``, files are compared by content even if their size and modification time are unchanged.
    With ``skip_copies``, a file at a new path is skipped if its content was already loaded from another path, e.g.
    when it is moved or resent under a new name. Copies are not recorded, so they are compared again on every load.
    """

    refuse_changed: bool = False
    open_all: bool = False
    skip_copies: bool = False
    files_per_batch: int = FILES_PER_BATCH

    def __post_init__(self) -> None:
        if self.files_per_batch < 1:
            raise ValueError("a batch holds at least one file")


class RatingArchive:
    """Stores every line of the loaded rating files in ``ratings``, ``quarantine`` or ``headers``.

    A line is keyed by file path, ``edition`` (see ``sources.manifest``) and line number, and is loaded
    exactly once. Each load continues from the maximum stored ``seq``, so its ratings are treated as newer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = f"seq bigint, {PAIR_SCHEMA}, stars double, {LINEAGE_SCHEMA}"
        self.ratings = StoredTable(spark, f"{path}/ratings", f"{schema}, edition int")
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", f"{QUARANTINE_SCHEMA}, edition int"
        )
        self.headers = StoredTable(
            spark, f"{path}/headers", f"{LINEAGE_SCHEMA}, edition int"
        )
        self.manifest = FileManifest(spark, f"{path}/manifest")

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the archive from typed historical ratings, with null lineage. No-op if it already has ratings."""
        if self.ratings.is_new():
            self.ratings.append(
                ratings.withColumns(
                    dict.fromkeys((*LINEAGE_COLUMNS, "edition"), F.lit(None))
                )
            )

    def load(self, files: Files, policy: LoadPolicy = LoadPolicy()) -> DataFrame:
        """Incrementally load new lines and report each file's ``edition``, ``n_lines`` and ``outcome``.

        A ``new`` or ``replaced`` file is loaded in full, and a ``grown`` file from its previous offset. A
        ``replayed`` file adds only the lines that an interrupted load missed. An ``untouched`` file is not
        opened, and a ``copied`` file is skipped.
        """

        def load_batch(filenames: list[str], listing: DataFrame) -> DataFrame:
            return self._add(
                read_ratings(self.spark, filenames), listing, policy
            ).select(*LOAD_REPORT)

        def load_and_report() -> DataFrame:
            must_open = F.isnull("edition") | F.lit(policy.open_all)
            file_statuses = self.manifest.recognize(stat_files(self.spark, files))
            listing, metrics = materialize_observed(
                file_statuses, n_to_open=F.count_if(must_open)
            )
            if (
                policy.refuse_changed
                and (metrics["n_to_open"] or 0) > policy.files_per_batch
            ):
                self._refuse_changes(listing.filter(must_open), policy)
            report = (
                listing.filter(~must_open)
                .withColumn("outcome", F.lit(UNTOUCHED))
                .select(*LOAD_REPORT)
            )
            for filenames in iter_filename_batches(
                listing.filter(must_open), policy.files_per_batch
            ):
                report = report.union(
                    materialize_with_cleanup(
                        self.spark, partial(load_batch, filenames, listing)
                    )
                )
            return report

        return materialize_with_cleanup(self.spark, load_and_report)

    def add_batch(self, parsed: DataFrame, policy: LoadPolicy = LoadPolicy()) -> None:
        """Load the parsed lines of complete files, which must include file metadata. Retries add only missing lines."""
        self._add(parsed, parsed.filter(F.col("line_no") == 1), policy)

    def outcomes(self) -> DataFrame:
        """Return every loaded line with its ``status``, plus its parsed values if the status is ``ok``."""
        key_columns = (*LINEAGE_COLUMNS, "edition")
        loaded = self.ratings.read().select(
            *key_columns, F.lit(OK).alias("status"), *PAIR, "stars"
        )
        quarantined = self.quarantine.read().select(
            *key_columns, F.col("reason").alias("status")
        )
        headers = self.headers.read().withColumn("status", F.lit(HEADER))
        return loaded.unionByName(quarantined.union(headers), allowMissingColumns=True)

    def without_superseded(self, df: DataFrame) -> DataFrame:
        """Filter out archive rows from files that were later replaced. Intended for sources that send corrections."""
        latest_editions = self.manifest.last_editions().withColumnRenamed(
            "edition", "last_edition"
        )
        return (
            lookup_join(df, latest_editions, "source")
            .filter("edition <=> last_edition")
            .drop("last_edition")
        )

    def _refuse_changes(self, listing: DataFrame, policy: LoadPolicy) -> None:
        """Check previously seen files for changes up front, so the load fails before any batch is committed."""
        known_files = materialize(
            self.manifest.table.matching(listing, ["source"])
            .select("source")
            .distinct()
        )
        for filenames in iter_filename_batches(known_files, policy.files_per_batch):
            with scratch_scope(self.spark):
                self._identify(read_ratings(self.spark, filenames), policy)

    def _identify(
        self, parsed: DataFrame, policy: LoadPolicy
    ) -> tuple[DataFrame, bool]:
        """Return the files' manifest entries and whether any was partially loaded. Raise if the policy rejects one."""
        is_changed = F.col("outcome").isin(GROWN, REPLACED)
        identified = self.manifest.identify(parsed)
        manifest_entries, metrics = materialize_observed(
            (
                self.manifest.mark_copies(materialize(identified))
                if policy.skip_copies
                else identified
            ),
            n_stopped=F.count_if(F.col("n_begun") > F.col("n_loaded")),
            n_changed=F.count_if(is_changed),
            example=F.min(F.when(is_changed, F.col("source"))),
        )
        if policy.refuse_changed and metrics["n_changed"]:
            raise ChangedFileError(
                f"{metrics['n_changed']} of the files have changed, such as {metrics['example']}"
            )
        return manifest_entries, bool(metrics["n_stopped"])

    def _add(
        self, parsed: DataFrame, file_metadata: DataFrame, policy: LoadPolicy
    ) -> DataFrame:
        """Record the files in the manifest, append the missing lines to each table and return the manifest entries.

        The manifest tracks the offsets of completed loads, so the tables are scanned only after an interrupted load.
        """
        manifest_entries, is_resuming = self._identify(parsed, policy)
        originals = manifest_entries.filter(F.col("outcome") != COPIED)
        self.manifest.record(originals)
        new_lines = lookup_join(
            parsed, originals.select(*EDITION, "n_loaded"), "source", "inner"
        ).filter("line_no > n_loaded")
        last_seq = self.ratings.greatest("seq") or 0
        for table, df in (
            (self.quarantine, get_rejected_lines(new_lines, "edition")),
            (
                self.ratings,
                get_valid_lines(new_lines).withColumn("seq", F.col("seq") + last_seq),
            ),
            (self.headers, new_lines.filter(F.col("status") == HEADER)),
        ):
            table.append(_lacking_in(table, df, originals) if is_resuming else df)
        self.manifest.stamp(originals, file_metadata)
        return manifest_entries


def _lacking_in(table: StoredTable, df: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the rows whose line number is above the table's high-water mark for their file edition."""
    offsets = (
        table.matching(editions, EDITION)
        .groupBy(*EDITION)
        .agg(F.max("line_no").alias("last_stored"))
    )
    return lookup_join(df, materialize(offsets), EDITION).filter(
        F.col("line_no") > F.zeroifnull("last_stored")
    )


def summarize_files(outcomes: DataFrame, file_column: str = "source") -> DataFrame:
    """Count the header, loaded and rejected lines in each file, and average the loaded stars."""
    status = F.col("status")
    return outcomes.groupBy(file_column).agg(
        F.count_if(status == HEADER).alias("n_headers"),
        F.count_if(status == OK).alias("n_loaded"),
        F.count_if(~status.isin(HEADER, OK)).alias("n_rejected"),
        F.avg("stars").alias("mean_stars"),
    )


class RequestBatch:
    """Stores the latest batch of request files in ``requests`` and ``quarantine``.

    A request's ``seq`` is its position in the input, and ``sorted_position`` its row number by user and business.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = f"seq bigint, {PAIR_SCHEMA}, sorted_position bigint, {LINEAGE_SCHEMA}"
        self.requests = StoredTable(spark, f"{path}/requests", schema)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def load(self, input_path: str) -> None:
        """Overwrite the batch with the files at ``input_path``. The stars field is optional."""
        parsed = read_pairs(self.spark, input_path)
        requests, _ = number_rows(
            get_valid_lines(parsed), [*PAIR, "seq"], "sorted_position", start=1
        )
        self.quarantine.replace(get_rejected_lines(parsed))
        self.requests.replace(requests)
