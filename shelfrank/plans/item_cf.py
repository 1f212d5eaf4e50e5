"""Item-to-item collaborative filtering job that generates candidates from the event log in persisted stages."""

import json
import logging
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import baskets, implicit, neighbors, overlaps
from shelfrank.operators.baskets import USER_BASKET_SIZE
from shelfrank.operators.events import purchased_pairs
from shelfrank.schemas import USER_ITEM_KEY
from shelfrank.session import run_concurrently
from shelfrank.sources.datasets import read_fact, write_candidate_lines
from shelfrank.sources.scores import write_score_lines
from shelfrank.storage import filesystem, versions
from shelfrank.storage.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    materialize_all,
    scratch_scope,
)
from shelfrank.storage.tables import StoredTable

log = logging.getLogger(__name__)

# The only event log columns this job reads.
INPUT_COLUMNS = [
    "row_no",
    *USER_ITEM_KEY,
    "category",
    "label",
    "add2cart",
    "coupon_used",
    "collect_num",
    "like_num",
]

STAGE_SCHEMAS = {
    "category_top_items": "category string, item_id string, row_count bigint",
    "ratings": "user_id string, item_id string, implicit bigint",
    "item_totals": "item_id string, total bigint",
    "purchases": "user_id string, item_id string",
    "cooccurrence": "item_i string, item_j string, users bigint",
    "similarity": "item_i string, item_j string, users bigint, sim double",
    "neighbors": "item_id string, neighbor_id string, sim double, rank int",
    "candidates": "user_id string, item_id string, cf_score double, rank int",
}

RESUME_STAGES = ("ratings", "item_totals", "purchases", "cooccurrence")

_LOG_SCHEMA = (
    "run_id string, stage string, finished_at timestamp, seconds double, bytes bigint"
)


class Stages:
    """Reads and writes the named stages in an output folder, logging their durations and sizes.

    Each stage is tagged with its run id so that stages from different runs are never mixed.
    """

    def __init__(self, spark: SparkSession, output: str, run_id: str | None = None):
        self.spark = spark
        self.output = str(output)
        self.run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"

    @classmethod
    def of_stopped_run(cls, spark: SparkSession, output: str) -> "Stages":
        """Load the last run in ``output``; raise if required stages are missing, incomplete or from different runs."""
        latest_versions = {
            name: versions.list_versions(spark, f"{output}/{name}")[-1:]
            for name in RESUME_STAGES
        }
        if missing := [
            name
            for name, latest in latest_versions.items()
            if not (latest and latest[0].is_finished(spark))
        ]:
            raise FileNotFoundError(
                f"cannot resume from {output}: missing or unfinished: {', '.join(missing)}"
            )
        run_ids = {name: latest[0].tag for name, latest in latest_versions.items()}
        if len(set(run_ids.values())) > 1:
            raise ValueError(
                f"cannot resume from {output}: the stages come from different runs: {run_ids}"
            )
        return cls(spark, output, run_ids["ratings"])

    def folder(self, name: str) -> str:
        """Return the output path of a stage."""
        return f"{self.output}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a stage with its declared schema."""
        return self._table(name).read()

    def read_input(self, fact_path: str) -> DataFrame:
        """Read the job's input. CSV lines with too few fields are quarantined in ``rejected_lines``."""
        return read_fact(self.spark, fact_path, self.folder("rejected_lines"))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a stage, log its duration and size, and return the stored DataFrame."""
        start_time = time.monotonic()
        stored = self._table(name).replace(df, self.run_id)
        self._log(name, time.monotonic() - start_time)
        return stored

    def read_log(self) -> DataFrame:
        """Return the stage log, with one row per stage write across all runs."""
        return self.spark.read.schema(_LOG_SCHEMA).json(self.folder("stage_log"))

    def record_cut(self, truncation: baskets.BasketTruncation) -> None:
        """Write this run's basket truncation statistics to ``basket_cut`` as JSON."""
        with versions.new_version(self.spark, self.folder("basket_cut")) as path:
            filesystem.create_text_file(
                self.spark, f"{path}/cut.json", json.dumps(truncation._asdict()) + "\n"
            )

    def _table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark,
            self.folder(name),
            STAGE_SCHEMAS[name],
            **COMPACT_PARQUET_OPTIONS,
        )

    def _log(self, name: str, seconds: float) -> None:
        size = filesystem.size_in_bytes(
            self.spark,
            versions.list_live_versions(self.spark, self.folder(name))[-1].path,
        )
        now = datetime.now(timezone.utc)
        entry = dict(
            run_id=self.run_id,
            stage=name,
            finished_at=now.isoformat(),
            seconds=seconds,
            bytes=size,
        )
        path = f"{self.folder('stage_log')}/{now:%Y%m%dT%H%M%S%f}-{name}.json"
        filesystem.create_text_file(self.spark, path, json.dumps(entry) + "\n")
        log.info("stage %s: %.1f s, %d bytes", name, seconds, size)


def run_item_cf(
    spark: SparkSession,
    fact_path: str,
    output: str,
    symmetric: bool = False,
    basket_size: int = USER_BASKET_SIZE,
) -> DataFrame:
    """Run the full job on a fact table or its CSV export, overwriting every stage; return the stored candidates.

    If the input is missing, the job fails before writing anything.
    """
    stages = Stages(spark, output)
    store_early_stages(stages.read_input(fact_path), stages, basket_size)
    return store_late_stages(stages, symmetric)


def resume_item_cf(
    spark: SparkSession, output: str, symmetric: bool = False
) -> DataFrame:
    """Resume an interrupted run at the similarity stage, using only its persisted stages."""
    return store_late_stages(Stages.of_stopped_run(spark, output), symmetric)


def store_early_stages(
    events: DataFrame, stages: Stages, basket_size: int = USER_BASKET_SIZE
) -> None:
    """Persist every stage that reads the event log, up to and including the expensive co-occurrence counts."""

    def store_pair_counts() -> None:
        top_items = stages.store(
            "category_top_items", baskets.category_top_items(events)
        )
        basket_items = baskets.proxy_baskets(events, top_items)
        stages.store(
            "cooccurrence",
            baskets.count_pairs(
                basket_items, size=basket_size, on_cut=stages.record_cut
            ),
        )

    def store_ratings_and_totals() -> None:
        ratings = stages.store(
            "ratings", implicit.implicit_ratings(events, by_user=True)
        )
        stages.store("item_totals", implicit.item_totals(ratings))

    def store_purchases() -> None:
        stages.store("purchases", purchased_pairs(events))

    with scratch_scope(stages.spark, "baskets"):
        run_concurrently(
            stages.spark, store_pair_counts, store_ratings_and_totals, store_purchases
        )


def store_late_stages(stages: Stages, symmetric: bool = False) -> DataFrame:
    """Compute and persist similarity, neighbors and candidates from the early stages; return the candidates."""
    pair_counts = stages.read("cooccurrence")
    totals = stages.read("item_totals")
    similarity = stages.store(
        "similarity", neighbors.item_similarity(pair_counts, totals)
    )
    nearest_neighbors = stages.store(
        "neighbors", neighbors.top_neighbors(similarity, symmetric=symmetric)
    )
    with scratch_scope(stages.spark, "candidates"):
        candidates = neighbors.neighbor_candidates(
            stages.read("ratings"), nearest_neighbors, stages.read("purchases")
        )
        return stages.store("candidates", candidates)


def export_text(stages: Stages) -> None:
    """Export the stored ratings and candidates as text for consumers that cannot read Parquet."""
    write_score_lines(stages.read("ratings"), stages.folder("ratings_text"))
    write_candidate_lines(stages.read("candidates"), stages.folder("candidates_text"))


def basket_pair_counts(
    events: DataFrame, basket_size: int = USER_BASKET_SIZE, mirrored: bool = False
) -> DataFrame:
    """Compute the co-occurrence stage without persisting upstream stages."""
    return baskets.count_pairs(
        _basket_items(events), size=basket_size, mirrored=mirrored
    )


def basket_similarity(
    events: DataFrame,
    basket_size: int | None = USER_BASKET_SIZE,
    one_way: bool = False,
    mirrored: bool = False,
) -> DataFrame:
    """Compute the similarity stage without persisting upstream stages. ``basket_size=None`` disables truncation.

    Untruncated baskets yield the pairs needed for symmetric neighbors; ``one_way`` adds those for one-way neighbors.
    With ``mirrored``, each pair appears in both directions, so an item's top rows are its symmetric neighbors.
    """
    totals = materialize(
        implicit.item_totals(implicit.visit_scores(events), "score"), compact=True
    )
    if basket_size is None:
        return overlaps.whole_basket_similarity(
            _basket_items(events), totals, one_way=one_way, mirrored=mirrored
        )
    return neighbors.item_similarity(
        basket_pair_counts(events, basket_size, mirrored), totals
    )


def compute_candidates(
    events: DataFrame,
    k: int,
    symmetric: bool = False,
    basket_size: int | None = USER_BASKET_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` candidates, for callers that do not need the persisted stages."""
    similarity = basket_similarity(
        events, basket_size, one_way=not symmetric, mirrored=symmetric
    )
    ratings = implicit.implicit_ratings(events, by_user=True)
    nearest_neighbors = neighbors.top_neighbors(similarity)
    return neighbors.neighbor_candidates(
        *materialize_all(ratings, nearest_neighbors, compact=True), k=k
    )


def whole_history_candidates(events: DataFrame, k: int) -> DataFrame:
    """Compute candidates from untruncated baskets and symmetric neighbors, avoiding bias from id ordering."""
    return compute_candidates(events, k, symmetric=True, basket_size=None)


def _basket_items(events: DataFrame) -> DataFrame:
    return baskets.proxy_baskets(events, baskets.category_top_items(events))
