"""Continuous stream scoring, with concurrent model retuning on the labelled rows seen so far.

Two independent queries share an output directory. The scoring query loads the latest published model for each
micro-batch and never blocks on tuning. The tuning query consumes the scored output, so a model never scores a row
that it was trained on.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tabletree.functions.columns import column
from tabletree.functions.draws import DEFAULT_SEED
from tabletree.operators.cleaning import usable_rows
from tabletree.operators.roles import ColumnRoles
from tabletree.sources.storage import make_folder, read_json, staged_parts, write_json
from tabletree.sources.versions import VersionStore
from tabletree.streaming.batches import start_batch_writer
from tabletree.streaming.sources import read_table_stream
from tabletree.trees.model import TreeModel
from tabletree.trees.settings import ParamGrid
from tabletree.trees.tuning import tune_tree

_POLL_SECONDS = 0.2
_POLL_INTERVAL = "200 milliseconds"
_UNLIMITED_FILES = 2**31 - 1
_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class RefreshingScorer:
    """Streaming scorer that stores its published `models` and `scored` batches under the `output` directory."""

    spark: SparkSession
    output: str
    roles: ColumnRoles

    @property
    def models(self) -> VersionStore:
        """Published models. Version 0 is the initial scoring model."""
        return VersionStore(self.spark, f"{self.output}/models")

    @property
    def scored(self) -> VersionStore:
        """Scored output, with one version per micro-batch."""
        return VersionStore(self.spark, f"{self.output}/scored")

    @property
    def decisions(self) -> VersionStore:
        """Retuning decisions, with one version per micro-batch of the tuning query."""
        return VersionStore(self.spark, f"{self.output}/decisions")

    def backlog(self) -> int:
        """Return the number of scored batches that the tuning query has not finished processing."""
        n_processed = self._last_decision()["n_batches"]
        return len(self.scored.numbers()) - n_processed

    def publish(self, model: TreeModel) -> None:
        """Publish `model` as the latest version, to be used from the next micro-batch."""
        with self.models.adding() as staging_path:
            model.write(staging_path)

    def predictions(self) -> DataFrame:
        """Return all rows scored so far, with `model_version`, `predicted` and `confidence`."""
        return self.spark.read.parquet(self.scored.path).drop("version")

    def start_scoring(
        self, rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that scores the stream `rows`. Requires a published model."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = self.models.numbers()[-1]
            scored_df = TreeModel.load(self.spark, self.models.folder(version)).score(
                batch_df
            )
            output_columns = [
                *map(column, self.roles.columns),
                lit(version).alias("model_version"),
            ]
            with self.scored.adding(batch_id) as staging_path:
                scored_df.select(
                    *output_columns, "predicted", "confidence"
                ).write.parquet(staging_path)

        return start_batch_writer(rows, self.scored, score_batch, interval)

    def start_tuning(
        self,
        growth_factor: float = 1.25,
        grid: ParamGrid = ParamGrid(),
        seed: int = DEFAULT_SEED,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Retune whenever the usable row count reaches `growth_factor` times the current model's training size.

        Geometric growth keeps the total retuning cost within a constant multiple of the last run's cost.
        """

        def retune_if_needed(_: DataFrame, batch_id: int) -> None:
            last_decision = self._last_decision()
            batch_paths = self.scored.folders()
            new_paths = batch_paths[last_decision["n_batches"] :]
            n_seen = last_decision["n_rows"] + (
                self._usable(new_paths).count() if new_paths else 0
            )
            current_model = TreeModel.load(self.spark, self.models.folders()[-1])
            n_trained = current_model.nodes.agg(F.max("n_rows")).first()[0] or 0
            should_retune = n_seen > n_trained and n_seen >= max(
                growth_factor * n_trained, 2 * max(grid.min_rows)
            )
            if should_retune:
                self.publish(
                    tune_tree(self._usable(batch_paths), self.roles, grid, seed).model
                )
            with self.decisions.adding(batch_id) as staging_path:
                decision = {
                    "n_batches": len(batch_paths),
                    "n_rows": n_seen,
                    "retuned": should_retune,
                }
                write_json(self.spark, f"{staging_path}/decision.json", decision)

        make_folder(self.spark, self.scored.path)
        scored_stream = read_table_stream(
            self.spark, self.scored.path, "model_version int", _UNLIMITED_FILES
        )
        return start_batch_writer(
            scored_stream, self.decisions, retune_if_needed, interval
        )

    def backfill(
        self,
        rows: DataFrame,
        order_by: str,
        waves: int,
        grid: ParamGrid = ParamGrid(),
        lead: int = 3,
    ) -> DataFrame:
        """Replay stored rows through both queries in `waves` chunks of similar size, and return `predictions`.

        Scoring runs concurrently with tuning and could finish before the first retuned model is published, so the
        input is throttled to at most `lead` chunks ahead of tuning. Returns once tuning has also processed the last
        chunk. All chunks are staged in one pass, each with enough files to spread scoring across all cores.
        """
        inbox = VersionStore(self.spark, f"{self.output}/inbox")
        probabilities = [chunk_id / waves for chunk_id in range(1, waves)]
        boundaries = (
            sorted(set(rows.approxQuantile(order_by, probabilities, 0.001)))
            if probabilities
            else []
        )
        chunk_id_col = sum(
            ((column(order_by) > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )
        make_folder(self.spark, inbox.path)
        input_stream = read_table_stream(
            self.spark, inbox.path, rows.schema, _UNLIMITED_FILES
        )
        n_files = (len(boundaries) + 1) * self.spark.sparkContext.defaultParallelism
        rows_per_file = max(math.ceil(rows.count() / n_files), _MIN_ROWS_PER_FILE)
        pending_df = rows.filter(~chunk_id_col.isin(inbox.numbers()))
        with ExitStack() as stack:
            publish_chunk = stack.enter_context(
                staged_parts(pending_df, chunk_id_col, self.output, rows_per_file)
            )
            scoring_query = self.start_scoring(input_stream, _POLL_INTERVAL)
            stack.callback(scoring_query.stop)
            tuning_query = self.start_tuning(grid=grid, interval=_POLL_INTERVAL)
            stack.callback(tuning_query.stop)
            for chunk_id in range(len(boundaries) + 1):
                while self.backlog() >= lead and not tuning_query.awaitTermination(
                    _POLL_SECONDS
                ):
                    continue
                if chunk_id not in inbox:
                    with inbox.adding(chunk_id) as staging_path:
                        publish_chunk(chunk_id, staging_path)
                scoring_query.processAllAvailable()
            tuning_query.processAllAvailable()
        return self.predictions()

    def _last_decision(self) -> dict:
        if not (versions := self.decisions.numbers()):
            return {"n_batches": 0, "n_rows": 0}
        return read_json(
            self.spark, f"{self.decisions.folder(versions[-1])}/decision.json"
        )

    def _usable(self, batch_paths: list[str]) -> DataFrame:
        return usable_rows(
            self.spark.read.parquet(*batch_paths).select(
                *map(column, self.roles.columns)
            ),
            self.roles,
        )
