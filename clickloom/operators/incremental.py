"""Incrementally updated features and blends, for both scheduled refreshes and streaming.

Each class manages persisted tables in a folder. ``add`` takes a named batch of either clicks with
time fields or scores. It reads only the buckets and shuffles only the stored rows that share a key
with the batch. It is idempotent: committed batches are skipped and interrupted calls can be retried.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    expr,
    lit,
    map_from_entries,
    max_by,
    raise_error,
    size,
    struct,
    try_divide,
    when,
)

from clickloom import storage
from clickloom.functions.keys import all_not_null
from clickloom.functions.statistics import row_mean
from clickloom.operators import specs
from clickloom.operators.features import add_features
from clickloom.operators.lookups import left_join_lookup
from clickloom.operators.scores import model_columns
from clickloom.operators.slices import SLICE, Cuts, find_cuts, repartition_if_large
from clickloom.session import parallel_map
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.tables import FILE_ORDER, LABEL, TIME_ORDER, VISITOR_KEY


class AppUsage:
    """Statistics per (ip, app), stored as exact sums and as sets of codes.

    Codes are in 0..65535, so set size is bounded regardless of the number of clicks in a group.
    """

    KEYS = ("ip", "app")
    SUMS = ("clicks", "count_channel", "channel_sum", "channel_squares", "hour_sum")
    SETS = ("systems", "channels")

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "ip bigint, app int, clicks bigint, count_channel bigint, channel_sum bigint, "
            "channel_squares decimal(24,0), hour_sum bigint, "
            "systems array<int>, channels array<int>"
        )
        self.table = BatchTable(spark, folder, schema, self.KEYS, bucket_by=self.KEYS)

    @storage.short_lived_stages()
    def add(self, batch_id: str, clicks: DataFrame) -> None:
        """Aggregate the batch and upsert the statistics of the affected groups."""
        if self.table.has(batch_id):
            return
        grouped = clicks.filter(all_not_null(self.KEYS)).groupBy(*self.KEYS)
        batch_stats_df = storage.stage(
            grouped.agg(
                count("*").alias("clicks"),
                count("channel").alias("count_channel"),
                F.sum("channel").alias("channel_sum"),
                expr("sum(decimal(channel) * channel)").alias("channel_squares"),
                F.sum("hour").alias("hour_sum"),
                collect_set("os").alias("systems"),
                collect_set("channel").alias("channels"),
            )
        )
        stored_df = self.table.read_matching(batch_stats_df.select(*self.KEYS))
        previous_stats_df = stored_df.select(
            *self.KEYS, struct(*self.SUMS, *self.SETS).alias("old")
        )
        merged_df = batch_stats_df.join(
            previous_stats_df, list(self.KEYS), "left"
        ).selectExpr(
            *self.KEYS,
            *[
                f"ifnull({name}, 0) + ifnull(old.{name}, 0) AS {name}"
                for name in self.SUMS
            ],
            *[
                f"array_union({name}, ifnull(old.{name}, array())) AS {name}"
                for name in self.SETS
            ],
        )
        self.table.write(batch_id, merged_df)

    def read(self) -> DataFrame:
        """Return the statistics over all processed batches."""
        n = col("count_channel")
        channel_sum = col("channel_sum").cast("decimal(18,0)")
        variance_numerator = (
            n.cast("decimal(13,0)") * col("channel_squares") - channel_sum * channel_sum
        )
        return self.table.read().select(
            *self.KEYS,
            "clicks",
            "count_channel",
            size("systems").cast("long").alias("uniq_os"),
            size("channels").cast("long").alias("uniq_channel"),
            try_divide(variance_numerator.cast("double"), n * (n - 1.0)).alias(
                "var_channel"
            ),
            (col("hour_sum") / col("clicks")).alias("mean_hour"),
        )


class NextClicks:
    """Seconds from each click to the same visitor's next click, corrected for late-arriving clicks.

    Stored gaps are sorted by end time, with open-ended gaps kept separately at the end. This lets
    the scan for a batch skip gaps that ended before its earliest click.
    """

    NEVER = 2**63 - 1

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "split string, split_rank int, click_id bigint, ip bigint, app int, device int, "
            "os int, epoch_seconds bigint, next_gap bigint, ends bigint, revised boolean"
        )
        self.table = BatchTable(
            spark, folder, schema, FILE_ORDER, VISITOR_KEY, sort_by=["ends"]
        )

    @storage.short_lived_stages()
    def add(self, batch_id: str, clicks: DataFrame) -> None:
        """Insert the batch's clicks, and update the stored clicks whose gap they change."""
        if self.table.has(batch_id):
            return
        batch_df = clicks.select("split", *VISITOR_KEY, *TIME_ORDER)
        by_visitor = batch_df.filter(all_not_null(VISITOR_KEY)).groupBy(*VISITOR_KEY)
        earliest_times_df = storage.stage(
            by_visitor.agg(F.min("epoch_seconds").alias("earliest"))
        )
        min_event_time = earliest_times_df.agg(F.min("earliest")).first()[0]
        candidates_df = self.table.read_matching(
            earliest_times_df, col("ends") >= lit(min_event_time)
        )
        previous_state = struct("next_gap", "earliest").alias("old")
        stored_df = candidates_df.filter("ends >= earliest").select(
            *batch_df.columns, previous_state
        )

        combined_df = storage.stage(
            batch_df.unionByName(stored_df, allowMissingColumns=True)
        )
        gaps_df = add_features(
            combined_df, [specs.next_gap(*VISITOR_KEY).named("next_gap")]
        )
        gaps_df = gaps_df.withColumn(
            "ends", expr(f"ifnull(epoch_seconds + next_gap, {self.NEVER})")
        )
        # A gap that ends before the visitor's earliest new click cannot change. It was read only
        # because the scan skipped its current version and found a stale, longer one.
        changed_df = gaps_df.filter(
            "old IS NULL OR (ends >= old.earliest AND next_gap IS DISTINCT FROM old.next_gap)"
        )
        # Gaps can only decrease, so a revised gap never reverts to its original value.
        self.table.write(
            batch_id, changed_df.withColumn("revised", col("old").isNotNull())
        )

    def read(self) -> DataFrame:
        """Return each click's ``next_gap``, with ``revised`` set if a later batch changed it."""
        return self.table.read().select("split", "click_id", "next_gap", "revised")


class ClickHistory:
    """Append-only running counts and time since the previous click, computed in arrival order.

    Batches must arrive in click_id order; a click that is out of order for its key raises an error.
    """

    SPECS = (
        specs.cumcount("ip"),
        specs.cumcount("ip", "device", "os"),
        specs.prev_gap("ip", "channel"),
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        feature_fields = ", ".join(f"{spec.name} bigint" for spec in self.SPECS)
        self.table = BatchTable(
            spark, f"{folder}/clicks", f"click_id bigint, {feature_fields}"
        )
        self.states = {}
        for spec in self.SPECS:
            key_fields = ", ".join(
                f"{key} {'bigint' if key == 'ip' else 'int'}" for key in spec.keys
            )
            schema = f"{key_fields}, clicks bigint, last_id bigint, last_time bigint"
            state_path = f"{folder}/{spec.name}"
            self.states[spec] = BatchTable(
                spark, state_path, schema, spec.keys, bucket_by=spec.keys
            )

    @storage.short_lived_stages()
    def add(self, batch_id: str, clicks: DataFrame) -> None:
        """Append the batch's features, then update each key's state.

        This write order ensures that a retry can still read the pre-batch state if it needs it.
        """
        cuts = find_cuts(clicks, ["ip"], ["click_id"])
        updated_states = parallel_map(
            self.spark, partial(self._advance, clicks, cuts), self.SPECS
        )
        states = dict(zip(self.SPECS, updated_states, strict=True))
        if not self.table.has(batch_id):
            features_df = add_features(clicks, self.SPECS, order=["click_id"])
            for spec, state_df in states.items():
                previous_state_df = state_df.filter(col("old").isNotNull()).select(
                    *spec.keys, "old"
                )
                features_df = left_join_lookup(
                    features_df, previous_state_df, spec.keys, keys_like=clicks
                )
                features_df = features_df.withColumn(
                    spec.name, self._continued(spec)
                ).drop("old")
            self.table.write(batch_id, features_df)
        parallel_map(
            self.spark,
            lambda spec: self.states[spec].write(batch_id, states[spec]),
            states,
        )

    def read(self) -> DataFrame:
        """Return one row per processed click."""
        return self.table.read()

    def _advance(
        self, clicks: DataFrame, cuts: Cuts, spec: specs.FeatureSpec
    ) -> DataFrame:
        """Return the updated state of each key in the batch, with its previous state in ``old``.

        A large batch is aggregated in tasks of bounded size, with hot IPs pre-aggregated by slice.
        """
        sliced_df = cuts.assign(clicks.filter(all_not_null(spec.keys)))
        grouped = repartition_if_large(
            sliced_df, cuts.tasks, *spec.keys, SLICE
        ).groupBy(*spec.keys, SLICE)
        batch_state_df = storage.stage(
            grouped.agg(
                count("*").alias("clicks"),
                F.max("click_id").alias("last_id"),
                max_by("epoch_seconds", "click_id").alias("last_time"),
            )
        ).drop(SLICE)
        if cuts.points:
            skewed_groups = batch_state_df.filter(cuts.is_cut()).groupBy(*spec.keys)
            skewed_totals_df = skewed_groups.agg(
                F.sum("clicks"), F.max("last_id"), max_by("last_time", "last_id")
            )
            batch_state_df = batch_state_df.filter(~cuts.is_cut()).union(
                skewed_totals_df
            )
        stored_df = self.states[spec].read_matching(batch_state_df.select(*spec.keys))
        previous_state_df = stored_df.select(
            *spec.keys, struct("clicks", "last_id", "last_time").alias("old")
        )
        batch_state_df, previous_state_df = (
            repartition_if_large(side, cuts.tasks, *spec.keys)
            for side in (batch_state_df, previous_state_df)
        )
        joined_df = batch_state_df.join(previous_state_df, list(spec.keys), "left")
        return storage.stage(
            joined_df.withColumn("clicks", expr("clicks + ifnull(old.clicks, 0)"))
        )

    @staticmethod
    def _continued(spec: specs.FeatureSpec) -> Column:
        if spec.op == "before":
            value = col(spec.name) + coalesce("old.clicks", lit(0))
        else:
            value = coalesce(spec.name, col("epoch_seconds") - col("old.last_time"))
        is_out_of_order = col("click_id") <= col("old.last_id")
        order_error = raise_error(lit("clicks must arrive in click_id order"))
        return when(is_out_of_order, order_error).otherwise(value)


class Blend:
    """Mean score across several models, emitted for each click once all models have scored it."""

    def __init__(self, spark: SparkSession, folder: str, models: Sequence[str]):
        self.models = models
        self.table = BatchTable(
            spark, f"{folder}/blend", f"click_id bigint, {LABEL} double"
        )
        schema = "click_id bigint, scores map<string, double>"
        keys = ["click_id"]
        pending_path = f"{folder}/pending"
        self.pending = BatchTable(
            spark, pending_path, schema, keys, keys, deleted="scores IS NULL"
        )

    @storage.short_lived_stages()
    def add(self, batch_id: str, scores_df: DataFrame) -> None:
        """Merge (click_id, model, score) rows, append fully scored clicks and buffer the rest."""
        if self.pending.has(batch_id):
            return
        valid_df = scores_df.filter(
            col("score").isNotNull() & col("model").isin(*self.models)
        )
        # Each model scores a click only once, which bounds the size of the collected set.
        scores_by_model = map_from_entries(collect_set(struct("model", "score")))
        batch_scores_df = storage.stage(
            valid_df.groupBy("click_id").agg(scores_by_model.alias("new"))
        )
        joined_df = batch_scores_df.join(
            self.pending.read_matching(batch_scores_df.select("click_id")),
            "click_id",
            "left",
        )

        columns = model_columns(self.models)
        score_exprs = [
            coalesce(col("new")[model], col("scores")[model]) for model in self.models
        ]
        wide_df = joined_df.withColumns(dict(zip(columns, score_exprs, strict=True)))
        merged_df = storage.stage(wide_df.withColumn(LABEL, row_mean(columns)))
        is_complete = col(LABEL).isNotNull()
        self.table.write(batch_id, merged_df.filter(is_complete))

        map_args = [arg for pair in zip(map(lit, self.models), columns) for arg in pair]
        pending_scores = when(
            ~is_complete, create_map(*map_args).cast("map<string, double>")
        )
        changed_df = merged_df.filter(~is_complete | col("scores").isNotNull())
        self.pending.write(batch_id, changed_df.withColumn("scores", pending_scores))
