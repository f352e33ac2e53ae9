"""Exact distinct counts and visit sessionization over session streams.

Exact distinct counts without a watermark require unbounded state. Spark's streaming joins and
``dropDuplicates`` would keep that state on the executors and send every row of a hot session to one
task. These jobs store it in Parquet tables instead and process each micro-batch with batch operators,
which pre-aggregate and split hot keys. Only new facts and changed results are written.

Facts and results are partitioned by month, and session lookup tables are sorted by session ID,
so each batch reads only the partitions and session ID ranges it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallymill.functions.dates import truncate_to_hour, format_month_index, month_index
from tallymill.operators.joins import join_nullable_keys, skew_join
from tallymill.operators.sequences import merge_intervals
from tallymill.storage.scratch import ScratchTable, materialize
from tallymill.storage.versioned import VersionedTable
from tallymill.streaming.job import StreamJob

_NUM_ID_RANGES = 32


class _DeduplicatedFactTable(VersionedTable):
    """An append-only table, partitioned by ``month``, that deduplicates rows across batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, period="month")
        self._arrived = ScratchTable(spark, "arrived")

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct rows not seen in any earlier batch."""
        df = df.distinct()
        if self.has_versions(before=batch_id):
            df = self._arrived.save(df)
            df = join_nullable_keys(
                df, self.read_matching(df, before=batch_id), df.columns, "left_anti"
            )
        return self.write(df, batch_id)


def _deduplicate_and_sort_by_session(df: DataFrame) -> DataFrame:
    """Deduplicate and sort by all columns. ``sessionid`` must be the first column."""
    return df.distinct().orderBy(df.columns)


def _filter_by_session_ranges(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to a few literal ranges covering the batch's session IDs, for Parquet predicate pushdown."""
    ids_df = batch_df.select("sessionid").dropna()
    min_id, max_id = ids_df.selectExpr("min(sessionid)", "max(sessionid)").first()
    if min_id is None:
        return stored_df.limit(0)
    id_buckets = ids_df.groupBy(
        expr(f"sessionid div {(max_id - min_id) // _NUM_ID_RANGES + 1}")
    )
    id_ranges = id_buckets.agg(F.min("sessionid"), F.max("sessionid")).collect()
    return stored_df.filter(
        " OR ".join(
            f"sessionid >= {lower} AND sessionid <= {upper}"
            for _, lower, upper in id_ranges
        )
    )


def _upsert_counts(
    counts_table: VersionedTable, delta_df: DataFrame, keys: list[str], batch_id: int
) -> None:
    """Add ``delta_df`` to the existing counts and upsert the totals into ``counts_table``."""
    if counts_table.has_versions(before=batch_id):
        sum_exprs = [
            F.sum(col_name).alias(col_name)
            for col_name in delta_df.columns
            if col_name not in keys
        ]
        delta_df = (
            delta_df.unionByName(
                counts_table.read_matching(delta_df.select(keys), batch_id)
            )
            .groupBy(keys)
            .agg(*sum_exprs)
        )
    counts_table.write(delta_df, batch_id)


class MonthlyUsers(StreamJob):
    """Count monthly active users by joining both session streams. Either side may arrive first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._users = VersionedTable(
            spark, f"{folder}/users", "sessionid bigint, userid bigint"
        )
        self._months = VersionedTable(
            spark, f"{folder}/months", "sessionid bigint, month int"
        )
        self._active = _DeduplicatedFactTable(
            spark, f"{folder}/active", "month int, userid bigint"
        )
        self._counts = VersionedTable(
            spark, f"{folder}/result", "month string, mau bigint", ["month"]
        )

    def prepare(self, channels_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
        """Union both join sides: each row holds a session's user if ``month`` is null, otherwise its month."""
        months_df = timestamps_df.filter("ts IS NOT NULL").select(
            "sessionid", month_index("ts").alias("month")
        )
        combined_df = channels_df.select("sessionid", "userid").unionByName(
            months_df, allowMissingColumns=True
        )
        return combined_df.filter("sessionid IS NOT NULL")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rows repeated across batches are stored again. This is safe because the join output is deduplicated.
        users_df = self._users.write(
            _deduplicate_and_sort_by_session(
                batch_df.filter("month IS NULL").drop("month")
            ),
            batch_id,
        )
        months_df = self._months.write(
            _deduplicate_and_sort_by_session(
                batch_df.filter("month IS NOT NULL").drop("userid")
            ),
            batch_id,
        )
        joined_df = users_df.join(
            _filter_by_session_ranges(self._months.read(before=batch_id + 1), users_df),
            "sessionid",
        )
        if self._users.has_versions(before=batch_id):
            joined_df = joined_df.union(
                _filter_by_session_ranges(
                    self._users.read(before=batch_id), months_df
                ).join(months_df, "sessionid")
            )
        newly_active_df = self._active.record(
            joined_df.select("month", "userid"), batch_id
        )
        delta_df = newly_active_df.groupBy("month").agg(count("userid").alias("mau"))
        _upsert_counts(
            self._counts,
            delta_df.withColumn("month", format_month_index("month")),
            ["month"],
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class HourlySessions(StreamJob):
    """Count distinct sessions and users per channel and hour from static channels and streamed timestamps."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._channels: DataFrame | None = None
        self._keys = ["month", "hour_start", "channel"]
        key_schema = "month int, hour_start timestamp_ntz, channel string"
        self._present = _DeduplicatedFactTable(
            spark, f"{folder}/present", f"{key_schema}, is_user boolean, id bigint"
        )
        counts_schema = f"{key_schema}, sessions bigint, users bigint"
        self._counts = VersionedTable(
            spark, f"{folder}/result", counts_schema, self._keys, period="month"
        )

    def prepare(self, channels_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
        self._channels = materialize(
            _deduplicate_and_sort_by_session(
                channels_df.select("sessionid", "userid", "channel")
            ),
            "channels",
        )
        return timestamps_df.filter("ts IS NOT NULL").select(
            "sessionid", truncate_to_hour("ts").alias("hour_start")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        active_ids_df = (
            batch_df.distinct()
            .join(_filter_by_session_ranges(self._channels, batch_df), "sessionid")
            .withColumn("month", month_index("hour_start"))
            .selectExpr(
                *self._keys, "stack(2, false, sessionid, true, userid) AS (is_user, id)"
            )
            .filter("id IS NOT NULL")
        )
        delta_df = (
            self._present.record(active_ids_df, batch_id)
            .groupBy(self._keys)
            .agg(
                expr("count_if(NOT is_user) AS sessions"),
                expr("count_if(is_user) AS users"),
            )
        )
        _upsert_counts(self._counts, delta_df, self._keys, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read().drop("month")


class UserVisits(StreamJob):
    """Sessionize user activity into visits from static channels and streamed timestamps.

    A late event can extend a visit or merge two, so each batch rewrites the visits of every affected
    user and month. A visit that crosses a month boundary is stored in two parts and merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self._users: DataFrame | None = None
        self._gap_minutes = gap_minutes
        self._keys = ["month", "userid"]
        self._moments = _DeduplicatedFactTable(
            spark, f"{folder}/moments", "month int, userid bigint, ts timestamp_ntz"
        )
        visit_schema = "month int, userid bigint, start timestamp_ntz, end timestamp_ntz, weight bigint"
        self._visits = VersionedTable(
            spark, f"{folder}/result", visit_schema, self._keys, period="month"
        )

    def prepare(self, channels_df: DataFrame, timestamps_df: DataFrame) -> DataFrame:
        self._users = materialize(
            _deduplicate_and_sort_by_session(
                channels_df.select("sessionid", "userid").dropna()
            ),
            "users",
        )
        return timestamps_df.filter("ts IS NOT NULL").select("sessionid", "ts")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = skew_join(
            _filter_by_session_ranges(self._users, batch_df), batch_df, "sessionid"
        )
        new_events_df = self._moments.record(
            events_df.select(month_index("ts").alias("month"), "userid", "ts"), batch_id
        )
        intervals_df = new_events_df.selectExpr(
            *self._keys, "ts AS start", "ts AS end", "1L AS weight"
        )
        if self._visits.has_versions(before=batch_id):
            intervals_df = intervals_df.union(
                self._visits.read_matching(
                    new_events_df.select(self._keys).distinct(), batch_id
                )
            )
        self._visits.write(
            merge_intervals(intervals_df, self._keys, self._gap_minutes), batch_id
        )

    def result(self) -> DataFrame:
        visits_df = merge_intervals(self._visits.read(), ["userid"], self._gap_minutes)
        return visits_df.toDF("userid", "visit_start", "visit_end", "moments")
