"""Reconcile a topic against a downstream copy, such as an index, without joining the two.

Both sides are first aggregated to a count and checksum per offset range, almost entirely map-side.
Only mismatched ranges are reread and compared record by record. Verifying a consistent copy
therefore takes one scan and shuffles no individual records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.operators.series import SeriesLookup
from pricecast.sources.outputs import IDENTITY_COLUMNS
from pricecast.sources.scratch import materialize

OFFSETS_PER_RANGE = 10_000

DISCREPANCY_TYPES = ("missing", "repeated", "foreign")

_PARTITION_KEY = ("topic", "partition_no")
_RANGE_KEY = (*_PARTITION_KEY, "_range")
_RECORD_KEY = (*_PARTITION_KEY, "msg_offset", *IDENTITY_COLUMNS)

# Estimated row size, assuming the longest topic name Kafka allows.
_RANGE_ROW_BYTES = 512


class Reconciliation:
    """Compare `actual` with `expected` records. Both need topic, partition, offset and identity columns.

    Only offsets between each partition's first and last expected offset are checked, because the
    copy may legitimately contain other topics, expired records and newer records.
    """

    def __init__(
        self,
        expected: DataFrame,
        actual: DataFrame,
        range_offsets: int = OFFSETS_PER_RANGE,
    ):
        self._expected, self._held = expected, actual
        self._range = F.expr(f"msg_offset - pmod(msg_offset, {range_offsets})").alias(
            "_range"
        )
        range_stats = materialize(self._range_totals())
        partition_stats = range_stats.groupBy(*_PARTITION_KEY).agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
        )
        self._spans = SeriesLookup(
            partition_stats.filter("record_count > 0"), _PARTITION_KEY, _RANGE_ROW_BYTES
        )

        start = F.greatest("_range", "first_offset").alias("_start")
        end = F.least(F.col("_range") + (range_offsets - 1), "last_offset").alias(
            "_end"
        )
        mismatched_ranges = self._spans.attach(range_stats.filter("differs")).select(
            *_RANGE_KEY, start, end
        )
        self._unequal = SeriesLookup(
            mismatched_ranges.filter("_start <= _end"), _RANGE_KEY, _RANGE_ROW_BYTES
        )
        self._near_unequal = _build_pushdown_filter(self._unequal.facts)

    def faults(self) -> DataFrame:
        """Return missing, duplicate and unexpected records, with their `copies` count and `fault` type.

        A record with a modified payload is reported as `missing` and, under its new checksum, `foreign`.
        """
        record_counts = (
            self._in_unequal_ranges(self._both_sides())
            .groupBy(*_RECORD_KEY)
            .agg(
                F.bool_or("expected").alias("expected"),
                F.count_if(~F.col("expected")).alias("copies"),
            )
        )
        discrepancy_type = (
            F.when(~F.col("expected"), "foreign")
            .when(F.col("copies") == 0, "missing")
            .when(F.col("copies") > 1, "repeated")
        )
        return record_counts.select(
            *_RECORD_KEY, "copies", discrepancy_type.alias("fault")
        ).dropna(subset="fault")

    def report(self) -> DataFrame:
        """Return the record count, offset bounds and discrepancy counts per expected topic partition."""
        count_exprs = {
            f"{kind}_count": F.count_if(F.col("fault") == kind)
            for kind in DISCREPANCY_TYPES
        }
        counts_df = (
            self.faults()
            .groupBy(*_PARTITION_KEY)
            .agg(*(c.alias(name) for name, c in count_exprs.items()))
        )
        return self._spans.facts.join(counts_df, list(_PARTITION_KEY), "left").fillna(
            0, list(count_exprs)
        )

    def missing_rows(self) -> DataFrame:
        """Return the expected rows that are missing from the copy, with all their columns."""
        expected, actual = map(
            self._in_unequal_ranges, (self._expected, self._held.select(*_RECORD_KEY))
        )
        return expected.join(actual, list(IDENTITY_COLUMNS), "left_anti").select(
            *expected.columns
        )

    def _both_sides(self) -> DataFrame:
        expected = self._expected.select(*_RECORD_KEY, F.lit(True).alias("expected"))
        return expected.unionByName(
            self._held.select(*_RECORD_KEY, F.lit(False).alias("expected"))
        )

    def _range_totals(self) -> DataFrame:
        is_expected = F.col("expected")
        record_hash = F.xxhash64(*IDENTITY_COLUMNS)
        sign = F.when(is_expected, 1).otherwise(-1)
        offset = F.when(is_expected, F.col("msg_offset"))
        # Sum the hash as two 32-bit halves to avoid overflow. With XOR, duplicates would cancel out.
        checksum_terms = (
            F.lit(1),
            F.shiftright(record_hash, 32),
            record_hash.bitwiseAND(2**32 - 1),
        )
        return (
            self._both_sides()
            .groupBy(*_PARTITION_KEY, self._range)
            .agg(
                F.count_if(is_expected).alias("records"),
                F.min(offset).alias("first"),
                F.max(offset).alias("last"),
                F.greatest(*(F.sum(sign * term) != 0 for term in checksum_terms)).alias(
                    "differs"
                ),
            )
        )

    def _in_unequal_ranges(self, df: DataFrame) -> DataFrame:
        with_bounds_df = self._unequal.attach(
            df.filter(self._near_unequal).select("*", self._range)
        )
        return with_bounds_df.filter("msg_offset BETWEEN _start AND _end").select(
            *df.columns
        )


def _build_pushdown_filter(ranges: DataFrame) -> Column:
    """Build a coarse predicate covering all `ranges` that can be pushed down to skip row groups."""
    bound_exprs = F.collect_set("partition_no"), F.min("_start"), F.max("_end")
    partitions, start, end = ranges.agg(*bound_exprs).first()
    if not partitions:
        return F.lit(False)
    return F.col("partition_no").isin(partitions) & F.col("msg_offset").between(
        start, end
    )
