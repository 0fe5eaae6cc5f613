"""Extract prices from raw CSV lines, counting malformed lines in the same pass."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricecast.operators.features import LINE_SERIES, get_candle_prices
from pricecast.operators.series import Series, SeriesLookup
from pricecast.sources.candle_csv import (
    MALFORMED_KINDS,
    BAD_QUOTE,
    parse_lines,
    scan_raw_lines,
)
from pricecast.sources.headered_csv import (
    REQUIRED_FIELDS,
    compute_file_layouts,
    parse_by_header,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for files in the landing zone.

    Lines have the export's 15 fields, unless `by_header` resolves columns from each file's header.
    If `quoted`, any field may be enclosed in double quotes. Timestamp ties are broken by arrival
    order, or by the integer column `id_field`, which must then appear in the header.
    """

    by_header: bool = False
    quoted: bool = True
    id_field: str | None = None

    def __post_init__(self):
        if self.id_field and not self.by_header:
            raise ValueError(
                "Only files that are read by their header can have an id field."
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Scan the lines of the files under `path` without materializing them."""
        return scan_raw_lines(spark, path)

    def layouts(self, lines: DataFrame) -> SeriesLookup | None:
        """Each file's layout and its lines per symbol, if files are read by their header."""
        if not self.by_header:
            return None
        return compute_file_layouts(
            lines, self.quoted, self.id_field, count_by=LINE_SERIES.by
        )

    def parse(self, lines: DataFrame, layouts: SeriesLookup | None = None) -> DataFrame:
        """Parse lines into `kind`, `line_id`, `symbol` and the fields required for a forecast."""
        if self.by_header:
            parsed = parse_by_header(lines, self.quoted, self.id_field, layouts)
        else:
            parsed = parse_lines(lines, self.quoted)
        return parsed.select("kind", "line_id", "symbol", *REQUIRED_FIELDS)


# The exporter never quotes fields, so a quote in its files indicates corrupt data.
EXPORT_FORMAT = CsvFormat(quoted=False)


class LandingZone:
    """Exposes valid lines' times and mid prices as `prices`, parsed lazily and not materialized."""

    def __init__(self, lines: DataFrame, csv_format: CsvFormat):
        self._lines = lines
        self._layouts = csv_format.layouts(lines)
        self._parsed = csv_format.parse(lines, self._layouts)
        malformed_kinds = sorted([*MALFORMED_KINDS, BAD_QUOTE])
        self._counts = [
            F.count_if(F.col("kind") == kind).alias(kind) for kind in malformed_kinds
        ]
        self._observation = Observation()
        observed = self._parsed.observe(self._observation, *self._counts)
        self.prices = get_candle_prices(
            observed.filter(F.col("kind") == "good"), "line_id"
        )

    def series(self) -> Series:
        """Return the `Series` for `prices`, sized by the header pass's line counts if available."""
        if self._layouts is None:
            return LINE_SERIES.sized_by(self._lines)
        return LINE_SERIES.sized_by(
            self._layouts.facts.select(F.inline("line_counts")), "lines"
        )

    def report(self) -> dict[str, int]:
        """Log and return skipped line counts by kind. Call after running an action on `prices`."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            # Spark optimizes away the plan of an empty result, along with its observed metrics.
            counts = None
        counts = counts or self._parsed.agg(*self._counts).first().asDict()
        skipped_counts = {kind: count for kind, count in counts.items() if count}
        if skipped_counts:
            log.warning(
                "Skipped %d bad lines: %s", sum(skipped_counts.values()), skipped_counts
            )
        return skipped_counts
