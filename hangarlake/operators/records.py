"""Flat, typed master and transaction records from the JSON feeds.

Later revisions supersede earlier ones: the *current* record of an id is its valid document with the
highest revision, with ties broken by the highest ``doc_id``. A job selects the columns it needs, and
only the JSON members they depend on are parsed and shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.json_members import array_sum
from hangarlake.operators.partitioning import repartition_if_small
from hangarlake.operators.ranking import latest_per_key
from hangarlake.sources.json_feeds import REPAIR_FEED, REPORT_FEED, JsonFeed
from hangarlake.sources.scratch import materialize

REVISION_ORDER = ("revision", "doc_id")


class DerivedColumn(NamedTuple):
    """A column that ``compute`` derives from the JSON members at ``path``."""

    compute: Callable[[str], Column]
    path: str


@dataclass(frozen=True)
class FeedProjection:
    """The selectable columns of a feed: its top-level members and those defined in ``columns``."""

    feed: JsonFeed
    columns: Mapping[str, str | DerivedColumn]

    def valid(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return the id and ``columns`` of every valid document, including superseded revisions. Supports streaming."""
        return self._typed(documents, columns).filter(F.isnotnull(self.feed.id_member))

    def current(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return the id and ``columns`` of every current record."""
        return self._latest(self.valid(documents, *REVISION_ORDER, *columns), columns)

    def rejects(self, documents: DataFrame) -> DataFrame:
        """Return the invalid documents, each with its payload and the first applicable rejection reason."""
        parsed = self.feed.parse(repartition_if_small(documents, "doc_id"), ())
        return self._rejected(parsed.select(self._rejection()))

    def verdicts_per_file(self, documents: DataFrame) -> DataFrame:
        """Count documents by ``source_file`` and validation result, which is ``valid`` or a rejection reason."""
        validation_result = F.coalesce(self.feed.reject_reason(), F.lit("valid")).alias(
            "verdict"
        )
        grouped = self.feed.parse(
            repartition_if_small(documents, "doc_id"), ()
        ).groupBy("source_file", validation_result)
        return grouped.agg(F.count("*").alias("document_count"))

    def split(self, documents: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the results of :meth:`current` and :meth:`rejects` from a single pass over the payloads."""
        typed = materialize(
            self._typed(documents, (*REVISION_ORDER, *columns), self._rejection())
        )
        return self._latest(
            typed.filter(F.isnotnull(self.feed.id_member)), columns
        ), self._rejected(typed)

    def _typed(
        self, documents: DataFrame, names: Sequence[str], *extra_columns: Column
    ) -> DataFrame:
        sources = {
            name: self._source(name) for name in names if name not in documents.columns
        }
        parsed = self.feed.parse(
            repartition_if_small(documents, "doc_id"),
            (source.path for source in sources.values()),
        )
        computed = {
            name: source.compute(source.path).alias(name)
            for name, source in sources.items()
        }
        return parsed.select(
            self.feed.id_member,
            *[computed.get(name, name) for name in dict.fromkeys(names)],
            *extra_columns,
        )

    def _source(self, name: str) -> DerivedColumn:
        source = self.columns.get(name, name)
        return (
            source
            if isinstance(source, DerivedColumn)
            else DerivedColumn(self.feed.member, source)
        )

    def _latest(self, valid_records: DataFrame, columns: Sequence[str]) -> DataFrame:
        return latest_per_key(
            valid_records, [self.feed.id_member], REVISION_ORDER
        ).select(self.feed.id_member, *columns)

    def _rejection(self) -> Column:
        details = F.struct(
            "doc_id",
            "source_file",
            self.feed.reject_reason().alias("reason"),
            "payload",
        )
        return F.when(F.isnull(self.feed.id_member), details).alias("rejection")

    def _rejected(self, validation_results: DataFrame) -> DataFrame:
        source_table = F.lit(self.feed.table).alias("source_table")
        return validation_results.filter(F.isnotnull("rejection")).select(
            source_table, "rejection.*"
        )


def line_cents(qty: Column, unit_cents: Column) -> Column:
    """Return a repair line's total in cents, or null if either input is null or the product overflows."""
    return F.try_multiply(qty, unit_cents)


def _total_cost_cents(lines: str) -> Column:
    quantities, prices = (
        REPAIR_FEED.member(f"{lines}.{name}") for name in ("qty", "price.unit_cents")
    )
    return array_sum(F.zip_with(quantities, prices, line_cents))


REPORTS = FeedProjection(
    REPORT_FEED,
    {
        "tail_num": "aircraft.tail_num",
        "carrier": "aircraft.operator.carrier",
        "airport_code": "location.airport_code",
        "site_label": "location.site.label",
        "lat": "location.site.coordinates.lat",
        "lon": "location.site.coordinates.lon",
        "inspection_ids": "inspections.inspection_id",
        "inspection_count": DerivedColumn(
            REPORT_FEED.count, "inspections.inspection_id"
        ),
        "finding_extents": "inspections.areas.findings.extent",
        "finding_count": DerivedColumn(
            REPORT_FEED.count, "inspections.areas.findings.kind"
        ),
        "media_paths": "media.path",
    },
)

REPAIRS = FeedProjection(
    REPAIR_FEED,
    {
        "workshop_name": "workshop.name",
        "cost_cents": DerivedColumn(_total_cost_cents, "jobs.lines"),
        "paid_cents": DerivedColumn(
            lambda path: array_sum(REPAIR_FEED.member(path)), "payments.amount_cents"
        ),
    },
)
