"""Schemas and parsing for the nested JSON feeds: damage reports and repair transactions."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from hangarlake.functions.json_fallback import normalize_json
from hangarlake.functions.json_members import (
    parse_object,
    to_strict_object,
    cast_variant,
    value_count,
)


@dataclass(frozen=True)
class JsonFeed:
    """A feed with a declared schema and one JSON document per row in ``payload``.

    A document is *valid* if it is a single strict JSON object whose id is a non-empty string. Validity
    does not depend on which members a job reads: Spark's parser accepts only strict JSON, and any payload
    it rejects is revalidated in full by the fallback parser. For duplicate keys, the last value is used.
    """

    table: str
    id_member: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def parse(self, documents: DataFrame, paths: Iterable[str]) -> DataFrame:
        """Parse the members at the dotted ``paths`` and add the id column, which is null for invalid documents."""
        members = dict.fromkeys(
            [self.id_member, *(path.partition(".")[0] for path in paths)]
        )
        variant_members = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, VariantType)
        ]
        rejected_payload = F.when(F.isnull("_accepted"), F.col("payload"))
        steps = {
            "_parsed": parse_object("payload", members),
            "_accepted": to_strict_object("_parsed", "payload"),
            "_respelled": normalize_json(
                rejected_payload, list(members), variant_members
            ),
            "_parsed_again": parse_object("_respelled", members),
            "_document": F.coalesce(
                "_accepted", to_strict_object("_parsed_again", "_respelled")
            ),
        }
        for name, expr in steps.items():
            # Exploding a single-element array stops the optimizer from inlining the expression into every filter.
            documents = documents.withColumn(name, F.explode(F.array(expr)))
        return documents.withColumn(
            self.id_member, F.nullif(self.member(self.id_member), F.lit(""))
        )

    def member(self, path: str) -> Column:
        """Extract the member at a dotted ``path`` of a parsed document. Paths through arrays give one flat array."""
        top_member, *nested_path = path.split(".")
        return cast_variant(
            f"_document.{top_member}", self.schema[top_member].dataType, nested_path
        )

    def count(self, path: str) -> Column:
        """Count the elements that :meth:`member` returns for ``path``."""
        top_member, *nested_path = path.split(".")
        return value_count(
            f"_document.{top_member}", self.schema[top_member].dataType, nested_path
        )

    def reject_reason(self) -> Column:
        """Return the first applicable rejection reason for a parsed document, or null if it is valid."""
        return (
            F.when(F.isnotnull(self.id_member), None)
            .when(F.isnull("payload") | (F.col("payload") == ""), "empty")
            .when(F.isnotnull("_document"), "no_id")
            .when(F.col("_respelled") == "null", "not_object")
            .otherwise("malformed")
        )


REPORT_FEED = JsonFeed(
    table="report_docs",
    id_member="report_id",
    ddl="""
        report_id string,
        revision bigint,
        reported_at timestamp,
        cause string,
        aircraft struct<tail_num: string, operator: struct<carrier: string>>,
        location struct<
            airport_code: string,
            site: struct<label: string, coordinates: struct<lat: double, lon: double>>>,
        inspections array<struct<
            inspection_id: string,
            inspector: string,
            areas: array<struct<
                area: string,
                findings: array<struct<kind: string, extent: struct<length_mm: double, depth_mm: double>>>>>>>,
        media array<struct<stage: string, path: string>>,
        tags array<string>,
        components variant,
        extra variant
    """,
)

REPAIR_FEED = JsonFeed(
    table="repair_docs",
    id_member="txn_id",
    ddl="""
        txn_id string,
        report_id string,
        revision bigint,
        booked_at timestamp,
        status string,
        workshop struct<name: string, address: struct<city: string>>,
        jobs array<struct<
            job_code: string,
            lines: array<struct<stock_no: string, qty: bigint, price: struct<unit_cents: bigint>>>>>,
        payments array<struct<method: string, amount_cents: bigint>>
    """,
)
