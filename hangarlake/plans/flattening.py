"""Flatten the nested arrays and trees in the current reports and repairs into tables."""

from pyspark.sql import DataFrame, SparkSession

from hangarlake.operators import flatten
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.feeds import read_repairs, read_reports
from hangarlake.sources.scratch import output_path
from hangarlake.sources.stored import overwrite_table

_FINDING_LEVELS_CTE = f"""{sql.REPORTS},
inspections as (select report_id, {sql.unnest_elements("doc", "inspections", "inspection")} from reports),
areas as (select report_id, inspection_pos, {sql.unnest_elements("inspection", "areas", "area")} from inspections),
findings as (select report_id, inspection_pos, area_pos, {sql.unnest_elements("area", "findings", "finding")} from areas),
levels as (
    select report_id, inspection_pos, area_pos, finding_pos,
        {sql.text_at("inspection", "inspection_id")} as inspection_id,
        {sql.text_at("inspection", "inspector")} as inspector,
        {sql.text_at("area", "area")} as area,
        {sql.text_at("finding", "kind")} as kind,
        {sql.number_at("finding", "extent.length_mm")} as length_mm,
        {sql.number_at("finding", "extent.depth_mm")} as depth_mm
    from reports
    left join inspections using (report_id)
    left join areas using (report_id, inspection_pos)
    left join findings using (report_id, inspection_pos, area_pos))"""


def flatten_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per finding, with its parent area, inspection and report."""
    findings = flatten.findings(read_reports(spark, data_dir, "inspections"))
    return overwrite_table(
        findings.drop("inspection_pos", "area_pos", "finding_pos"),
        output_path(spark, out_dir, "findings"),
    )


FLATTEN_FINDINGS_SQL = f"""with {_FINDING_LEVELS_CTE}
select * exclude (inspection_pos, area_pos, finding_pos) from levels where finding_pos is not null"""


def flatten_findings_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode findings with their array positions, keeping reports, inspections and areas that have no children."""
    reports = read_reports(spark, data_dir, "inspections")
    return flatten.findings(reports, keep_childless=True).drop("inspector", "depth_mm")


FLATTEN_FINDINGS_OUTER_SQL = (
    f"with {_FINDING_LEVELS_CTE} select * exclude (inspector, depth_mm) from levels"
)


def flatten_repair_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per repair job line item, with its unit price and line total."""
    repairs = read_repairs(spark, data_dir, "report_id", "jobs")
    return overwrite_table(
        flatten.repair_lines(repairs), output_path(spark, out_dir, "repair_lines")
    )


FLATTEN_REPAIR_LINES_SQL = f"""with {sql.REPAIRS},
jobs as (select txn_id, report_id, {sql.unnest_elements("doc", "jobs", "job")} from repairs)
select txn_id, job_pos, line_pos, report_id, {sql.text_at("job", "job_code")} as job_code,
    {sql.text_at("line", "stock_no")} as stock_no, {sql.integer_at("line", "qty")} as qty,
    {sql.integer_at("line", "price.unit_cents")} as unit_cents, qty * unit_cents as line_cents
from (select *, {sql.unnest_elements("job", "lines", "line")} from jobs)"""


def flatten_sibling_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report's inspections, media and tags into one row per element, avoiding a Cartesian product."""
    arrays = {"inspections": "inspection_ids", "media": "media_paths", "tags": "tags"}
    return flatten.explode_sibling_arrays(
        read_reports(spark, data_dir, *arrays.values()), "report_id", arrays
    )


FLATTEN_SIBLING_ARRAYS_SQL = f"""with {sql.REPORTS}, elements as (
    select report_id, 'inspections' as list_name, '$.inspection_id' as path,
        {sql.unnest_elements("doc", "inspections", "element")} from reports
    union all select report_id, 'media', '$.path', {sql.unnest_elements("doc", "media", "element")} from reports
    union all select report_id, 'tags', '$', {sql.unnest_elements("doc", "tags", "element")} from reports)
select report_id, list_name, element_pos, (count(*) over (partition by report_id, list_name))::int as list_size,
    if(json_type(element, path) = 'VARCHAR', json_extract_string(element, path), null) as element_value
from elements"""


def flatten_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each report's schemaless ``extra`` field into one row per leaf, with its path and typed value."""
    return flatten.flatten_json_leaves(
        read_reports(spark, data_dir, "extra"), "report_id", "extra"
    )


FLATTEN_OPEN_SCHEMA_SQL = f"""
with recursive {sql.REPORTS}, nodes as (
    select report_id, '' as json_path, json_extract(doc, '$.extra') as node
    from reports where json_exists(doc, '$.extra')
    union all
    select report_id, json_path || '/' || {sql.escape_pointer_token("step")}, child
    from (select *, {sql.CHILDREN_OF_NODE} from nodes))
select report_id, json_path, {sql.TYPE_OF_NODE} as value_type,
    if(value_type = 'string', json_extract_string(node, '$'), null) as string_value,
    if(value_type = 'number', node::double, null) as number_value,
    if(value_type = 'boolean', node::boolean, null) as boolean_value
from nodes where coalesce(json_array_length(node) + len(json_keys(node)), 0) = 0"""


def component_tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the component tree into one row per node, multiplying quantities along each branch."""
    return flatten.flatten_components(read_reports(spark, data_dir, "components"))


COMPONENT_TREE_FLATTEN_SQL = f"""
with recursive {sql.REPORTS}, nodes as (
    select report_id, null::varchar as node_path, 0 as depth, null::varchar as stock_no,
        null::varchar as parent_stock_no, null::bigint as qty, 1::bigint as total_qty, doc as node
    from reports
    union all
    select report_id, concat_ws('.', node_path, child_pos), depth + 1, {sql.text_at("child", "stock_no")},
        stock_no, {sql.integer_at("child", "qty")}, total_qty * {sql.integer_at("child", "qty")}, child
    from (select *, {sql.unnest_elements("node", "components", "child")} from nodes))
select * exclude (node),
    (select count(*) from nodes below
     where below.report_id = nodes.report_id and starts_with(below.node_path, nodes.node_path || '.'))
    as descendant_count
from nodes where depth > 0"""
