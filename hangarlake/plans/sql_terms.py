"""Shared DuckDB SQL fragments for the ``_SQL`` statements, such as the CTEs for valid documents and feed lines."""


def path_report_id(path: str) -> str:
    return f"nullif(split_part({path}, '_', 1), '')"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::date"


def seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def text_at(value: str, path: str) -> str:
    return f"if(json_type({value}, '$.{path}') = 'VARCHAR', json_extract_string({value}, '$.{path}'), null)"


def _cast_if_matches(value: str, path: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract(json_extract_string({value}, '$.{path}'), '^{pattern}$') as {sql_type})"


def integer_at(value: str, path: str) -> str:
    return _cast_if_matches(value, path, r"-?\d+", "bigint")


def number_at(value: str, path: str) -> str:
    return _cast_if_matches(value, path, r"-?\d+(\.\d+)?([eE][+-]?\d+)?", "double")


def time_at(value: str, path: str) -> str:
    return _cast_if_matches(
        value,
        path,
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)",
        "timestamptz",
    )


def list_at(value: str, path: str) -> str:
    return f"coalesce(json_extract({value}, '$.{path}[*]'), [])"


def unnest_elements(value: str, path: str, alias: str) -> str:
    """Return select expressions that explode a JSON array into columns ``<alias>`` and ``<alias>_pos``."""
    array_expr = list_at(value, path)
    return f"unnest({array_expr}) as {alias}, unnest(range(len({array_expr})))::int as {alias}_pos"


def escape_pointer_token(token: str) -> str:
    return f"replace(replace({token}, '~', '~0'), '/', '~1')"


def distance_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def trim(text: str) -> str:
    whitespace = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


# DuckDB also accepts trailing commas, NaN and Infinity, which strict JSON does not.
IS_STRICT_JSON = r"""(json_valid(payload)
    and not regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'))"""

CHILDREN_OF_NODE = """
    unnest(if(json_type(node) = 'ARRAY', range(json_array_length(node)::int)::varchar[], json_keys(node))) as step,
    unnest(if(json_type(node) = 'ARRAY', json_extract(node, '$[*]'), json_extract(node, '$.*'))) as child"""

TYPE_OF_NODE = """case coalesce(json_type(node), 'NULL')
    when 'VARCHAR' then 'string' when 'BIGINT' then 'number' when 'UBIGINT' then 'number' when 'DOUBLE' then 'number'
    when 'NULL' then 'null' else lower(json_type(node)) end"""

IS_VALID_POINT = "lat between -90 and 90 and lon between -180 and 180"

VALID_REPORTS = f"""valid_reports as (
    select doc_id, loaded_at, doc,
        {text_at("doc", "report_id")} as report_id,
        {integer_at("doc", "revision")} as revision,
        {time_at("doc", "reported_at")} as reported_at,
        {text_at("doc", "cause")} as cause,
        {text_at("doc", "aircraft.tail_num")} as tail_num,
        {text_at("doc", "aircraft.operator.carrier")} as carrier,
        {text_at("doc", "location.airport_code")} as airport_code,
        {text_at("doc", "location.site.label")} as site_label,
        {number_at("doc", "location.site.coordinates.lat")} as lat,
        {number_at("doc", "location.site.coordinates.lon")} as lon,
        len({list_at("doc", "inspections")}) as inspection_count,
        len({list_at("doc", "inspections[*].areas[*].findings")}) as finding_count
    from (select *, if({IS_STRICT_JSON}, payload, null)::json as doc from report_docs)
    where report_id <> '')"""

REPORTS = f"""{VALID_REPORTS}, reports as (
    from valid_reports
    qualify row_number() over (partition by report_id order by revision desc nulls last, doc_id desc) = 1)"""

REPAIRS = f"""valid_repairs as (
    select doc_id, doc,
        {text_at("doc", "txn_id")} as txn_id,
        {text_at("doc", "report_id")} as report_id,
        {integer_at("doc", "revision")} as revision,
        {time_at("doc", "booked_at")} as booked_at,
        {text_at("doc", "status")} as status,
        {text_at("doc", "workshop.name")} as workshop_name,
        coalesce(list_sum(list_transform({list_at("doc", "jobs[*].lines")},
            lambda line: {integer_at("line", "qty")} * {integer_at("line", "price.unit_cents")})), 0)::bigint
            as cost_cents,
        coalesce(list_sum(list_transform({list_at("doc", "payments")},
            lambda payment: {integer_at("payment", "amount_cents")})), 0)::bigint as paid_cents
    from (select *, if({IS_STRICT_JSON}, payload, null)::json as doc from repair_docs)
    where txn_id <> ''),
repairs as (
    from valid_repairs
    qualify row_number() over (partition by txn_id order by revision desc nulls last, doc_id desc) = 1)"""

FILES = f"files as (select *, {path_report_id('relative_path')} as report_id from stage_files)"

RAW_CATALOG = f"""raw as (
    select *, relative_path as file_name, {path_report_id("relative_path")} as report_id
    from stage_changes where stage_name = 'pdf' and metadata_action = 'INSERT')"""

_LINE_BREAK = r"[\x0a-\x0d\x1c-\x1e\x85\x{2028}\x{2029}]"

DOCUMENTS = f"""assembled as (
    select relative_path, last_modified, count(*) as page_count,
        coalesce(string_agg(nullif(page_text, ''), chr(10) order by page_no), '') as joined
    from pdf_pages group by all),
documents as (
    select relative_path, last_modified, page_count, full_text, length(full_text) as char_count,
        len(lines) as line_count, lines[:10] as metadata_lines,
        coalesce(array_to_string(lines[11:], chr(10)), '') as whole_body, left(whole_body, 150000) as pdf_body
    from (
        select *, {trim("joined")} as full_text,
            list_filter(list_transform(string_split_regex(joined, '{_LINE_BREAK}'), lambda line: {trim("line")}),
                lambda line: line <> '') as lines
        from assembled))"""

PROCESSED_CATALOG = f"""{RAW_CATALOG}, {DOCUMENTS}, processed as (
    select *, {{meta: {{pages: page_count, chars: char_count}}, metadata_lines: metadata_lines, body_text: pdf_body}}
        as pdf_metadata
    from (
        select raw.*, coalesce(page_count, 0) as page_count, coalesce(char_count, 0) as char_count,
            coalesce(metadata_lines, []) as metadata_lines, coalesce(pdf_body, '') as pdf_body
        from raw left join documents using (relative_path, last_modified)))"""

VALID_LINES = r"""good_lines as (
    select file_path, line_no, try_cast(file_path[6:9] as int) as fl_year, file_path[19:20] as fl_quarter,
        try_cast(file_path[28:29] as int) as fl_month, try_cast(field[1] as date) as fl_date,
        nullif(field[2], '') as carrier, try_cast(field[3] as int) as flight_num, nullif(field[4], '') as tail_num,
        nullif(field[5], '') as origin, nullif(field[6], '') as dest, try_cast(field[7] as int) as dep_delay,
        try_cast(field[8] as int) as arr_delay
    from (select *, string_split(line_text, ',') as field from flight_feed)
    where line_no > 1 and len(field) = 8
        and regexp_full_match(file_path, 'year=\d{4}/quarter=Q\d/month=\d\d/[^/]+')
        and regexp_full_match(field[1], '\d{4}-\d\d-\d\d') and fl_date >= '0001-01-01'
        and regexp_full_match(concat_ws(',', field[3], field[7], field[8], ''), '((-?\d{1,9})?,){3}'))"""

DELAY_STATS = "count(*) as flights_cnt, avg(arr_delay) as avg_arr_delay"
IS_LABELLED_QUARTER = "fl_year = 2019 and fl_quarter = 'Q1'"
IS_DATED_QUARTER = "fl_date >= '2019-01-01' and fl_date < '2019-04-01'"


def quarter_summary(condition: str, flights_table: str = "flights") -> str:
    return f"""(select fl_year as ontime_year, fl_quarter as ontime_quarter, {DELAY_STATS}
        from {flights_table} where arr_delay is not null and {condition} group by all)"""


FLIGHTS_BY_DATE = """(select * replace (
    year(fl_date)::int as fl_year, 'Q' || quarter(fl_date) as fl_quarter, month(fl_date)::int as fl_month)
    from flights)"""


def final_view(condition: str, flights_table: str = "flights") -> str:
    """Return the subquery for a final view over the ``processed`` catalog, excluding ``file_url``."""
    return f"""(
    select p.report_id, file_name, file_size, last_modified, page_count, char_count, pdf_metadata, pdf_body,
        c.* exclude (report_id), s.*
    from processed p
    left join damage_cases c on c.report_id = p.report_id
    left join {quarter_summary(condition, flights_table)} s on true
    where p.report_id is not null)"""


def file_url(stage: str, path: str) -> str:
    encoded = f"url_encode({stage}) || '/' || replace(url_encode({path}), '%2F', '/')"
    return f"'stage://' || replace(replace({encoded}, '%2A', '*'), '~', '%7E')"
