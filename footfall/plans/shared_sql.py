"""DuckDB SQL fragments shared by the plans' reference queries.

They are deliberately naive (every hit is matched against every rule, windows span whole tables),
so they share no optimizations with the Spark code they validate.
"""

from footfall.plans.example import SITE

HIT_COLUMNS = """id, t, method, path, status, referrer, requisite, rogue, robot,
    gip_country, gip_city, ipnr, fqn, agent, size"""

METHOD = """CASE verb WHEN 'GET' THEN 'G' WHEN 'POST' THEN 'P' WHEN 'HEAD' THEN 'H'
    WHEN 'PUT' THEN 'p' WHEN 'OPTIONS' THEN 'O' END"""

HOST = r"""CASE
    WHEN fqn IN ('SERVFAIL', 'NXDOMAIN', 'NOERROR') THEN ipnr
    WHEN regexp_matches(fqn, '\.[^.]+\.[^.]+\.$')
        THEN split_part(fqn, '.', -3) || '.' || split_part(fqn, '.', -2)
    ELSE fqn END"""

_DOMAIN_LABELS = "string_split(rtrim(fqn, '.'), '.')"
DOMAIN = f"""left(CASE
    WHEN len({_DOMAIN_LABELS}) < 2 THEN fqn
    WHEN len({_DOMAIN_LABELS}) > 2 AND {_DOMAIN_LABELS}[-1] IN ('tr', 'br', 'uk', 'cn')
        THEN array_to_string({_DOMAIN_LABELS}[-3:], '.')
    ELSE array_to_string({_DOMAIN_LABELS}[-2:], '.') END, 30)"""

IS_ASSET = rf"""(path IN ('/robots.txt', '{SITE.asset_paths[0]}')
    OR regexp_matches(path, '(/favicon\.ico|\.(png|css|jpg|woff|js|gif|php|pdf|ttf))$'))"""

AFTER_LAST_LOAD = "coalesce(t > (SELECT max(max_t_at_load_start) FROM load_hist), true)"


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def epoch_to_date(epoch_col: str = "t") -> str:
    """Return a SQL expression that converts epoch seconds to a date."""
    return f"CAST(make_timestamp({epoch_col} * 1000000) AS DATE)"


def time_text(epoch_col: str = "t") -> str:
    """Return a SQL expression that formats epoch seconds as ``YYYY-MM-DD HH:MM:SS``."""
    return f"strftime(make_timestamp({epoch_col} * 1000000), '%Y-%m-%d %H:%M:%S')"


IS_PAGE_VIEW = f"""(robot = '' AND rogue = 0 AND requisite = 0
    AND NOT starts_with({ascii_lower("path")}, '{SITE.hidden_prefix.lower()}'))"""
IS_HUMAN = f"({IS_PAGE_VIEW} AND agent <> '{SITE.owner_agent}')"
HUMAN_HITS = f"(SELECT * FROM hit_log WHERE {IS_HUMAN})"

# Predicate that is true when hit `h` matches abuse rule `r`.
_MATCH_COLUMN = """(CASE r.field WHEN 'path' THEN h.path WHEN 'ipnr' THEN h.ipnr
    WHEN 'referrer' THEN coalesce(h.referrer, '') END)"""
RULE_MATCHES = f"""coalesce(h.path = r.only_path, true) AND CASE r.kind
    WHEN 'equals' THEN {_MATCH_COLUMN} = r.pattern
    WHEN 'prefix' THEN starts_with({_MATCH_COLUMN}, r.pattern)
    WHEN 'suffix' THEN ends_with({_MATCH_COLUMN}, r.pattern)
    WHEN 'contains' THEN contains({_MATCH_COLUMN}, r.pattern)
    WHEN 'regex' THEN regexp_matches({_MATCH_COLUMN}, r.pattern)
    WHEN 'longer' THEN strlen({_MATCH_COLUMN}) > TRY_CAST(r.pattern AS DOUBLE) END"""

_IP_PATTERN = r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)"
_REQUEST_PATTERN = (
    r'"(\w+) (.*) (HTTP/[0-9]\.[0-9])" ([0-9]+) ([0-9]+) "([^"]*)" "([^"]*)"'
)
_TIME_PATTERN = "([0-9]{2}):([0-9]{2}):([0-9]{2})"


def _build_parse_query(
    table: str, prefix_pattern: str, group_names: list[str], month_expr: str
) -> str:
    group_names = [
        *group_names,
        "verb",
        "path",
        "protocol",
        "status",
        "size",
        "referrer",
        "agent",
    ]
    return f"""(
        SELECT line_id, file_name, line, f, f.ipnr AS ipnr, f.verb AS verb, f.path AS path,
            f.protocol AS protocol, f.referrer AS referrer, f.agent AS agent,
            TRY_CAST(f.status AS INTEGER) AS status, TRY_CAST(f.size AS BIGINT) AS size,
            CASE WHEN f.y > '0000' AND f.h < '24' AND f.mi < '60' AND f.s < '60' THEN
                epoch(try_strptime(concat_ws(' ', f.y, {month_expr}, f.d, f.h, f.mi, f.s),
                                   '%Y %m %d %H %M %S'))::BIGINT END AS t,
            CASE WHEN line = '' THEN 'empty' WHEN f.ipnr = '' THEN 'layout'
                 WHEN t IS NULL OR status IS NULL OR size IS NULL THEN 'value' END AS reason
        FROM (SELECT *, regexp_extract(line, '(?s)^{prefix_pattern} {_REQUEST_PATTERN}', {group_names}) AS f FROM {table})
    )"""


RAW_FIELDS = _build_parse_query(
    "raw_lines",
    rf"{_IP_PATTERN} - - \[([0-9][0-9]?)/([A-Za-z]{{3}})/([0-9]{{4}}):{_TIME_PATTERN} \+[0-9]{{4}}\]",
    ["ipnr", "d", "mo", "y", "h", "mi", "s"],
    "list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '), f.mo)",
)


def parse_archive_fields(lines_table: str) -> str:
    """Return a subquery that parses archive lines into fields, setting ``reason`` on invalid lines."""
    prefix_pattern = (
        f"([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}}) {_TIME_PATTERN} {_IP_PATTERN}"
    )
    return _build_parse_query(
        lines_table, prefix_pattern, ["y", "mo", "d", "h", "mi", "s", "ipnr"], "f.mo"
    )


ARCHIVE_FIELDS = parse_archive_fields("archive_lines")


def with_fqn(hits: str) -> str:
    """Return a subquery that adds ``fqn``, the hostname from the latest DNS answer for each IP."""
    return f"""(
        SELECT h.*, coalesce(a.fqn, 'NXDOMAIN') AS fqn
        FROM {hits} h LEFT JOIN (
            SELECT ipnr, first(fqn ORDER BY answer_no DESC, fqn DESC) AS fqn
            FROM dns_answers GROUP BY ipnr) a USING (ipnr)
    )"""


def with_location(hits: str) -> str:
    """Return a subquery that adds ``place``, the matching IP range row with the highest start."""
    return rf"""(
        SELECT h.*, p.place FROM {hits} h LEFT JOIN (
            SELECT ipnr, arg_max(g, g.ip_start) AS place
            FROM (
                SELECT ipnr, ((o[1]::BIGINT * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
                FROM (SELECT DISTINCT ipnr, TRY_CAST(string_split(ipnr, '.') AS UTINYINT[]) AS o
                      FROM {hits} WHERE regexp_full_match(ipnr, '{_IP_PATTERN}'))
            ) JOIN geo_ranges g ON number BETWEEN g.ip_start AND g.ip_end
            GROUP BY ipnr) p USING (ipnr)
    )"""


def with_robot(hits: str, key_col: str) -> str:
    """Return a subquery that adds ``new_robot`` and ``rule_id`` from the first matching crawler rule."""
    return f"""(
        SELECT h.*, coalesce(r.robot, '') AS new_robot, r.rule_id
        FROM {hits} h LEFT JOIN robot_rules r ON CASE r.field
            WHEN 'fqn' THEN h.fqn = r.pattern
            WHEN 'referrer' THEN h.referrer = r.pattern
            WHEN 'agent' THEN contains({ascii_lower("h.agent")}, {ascii_lower("r.pattern")}) END
        QUALIFY row_number() OVER (
            PARTITION BY h.{key_col}
            ORDER BY list_position(['fqn', 'referrer', 'agent'], r.field), r.rule_id) = 1
    )"""


def with_rogue(hits: str) -> str:
    """Return a subquery that adds ``kinds`` (the matching abuse rule types) and ``new_rogue``."""
    return f"""(
        SELECT *, (len(kinds) > 0)::INTEGER AS new_rogue FROM (
            SELECT h.*, coalesce((
                SELECT list(if(r.only_path IS NULL, r.field, 'pair'))
                FROM rogue_rules r WHERE {RULE_MATCHES}), []) AS kinds
            FROM {hits} h)
    )"""


def select_hits_to_insert(hits: str, stored_hits: str, order_by: str) -> str:
    """Return a subquery of hits after the watermark, plus deduplicated late hits not yet stored."""
    return f"""(
        SELECT * FROM (
            SELECT *, coalesce(t <= (SELECT max(t) FROM {stored_hits}), false) AS late,
                row_number() OVER (PARTITION BY t, ipnr, path, method ORDER BY {order_by}) AS copy_no
            FROM (SELECT *, {METHOD} AS method FROM {hits}) WHERE method IS NOT NULL) h
        WHERE NOT late OR copy_no = 1 AND NOT EXISTS (
            SELECT 1 FROM {stored_hits} s
            WHERE s.t = h.t AND s.ipnr = h.ipnr AND s.path = h.path AND s.method = h.method)
    )"""


def select_appended_rows(
    parsed_lines: str,
    files: list[str] | None,
    stored_hits: str = "hit_log",
    more: str = "",
) -> str:
    """Return a subquery of the rows appended by loading ``files`` (if None, all files in name order)."""
    rank_expr = f"list_position({files}, file_name)" if files else "file_name"
    hits = f"(SELECT *, {rank_expr} AS file_rank FROM {parsed_lines} WHERE reason IS NULL AND {rank_expr} NOT NULL)"
    return f"""(
        WITH merged AS MATERIALIZED {select_hits_to_insert(hits, stored_hits, "file_rank, line_id")},
        numbered AS MATERIALIZED (
            SELECT *, (SELECT coalesce(max(id), 0) FROM {stored_hits})
                + row_number() OVER (ORDER BY file_rank, line_id) AS id
            FROM {with_fqn(with_location("merged"))} WHERE place IS NOT NULL)
        SELECT id, t, method, path, status, referrer, {IS_ASSET}::INTEGER AS requisite,
            new_rogue AS rogue, new_robot AS robot, place.country_code AS gip_country,
            place.city AS gip_city, ipnr, fqn, agent, size{more}
        FROM {with_rogue(with_robot("numbered", "id"))}
    )"""
