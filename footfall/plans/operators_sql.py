"""DuckDB reference queries for the plans in :mod:`footfall.plans.operators`."""

from footfall.plans import shared_sql as sql
from footfall.plans.loading import ARCHIVES_WITH_LAST_MONTH

_HIT_FIELDS = "line_id, t, ipnr, verb, path, protocol, status, size, referrer, agent"

NUMBERED_RAW_LINES = """
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line
    FROM raw_lines
"""

LINES_IN_LOADING_ORDER = f"""
    SELECT row_number() OVER (ORDER BY list_position({ARCHIVES_WITH_LAST_MONTH}, file_name), line_id)
        AS input_no, file_name, line
    FROM archive_lines WHERE file_name IN {ARCHIVES_WITH_LAST_MONTH}
"""

RAW_HITS = f"SELECT {_HIT_FIELDS} FROM {sql.RAW_FIELDS} WHERE reason IS NULL"

ARCHIVED_HITS = f"SELECT {_HIT_FIELDS} FROM {sql.ARCHIVE_FIELDS} WHERE reason IS NULL"

REJECTED_LINES = f"""
    SELECT 'raw' AS source, line_id, file_name, line, reason
    FROM {sql.RAW_FIELDS} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'archive', line_id, file_name, line, reason
    FROM {sql.ARCHIVE_FIELDS} WHERE reason IS NOT NULL
"""

NORMALIZED_LINES = f"""
    SELECT line_id, file_name,
        concat({sql.time_text()}, ' ', ipnr, ' "', verb, ' ', path, ' ', protocol, '" ',
               f.status, ' ', f.size, ' "', referrer, '" "', agent, '"') AS line
    FROM {sql.RAW_FIELDS} WHERE reason IS NULL
"""

UPGRADED_LINES = r"""
    SELECT line_id, file_name, regexp_replace(line, '\[[^\]]+\] ', '') AS line FROM legacy_lines
"""

METHOD_CODES = f"""
    SELECT hit_no, verb, {sql.METHOD} AS method FROM parsed_hits WHERE method IS NOT NULL
"""

ASSET_FLAGS = (
    f"SELECT hit_no, path, {sql.IS_ASSET}::INTEGER AS requisite FROM parsed_hits"
)

ROBOT_NAMES = f"""
    SELECT hit_no, new_robot AS robot, rule_id
    FROM {sql.with_robot(sql.with_fqn("parsed_hits"), "hit_no")}
"""

_FLAGGED_HITS = f"""(
    SELECT *, ('path' IN kinds)::INTEGER AS by_path, ('referrer' IN kinds)::INTEGER AS by_referrer,
        ('pair' IN kinds)::INTEGER AS by_pair, ('ipnr' IN kinds)::INTEGER AS by_address
    FROM {sql.with_rogue("parsed_hits")}
)"""
ROGUE_FLAGS = f"""
    SELECT hit_no, by_path, by_referrer, by_pair, by_address, new_rogue AS rogue FROM {_FLAGGED_HITS}
"""
PROBE_FLAGS = f"SELECT hit_no, path, by_path FROM {_FLAGGED_HITS}"
SPAM_FLAGS = f"SELECT hit_no, referrer, by_referrer FROM {_FLAGGED_HITS}"
PAIR_FLAGS = f"SELECT hit_no, path, referrer, by_pair FROM {_FLAGGED_HITS}"
BLOCKED_FLAGS = f"SELECT hit_no, ipnr, by_address FROM {_FLAGGED_HITS}"

GEOLOCATED_HITS = f"""
    SELECT hit_no, ipnr, place.country_code AS gip_country, place.city AS gip_city
    FROM {sql.with_location("parsed_hits")} WHERE place IS NOT NULL
"""

HOST_NAMES = f"""
    SELECT hit_no, ipnr, fqn, {sql.HOST} AS host, {sql.DOMAIN} AS domain
    FROM {sql.with_fqn("parsed_hits")}
"""

MISSING_LATE_HITS = f"""
    SELECT hit_no, t, ipnr, path, method, (SELECT max(t) FROM hit_log) - t AS seconds_late
    FROM (SELECT *, {sql.METHOD} AS method FROM parsed_hits)
        ANTI JOIN hit_log USING (t, ipnr, path, method)
    WHERE t <= (SELECT max(t) FROM hit_log)
"""

HITS_TO_STORE = f"""
    SELECT hit_no,
        (SELECT coalesce(max(id), 0) FROM hit_log) + row_number() OVER (ORDER BY hit_no) AS id,
        t, ipnr, path, method, status, late
    FROM {sql.select_hits_to_insert("parsed_hits", "hit_log", "hit_no")}
"""

HUMAN_TRAFFIC = f"SELECT * FROM {sql.HUMAN_HITS}"

HITS_WITHOUT_ROGUE_OR_ROBOTS = "SELECT * FROM hit_log WHERE rogue = 0 AND robot = ''"

HITS_AFTER_LAST_LOAD = f"SELECT * FROM hit_log WHERE {sql.AFTER_LAST_LOAD}"

EXTERNAL_REFERRER_HITS = f"""
    SELECT * FROM hit_log
    WHERE referrer NOT IN ('-', '(null)')
        AND NOT starts_with({sql.ascii_lower("referrer")}, 'https://www.site.example')
        AND NOT starts_with({sql.ascii_lower("referrer")}, 'https://search.')
"""
