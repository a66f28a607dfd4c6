"""DuckDB reference queries for the plans in :mod:`footfall.plans.reports`."""

from footfall.plans import shared_sql as sql
from footfall.plans.example import NOW
from footfall.plans.operators_sql import EXTERNAL_REFERRER_HITS

_RECENT_HITS = f"(SELECT * FROM hit_log WHERE {sql.AFTER_LAST_LOAD})"
_RECENT_HUMAN_HITS = f"(SELECT * FROM {_RECENT_HITS} WHERE {sql.IS_HUMAN})"


def _build_listing_query(
    hits: str, condition: str = "true", time_expr: str = sql.time_text()
) -> str:
    return f"""
        SELECT id, {time_expr} AS tm, gip_country, gip_city, ipnr, {sql.HOST} AS host, path, referrer
        FROM {hits} WHERE {condition} ORDER BY t, id
    """


COUNT_PER_DAY = f"""
    SELECT count(*) AS cnt, {sql.epoch_to_date()} AS dt FROM {_RECENT_HUMAN_HITS} GROUP BY dt ORDER BY dt
"""

BUSIEST_DAYS = f"""
    SELECT row_number() OVER (ORDER BY cnt, dt) AS position, cnt, dt
    FROM (SELECT count(*) AS cnt, {sql.epoch_to_date()} AS dt FROM hit_log
          WHERE t > {NOW} - 60 * 86400 AND {sql.IS_PAGE_VIEW} GROUP BY dt)
    ORDER BY cnt, dt
"""

NEWEST_RECORD_DATE = f"""
    SELECT max_t, {sql.time_text("max_t")} AS newest, mark, {sql.time_text("mark")} AS mark_text
    FROM (SELECT max(t) AS max_t, (SELECT max(max_t_at_load_start) FROM load_hist) AS mark
          FROM hit_log)
"""

ROBOT_COUNTS = f"""
    SELECT count(*) AS cnt, robot FROM {_RECENT_HITS} WHERE robot <> '' GROUP BY ALL ORDER BY ALL
"""

MOST_ACCESSED = (
    f"SELECT count(*) AS cnt, path FROM {_RECENT_HUMAN_HITS} GROUP BY ALL ORDER BY ALL"
)

IP_SUMMARY = f"""
    SELECT count(*) AS cnt, ipnr, gip_country, gip_city, fqn, {sql.DOMAIN} AS domain,
        min(path) AS min_path, max(path) AS max_path
    FROM {_RECENT_HUMAN_HITS} GROUP BY ALL ORDER BY ALL NULLS FIRST
"""

REFERRER_SUMMARY = f"""
    SELECT count(*) AS cnt, min(path) AS path_min, max(path) AS path_max, referrer
    FROM ({EXTERNAL_REFERRER_HITS}) WHERE {sql.IS_HUMAN} AND {sql.AFTER_LAST_LOAD}
    GROUP BY referrer ORDER BY cnt, referrer
"""

COUNTRY_COUNTS = f"""
    SELECT count(*) AS cnt, gip_country FROM {_RECENT_HUMAN_HITS} GROUP BY ALL ORDER BY ALL NULLS FIRST
"""

NON_OK_REQUESTS = f"""
    SELECT count(*) AS cnt, status, path, referrer FROM {_RECENT_HUMAN_HITS}
    WHERE status NOT IN (200, 304) GROUP BY ALL ORDER BY ALL NULLS FIRST
"""

RAW_GET_COUNTS = r"""
    SELECT count(*) AS cnt, path
    FROM (SELECT regexp_extract(line, 'GET ([^[:space:]]+)', 1) AS path FROM raw_lines)
    WHERE path NOT IN ('', '/')
        AND NOT regexp_matches(path, '^/(favicon\.ico|apple-touch|rss\.xml|robots\.txt)')
    GROUP BY ALL ORDER BY ALL
"""

HITS_SINCE_LAST_LOAD = _build_listing_query(_RECENT_HUMAN_HITS)
HITS_ON_DAY = _build_listing_query(
    _RECENT_HUMAN_HITS,
    f"{sql.epoch_to_date()} = DATE '2024-03-13'",
    f"right({sql.time_text()}, 8)",
)
HITS_LAST_HOURS = _build_listing_query(_RECENT_HUMAN_HITS, f"t >= {NOW} - 48 * 3600")
HITS_LAST_DAYS = _build_listing_query(sql.HUMAN_HITS, f"t > {NOW} - 14 * 86400")
HITS_BY_HOST = _build_listing_query(
    _RECENT_HUMAN_HITS, f"{sql.ascii_lower('fqn')} LIKE '%dsl_isp%'"
)

HIT_BY_ID = f"SELECT id, t, {sql.time_text()} AS dttm, * EXCLUDE (id, t) FROM hit_log WHERE id = 1"

PATH_HISTORY = f"""
    SELECT id, {sql.time_text()} AS tm, method, status, rogue, if(robot <> '', 'b', robot) AS robot,
        gip_country, gip_city, ipnr, {sql.DOMAIN} AS domain, referrer, agent
    FROM {_RECENT_HITS} WHERE path = '/notes/perl' ORDER BY t, id
"""

IP_TRAIL = f"""
    SELECT id, {sql.time_text()} AS tm, method, status, rogue, robot, path, referrer,
        first_value(agent) OVER (ORDER BY t, id) AS first_agent
    FROM {_RECENT_HITS} WHERE ipnr = '198.18.4.20' ORDER BY t, id
"""

ALL_VISITOR_TRAILS = f"""
    SELECT id, ipnr, row_number() OVER trail AS step_no, t, path,
        lag(path) OVER trail AS previous_path, t - lag(t) OVER trail AS seconds_since,
        first_value(agent) OVER trail AS first_agent
    FROM {_RECENT_HITS} WHERE rogue = 0 AND robot = ''
    WINDOW trail AS (PARTITION BY ipnr ORDER BY t, id)
"""

RECENT_COUNTRY_VISITORS = f"""
    WITH newest AS (
        SELECT *, {sql.HOST} AS host FROM hit_log
        WHERE rogue = 0 AND robot = '' AND requisite = 0
            AND NOT regexp_matches({sql.ascii_lower("path")}, '/notes/|/blog/')
        ORDER BY t DESC, id DESC LIMIT 10000)
    SELECT id, {sql.time_text()} AS tm, path, host, place.country_code3, place.city
    FROM {sql.with_location("newest")}
    WHERE place.country_code3 = 'CHE'
        AND host NOT IN ('isp.example', 'cable.example', 'dsl.example', 'fibre.example')
    ORDER BY t DESC, id DESC
"""

LOAD_HISTORY = f"""
    SELECT {sql.time_text("t_load_start")} AS load_start, {sql.time_text("t_load_end")} AS load_end,
        {sql.time_text("max_t_at_load_start")} AS max_dt_at_load_start, *
    FROM load_hist ORDER BY t_load_start, t_load_end, max_t_at_load_start
"""
