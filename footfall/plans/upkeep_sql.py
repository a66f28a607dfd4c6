"""DuckDB SQL reference queries for the plans in :mod:`footfall.plans.upkeep`."""

from footfall.plans import shared_sql as sql
from footfall.plans.example import NOW


def _try_cast_bigint(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]{{1,18}}(\.0*)?')
        THEN split_part(trim({expr}, ' '), '.', 1)::BIGINT END"""


_IS_LEGACY_ASSET = rf"""coalesce(path IN ('/favicon.ico', '/robots.txt') OR regexp_matches(
    {sql.ascii_lower("path")}, '\.(css|png|jpg|woff|js|gif|php|svg|pdf|ttf)$'), false)::INTEGER"""
_IS_COMPLETE = """(method IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL
    AND rogue IS NOT NULL AND fqn IS NOT NULL)"""

LEGACY_HITS_WITH_HOSTS = """
    SELECT id, t, method, path, status, referrer, rogue, robot, ipnr, fqn, agent, size
    FROM hit_log_v0 JOIN ip_hosts USING (ipnr)
"""

LEGACY_ASSET_FLAGS = f"SELECT id, path, {_IS_LEGACY_ASSET} AS requisite FROM hit_log_v0"

LEGACY_HITS_TYPED = f"""
    SELECT id, {_try_cast_bigint("t")} AS t, {_try_cast_bigint("size")} AS size
    FROM hit_log_v0 WHERE {_try_cast_bigint("t")} IS NOT NULL
"""

LEGACY_HITS_WITH_PLACEHOLDERS = """
    SELECT *, '??' AS gip_country, repeat('?', 18) AS gip_city FROM hit_log_v0
"""

MIGRATED_HITS = f"""
    SELECT {sql.HIT_COLUMNS} FROM (
        SELECT * REPLACE ({_try_cast_bigint("t")} AS t, {_try_cast_bigint("size")} AS size), {_IS_LEGACY_ASSET} AS requisite,
            place.country_code AS gip_country, place.city AS gip_city
        FROM {sql.with_location(f"({LEGACY_HITS_WITH_HOSTS})")} WHERE {_IS_COMPLETE})
    WHERE t IS NOT NULL
"""

ROWS_PER_MIGRATION = f"""
    SELECT step_no, step,
        lag(n_after, 1, (SELECT count(*) FROM hit_log_v0)) OVER (ORDER BY step_no) AS n_before,
        n_after
    FROM (
        SELECT 1 AS step_no, 'add_fqn' AS step, count(*) AS n_after FROM ({LEGACY_HITS_WITH_HOSTS})
        UNION ALL
        SELECT 2, 'add_requisite', count(*) FROM ({LEGACY_HITS_WITH_HOSTS}) WHERE {_IS_COMPLETE}
        UNION ALL SELECT 3, 'change_types', count(*) FROM ({MIGRATED_HITS})
        UNION ALL SELECT 4, 'add_geo', count(*) FROM ({MIGRATED_HITS}))
"""

ASSET_FLAGS_PER_STEP = f"""
    WITH steps AS (
        SELECT generate_subscripts(rules, 1)::INTEGER AS step_no, unnest(rules) AS rule
        FROM (SELECT ['/favicon.ico', '.css', '.png', '.jpg', '.woff', '.js', '.gif', '/robots.txt',
                      '.php', '.svg', '.pdf', NULL, '.ttf'] AS rules)),
    flags AS (
        SELECT step_no, max(CASE
            WHEN if(rule LIKE '/%', path = rule, ends_with({sql.ascii_lower("path")}, rule)) THEN 1
            WHEN rule IS NULL AND id IS NOT NULL THEN 0 END)
            OVER (PARTITION BY id ORDER BY step_no) AS flag, id
        FROM steps LEFT JOIN hit_log_v0 ON true)
    SELECT step_no, count(id) FILTER (flag = 1) AS n_one, count(id) FILTER (flag = 0) AS n_zero,
        count(id) FILTER (flag IS NULL) AS n_null
    FROM flags GROUP BY step_no
"""

VALUE_TYPES = r"""
    SELECT column_name, CASE
        WHEN value IS NULL THEN 'null'
        WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 'real'
        ELSE 'text' END AS value_type, count(*) AS cnt
    FROM (SELECT 't' AS column_name, trim(t, ' ') AS value FROM hit_log_v0
          UNION ALL SELECT 'size', trim(size, ' ') FROM hit_log_v0)
    GROUP BY ALL
"""

REFRESHED_LOCATIONS = f"""
    SELECT id, ipnr, place.country_code AS gip_country, place.city AS gip_city,
        h.gip_country IS DISTINCT FROM place.country_code
            OR h.gip_city IS DISTINCT FROM place.city AS changed
    FROM {sql.with_location("hit_log")} h
"""

RECLASSIFIED_HITS = f"""
    SELECT * FROM (
        SELECT id, robot AS old_robot, new_robot AS robot, rogue AS old_rogue, new_rogue AS rogue,
            requisite AS old_requisite, {sql.IS_ASSET}::INTEGER AS requisite
        FROM {sql.with_rogue(sql.with_robot("hit_log", "id"))})
    WHERE old_robot IS DISTINCT FROM robot OR old_rogue <> rogue OR old_requisite <> requisite
"""

SNAPSHOT_ROWS_PER_DAY = f"""
    SELECT 'log-2024-03-25' AS snapshot, table_name, {sql.epoch_to_date()} AS dt,
        count(*) AS n_rows, min(t) AS min_t, max(t) AS max_t
    FROM (SELECT 'hit_log' AS table_name, t FROM hit_log
          UNION ALL SELECT 'load_hist', t_load_start FROM load_hist)
    GROUP BY ALL
"""

REQUESTS_BY_DAY_METHOD_AND_STATUS = f"""
    SELECT {sql.epoch_to_date()} AS dt, method, status, count(*) AS cnt,
        coalesce(sum(size), 0)::BIGINT AS bytes, count(DISTINCT ipnr) AS addresses
    FROM hit_log GROUP BY ALL
"""

MERGED_DAILY_SUMMARY = f"""
    SELECT *, CASE added WHEN 0 THEN 'kept' WHEN hits THEN 'inserted' ELSE 'updated' END AS action
    FROM (
        SELECT {sql.epoch_to_date()} AS dt, path, count(*) AS hits,
            coalesce(sum(size), 0)::BIGINT AS bytes, max(t) AS last_t, count(hit_no) AS added
        FROM (SELECT t, path, size, hit_no FROM {sql.select_hits_to_insert("parsed_hits", "hit_log", "hit_no")}
              UNION ALL SELECT t, path, size, NULL FROM hit_log)
        GROUP BY ALL)
"""

RETAINED_HITS = rf"""
    SELECT * FROM hit_log WHERE t >= {NOW} - 30 * 86400
    UNION ALL
    SELECT * REPLACE (
        if(regexp_full_match(ipnr, '([0-9]+\.){{3}}[0-9]+'),
            regexp_replace(ipnr, '[0-9]+$', '0'), '0.0.0.0') AS ipnr,
        '' AS fqn, NULL AS gip_city, regexp_extract(referrer, '^[^?#]*') AS referrer)
    FROM hit_log WHERE t >= {NOW} - 60 * 86400 AND t < {NOW} - 30 * 86400
"""
