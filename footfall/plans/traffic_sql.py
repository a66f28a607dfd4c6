"""DuckDB SQL reference queries for the exact results of :mod:`footfall.plans.traffic`."""

from footfall.plans import shared_sql as sql
from footfall.plans.example import NOW, SITE

_VISIT_HITS = f"""(
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ipnr, agent ORDER BY t, id) AS visit_no
    FROM (SELECT *, coalesce(t - lag(t) OVER visitor > 1800, true) AS opens,
              lead(t) OVER visitor - t AS stay, coalesce(stay > 1800, true) AS closes
          FROM {sql.HUMAN_HITS} WINDOW visitor AS (PARTITION BY ipnr, agent ORDER BY t, id))
)"""

VISITS = f"""
    SELECT ipnr, agent, min(t) AS start_t, max(t) AS end_t, count(*) AS hits,
        count(DISTINCT path) AS pages, max(path) FILTER (opens) AS entry_path,
        max(referrer) FILTER (opens) AS entry_referrer, max(path) FILTER (closes) AS exit_path
    FROM {_VISIT_HITS} GROUP BY ipnr, agent, visit_no
"""

LANDING_AND_EXIT_PAGES = f"""
    SELECT path, count(*) AS views, count(*) FILTER (opens) AS entries,
        count(*) FILTER (closes) AS exits, count(*) FILTER (opens AND closes) AS bounces,
        bounces / nullif(entries, 0) AS bounce_rate, avg(stay) FILTER (NOT closes) AS mean_seconds
    FROM {_VISIT_HITS} GROUP BY path
"""

WEEKLY_RETENTION = f"""
    SELECT *, visitors / max(visitors) OVER (PARTITION BY cohort_week) AS retention
    FROM (
        SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
            count(DISTINCT (ipnr, agent)) AS visitors
        FROM (SELECT ipnr, agent, date_trunc('week', {sql.epoch_to_date()})::DATE AS monday,
                  min(monday) OVER (PARTITION BY ipnr, agent) AS cohort_week
              FROM {sql.HUMAN_HITS})
        GROUP BY ALL)
"""

DAILY_TRAFFIC_MIX = f"""
    SELECT dt, coalesce(kind, 'all') AS kind, count(*) AS hits,
        coalesce(sum(size), 0)::BIGINT AS bytes, count(DISTINCT ipnr) AS addresses,
        count(*) / any_value(day_hits) AS share
    FROM (SELECT *, {sql.epoch_to_date()} AS dt, count(*) OVER (PARTITION BY dt) AS day_hits,
              CASE WHEN rogue = 1 THEN 'rogue' WHEN robot <> '' THEN 'robot'
                   WHEN requisite = 1 THEN 'asset' WHEN {sql.IS_HUMAN} THEN 'human'
                   ELSE 'other' END AS kind
          FROM hit_log)
    GROUP BY GROUPING SETS ((dt, kind), (dt))
"""

CRAWLER_ACTIVITY = f"""
    WITH read_pages AS (SELECT DISTINCT path FROM {sql.HUMAN_HITS} WHERE status = 200)
    SELECT robot, count(*) AS hits, count(DISTINCT ipnr) AS addresses,
        count(DISTINCT path) AS paths, coalesce(sum(size), 0)::BIGINT AS bytes,
        count(DISTINCT path) FILTER (is_read) / (SELECT nullif(count(*), 0) FROM read_pages)
            AS coverage,
        median(nullif(pause, 0))::DOUBLE AS median_revisit_seconds
    FROM (SELECT *, path IN (SELECT path FROM read_pages) AS is_read,
              t - lag(t) OVER (PARTITION BY robot, path ORDER BY t) AS pause
          FROM hit_log WHERE robot <> '')
    GROUP BY robot
"""

TOP_PAGES_PER_COUNTRY = f"""
    SELECT gip_country,
        (row_number() OVER (PARTITION BY gip_country ORDER BY cnt DESC, path))::INTEGER AS position,
        path, cnt, addresses, cnt / sum(cnt) OVER (PARTITION BY gip_country) AS share
    FROM (SELECT gip_country, path, count(*) AS cnt, count(DISTINCT ipnr) AS addresses
          FROM {sql.HUMAN_HITS} WHERE gip_country <> '??' GROUP BY ALL)
    QUALIFY position <= 10
"""

TRENDING_PAGES = f"""
    SELECT *, rank() OVER (ORDER BY gain DESC) AS position
    FROM (SELECT path, count(*) FILTER (t > {NOW} - 604800) AS this_week,
              count(*) - this_week AS last_week, this_week - last_week AS gain,
              gain / nullif(last_week, 0) AS growth
          FROM {sql.HUMAN_HITS} WHERE t > {NOW} - 1209600 AND t <= {NOW} GROUP BY path)
"""

TRAFFIC_SPIKES = f"""
    WITH days AS (
        SELECT path, dt, count(*) AS cnt,
            first(referrer ORDER BY alike DESC, referrer) FILTER (referrer <> '-') AS top_referrer
        FROM (SELECT *, {sql.epoch_to_date()} AS dt,
                  count(*) OVER (PARTITION BY path, dt, referrer) AS alike
              FROM {sql.HUMAN_HITS})
        GROUP BY path, dt)
    SELECT * FROM (
        SELECT path, dt, cnt,
            (SELECT coalesce(sum(e.cnt), 0) / 14 FROM days e
             WHERE e.path = d.path AND e.dt BETWEEN d.dt - 14 AND d.dt - 1) AS baseline,
            top_referrer
        FROM days d)
    WHERE cnt >= 5 AND cnt >= 3 * baseline
        AND dt >= (SELECT {sql.epoch_to_date("min(t)")} + 14 FROM hit_log)
"""

DIRECTORY_ROLLUP = f"""
    SELECT directory, (len(string_split(directory, '/')) - 2)::INTEGER AS depth, count(*) AS hits,
        count(DISTINCT page) AS pages, count(DISTINCT ipnr) AS addresses,
        coalesce(sum(size), 0)::BIGINT AS bytes
    FROM (SELECT *, unnest([page[:i] FOR i IN generate_series(1, len(page)) IF page[i] = '/'])
              AS directory
          FROM (SELECT *, split_part(path, '?', 1) AS page FROM {sql.HUMAN_HITS}
                WHERE status IN (200, 304) AND starts_with(path, '/')))
    GROUP BY directory
"""

BROKEN_LINKS = f"""
    WITH successes AS (SELECT path, t FROM hit_log WHERE status IN (200, 304))
    SELECT *, starts_with(referrer, '{SITE.origin}/') AS internal,
        (SELECT max(t) FROM successes s WHERE s.path = l.path AND t < first_t) AS last_ok_t,
        EXISTS (SELECT 1 FROM successes s WHERE s.path = l.path AND t > last_t) AS recovered
    FROM (SELECT referrer, path, count(*) AS cnt, min(t) AS first_t, max(t) AS last_t
          FROM {sql.HUMAN_HITS}
          WHERE status IN (404, 410) AND referrer NOT IN ('', '-', '(null)') GROUP BY ALL) l
"""

CLICKS = f"""
    SELECT id, t, split_part(referrer[{len(SITE.origin) + 1}:], '?', 1) AS source,
        split_part(path, '?', 1) AS target
    FROM {sql.HUMAN_HITS}
    WHERE status IN (200, 304) AND starts_with(referrer, '{SITE.origin}/') AND source <> target
"""

CLICK_DEPTHS = f"""
    WITH RECURSIVE links AS (SELECT DISTINCT source, target FROM ({CLICKS})),
    reached(page, depth, via) USING KEY (page) AS (
        SELECT '/', 0, NULL::VARCHAR
        UNION ALL
        SELECT target, min(depth) + 1, min(source) FROM reached JOIN links ON source = page
        WHERE target NOT IN (SELECT page FROM recurring.reached) GROUP BY target)
    SELECT page, depth, via
    FROM (SELECT source AS page FROM links UNION SELECT target FROM links)
        LEFT JOIN reached USING (page)
"""

PAGE_WEIGHTS = f"""
    WITH views AS (
        SELECT *, split_part(path, '?', 1) AS page
        FROM {sql.HUMAN_HITS} WHERE status IN (200, 304)),
    charged AS (
        SELECT v.id, coalesce(a.size, 0) AS size
        FROM hit_log a JOIN views v ON a.ipnr = v.ipnr AND a.agent = v.agent
            AND split_part(a.referrer, '?', 1) = '{SITE.origin}' || v.page
        WHERE a.requisite = 1 AND a.t BETWEEN v.t AND v.t + 30
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY v.t DESC, v.id DESC) = 1),
    weighed AS (
        SELECT page, coalesce(v.size, 0) AS own, count(c.id) AS n, coalesce(sum(c.size), 0) AS more
        FROM views v LEFT JOIN charged c ON v.id = c.id GROUP BY v.id, page, v.size)
    SELECT page, count(*) AS views, sum(own)::BIGINT AS page_bytes, sum(n)::BIGINT AS assets,
        sum(more)::BIGINT AS asset_bytes, avg(own + more) AS mean_bytes,
        max(own + more)::BIGINT AS max_bytes
    FROM weighed GROUP BY page
"""

FREQUENT_ROUTES = f"""
    WITH trails AS (
        SELECT min(id) AS visit, list(page ORDER BY t, id) AS trail
        FROM (
            SELECT *, split_part(path, '?', 1) AS page FROM {_VISIT_HITS}
            QUALIFY page IS DISTINCT FROM lag(page) OVER (
                PARTITION BY ipnr, agent, visit_no ORDER BY t, id))
        GROUP BY ipnr, agent, visit_no),
    starts AS (SELECT *, unnest(range(1, len(trail))) AS a FROM trails),
    stretches AS (SELECT *, unnest(generate_series(a + 1, len(trail))) AS b FROM starts)
    SELECT trail[a:b] AS route, (b - a + 1)::INTEGER AS pages, count(DISTINCT visit) AS visits,
        count(*) FILTER (a = 1) AS entries, count(*) FILTER (b = len(trail)) AS exits
    FROM stretches GROUP BY route, pages HAVING visits >= 5
"""
