"""DuckDB reference queries for the plans in :mod:`footfall.plans.audits`."""

from footfall.plans import shared_sql as sql
from footfall.plans.loading import ARCHIVES_WITH_LAST_MONTH

ARCHIVE_VALIDATION = f"""
    SELECT file_name, count(*) AS lines, count(reason) AS bad_lines,
        min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
        arg_min(line, line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
        min(t) FILTER (reason IS NULL) AS min_t, max(t) FILTER (reason IS NULL) AS max_t,
        count(reason) = 0 AS loadable
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
          FROM {sql.ARCHIVE_FIELDS})
    GROUP BY file_name
"""

LOAD_STATS = f"""
    WITH given AS (SELECT * FROM {sql.ARCHIVE_FIELDS} WHERE file_name IN {ARCHIVES_WITH_LAST_MONTH}),
    hits AS (SELECT * FROM given WHERE reason IS NULL),
    passed AS (
        SELECT ipnr, true AS known FROM {sql.select_hits_to_insert("hits", "hit_log", "line_id")}
        UNION ALL SELECT ipnr, false FROM hits WHERE {sql.METHOD} IS NULL)
    SELECT (SELECT coalesce(max(t), -1) FROM hit_log) AS mark,
        (SELECT count(*) FROM given) AS lines, (SELECT count(reason) FROM given) AS bad_lines,
        (SELECT count(*) FROM hits) - count(*) AS skipped,
        count(*) FILTER (NOT known) AS unknown_verbs,
        count(*) FILTER (place IS NULL) AS location_misses,
        count(place) FILTER (known) AS loaded, count(DISTINCT ipnr) AS addresses_looked_up,
        count(*) - count(DISTINCT ipnr) AS repeat_lookups
    FROM {sql.with_location("passed")}
"""

ARCHIVE_RECONCILIATION = f"""
    SELECT {sql.epoch_to_date()} AS dt, count(*) FILTER (archived AND in_store) AS in_both,
        count(*) FILTER (in_store IS NULL) AS only_archive,
        count(*) FILTER (archived IS NULL) AS only_store
    FROM (SELECT DISTINCT t, ipnr, path, {sql.METHOD} AS method, true AS archived
          FROM {sql.ARCHIVE_FIELDS} WHERE reason IS NULL AND method IS NOT NULL)
        FULL JOIN (SELECT DISTINCT t, ipnr, path, method, true AS in_store FROM hit_log)
        USING (t, ipnr, path, method)
    GROUP BY dt
"""

DUPLICATE_STORED_HITS = """
    SELECT t, ipnr, path, method, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
        count(DISTINCT (status, size, referrer, agent)) AS variants
    FROM hit_log GROUP BY ALL HAVING copies > 1
"""

HITS_PER_LOAD = f"""
    SELECT mark, next_mark, loads, count(id) AS hits,
        count(id) FILTER ({sql.IS_HUMAN}) AS human_hits, count(DISTINCT ipnr) AS addresses
    FROM (SELECT max_t_at_load_start AS mark, lead(mark) OVER (ORDER BY mark) AS next_mark,
              count(*) AS loads
          FROM load_hist GROUP BY mark)
        LEFT JOIN hit_log ON t > mark AND t <= coalesce(next_mark, t)
    GROUP BY ALL
"""

LOGGING_GAPS = """
    SELECT lag(t) OVER (ORDER BY t) AS last_t, t AS next_t, t - last_t AS gap_seconds
    FROM hit_log QUALIFY gap_seconds > 1800
"""

GEO_RANGE_VALIDATION = """
    SELECT ip_start, ip_end, 'reversed' AS problem, NULL::BIGINT AS addresses
    FROM geo_ranges WHERE ip_end < ip_start
    UNION ALL
    SELECT ip_start, ip_end, if(ip_start <= reach, 'overlap', 'gap'),
        if(ip_start <= reach, least(reach, ip_end) - ip_start + 1, ip_start - reach - 1)
    FROM (SELECT *, max(ip_end) OVER (
              ORDER BY ip_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
          FROM geo_ranges WHERE ip_start <= ip_end)
    WHERE ip_start <> reach + 1
"""

PROBE_PATHS = r"""
    SELECT path, count(*) AS cnt, count(*) FILTER (rogue = 0) AS unflagged FROM hit_log
    WHERE regexp_matches(path, '^/(wordpress|scripts|plugins|assets|assetmanager|editor|kcfinder)/')
        OR regexp_matches(path, '^/(joomla|index\.php|admin|xmlrpc\.php|tiki)')
        OR regexp_matches(path, '^/(license|www\.sql|web\.sql|users|upload|temp|sql|site|home'
            || '|mysql|dbase|dump|data|dbdump|dbadmin|backup|db)\.')
        OR regexp_matches(path, '/(typo3/|wp-|Cms_Wysiwyg/|ckeditor|fckeditor|Fckeditor)')
        OR path LIKE '%/editor%/editor/%'
        OR regexp_matches(path, '/(xmlrpc|magmi\.ini|local\.xml|downloader/|sftp-config\.json)$')
        OR regexp_full_match(path, '/user|/wp/|/cleaner[^.]*\.sh')
        OR strlen(path) > 500
    GROUP BY path
"""

RULE_USAGE = f"""
    WITH matches AS (
        SELECT r.rule_id, h.ipnr, h.t, count(*) OVER (PARTITION BY h.id) AS rules
        FROM hit_log h JOIN rogue_rules r ON {sql.RULE_MATCHES})
    SELECT rule_id, count(t) AS hits, count(t) FILTER (rules = 1) AS sole_hits,
        count(DISTINCT ipnr) AS addresses, max(t) AS last_t
    FROM rogue_rules LEFT JOIN matches USING (rule_id) GROUP BY rule_id
"""

BLOCKLIST_CANDIDATES = """
    SELECT ipnr, count(*) AS hits, count(*) FILTER (rogue = 1) AS rogue_hits,
        count(DISTINCT path) FILTER (rogue = 1) AS rogue_paths,
        min(t) FILTER (rogue = 1) AS first_t, max(t) FILTER (rogue = 1) AS last_t,
        first(path ORDER BY alike DESC, path) FILTER (rogue = 1) AS top_path
    FROM (SELECT *, count(*) OVER (PARTITION BY ipnr, path, rogue) AS alike FROM hit_log)
    WHERE ipnr NOT IN (
        SELECT pattern FROM rogue_rules
        WHERE field = 'ipnr' AND kind = 'equals' AND only_path IS NULL)
    GROUP BY ipnr HAVING rogue_hits >= 10 AND 2 * rogue_hits >= hits
"""

REQUEST_BURSTS = """
    SELECT ipnr, max(rate) AS peak_hits, first(t ORDER BY rate DESC, t) AS peak_t,
        count(*) FILTER (rate >= 20) AS burst_hits, count(*) AS hits
    FROM (SELECT *, count(*) OVER (PARTITION BY ipnr ORDER BY t RANGE 59 PRECEDING) AS rate
          FROM hit_log)
    GROUP BY ipnr HAVING peak_hits >= 20
"""

SIMILAR_SCANNERS = """
    WITH probed AS (
        SELECT *, count(*) OVER (PARTITION BY ipnr) AS paths
        FROM (SELECT DISTINCT ipnr, path FROM hit_log WHERE rogue = 1 AND status >= 400)
        QUALIFY paths >= 5)
    SELECT a.ipnr AS ipnr_a, b.ipnr AS ipnr_b, count(*) AS shared_paths,
        count(*) / (a.paths + b.paths - count(*)) AS similarity
    FROM probed a JOIN probed b ON a.path = b.path AND a.ipnr < b.ipnr
    GROUP BY a.ipnr, b.ipnr, a.paths, b.paths HAVING similarity >= 0.6
"""

SCANNER_CAMPAIGNS = """
    WITH RECURSIVE probes AS (SELECT ipnr, path FROM hit_log WHERE rogue = 1 AND status >= 400),
    rare AS (
        SELECT * FROM (SELECT DISTINCT * FROM probes)
        QUALIFY count(*) OVER (PARTITION BY path) <= 10),
    links AS (SELECT DISTINCT a.ipnr, b.ipnr AS other FROM rare a JOIN rare b USING (path)),
    reached(origin, ipnr) AS (
        SELECT ipnr, ipnr FROM probes
        UNION SELECT origin, other FROM reached JOIN links USING (ipnr) WHERE origin < other)
    SELECT ipnr, probes, campaign, count(*) OVER (PARTITION BY campaign) AS campaign_size
    FROM (SELECT ipnr, count(*) AS probes FROM probes GROUP BY ipnr)
        JOIN (SELECT ipnr, min(origin) AS campaign FROM reached GROUP BY ipnr) USING (ipnr)
"""

REFERRER_SPAM = f"""
    WITH hits AS MATERIALIZED (
        SELECT *, regexp_extract({sql.ascii_lower("referrer")}, '^https?://([^/?#:]*)', 1) AS host
        FROM hit_log),
    arrivals AS MATERIALIZED (
        SELECT *, EXISTS (
            SELECT 1 FROM hits n
            WHERE n.host = 'www.site.example' AND n.ipnr = a.ipnr
                AND n.agent IS NOT DISTINCT FROM a.agent
                AND n.t BETWEEN a.t AND a.t + 1800) AS went_on
        FROM hits a WHERE requisite = 0 AND host NOT IN ('', 'www.site.example'))
    SELECT *, arrivals >= 5 AND 10 * followed <= arrivals AND uncaught > 0 AS candidate
    FROM (
        SELECT host, count(*) AS arrivals, count(DISTINCT ipnr) AS addresses,
            count(*) FILTER (went_on) AS followed, count(*) FILTER (new_rogue = 0) AS uncaught
        FROM {sql.with_rogue("arrivals")} GROUP BY host)
"""

CRAWLER_VERIFICATION = f"""
    WITH hits AS (
        SELECT *, CASE WHEN contains(rtrim(fqn, '.'), '.') THEN {sql.DOMAIN} END AS domain
        FROM (SELECT robot, ipnr, rogue, {sql.ascii_lower("fqn")} AS fqn
              FROM hit_log WHERE robot <> '')),
    homes AS (
        SELECT robot, domain AS home_domain
        FROM hits WHERE domain IS NOT NULL GROUP BY robot, domain
        QUALIFY 2 * count(DISTINCT ipnr) > sum(count(DISTINCT ipnr)) OVER (PARTITION BY robot))
    SELECT robot, ipnr, count(*) AS hits, count(*) FILTER (rogue = 1) AS rogue_hits, home_domain,
        CASE WHEN home_domain IS NULL OR count(domain) = 0 THEN 'unknown'
            WHEN bool_or(domain = home_domain) THEN 'genuine' ELSE 'suspect' END AS verdict
    FROM hits LEFT JOIN homes USING (robot) GROUP BY robot, ipnr, home_domain
"""
