"""DuckDB reference queries for the plans in :mod:`footfall.plans.loading`."""

from footfall.plans import shared_sql as sql
from footfall.plans.operators_sql import NORMALIZED_LINES, UPGRADED_LINES
from footfall.plans.upkeep_sql import MIGRATED_HITS

_CURRENT_ARCHIVES = ["access_ssl_log", "access_ssl_log.processed"]
_ARCHIVES_WITH_LAST_MONTH = [*_CURRENT_ARCHIVES, "access_ssl_log.2024_02"]


def _build_archive_query(lines_query: str, archive_name_expr: str) -> str:
    return f"""
        SELECT archive, row_number() OVER (PARTITION BY archive ORDER BY line_id) AS line_no, line
        FROM (SELECT *, coalesce({archive_name_expr}, file_name) AS archive FROM ({lines_query}))
    """


ARCHIVED_RAW_LOGS = _build_archive_query(
    NORMALIZED_LINES,
    r"""regexp_replace(file_name, 'processed\.[0-9]+\.gz$', strftime(
        DATE '2024-03-01' - to_months(
            TRY_CAST(regexp_extract(file_name, '\.processed\.([0-9]+)\.gz$', 1) AS INTEGER)),
        '%Y_%m'))""",
)

_LEGACY_NAMES = """(
    SELECT file_name, month || CASE WHEN count(*) OVER (PARTITION BY month) = 1 THEN ''
        WHEN n < 26 THEN chr(97 + n) ELSE chr(96 + n // 26) || chr(97 + n % 26) END AS new_name
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY month ORDER BY file_name) - 1)::INTEGER AS n
        FROM (
            SELECT DISTINCT file_name, coalesce('access_log.' || replace(
                nullif(regexp_extract(file_name, '___([0-9]{4}-[0-9]{2})', 1), ''), '-', '_'),
                file_name) AS month
            FROM legacy_lines))
)"""

UPGRADED_ARCHIVES = _build_archive_query(
    f"SELECT * FROM ({UPGRADED_LINES}) JOIN {_LEGACY_NAMES} USING (file_name)",
    "new_name",
)

STRICTLY_LOADED_HITS = f"""
    SELECT * FROM {sql.select_appended_rows(sql.ARCHIVE_FIELDS, _CURRENT_ARCHIVES)}
    WHERE NOT EXISTS (
        SELECT 1 FROM {sql.ARCHIVE_FIELDS} WHERE file_name IN {_CURRENT_ARCHIVES} AND reason IS NOT NULL)
"""

HITS_LOADED_WITH_LAST_MONTH = f"""
    SELECT * FROM {sql.select_appended_rows(sql.ARCHIVE_FIELDS, _ARCHIVES_WITH_LAST_MONTH)}
"""

FIRST_LOAD_PER_DAY = f"""
    SELECT {sql.epoch_to_date()} AS dt, count(*) AS hits, min(id) AS min_id, max(id) AS max_id,
        count(*) FILTER (robot <> '') AS robot_hits, count(*) FILTER (rogue = 1) AS rogue_hits,
        count(*) FILTER (requisite = 1) AS asset_hits, sum(size)::BIGINT AS bytes
    FROM {sql.select_appended_rows(sql.ARCHIVE_FIELDS, None, "(SELECT * FROM hit_log WHERE false)")}
    GROUP BY dt
"""

STORE_AFTER_EACH_RUN = f"""
    WITH loaded AS (
        SELECT id, t, 1 AS since_run FROM hit_log
        UNION ALL SELECT id, t, 2 FROM ({HITS_LOADED_WITH_LAST_MONTH})),
    marks AS (
        SELECT max_t_at_load_start AS mark, 1 AS since_run FROM load_hist
        UNION ALL SELECT coalesce(max(t), -1), 2 FROM hit_log
        UNION ALL SELECT coalesce(max(t), -1), 3 FROM loaded)
    SELECT run_no,
        (SELECT count(*) FROM loaded WHERE since_run <= run_no) AS hits,
        (SELECT max(id) FROM loaded WHERE since_run <= run_no) AS max_id,
        (SELECT max(t) FROM loaded WHERE since_run <= run_no) AS max_t,
        (SELECT count(*) FROM marks WHERE since_run <= run_no) AS audit_rows,
        (SELECT max(mark) FROM marks WHERE since_run <= run_no) AS mark
    FROM (VALUES (1), (2), (3)) runs(run_no)
"""

PAGES_READ_AFTER_REFRESH = f"""
    SELECT count(*) AS cnt, path
    FROM {sql.select_appended_rows(sql.RAW_FIELDS, [*_CURRENT_ARCHIVES, "access_ssl_log.processed.1.gz"])}
    WHERE {sql.IS_HUMAN} AND {sql.AFTER_LAST_LOAD}
        AND t > (SELECT coalesce(max(t), -1) FROM hit_log)
    GROUP BY ALL ORDER BY ALL
"""

_LOADED_LINES = sql.select_appended_rows(
    sql.ARCHIVE_FIELDS, _ARCHIVES_WITH_LAST_MONTH, more=", line_id"
)
_LINES_TO_INSERT = sql.select_hits_to_insert("hits", "hit_log", "file_rank, line_id")

LOAD_JOURNAL = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, list_position({_ARCHIVES_WITH_LAST_MONTH}, file_name) AS file_rank,
            row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
        FROM {sql.ARCHIVE_FIELDS} WHERE file_name IN {_ARCHIVES_WITH_LAST_MONTH}),
    hits AS (SELECT * FROM lines WHERE reason IS NULL),
    passing AS MATERIALIZED (
        SELECT * FROM hits WHERE {sql.METHOD} IS NULL
            OR line_id IN (SELECT line_id FROM {_LINES_TO_INSERT})),
    ids AS (SELECT id, line_id FROM {_LOADED_LINES})
    SELECT file_name, line_no, 'damaged' AS event, line,
        NULL::BIGINT AS t, NULL AS ipnr, NULL AS verb, NULL::BIGINT AS id
    FROM lines WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_name, line_no, event, line, t, ipnr, verb, id
    FROM (
        SELECT *, unnest([
            if({sql.METHOD} IS NULL, 'unknown_verb', NULL),
            if(place IS NULL, 'unlocated', NULL),
            if(t <= (SELECT max(t) FROM hit_log), 'late', NULL)]) AS event
        FROM {sql.with_location("passing")} LEFT JOIN ids USING (line_id))
    WHERE event IS NOT NULL
"""

CONSOLIDATED_HITS = f"""
    WITH from_table AS MATERIALIZED (
        SELECT * REPLACE (
            (SELECT coalesce(max(id), 0) FROM hit_log) + row_number() OVER (ORDER BY m.id) AS id),
            'table' AS origin, m.id AS old_id
        FROM ({MIGRATED_HITS}) m ANTI JOIN hit_log USING (t, ipnr, path, method)),
    so_far AS MATERIALIZED (FROM hit_log UNION ALL SELECT {sql.HIT_COLUMNS} FROM from_table),
    upgraded AS ({UPGRADED_LINES})
    SELECT * FROM from_table
    UNION ALL
    SELECT *, 'legacy', NULL FROM {sql.select_appended_rows(sql.parse_archive_fields("upgraded"), None, "so_far")}
"""
