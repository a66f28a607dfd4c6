"""DuckDB SQL reference queries for the plans in :mod:`footfall.plans.streams`."""

from footfall.plans import shared_sql as sql
from footfall.plans.streams import ARCHIVES_OLDEST_FIRST
from footfall.plans.traffic_sql import VISITS

_STORE_AFTER_EACH_FILE_CTES = ",".join(
    f"""store_{i + 1} AS MATERIALIZED (
        SELECT * FROM store_{i}
        UNION ALL SELECT * FROM {sql.select_appended_rows("fields", [file_name], f"store_{i}")})"""
    for i, file_name in enumerate(ARCHIVES_OLDEST_FIRST)
)

HITS_LOADED_FILE_BY_FILE = f"""
    WITH fields AS MATERIALIZED {sql.ARCHIVE_FIELDS}, store_0 AS (SELECT * FROM hit_log),
    {_STORE_AFTER_EACH_FILE_CTES}
    SELECT * FROM store_{len(ARCHIVES_OLDEST_FIRST)} ANTI JOIN hit_log USING (id)
"""

HOURLY_STATUS = f"""
    SELECT floor(t / 3600)::BIGINT * 3600 AS hour_t, count(*) AS hits,
        count(*) FILTER (status // 100 = 4) AS client_errors,
        count(*) FILTER (status // 100 = 5) AS server_errors, sum(size)::BIGINT AS bytes
    FROM {sql.RAW_FIELDS} WHERE reason IS NULL GROUP BY hour_t
"""

COUNTRY_TRAFFIC = f"""
    SELECT {sql.epoch_to_date()} AS dt, coalesce(place.country_code, '??') AS country,
        count(DISTINCT (t, ipnr, path, verb)) AS requests, count(DISTINCT ipnr) AS addresses
    FROM {sql.with_location("parsed_hits")} GROUP BY ALL
"""

ROGUE_ALERTS = f"""
    SELECT ipnr, period_t, count(*) AS rogue_hits, min(t) AS first_t, max(t) AS last_t
    FROM (SELECT ipnr, t, (floor(t / 300)::BIGINT - unnest([0, 1])) * 300 AS period_t
          FROM {sql.with_rogue("parsed_hits")} WHERE new_rogue = 1)
    GROUP BY ALL HAVING rogue_hits >= 5
"""

VISIT_SPANS = f"SELECT ipnr, agent, start_t, end_t, hits FROM ({VISITS})"
