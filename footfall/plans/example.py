"""Example site configuration and fixed dates that keep the plans deterministic."""

from datetime import date

from footfall.functions.times import day_start_epoch
from footfall.site import Site

SITE = Site(
    origin="https://www.site.example",
    log_name="access_ssl_log",
    owner_agent="Mozilla/5.0 (Owner)",
    hidden_prefix="/Firms/",
    asset_paths=("/font/body.eot?",),
    ignored_referrers=("https://www.site.example", "https://search."),
    search_referrers=("https://search.",),
)

TODAY = date(2024, 3, 25)
NOW = day_start_epoch(TODAY)

# Date on which the pending logs were fetched from the server.
FETCH_DATE = date(2024, 3, 31)
