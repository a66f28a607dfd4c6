"""Declared schemas of the tables that the library reads and writes.

A *hit* is one request. Its timestamp ``t`` is the server's wall-clock time in whole seconds since
the Unix epoch, treated as if it were UTC.
"""

from pyspark.sql import types

BOOLEAN = types.BooleanType()
DATE = types.DateType()
INT = types.IntegerType()
LONG = types.LongType()
TEXT = types.StringType()


def columns(**data_types: types.DataType) -> types.StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return types.StructType(
        [types.StructField(*column) for column in data_types.items()]
    )


HIT_LOG = columns(
    id=LONG,
    t=LONG,
    method=TEXT,
    path=TEXT,
    status=INT,
    referrer=TEXT,
    requisite=INT,
    rogue=INT,
    robot=TEXT,
    gip_country=TEXT,
    gip_city=TEXT,
    ipnr=TEXT,
    fqn=TEXT,
    agent=TEXT,
    size=LONG,
)
HIT_LOG_NOT_NULL = (
    "id",
    "t",
    "method",
    "path",
    "status",
    "requisite",
    "rogue",
    "ipnr",
    "fqn",
)

# Deduplication key: loads treat hits that match on these columns as the same request.
HIT_KEY_COLUMNS = ["t", "ipnr", "path", "method"]

# The closest approximation of a unique visitor that an access log provides.
VISITOR_KEY_COLUMNS = ["ipnr", "agent"]

# Pre-migration hit schema: no hostname, asset flag or geolocation; `t` and `size` are strings.
HIT_LOG_V0 = columns(
    id=LONG,
    t=TEXT,
    method=TEXT,
    path=TEXT,
    status=INT,
    referrer=TEXT,
    rogue=INT,
    robot=TEXT,
    ipnr=TEXT,
    agent=TEXT,
    size=TEXT,
)

PARSED_HITS = columns(
    hit_no=LONG,
    t=LONG,
    ipnr=TEXT,
    verb=TEXT,
    path=TEXT,
    protocol=TEXT,
    status=INT,
    size=LONG,
    referrer=TEXT,
    agent=TEXT,
)

LINES = columns(line_id=LONG, file_name=TEXT, line=TEXT)
REJECTED_LINES = columns(file_name=TEXT, line=TEXT, reason=TEXT)
LOAD_HIST = columns(t_load_start=LONG, t_load_end=LONG, max_t_at_load_start=LONG)
JOURNAL = columns(
    file_name=TEXT,
    line_no=LONG,
    event=TEXT,
    line=TEXT,
    t=LONG,
    ipnr=TEXT,
    verb=TEXT,
    id=LONG,
)
LOAD_COUNTS = columns(
    mark=LONG,
    lines=LONG,
    bad_lines=LONG,
    skipped=LONG,
    unknown_verbs=LONG,
    location_misses=LONG,
    loaded=LONG,
    addresses_looked_up=LONG,
    repeat_lookups=LONG,
)
IP_HOSTS = columns(ipnr=TEXT, fqn=TEXT)
DNS_ANSWERS = columns(ipnr=TEXT, answer_no=INT, fqn=TEXT)
GEO_RANGES = columns(
    ip_start=LONG, ip_end=LONG, country_code=TEXT, country_code3=TEXT, city=TEXT
)
ROGUE_RULES = columns(rule_id=LONG, field=TEXT, kind=TEXT, pattern=TEXT, only_path=TEXT)
ROBOT_RULES = columns(rule_id=LONG, field=TEXT, pattern=TEXT, robot=TEXT)
