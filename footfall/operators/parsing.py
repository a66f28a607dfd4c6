"""Parse log lines into typed hits and convert between line formats.

Server log (combined format), then archive (normalized format)::

    IP - - [D/Mon/YYYY:HH:MM:SS +ZZZZ] "VERB PATH HTTP/d.d" STATUS SIZE "REFERRER" "AGENT"
    YYYY-MM-DD HH:MM:SS IP "VERB PATH HTTP/d.d" STATUS SIZE "REFERRER" "AGENT"

The path is matched greedily, so it may contain spaces and quotes. Anything after the user agent
is ignored. Fields are not trimmed or decoded.

All functions take a DataFrame with a ``line`` column and pass the other columns through.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import any_of, render_template
from footfall.functions.times import date_first, to_epoch

HIT_FIELDS = [
    "t",
    "ipnr",
    "verb",
    "path",
    "protocol",
    "status",
    "size",
    "referrer",
    "agent",
]

# Java regular expressions for the fields of a log line.
_IP_PATTERN = r"(?<ipnr>\d+\.\d+\.\d+\.\d+)"
_SERVER_TIME_PATTERN = r"\[(?<time>\d{1,2}/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d) \+\d{4}\]"
_ARCHIVE_TIME_PATTERN = r"(?<time>\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"
_REQUEST_PATTERN = (
    r'"(?<verb>\w+) (?<path>[^" ]*+(?<plain>)|.*) (?<protocol>HTTP/\d\.\d)"'
)
_RESPONSE_PATTERN = r"(?<status>\d+) (?<size>\d+)"
_HEADERS_PATTERN = r'"(?<referrer>[^"]*+)" "(?<agent>[^"]*+)"'

# The greedy path match backtracks from the end of the line, which dominates parsing time, so a
# `plain` path is tried first. It is guaranteed to be the longest if no quote follows the agent.
_TRAILING_PATTERN = r'(?:[^"]*+\z|(?!\k<plain>).*)'
_REQUEST_RESPONSE_PATTERN = (
    f"{_REQUEST_PATTERN} {_RESPONSE_PATTERN} {_HEADERS_PATTERN}{_TRAILING_PATTERN}"
)

_CAPTURE_GROUPS = ["time", *HIT_FIELDS[1:]]
_NUMERIC_FIELDS = ["t", "status", "size"]
_ARCHIVE_LINE_TEMPLATE = (
    '{time} {ipnr} "{verb} {path} {protocol}" {status} {size} "{referrer}" "{agent}"'
)


@dataclass(frozen=True)
class LineFormat:
    """A log line regex and a function that formats its timestamp as ``YYYY-MM-DD HH:MM:SS``."""

    pattern: str
    time_text: Callable[[Column], Column] = lambda time: time

    def captures(self, line: Column) -> Column:
        """Return the captured fields as an array, or a one-element array if there is no match.

        ``regexp_extract`` would run the regex once per field. Instead, a single match joins the
        fields with line feeds, which cannot occur in a line, and the result is split on them.
        """
        group_names = re.findall(r"\(\?<(\w+)>", self.pattern)
        replacement = "\n".join(
            f"${group_names.index(name) + 1}" for name in _CAPTURE_GROUPS
        )
        return F.split(
            F.regexp_replace(line, rf"(?s)\A{self.pattern}", replacement), "\n"
        )


COMBINED_FORMAT = LineFormat(
    f"{_IP_PATTERN} - - {_SERVER_TIME_PATTERN} {_REQUEST_RESPONSE_PATTERN}", date_first
)
NORMALIZED_FORMAT = LineFormat(
    f"{_ARCHIVE_TIME_PATTERN} {_IP_PATTERN} {_REQUEST_RESPONSE_PATTERN}"
)


def parse_fields(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add the hit fields, the archive-format line as ``normalized``, and a rejection ``reason``.

    The reason is null for valid lines. For invalid lines it is ``empty``, ``layout``, or ``value``
    (an invalid timestamp or a numeric overflow), and the parsed fields are undefined.
    """
    raw_fields = {
        name: F.get("_captures", index) for index, name in enumerate(_CAPTURE_GROUPS)
    }
    raw_fields["time"] = line_format.time_text(raw_fields["time"])
    numeric_fields = F.struct(
        to_epoch(raw_fields["time"]).alias("t"),
        raw_fields["status"].try_cast("int").alias("status"),
        raw_fields["size"].try_cast("long").alias("size"),
    )
    typed_fields = raw_fields | {
        name: F.col("_numbers")[name] for name in _NUMERIC_FIELDS
    }
    reason = (
        F.when(F.col("line") == "", "empty")
        .when(F.size("_captures") != len(_CAPTURE_GROUPS), "layout")
        .when(any_of(typed_fields[name].isNull() for name in _NUMERIC_FIELDS), "value")
    )
    captured_df = lines.withColumn(
        "_captures", evaluate_once(line_format.captures(F.col("line")))
    )
    return captured_df.withColumn("_numbers", evaluate_once(numeric_fields)).select(
        *lines.columns,
        *(typed_fields[name].alias(name) for name in HIT_FIELDS),
        render_template(_ARCHIVE_LINE_TEMPLATE, raw_fields).alias("normalized"),
        reason.alias("reason"),
    )


def parse_combined_log(lines: DataFrame) -> DataFrame:
    """Parse server log lines into hits, dropping invalid lines."""
    return _parse(lines, COMBINED_FORMAT)


def parse_normalized_log(lines: DataFrame) -> DataFrame:
    """Parse archive lines into hits, dropping invalid lines."""
    return _parse(lines, NORMALIZED_FORMAT)


def get_rejected_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the lines that fail to parse, each with its rejection ``reason``."""
    rejected_df = parse_fields(lines, line_format).filter(F.isnotnull("reason"))
    return rejected_df.select(*lines.columns, "reason")


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Convert valid server log lines to the archive format, copying the fields verbatim."""
    valid_df = parse_fields(lines, COMBINED_FORMAT).filter(F.isnull("reason"))
    return valid_df.withColumn("line", F.col("normalized")).select(*lines.columns)


def upgrade_legacy_lines(lines: DataFrame) -> DataFrame:
    """Remove the first non-empty ``[...]`` field and its trailing space, if present."""
    return lines.withColumn(
        "line", F.regexp_replace("line", r"(?s)\[[^\]]++\] (.*)", "$1")
    )


def _parse(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    valid_df = parse_fields(lines, line_format).filter(F.isnull("reason"))
    return valid_df.drop("line", "normalized", "reason")
