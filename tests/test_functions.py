"""Table-driven tests for column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.functions import hosts, http, numbers, text, times
from tests.support import evaluate

KELVIN_SIGN = "\N{KELVIN SIGN}"

TEXT_CASES = {
    "to_epoch": (
        times.to_epoch,
        {
            "2024-01-05 10:00:00": 1704448800,
            "2024-02-29 23:59:59": 1709251199,
            # This time falls in a DST gap in the session time zone.
            "2024-03-10 02:30:00": 1710037800,
            "1969-12-31 23:59:59": -1,
            "2023-02-29 00:00:00": None,
            "2024-01-05 24:00:00": None,
            "2024-01-05 10:00:60": None,
            "0000-01-01 00:00:00": None,
            "2024-1-5 10:00:00": None,
            "": None,
            None: None,
        },
    ),
    "parse_log_time": (
        times.parse_log_time,
        {
            "05/Jan/2024:10:00:00 +0100": 1704448800,
            "5/Jan/2024:10:00:00 +0900": 1704448800,
            "05/JAN/2024:10:00:00 +0100": None,
            "31/Apr/2024:10:00:00 +0100": None,
            "00/Jan/2024:10:00:00 +0100": None,
        },
    ),
    "ip_number": (
        hosts.ip_number,
        {
            "0.0.0.0": 0,
            "255.255.255.255": 2**32 - 1,
            "000198.018.004.020": 0xC6120414,
            "1.2.3.256": None,
            "1.2.3." + "9" * 20: None,
            "1.2.3": None,
            "1.2.3.4.5": None,
            "1.2.3.4\n": None,
            "1.2.3.٤": None,
            "::1": None,
        },
    ),
    "host_or_ip": (
        lambda fqn: hosts.host_or_ip(fqn, F.lit("192.0.2.1")),
        {
            "a.dsl.isp.example.": "isp.example",
            "a.dsl.isp.example": "a.dsl.isp.example",
            "h.uni.ac.uk.": "ac.uk",
            "two.example.": "two.example.",
            "NXDOMAIN": "192.0.2.1",
            "query timed out": "query timed out",
        },
    ),
    "host_domain": (
        hosts.host_domain,
        {
            "a.dsl.isp.example..": "isp.example",
            "h.uni.ac.uk.": "uni.ac.uk",
            "h.uni.ac.UK.": "ac.UK",
            "short.uk.": "short.uk",
            "localhost.": "localhost.",
            "": "",
            "a." + "x" * 40 + ".example": "x" * 30,
        },
    ),
    "ascii_lower": (
        text.ascii_lower,
        {"GET /A": "get /a", f"Ä{KELVIN_SIGN}İ AB": f"Ä{KELVIN_SIGN}İ ab"},
    ),
    "like_nocase": (
        lambda value: text.like_nocase(value, "%k_.\\%%"),
        {
            "a K\n.\\": True,
            "k😀.\\z": True,
            f"{KELVIN_SIGN}x.\\": False,
            "kxx\\": False,
            "k.\\": False,
        },
    ),
    "starts_with_nothing": (
        lambda value: text.starts_with_nocase(value, []),
        {"": False},
    ),
    "whole_number": (
        numbers.whole_number,
        {
            " 12 ": 12,
            "+12": 12,
            "-3.00": -3,
            "12.": 12,
            "12.25": None,
            "1e3": None,
            "9" * 19: None,
        },
    ),
    "value_type": (
        numbers.value_type,
        {
            None: "null",
            " -7": "integer",
            "9" * 21: "real",
            ".5": "real",
            "1.": "real",
            ".": "text",
        },
    ),
    "method_code": (
        http.method_code,
        {"POST": "P", "PUT": "p", "get": None, "PROPFIND": None},
    ),
    "directories_of": (
        http.directories_of,
        {
            "/": ["/"],
            "/a/b/c": ["/", "/a/", "/a/b/"],
            "/a//": ["/", "/a/", "/a//"],
            "*": None,
        },
    ),
    "search_term": (
        http.search_term,
        {
            "https://s/?q=Red++Fox+": "red fox",
            "https://s/?faq=1&q=%C3%9Cber&q=second": "Über",
            "https://s/?&q=a%2Bb%2520#q=c": "a+b%20",
            "https://s/?q=%FFx%0A": "�x\n",
            "https://s/?a=?q=b": None,
            "https://s/&q=a?b": None,
            "https://s/#x?q=a": None,
            "https://s/?q=&q=second": None,
            "https://s/?q=+": None,
            "https://s/?q=50%+1": None,
            "https://s/?q=5%2": None,
        },
    ),
}

TIME_CASES = {
    times.format_epoch: {
        -1: "1969-12-31 23:59:59",
        1710037800: "2024-03-10 02:30:00",
        None: None,
    },
    times.time_of_day: {0: "00:00:00", 86399: "23:59:59"},
    times.epoch_date: {
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
        86400: date(1970, 1, 2),
    },
    times.week_start: {1704067199: date(2023, 12, 25), 1704067200: date(2024, 1, 1)},
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_string_column_function(spark, name):
    function, expected = TEXT_CASES[name]
    assert evaluate(spark, function, expected) == expected


@pytest.mark.parametrize("function", TIME_CASES)
def test_epoch_column_function(spark, function):
    assert (
        evaluate(spark, function, TIME_CASES[function], "long") == TIME_CASES[function]
    )
