"""Tests for parsing and rewriting log lines. Malformed lines are synthetic."""

import random
import re

from footfall.operators import parsing
from tests.support import archive_line, make_df, collect_tuples, values

RAW_LINE = '192.0.2.7 - - [05/Jan/2024:10:00:00 +0100] "GET /a b HTTP/1.1" 200 512 "-" "Demo/1.0"'
ARCHIVED_LINE = (
    '2024-01-05 10:00:00 192.0.2.7 "GET /a b HTTP/1.1" 200 512 "-" "Demo/1.0"'
)
EXPECTED_HIT = (
    1704448800,
    "192.0.2.7",
    "GET",
    "/a b",
    "HTTP/1.1",
    200,
    512,
    "-",
    "Demo/1.0",
)


def lines(spark, texts):
    return make_df(spark, list(enumerate(texts)), "no int, line string")


def test_combined_and_normalized_formats_parse_to_same_hit(spark):
    assert collect_tuples(parsing.parse_combined_log(lines(spark, [RAW_LINE]))) == [
        (0, *EXPECTED_HIT)
    ]
    assert collect_tuples(
        parsing.parse_normalized_log(lines(spark, [ARCHIVED_LINE]))
    ) == [(0, *EXPECTED_HIT)]


def test_malformed_lines_are_rejected_with_reason(spark):
    expected_reasons = {
        "": "empty",
        " ": "layout",
        RAW_LINE[:-1]: "layout",
        RAW_LINE.replace("+0100", "-0500"): "layout",
        RAW_LINE.replace("512", "-"): "layout",
        RAW_LINE.replace("- -", "- bob"): "layout",
        RAW_LINE.replace("192.0.2.7", "2001:db8::1"): "layout",
        RAW_LINE.replace("200", "٢٠٠"): "layout",
        RAW_LINE.replace("Jan", "JAN"): "value",
        RAW_LINE.replace("05/Jan", "30/Feb"): "value",
        RAW_LINE.replace(":10:", ":24:"): "value",
        RAW_LINE.replace("200", str(2**31)): "value",
        RAW_LINE.replace("512", str(2**63)): "value",
    }
    input_df = lines(spark, [RAW_LINE, *expected_reasons])
    rejected_df = parsing.get_rejected_lines(input_df, parsing.COMBINED_FORMAT)
    assert dict(collect_tuples(rejected_df, "line", "reason")) == expected_reasons
    assert values(parsing.parse_combined_log(input_df), "no") == [0]


def test_normalize_zero_pads_day_and_preserves_field_text(spark):
    input_line = RAW_LINE.replace("05/", "5/").replace("512", "00512") + ' "extra"\r'
    normalized_df = parsing.normalize_lines(lines(spark, [input_line, "junk"]))
    assert values(normalized_df, "line") == [ARCHIVED_LINE.replace("512", "00512")]


def test_path_is_matched_greedily(spark):
    rng = random.Random(3)
    fragments = [
        "",
        "/x",
        " ",
        '"',
        "\\",
        "\r",
        " ",
        ' HTTP/1.0" 1 2 "r" "a"',
        ' HTTP/1.0" 1 2 "',
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(3)))

    texts = [
        archive_line(
            path=make_random_text(),
            referrer=make_random_text(),
            agent=make_random_text(),
        )
        + make_random_text()
        for _ in range(3000)
    ]
    reference_regex = re.compile(
        r'[^"]*"GET (.*) HTTP/\d\.\d" \d+ \d+ "([^"]*)" "([^"]*)"', re.DOTALL
    )
    expected = [
        (line_no, *m.groups())
        for line_no, text in enumerate(texts)
        if (m := reference_regex.match(text))
    ]
    parsed_df = parsing.parse_normalized_log(lines(spark, texts))
    assert (
        sorted(collect_tuples(parsed_df, "no", "path", "referrer", "agent")) == expected
    )


def test_legacy_upgrade_removes_only_first_bracketed_field(spark):
    cases = {
        "x [one] y [two] z\r": "x y [two] z\r",
        "x [] y": "x [] y",
        "x [a]b [c] $1\\": "x [a]b $1\\",
        "x [a[b] c] d": "x c] d",
        "": "",
    }
    assert values(parsing.upgrade_legacy_lines(lines(spark, cases)), "line") == list(
        cases.values()
    )
