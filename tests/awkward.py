"""A small synthetic dataset of edge-case values, ties, duplicates and malformed records.

One IP address accounts for a third of the hits, and timestamps cluster around report boundaries.
"""

import random

from footfall.functions.times import DAY, HOUR, WEEK
from footfall.plans.example import NOW, SITE
from tests.support import DEFAULT_HIT, archive_line, raw_line, write_tables

WATERMARK = NOW - 20 * DAY - 5000
GATEWAY_IP = "198.18.4.20"
ADDRESSES = [f"198.18.{a}.{b}" for a in (3, 4, 8, 200) for b in (0, 1, 21, 130, 255)]
ADDRESSES += [
    "198.018.004.020",
    "999.1.1.1",
    "0.0.0.0",
    "255.255.255.255",
    "1.2.3." + "9" * 20,
]
PAGES = [
    "/",
    "/",
    "/notes/perl",
    "/notes/perl",
    "/a/b/c",
    "/a/b/",
    "/a//b?x=/y",
    "/tools/",
    "/p?",
]
EDGE_CASE_PATHS = [
    "",
    "*",
    "/a b",
    '/q"x" y',
    "/t\tab",
    "/c\rr",
    "/ü\u2028",
    "/😀",
    "/～",
    "/%_\\",
]
EDGE_CASE_PATHS += [
    "/FIRMS/x",
    "/Fırms/x",
    "/Blog/",
    "/s.css",
    "/s.css\r",
    "/l.PNG",
    "/m.svg",
    "/f.ttf",
]
EDGE_CASE_PATHS += [
    "/x/favicon.ico",
    "/favicon.ico",
    "/robots.txt",
    "/font/body.eot?",
    "/" + "é" * 250,
]
PROBE_PATHS = [
    "/wp-login.php",
    "/admin",
    "/user",
    "/cleaner2.sh",
    "/editor/editor/",
    "/x.bak",
]
PROBE_PATHS += ["/db.zip"]
REFERRERS = [
    "-",
    "-",
    "",
    "(null)",
    None,
    "http://spam.example/",
    "https://bare.example/",
]
REFERRERS += [
    "HTTPS://SEARCH.example/?q=a+b",
    "https://blog.example/1",
    SITE.origin + ".evil/",
]
REFERRERS += [SITE.origin + page for page in PAGES]
SEARCH_QUERIES = [
    "?q=%C3%9C++A%2b",
    "?faq=1&q=%FF#x",
    "?q=50%+off",
    "#?q=hidden",
    "?q=+",
    "?q=a+B&q=c",
]
AGENTS = ["Demo/1.0"] * 8 + ["Other/2", "", None, SITE.owner_agent]
AGENTS += ["a KITBOT/1", "\N{KELVIN SIGN}itbot"]
HOSTS = [
    "h.dsl.isp.example.",
    "h.DSL-ISP.test.",
    "h.uni.ac.uk.",
    "short.uk.",
    "two.example.",
    "",
]
HOSTS += ["NXDOMAIN", "SERVFAIL", "query timed out", "localhost.", "a..b..", ".a.b."]
HOSTS += ["x" * 40 + ".br"]
NUMERIC_STRINGS = [
    "12",
    " 7 ",
    "+3",
    "-4",
    "12.0",
    "12.",
    "12.25",
    "1.7e+09",
    ".5",
    "",
    "-",
    "NaN",
    None,
]
NUMERIC_STRINGS += ["17" + "0" * 14, "9" * 18, "-" + "9" * 18]
NUMERIC_STRINGS += ["9" * 19, "9" * 21, "\t5", "١٢", "2023-11-01"]

ROGUE_RULES = [
    ("path", "prefix", "/admin", None),
    ("path", "prefix", "/admin", None),
    ("path", "suffix", ".php", None),
    ("path", "contains", "%_\\", None),
    ("path", "regex", r"^/[a-z]+\.bak$", None),
    ("path", "regex", r"\.css$", None),
    ("path", "longer", "500", None),
    ("path", "longer", "many", None),
    ("path", "sounds like", "/", None),
    ("agent", "contains", "", None),
    ("referrer", "equals", "http://spam.example/", None),
    ("referrer", "equals", "", "/tools/"),
    ("referrer", "regex", "^https?://[^/]+/$", "/notes/perl"),
    ("ipnr", "equals", "198.18.8.1", None),
    ("ipnr", "prefix", "198.18.3.", "/"),
]
ROBOT_RULES = [
    (1, "agent", "kitBot", "Kit"),
    (2, "agent", "o.her", "Never"),
    (7, "referrer", "https://blog.example/1", "Pinger"),
    (9, "fqn", "two.example.", "Two"),
    (3, "path", "/", "Never"),
]


def _ip_to_int(ip):
    return int.from_bytes(bytes(map(int, ip.split("."))))


GEO_RANGES = [
    (-5, 0, "ZZ", "ZZZ", "Zero"),
    (_ip_to_int("198.0.0.0"), _ip_to_int("198.18.100.0"), "DE", "DEU", "Outer"),
    (_ip_to_int("198.18.3.255"), _ip_to_int("198.18.4.20"), "CH", "CHE", "Inner"),
    (_ip_to_int("198.18.4.1"), _ip_to_int("198.18.4.1"), None, None, None),
    (_ip_to_int("198.18.8.0"), _ip_to_int("198.18.8.21"), "CH", "CHE", None),
    (_ip_to_int("198.18.8.130"), _ip_to_int("198.18.8.1"), "XX", "XXX", "Reversed"),
    (_ip_to_int("198.18.100.1"), _ip_to_int("198.18.200.1"), "NA", "NAM", "Adjacent"),
    (_ip_to_int("255.255.255.0"), 2**40, "US", "USA", "Last"),
]


class RowGenerator:
    """Generates rows for all tables from a single seeded random number generator."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self):
        boundaries = [
            WATERMARK,
            *(NOW - age for age in (48 * HOUR, WEEK, 2 * WEEK, 12 * DAY, 60 * DAY)),
        ]
        base_time = self.pick([*boundaries, NOW, NOW - self.random.randrange(70) * DAY])
        return base_time + self.pick([-1801, -1800, -60, -59, -1, 0, 0, 1, 1800, 3601])

    def hit(self, **overrides):
        is_rogue = self.random.random() < 0.25
        return {
            "t": self.time(),
            "ipnr": self.pick([GATEWAY_IP, self.pick(ADDRESSES), self.pick(ADDRESSES)]),
            **self.pick(
                [{"verb": "GET", "method": "G"}] * 6 + [{"verb": "PUT", "method": "p"}]
            ),
            "path": self.pick(
                PROBE_PATHS if is_rogue else self.pick([PAGES, PAGES, EDGE_CASE_PATHS])
            ),
            "protocol": "HTTP/1.1",
            "status": self.pick(
                [404, 403] if is_rogue else [200] * 6 + [304, 301, 404, 410, 500]
            ),
            "size": self.pick([0, 17, 2**33, None]),
            "referrer": self.pick(REFERRERS),
            "agent": self.pick(AGENTS),
            "requisite": self.pick([0] * 9 + [1]),
            "rogue": int(is_rogue),
            "robot": self.pick([""] * 12 + ["Kit", "kit ", None]),
            "gip_country": self.pick(["CH", "NA", "??", None]),
            "gip_city": self.pick(["Inner", None]),
            "fqn": self.pick(HOSTS),
            **overrides,
        }

    def with_copies(self, hits):
        hits = (
            hits
            + [{**self.pick(hits), "size": 17} for _ in hits[::10]]
            + [hits[0]] * 30
        )
        self.random.shuffle(hits)
        return hits

    def incoming(self, stored_hits):
        hits = [self.pick(stored_hits) for _ in range(100)] + [
            self.hit() for _ in range(100)
        ]
        hits += [self.hit(t=NOW + self.pick([3601, 3602, DAY])) for _ in range(100)]
        hits += [self.hit(verb=verb) for verb in ("get", "PROPFIND", "POST")]
        return self.with_copies(hits)

    def lines(self, stored_hits, format_line, file_names, sound=()):
        corruptions = [
            lambda line: "",
            lambda line: line[:50],
            lambda line: line.replace("2024", "2O24"),
            lambda line: line.replace(":00", ":60", 1),
            lambda line: line.replace('" 200 ', '" 99999999999 '),
        ]
        valid_variants = [
            lambda line: line + "\r",
            lambda line: line + ' "x" 0.1',
            lambda line: line + ' HTTP/1.0" 1 2 "r" "a"',
            lambda line: line.replace('" 200 ', '" 000200 0'),
        ]
        rows = []
        for hit in self.incoming(stored_hits):
            name, line = self.pick(file_names), format_line(
                **{**hit, "size": hit["size"] or 0}
            )
            if self.random.random() < 0.2:
                line = self.pick(
                    valid_variants if name in sound else valid_variants + corruptions
                )(line)
            rows.append({"file_name": name, "line": line})
        return self.numbered(rows, "line_id")

    def legacy_line(self, **hit):
        field = self.pick(["[host] ", "[] ", "[a] [b] ", "[a[b] ", "[a]", ""])
        return self.pick(["", "", "\ufeff"]) + archive_line(**hit).replace(
            ' "', f' {field}"', 1
        )

    def old_hit(self):
        hit = self.hit(
            t=self.pick([str(self.time())] * 30 + NUMERIC_STRINGS),
            size=self.pick(NUMERIC_STRINGS),
        )
        return {
            name: None if self.random.random() < 0.03 else value
            for name, value in hit.items()
        }

    def numbered(self, rows, id_column):
        """Assign increasing, non-contiguous IDs and return the rows in random order."""
        rows = [{**row, id_column: i * i // 7 + i} for i, row in enumerate(rows, 1)]
        self.random.shuffle(rows)
        return rows


def _make_borderline_abusers():
    """Return hits for one IP address that just meets the blocklist thresholds and two just below."""
    hit_counts = {
        "203.0.113.1": (10, 10),
        "203.0.113.2": (10, 11),
        "203.0.113.3": (9, 0),
    }
    hits = [
        {
            **DEFAULT_HIT,
            "t": WATERMARK - i,
            "ipnr": ip,
            "path": PROBE_PATHS[i % 2],
            "rogue": int(i < num_rogue),
        }
        for ip, (num_rogue, num_benign) in hit_counts.items()
        for i in range(num_rogue + num_benign)
    ]
    return [{**hit, "id": -i} for i, hit in enumerate(hits)]


def write_edge_case_tables(folder, seed=1):
    """Write all tables to a directory and return its path as a string."""
    generator = RowGenerator(seed)
    rare_probes = [
        generator.hit(path=f"/rare{n // 2}", rogue=1, status=404) for n in range(24)
    ]
    search_hits = [
        {**DEFAULT_HIT, "t": generator.time(), "referrer": f"https://search.x/{q}"}
        for q in SEARCH_QUERIES
    ]
    stored_hits = generator.with_copies(
        [generator.hit() for _ in range(1200)] + rare_probes + search_hits
    )
    current_logs = [SITE.log_name, f"{SITE.log_name}.processed"]
    rotated_logs = [f"{SITE.log_name}.processed.{n}.gz" for n in (1, 14)]
    monthly_logs = [
        f"{SITE.log_name}.2024_02",
        "odd [name] 100%+*=?",
        "part-a.log",
        "_old",
    ]
    legacy_logs = [
        "2023-06-30_00-00-00___2023-07-31_04-00-09",
        "2023-07-01___2023-07-02",
        "_undated",
    ]
    watermarks = [
        -1,
        WATERMARK - DAY,
        WATERMARK - DAY,
        WATERMARK,
        WATERMARK - 1,
        NOW - 60 * DAY,
    ]
    return write_tables(
        folder,
        hit_log=generator.numbered(stored_hits, "id") + _make_borderline_abusers(),
        parsed_hits=generator.numbered(generator.incoming(stored_hits), "hit_no"),
        hit_log_v0=generator.numbered([generator.old_hit() for _ in range(400)], "id"),
        raw_lines=generator.lines(
            stored_hits, raw_line, [*current_logs, *rotated_logs, "part-a.log", "_old"]
        ),
        archive_lines=generator.lines(
            stored_hits, archive_line, current_logs + monthly_logs, sound=current_logs
        ),
        legacy_lines=generator.lines(stored_hits, generator.legacy_line, legacy_logs),
        load_hist=[(NOW - DAY, NOW - DAY + 9, watermark) for watermark in watermarks],
        ip_hosts=[(ip, generator.pick([*HOSTS, None])) for ip in ADDRESSES[3:]]
        + [(GATEWAY_IP, "gw.")],
        dns_answers=[
            tuple(map(generator.pick, (ADDRESSES, [1, 2], HOSTS))) for _ in range(50)
        ],
        geo_ranges=GEO_RANGES,
        rogue_rules=[(rule_id, *rule) for rule_id, rule in enumerate(ROGUE_RULES, 1)],
        robot_rules=ROBOT_RULES,
    )
