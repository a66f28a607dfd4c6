"""Default classification rules for sites that have not defined their own."""

from footfall.operators.rules import RobotRule, RogueRule, RogueRuleSet

# Paths probed by vulnerability scanners: CMS directories and scripts, database dumps, editor
# plugins and configuration files.
PROBE_PATTERNS = {
    "prefix": [
        "/wordpress/",
        "/scripts/",
        "/plugins/",
        "/assets/",
        "/assetmanager/",
        "/editor/",
        "/kcfinder/",
        "/joomla",
        "/index.php",
        "/admin",
        "/xmlrpc.php",
        "/tiki",
        "/license.",
        "/www.sql.",
        "/web.sql.",
        "/users.",
        "/upload.",
        "/temp.",
        "/sql.",
        "/site.",
        "/home.",
        "/mysql.",
        "/dbase.",
        "/dump.",
        "/data.",
        "/dbdump.",
        "/dbadmin.",
        "/backup.",
        "/db.",
    ],
    "contains": [
        "/typo3/",
        "/wp-",
        "/Cms_Wysiwyg/",
        "/ckeditor",
        "/fckeditor",
        "/Fckeditor",
    ],
    "suffix": [
        "/xmlrpc",
        "/magmi.ini",
        "/local.xml",
        "/downloader/",
        "/sftp-config.json",
    ],
    "regex": [r"(?s)/editor.*/editor/", r"^/cleaner[^.]*\.sh$"],
    "equals": ["/user", "/wp/"],
    "longer": ["500"],
}

# User-agent product tokens of well-known crawlers, then generic keywords that match many others.
CRAWLER_TOKENS = (
    "AhrefsBot Amazonbot Applebot Baiduspider Bingbot Bytespider CCBot DotBot DuckDuckBot"
    " facebookexternalhit Googlebot MJ12bot PetalBot SemrushBot SeznamBot Slurp Sogou Twitterbot"
    " YandexBot"
).split()
CRAWLER_KEYWORDS = [
    "bot/",
    "crawler",
    "spider",
    "curl/",
    "libwww-perl",
    "python-requests",
    "wget/",
]


def default_rogue_rules() -> RogueRuleSet:
    """Build abuse rules from the built-in probe patterns."""
    specs = [
        (kind, pattern)
        for kind, patterns in PROBE_PATTERNS.items()
        for pattern in patterns
    ]
    return RogueRuleSet(
        tuple(
            RogueRule(rule_id, "path", *spec) for rule_id, spec in enumerate(specs, 1)
        )
    )


def default_robot_rules() -> tuple[RobotRule, ...]:
    """Build user-agent rules from the built-in crawler tokens and keywords."""
    robot_names = {token: token for token in CRAWLER_TOKENS} | dict.fromkeys(
        CRAWLER_KEYWORDS, "Other robot"
    )
    return tuple(
        RobotRule(rule_id, "agent", *spec)
        for rule_id, spec in enumerate(robot_names.items(), 1)
    )
