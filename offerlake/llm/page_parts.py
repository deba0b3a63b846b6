"""HTML tags and class names commonly used for each part of a web page."""

PART_TAGS = {
    "article": ["article", "main", "section"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog"],
    "form": ["form"],
    "comments": ["section"],
    "comment": ["article", "li"],
    "wrapper": ["main", "section", "td", "form"],
}
PART_NAMES = {
    "article": "article post entry story content main-content article-body post-content entry-content text".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination tags share social".split(),
    "header": "header site-header masthead topbar banner".split(),
    "footer": "footer site-footer copyright legal contentinfo bottom".split(),
    "sidebar": "sidebar side widget related recommended popular trending complementary".split(),
    "notice": "cookie cookies cookie-notice consent gdpr notice alert popup modal paywall".split(),
    "advert": "ad ads advert advertisement ad-slot sponsor sponsored promo".split(),
    "form": "newsletter subscribe signup search login".split(),
    "comments": "comments comment-list discussion replies responses".split(),
    "comment": "comment comment-body comment-content reply".split(),
    "wrapper": "page wrapper container layout row column content main has-sidebar".split(),
}

# Tags and class names of parts that are never article content. Headers are excluded because they can contain the title.
_BOILERPLATE_PARTS = ("menu", "footer", "sidebar", "notice", "form")
BOILERPLATE_TAGS = frozenset(
    [
        "button",
        "label",
        *(tag for part in _BOILERPLATE_PARTS for tag in PART_TAGS[part]),
    ]
)
BOILERPLATE_NAMES = frozenset(
    name
    for part in (*_BOILERPLATE_PARTS, "advert", "comments", "comment")
    for name in PART_NAMES[part]
)
