"""Common HTML names for page sections. Names in angle brackets are tags; the rest are class, id and role tokens."""

ARTICLE_NAMES = (
    "<article>",
    "<main>",
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
)
BOILERPLATE_NAMES_BY_KIND = {
    "menu": (
        "<nav>",
        "breadcrumb",
        "breadcrumbs",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pagination",
    ),
    "header": ("<header>", "banner", "header", "logo", "masthead", "topbar"),
    "footer": ("<footer>", "contentinfo", "copyright", "foot", "footer", "legal"),
    "sidebar": (
        "<aside>",
        "aside",
        "complementary",
        "popular",
        "recommended",
        "related",
        "side",
        "sidebar",
        "widget",
    ),
    "notice": (
        "<dialog>",
        "alert",
        "consent",
        "cookie",
        "cookies",
        "dialog",
        "gdpr",
        "modal",
        "notice",
        "popup",
    ),
    "advert": (
        "<aside>",
        "ad",
        "ads",
        "advert",
        "advertisement",
        "promo",
        "sponsor",
        "sponsored",
    ),
    "form": ("<form>", "login", "newsletter", "search", "signup", "subscribe"),
    "sharing": ("<footer>", "share", "sharing", "social", "tags"),
    "comments": ("comment", "comments", "discussion", "replies", "reply", "responses"),
}
BOILERPLATE_NAMES = frozenset(
    name for names in BOILERPLATE_NAMES_BY_KIND.values() for name in names
)
# On a headline's ancestors, these often describe the page rather than the element, e.g. `has-sidebar`, `comments-open`.
LAYOUT_WORDS = frozenset(
    name
    for name in BOILERPLATE_NAMES
    if "<" not in name and name not in BOILERPLATE_NAMES_BY_KIND["header"]
)
NEUTRAL_NAMES = (
    "block",
    "box",
    "col",
    "container",
    "inner",
    "item",
    "page",
    "row",
    "section",
    "site",
    "wrapper",
)
# Names of boilerplate that can also appear inline, in the middle of a sentence.
INLINE_BOILERPLATE_NAMES = frozenset(
    name
    for kind in ("advert", "notice", "sharing")
    for name in BOILERPLATE_NAMES_BY_KIND[kind]
    if "<" not in name
)
