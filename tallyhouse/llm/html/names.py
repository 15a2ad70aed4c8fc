"""HTML tag categories and class-name keywords used to classify page elements."""

# From the HTML standard: void elements, raw text (unparsed) elements and line-breaking elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
    "main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Self-closing syntax (`<tag/>`) only closes an element inside these foreign elements.
FOREIGN_TAGS = ("math", "svg")

# Elements whose content is never rendered as body text.
NON_TEXT_TAGS = frozenset(
    "annotation annotation-xml audio canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in `class`, `id` and `role` attributes, grouped by the page section they indicate.
CONTENT_WORDS = "article content main post entry story body text prose".split()
BOILERPLATE_WORDS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    "header": "header masthead topbar banner logo branding".split(),
    "footer": "footer foot bottom copyright legal colophon contentinfo".split(),
    "sidebar": "sidebar side aside rail widget related recommended popular complementary".split(),
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog disclaimer".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo".split(),
    "form": "form search login signup subscribe newsletter".split(),
    "comments": "comment comments reply replies respond responses discussion thread".split(),
    "sharing": "share sharing social tags byline meta".split(),
}
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
CONTENT_TAGS = frozenset(["article", "main"])

# Ambiguous boilerplate keywords that could also be the topic of an article section.
TOPIC_WORDS = frozenset(
    "navigation menu logo branding foot bottom copyright legal side rail related recommended "
    "popular complementary cookies consent notice alert modal form search responses discussion "
    "thread share sharing social meta".split()
)
