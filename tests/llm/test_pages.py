"""Page texts and URL verdicts on small made-up pages."""

import pytest

from phrasecast.llm import html, urls

PAGE = """<html><head><title>No</title></head><body><nav><a href="/">Home</a></nav><div class="cookie notice">Accept</div>
<article><h1>Head &amp; line</h1><p><b>A first   paragraph with enough words<br>to be text.<p>Short.</p></article>
<div id="comments"><p>First!</p></div><footer>&copy; us</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, None), (3, "", None), (4, "<![odd[ plain words", None)],
                                  "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in html.extract(pages).collect()}
    text = "Head & line\nA first paragraph with enough words to be text.\nShort."
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0)
    assert "plain words" in found[4][0]
    assert html.extract(pages.where("false")).count() == 0


def test_layout_wrappers_keep_their_article():
    text = "A paragraph with enough words to be the text of this page. " * 4
    side = '<div class="sidebar"><p>Side note</p></div>'
    for name in ("content has-sidebar", "no-sidebar", "elementor-widget", "widget"):
        for page in (f"<div class='{name}'><article><p>{text}</p><p>Short.</p></article>{side}</div>",
                     f"<div class='{name}'><p>{text}</p><p>{text}</p></div>{side}"):
            found = html.main_text(f"<body><nav>Home</nav>{page}</body>")
            assert found.startswith(text.strip()) and "Side note" not in found
    widgets = "".join(f'<div class="elementor-widget"><p>{text}</p></div>' for _ in range(4))
    assert html.main_text(f"<body>{widgets}</body>").count("\n") == 3
    # A discussion longer than its article is still none of its text.
    comments = f'<div id="comments"><article><p>{text * 5}</p></article></div>'
    assert html.main_text(f"<body><article><p>{text}</p></article>{comments}</body>") == text.strip()


@pytest.mark.parametrize("name", ["comment-list", "comments-section", "comment-thread", "commentlist", "related-posts", "comments"])
def test_what_follows_an_article_may_be_longer(name):
    text = "A paragraph with enough words to be the text of this page. " * 4
    more = f'<div class="{name}">' + "".join(f"<div><p>{k} I have read all of this and agree. {text}</p></div>" for k in range(9)) + "</div>"
    for page in (f"<article><p>{text}</p>{more}</article>", f"<article><p>{text}</p></article>{more}",
                 f"<div class='post'><p>{text}</p></div>{more}", f"<div class='post'><p>{text}</p>{more}</div>",
                 f"<div class='has-comments'><p>{text}</p>{more}</div>", f"<div class='comments-open'><p>{text}</p>{more}</div>",
                 f"<div class='cookie-bar'><p>We use cookies.</p></div><div class='main-widget'><p>{text}</p></div>{more}"):
        assert html.main_text(f"<body><nav>Home</nav>{page}</body>") == text.strip(), page[:60]


def test_paragraphs_in_their_own_elements_all_stay():
    long, short = "A paragraph with enough words to be text. " * 10, "A short one of thirty letters."
    menu = "<div>" + "".join(f'<a href="/{k}">Part {k}</a> ' for k in range(6)) + "</div>"
    for texts in ([long, long, short, short, short], [long, short, short, short, short], [short, long, short, short, long, short]):
        want = "\n".join(x.strip() for x in texts)
        for name in ("", ' class="text"'):
            page = "".join(f"<div{name}>{x}</div>" for x in texts)
            assert html.main_text(f"<body>{menu}{page}</body>") == want
            assert html.main_text(f"<body>{menu}<div id='page'>{page}</div><div id='end'>2026</div></body>") == want
            assert html.main_text(f"<body><div id='page'><h1>Head</h1>{page}</div></body>") == f"Head\n{want}"


def test_rules_and_templates(spark):
    listed = [("http://A.example.net/x?y", "net/", "block"), ("https://www.example.net/en/1", "example.net/en/", "allow"),
              ("http://example.com/de/5#a", "example.com/de/", "block"), ("http://b.org/fr/", "org/fr/", "allow"),
              ("http://notexample.com/de/", None, "allow"), (None, None, "allow"), ("no scheme", None, "allow")]
    found = urls.judge(spark.createDataFrame([(i, u, "x") for i, (u, *_) in enumerate(listed)], "page_id long, url string, host string"))
    got = {r.page_id: (r.rule, r.verdict) for r in found.collect()}
    assert got == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(listed)}


def test_a_template_full_of_blocked_pages_is_rejected(spark):
    # Half of the pages lie below /bad, and rules block all but the last of those.
    pages = spark.createDataFrame([(i, f"http://h.com/{'bad' if i % 2 else 'good'}/{i}/") for i in range(400)], "page_id long, url string")
    rules = {f"h.com/bad/{i}/": "block" for i in range(1, 398, 2)}
    found = urls.judge(pages, rules=rules)
    assert {(r.page_id % 2, r.verdict) for r in found.collect()} == {(0, "allow"), (1, "block")}


def test_a_template_with_bad_labels_is_rejected(spark):
    # No rule fits; a fifth of the pages have made-up labels.
    pages = spark.createDataFrame([(i, f"http://h.com/{'bad' if i % 2 else 'good'}/{i}/") for i in range(1000)], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(1000) if i % 10 < 2], "page_id long, bad boolean")
    found = urls.judge(pages, rules={}, labels=labels)
    assert {(r.page_id % 2, r.verdict) for r in found.collect()} == {(0, "allow"), (1, "block")}
    assert found.count() == 1000
