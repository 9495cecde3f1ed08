"""Main text of pages that a test builds from a known text."""

import time

from credence.llm.html_text import Page, extract_main_text


def page(i, body):
    return f"""<!DOCTYPE html><html><head><title>T{i}</title><style>p {{ color: red }}</style><script>if (a < b) {{ x("<p>no</p>") }}</script></head>
    <body class="page"><header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-banner">We use cookies</div>
    <div class="wrap"><div class="post-{i}">{body}</div><aside>Related stories and more</aside><div id="comments"><p>First! A long reader comment that says little.</p></div></div>
    <form><input name=q><button>Go</button></form><footer>Imprint</footer></body></html>"""


BODIES = {
    "<h1>News &amp; views</h1><p>First   line\nof text.<p>Second <b>bo</b>ld &#8212; caf&eacute;</p><!-- hidden --><ul><li>a<li>b</ul>": "News & views First line of text. Second bold — café a b",
    "<p>Short.</p>": "Short.",
    "<p>1 &lt; 2 &amp;&amp; 3 > 2</p><blockquote>Said so</blockquote><table><tr><td>x<td>y</table>": "1 < 2 && 3 > 2 Said so x y",
    "<p>" + "word " * 50_000 + "</p>": ("word " * 50_000).strip(),
}


def test_article_without_clutter(spark):
    rows = [(i, f"https://News.example:80/{i}", page(i, body), "x") for i, body in enumerate(list(BODIES) * 3)]
    odd = [(100, None, None, "x"), (101, "not an address", "", "x"), (102, "https://b.example/", "plain text only", "x"), (103, None, "<div><p>open <b>tags", "x"), (104, "", "<<<>>< <p <p", "x")]
    pages = spark.createDataFrame([*rows, *odd, rows[0]], "page_id long, url string, html string, text string")
    found = [(r.id, r.text) for r in extract_main_text(pages).collect()]
    assert len(found) == len(rows) + len(odd) + 1
    texts = dict(found)
    for i, _, _, _ in rows:
        assert texts[i] == list(BODIES.values())[i % len(BODIES)], i
    assert (texts[100], texts[101], texts[102], texts[103]) == ("", "", "plain text only", "open tags")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_article_in_several_containers():
    opening, middle, closing = "open " * 20, "middle " * 70, "close " * 20
    parts = f"<p>{opening}</p><section>{middle}</section><p>{closing}</p>"
    for source in (f"<article>{parts}</article>", f"<body><div>{parts}</div></body>", f"<article><p>Brief.</p><section>{middle}</section></article>"):
        expected = "Brief. " + middle if "Brief" in source else opening + middle + closing
        assert Page(source).text([]) == expected.strip()


def test_page_of_another_template_is_read_whole(spark):
    rows = [(i, "https://a.example/", f"<div class=post>{'usual text ' * 30}</div>") for i in range(5)]
    rows.append((9, "https://a.example/", f"<div class=post>A blurb.</div><div class=story>{'long story ' * 50}</div>"))
    texts = {r.id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert ("long story " * 50).strip() in texts[9]
    assert texts[0] == ("usual text " * 30).strip()


def test_parts_of_the_article_named_like_clutter():
    long = ("running text " * 40).strip()
    source = f"""<body><article><p>{long}</p><section id="discussion"><h2 id="search">Search</h2><p>{long}</p></section><div class="form-validation">{long}</div>
    <div class="share">Share this</div><div class="related">{f'<a href="/">{long}</a>'}</div></article><div class="sidebar">{long}</div></body>"""
    assert Page(source).text([]) == f"{long} Search {long} {long}"


def test_clutter_inside_the_article():
    long, other = ("running text " * 40).strip(), "Something else is said here. " * 30
    clutter = [f'<div id="comments"><p>{other}</p></div>', f'<div class="cookie-notice">{other}</div>', f'<section class="advert">{other}</section>', f'<div class="sidebar">{other}</div>']
    for block in [*clutter, "".join(clutter)]:
        for source in (f"<article><p>{long}</p>{block}<p>End.</p></article>", f"<main><div>{long}{block}End.</div></main>", f"<body><p>{long}</p>{block}<p>End.</p></body>"):
            assert Page(source).text([]) == f"{long} End.", source
    assert Page(f'<body><div class="has-sidebar"><h1>Head</h1><p>{long}</p>{clutter[0]}</div></body>').text([]) == f"Head {long}"
    assert Page(f'<body><div class="comment-body"><p>{long}</p></div>Today</body>').text([]) == long
    assert Page(f'<article>{long}<div class="section" id="comments"><p>{long}</p></div></article>').text([]) == f"{long} {long}"


def test_text_repeated_on_the_pages_of_a_host_is_a_notice(spark):
    notice, part = "Our terms have changed, please read them. " * 10, "What follows from the results is open. " * 10
    rows = [(i, "https://a.example/", f'<article>{f"story {i} " * 40}<div class="notice">{notice}</div><div class="discussion">{i} {part}</div></article>') for i in range(4)]
    rows += [(9, "https://b.example/", rows[0][2])] * 4
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 8
    for r in found:
        assert (notice.strip() in r.text) == (r.id == 9) and part.strip() in r.text


def test_badly_nested_pages_take_linear_time():
    for source in ("<div><b>" * 50_000 + "</i></p>" * 100_000, "<div>" * 100_000 + "text" + "</span>" * 100_000, "<a <a " * 200_000, "<p>" + "<i>" * 100_000 + "</b>" * 100_000):
        start = time.process_time()
        Page(source).text([])
        assert time.process_time() - start < 5


def test_cells_of_nested_tables():
    assert Page("<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>").text([]) == "a b c d e"
