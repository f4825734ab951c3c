from cellarml.llm.html_extraction import extract_main_text, main_text

PROSE = "This sentence, like most, has some commas, and it is long enough to count as prose."


def test_article_without_furniture():
    page = f"""<html><head><title>Site</title><style>p {{}}</style><script>var a = "</p>";</script></head><body>
    <header><h1>The site</h1></header><nav><a href=1>One</a><a href=2>Two</a></nav>
    <div id="leftSidebar"><p>{PROSE} {PROSE}</p></div>
    <div class="post has-sidebar"><h1>Title</h1><p>One &amp; <b>t</b>wo   spaces
    and a line.</p><p>{PROSE}</p><div class="ad">Buy!</div><aside>Aside</aside><form>Mail <input></form></div>
    <div class="comments"><p>{PROSE} {PROSE} {PROSE}</p></div><footer>End</footer></body></html>"""
    assert main_text(page) == f"Title One & two spaces and a line. {PROSE}"


def test_unclosed_tags_and_breaks():
    assert main_text("<article><h1>T</h1><p><b>one<br>two<p>three") == "T one two three"
    assert main_text("<body><ul><li>a<li>b</ul>") == "a b"


def test_short_article_beats_long_footer():
    assert main_text(f"<body><article><p>Hi.</p></article><footer>{PROSE * 9}</footer></body>") == "Hi."


def test_menu_without_a_name():
    menu = "<ul>" + "<li><a href=x>Some page</a></li>" * 5 + "</ul>"
    assert main_text(f"<body>{menu}<div><p>{PROSE}</p></div></body>") == PROSE


def test_pages_without_text():
    assert [main_text(t) for t in (None, "", "<nav>x</nav>", "<p></p>", "<!-- c -->")] == [""] * 5
    assert main_text("no markup, a < b") == "no markup, a < b"


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<i></b>" * 20_000 + "deep") == "deep"
    assert main_text("<p>" + "word " * 100_000) == " ".join(["word"] * 100_000)


def test_column(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old"), (1, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("html").collect()] == [(1, None, ""), (1, "<p>a</p>", "a")]
    assert extract_main_text(pages.limit(0)).count() == 0
