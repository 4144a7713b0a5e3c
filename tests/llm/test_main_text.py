"""Main text of pages that are made up for these tests."""

from time import process_time

from ledgerlake.llm.main_text import extract_main_text, main_text

MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>Shop</a></ul></nav>"
LONG = "A long paragraph about the subject of this page, with all that one wants to know. " * 3


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{MENU}{body}<footer>&copy; Us</footer></body></html>"


def test_an_article_comes_whole_and_alone():
    body = (
        "<div class='cookie-notice'>We use cookies. " + LONG + "</div><aside>See also</aside><article><header><h1>Fish &amp; chips</h1></header>"
        "<p>Short.<p><b>Bold</b>\n text<br>goes&nbsp;on<script>var x='</p>'</script><form><input value=a>Name</form><ul><li>one<li>two</ul>"
        "<div class='ad'>Buy!</div>" + f"<p>{LONG}</p></article><section id='comments'><p>{LONG}</p></section>"
    )
    assert main_text(page(body)).split("\n\n") == ["Fish & chips", "Short.", "Bold text goes on", "one", "two", LONG.strip()]


def test_without_an_article_the_densest_region_counts():
    links = "".join(f"<a href='/{i}'>link {i}</a> " for i in range(12))
    body = f"<div>{links}</div><div><div><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div><div>{links}</div>"
    assert main_text(page(body)).split("\n\n") == ["Title", LONG.strip(), "Short.", LONG.strip()]


def test_marked_elements_around_the_whole_text_are_read():
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    wanted = ["Title", LONG.strip(), LONG.strip()]
    comments = f"<div id='comments'><p>{LONG * 9}</p></div>"
    for around in ("<form action='/'>{}</form>", "<div class='has-sidebar'>{}</div>", "<form><div class='has-sidebar'>{}</div></form>"):
        assert main_text(page(around.format(f"<div>{text}</div>{comments}"))).split("\n\n") == wanted
        assert main_text(page(around.format(f"<article>{text}</article>{comments}"))).split("\n\n") == wanted
        assert main_text(page(around.format(f"<p>{LONG}</p>"))) == LONG.strip()
    assert main_text(f"<body class='comments-open'><div>{text}</div>{comments}</body>").split("\n\n") == wanted
    assert main_text(page(f"<div class='ad'>{LONG}</div><article></article>")) == ""


def test_cards_in_article_elements_are_not_the_main_text():
    card = "<article><h3><a href='/{0}'>Other story {0}</a></h3><p>What happened elsewhere, in a few words.</p></article>"
    cards = "".join(map(card.format, range(9)))
    text = f"<h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>"
    wanted = ["Title", LONG.strip(), "Short.", LONG.strip()]
    assert main_text(page(f"<div>{text}</div><div>{cards}</div>")).split("\n\n") == wanted
    assert main_text(page(f"<main>{text}{cards}</main>")).split("\n\n") == wanted
    assert main_text(page(f"<article>{text}</article>{cards}")).split("\n\n") == wanted
    assert main_text(page(f"<main>{cards}</main>")).count("Other story") == 9


def test_text_around_the_main_region_is_kept():
    links = "<div>" + "".join(f"<p><a href='/{i}'>link {i}</a></p>" for i in range(12)) + "</div>"
    body = f"<div><p>{LONG}</p><p>Short.</p>" + f"<p>{LONG}</p>" * 12 + "</div>"
    wanted = [LONG.strip(), "Short."] + [LONG.strip()] * 12
    head = "<h1>Title</h1><p>Lead</p>"
    for html in (f"<main>{head}{body}</main>", f"{links}<main>{head}{body}</main>{links}", f"<div>{head}{links}{body}<h3>More</h3>{links}</div>"):
        assert main_text(page(html)).split("\n\n") == ["Title", "Lead", *wanted]
    assert main_text(page(f"<main>{head}<article>{body}</article></main>")).split("\n\n") == ["Title", "Lead", *wanted]
    assert main_text(page(f"{body}<div><h2>End</h2><p>{LONG}</p></div>{links}")).split("\n\n") == [*wanted, "End", LONG.strip()]
    assert main_text(page(f"{links}{body}<div>All rights reserved</div>")).split("\n\n") == wanted


def test_names_that_only_hold_such_a_word_are_text():
    body = f"<article><p>{LONG}</p><div class='share-price'><p>{LONG}</p></div><section id='social-history'><p>{LONG}</p></section><div class='share-buttons'>Tell it</div></article>"
    assert main_text(page(body)).split("\n\n") == [LONG.strip()] * 3


def test_cells_without_end_tags_take_no_longer():
    started = process_time()
    text = main_text(page("<table>" + "<tr>" + "<td>some words in a cell" * 50_000 + "</table>"))
    assert text.count("some words in a cell") == 50_000
    assert process_time() - started < 10


def test_broken_pages_end():
    for html in ("<!-- " * 20_000, "<a " * 20_000, "</div" * 20_000, "<" * 20_000):
        main_text("<p>x</p>" + html)
    assert main_text("<p>x</p><!-- open <p>y</p>") == "x"


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "plain text", "c"), (None, page(""), "d"), (3, "<p>" + "w " * 500_000, "e")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.row.text: r.text for r in extract_main_text(pages, ["page_id", "text"]).collect()}
    assert found == {"a": "", "b": "", "c": "plain text", "d": "", "e": ("w " * 500_000).strip()}
    assert extract_main_text(pages.limit(0), ["page_id"]).count() == 0
