"""Main text of pages that are made up for the tests."""

import pytest

from riskweave.llm.main_text import main_text, read_page


@pytest.mark.parametrize("around", [
    '<div style="overflow: hidden">', '<div data-title="The hidden cost">', '<div class="layout has-sidebar">',
    '<div class="no-ads with_comments">', "<div title='a class=menu'>"])
def test_attributes_that_do_not_name_an_element_cut_nothing(around):
    assert read_page(f"<body>{around}<p>Text</p></div></body>").text() == "Text"


@pytest.mark.parametrize("cut", ['<div hidden>', '<div class="x sidebar">', "<div id=site-menu>", '<div aria-hidden="true">'])
def test_elements_that_are_no_text_are_cut(cut):
    assert read_page(f"<body>{cut}<p>Menu</p></div><p>Text</p></body>").text() == "Text"


def test_an_element_around_the_article_is_kept():
    page = ('<div class="page sidebar-right"><article><p>Text</p><div class="share"><p>Send</p></div></article>'
            '<div class="related"><article>Teaser</article></div></div>')
    assert read_page(page).text() == "Text"
    assert read_page('<div class="widget"><main><p>Text</p></main></div><div class="widget">Other</div>').text() == "Text"
    assert read_page('<p>Text</p><div class="comments"><article>Reply</article></div>').text() == "Text"
    assert read_page('<aside><article>Aside</article></aside><p>Text</p>').text() == "Text"


@pytest.mark.parametrize("around", [
    '<form id="aspnetForm"><main><article>', '<div class="left-sidebar">', '<div class="menu-closed">',
    '<div class="entry share-buttons-enabled">', '<form><div class="widget">', "<div class=skip-lazy>"])
def test_an_element_around_most_of_the_text_is_kept(around):
    page = f'<h1>Title</h1><nav>Home</nav>{around}<p>{"Long text. " * 30}</p><div class="share">Send</div>'
    assert read_page(page).text().split("\n")[-1] == ("Long text. " * 30).strip()


def test_links_and_comments_are_no_text_however_long():
    links, reply = '<a href="/">Elsewhere on this site</a> ' * 90, "I do not agree at all. " * 90
    assert read_page(f'<div class="sidebar">{links}</div><p>Text</p><div class="comments"><p>{reply}</p></div>').text() == "Text"


def test_title_and_lead_beside_an_article_are_kept():
    assert read_page("<main><h1>Title</h1><p>Text</p><article>More</article></main><p>Else</p>").text() == "Title\nText\nMore"
    assert read_page("<main><header><h1>Title</h1></header><article>Text</article></main>").text() == "Title\nText"
    assert read_page("<header>Site</header><h1>Title</h1><article>Text</article><footer>End</footer>").text() == "Title\nText"


def texts(table, bodies):
    rows = [(i, f"https://site.example/{i}", f"<body>{body}</body>") for i, body in enumerate(bodies)]
    return {r.page_id: r.text for r in main_text(table(rows, "page_id bigint, url string, html string")).collect()}


def test_a_notice_longer_than_all_articles_is_a_template(table, prose):
    notice, articles = prose(200), [prose(20) for _ in range(12)]
    got = texts(table, [f"<div><p>{notice}</p></div><div><p>{a}</p></div><div>Imprint</div>" for a in articles])
    assert got == dict(enumerate(articles))


def test_copies_of_an_article_are_no_template(table, prose):
    article, others = prose(100), [prose(50) for _ in range(6)]
    got = texts(table, [f"<div><p>{article}</p></div><p>{i} readers</p><div>Imprint</div>" for i in range(20)]
                + [f"<div><p>{a}</p></div><div>Imprint</div>" for a in others])
    assert got == dict(enumerate([f"{article}\n{i} readers" for i in range(20)] + others))
