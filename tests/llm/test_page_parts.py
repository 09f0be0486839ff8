"""Parts of made-up pages that are no article text, and damaged tags."""
import pytest

from shopfloor.llm.html_text import main_text

ARTICLE = "<h1>Tea</h1><p>An article about tea</p>"
TEXT = "Tea\nAn article about tea"
REMARKS = "".join(f"<div><p>Remark {i}: I have quite another view of this matter</p></div>" for i in range(40))


@pytest.mark.parametrize("name", ["comments", "comment-list", "comment-body", "user-comments", "comments_section",
                                  "disqus_thread", "site-footer", "footer links"])
@pytest.mark.parametrize("page", ["<body><div>{}</div><div class='{}'>{}</div></body>",
                                  "<body><form id=page><div>{}</div><div id='{}'>{}</div></form></body>"])
def test_comments_and_footers_longer_than_the_article_go(page, name):
    assert main_text(page.format(ARTICLE, name, REMARKS)) == TEXT


@pytest.mark.parametrize("name", ["site-nav", "ad-slot", "related-posts", "sidebar-right", "share-links"])
def test_names_of_several_words(name):
    assert main_text(f"<body><div class={name}><p>Other</p></div><div>{ARTICLE}</div></body>") == TEXT


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "comments-open", "has-footer", "no-ads"])
def test_names_that_tell_of_something_else(name):
    assert main_text(f"<body><div class={name}>{ARTICLE}</div><div><p>x</p></div></body>").startswith(TEXT)


def test_a_page_of_nothing_but_comments_keeps_them():
    assert main_text("<body><div class=comments><div><p>All there is</p></div></div></body>") == "All there is"


@pytest.mark.parametrize("tag", ["<p title=\"5\" disk\">", "<p title=5\">", "<p it's>", "<p a='>' b=\">\">", "<p a = '\"'>"])
def test_quotes_count_only_after_an_equals_sign(tag):
    assert main_text(f"<body>{tag}It's 5\" wide</p><p>b</p></body>") == "It's 5\" wide\nb"
