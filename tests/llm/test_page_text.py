"""The main text of pages that are made up for the test."""

from __future__ import annotations

from spanscape.llm.html_text import main_text

LONG = "A long paragraph about the old mill, its owner, the river and the weather of that year. " * 6
PARAGRAPHS = f"<p>{LONG}</p>" * 4


def test_short_sections_of_an_article_are_kept():
    questions = "".join(f"<li>Why {i}?</li>" for i in range(12))
    sections = f"<section>{PARAGRAPHS}</section><section><h2>Questions</h2><ul>{questions}</ul></section>"
    for tag in ("article", "main"):
        text = main_text(f"<body><nav><a href='/'>Home</a></nav><{tag}><h1>Mill</h1>{sections}</{tag}></body>")
        assert text.startswith("Mill\n") and "Questions\nWhy 0?" in text and text.endswith("Why 11?")


def test_wrappers_of_the_article_are_kept():
    article = f"<article><header class='article-header'><h1>Mill</h1></header>{PARAGRAPHS}</article>"
    menu = "<div class='menu'>Home About</div><div id='site-footer'>Imprint</div>"
    expected = "\n".join(["Mill", *[LONG.strip()] * 4])
    for start, end in (
        ("<div class='content has-sidebar'>", "</div>"),
        ("<form action='/'>", "</form>"),
        ("<div class='widget'>", "</div>"),
    ):
        assert main_text(f"<body>{start}{menu}{article}{end}</body>") == expected
        assert main_text(f"<body>{menu}{start}{PARAGRAPHS}{end}</body>") == expected.removeprefix("Mill\n")


def test_adverts_and_comments_beside_an_article_are_left_out():
    comments = f"<div id='comments'><article>{LONG}</article>{PARAGRAPHS * 3}</div>"
    page = f"<div class='ad'>{LONG}</div><article>{PARAGRAPHS}</article>{comments}<form>{LONG}</form>"
    assert main_text(f"<body>{page}</body>") == "\n".join([LONG.strip()] * 4)
    assert main_text(f"<body><div class='ad'>{LONG}</div><article></article></body>") == ""


def test_sections_and_headlines_around_an_article_are_kept():
    sections = f"<section>{PARAGRAPHS}</section><section><h2 id='comments'>Visits</h2><p>On Sundays.</p></section>"
    assert main_text(f"<body>{sections}</body>") == "\n".join([*[LONG.strip()] * 4, "Visits", "On Sundays."])
    around = f"<main><h1>Mill</h1><p>By Ann</p><article>{PARAGRAPHS}</article></main>"
    assert main_text(f"<body>{around}</body>") == "\n".join(["Mill", "By Ann", *[LONG.strip()] * 4])


def test_elements_within_a_sentence_do_not_break_it():
    sentence = "Press <label>the</label> <ruby>ab<rt>c</rt></ruby> <new-tag>key</new-tag><script>run()</script>board."
    assert main_text(f"<article>{PARAGRAPHS}<p>{sentence}</p></article>").endswith("\nPress the abc keyboard.")


def test_longer_names_mark_what_is_beside_an_article():
    for name in ("sidebar-left", "reader-comments", "commentBox", "top_advert"):
        beside = f"<div class='{name}'><p>{LONG}</p></div>"
        assert main_text(f"<body>{beside}<article>{PARAGRAPHS}</article>{beside}</body>") == "\n".join([LONG.strip()] * 4)
    kept = "<p class='with-sidebar'>On Sundays.</p>"
    assert main_text(f"<article>{PARAGRAPHS}{kept}</article>").endswith("\nOn Sundays.")


def test_pages_with_very_many_open_elements():
    cells = "<tr><td>A cell of the long table of mills" * 40_000
    assert main_text(f"<body><table>{cells}</table></body>").count("\n") == 39_999
    assert main_text("<div>" * 40_000 + LONG) == LONG.strip()
