"""Tests for main text extraction and language identification on synthetic web pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.language import identify_languages
from ordermill.llm.language_model import fit_language_model
from ordermill.llm.main_text import extract_article, extract_main_text
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TextGenerator, documents, table, with_conflicting_columns

ONE, TWO, THREE, OTHER = (" ".join(TextGenerator(n).words(40)) for n in range(4))
BODY = f"<p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
TEXT = f"{ONE}\n\nYes.\n\n{TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Another page of this site</a>" * 9 + "</ul>"

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>Filed under things</footer></article><aside>{OTHER}</aside></main>
        <form><p>{OTHER}</p><input></form><footer>{OTHER}</footer>""",
    "classes": f"""<body class="sidebar-left"><div id=cookieNotice>{OTHER}</div>
        <div class="page has-sidebar"><div class=post>{BODY}</div>
        <div class="left-sidebar">{OTHER}</div><ol id="comments"><li>{OTHER * 9}</ol></div>""",
    "unnamed": f"""<div class=a>{LINKS}</div><div class=b>{OTHER}</div><div class=c>{BODY}</div>
        <div class=d><div><p>{THREE}</div><div><p>{OTHER}</div></div><div class=e>Imprint</div>""",
    "flat": f"<body><div>{OTHER}</div>{BODY}<div>{THREE}</div></body>",
    "wrapped": f"<div><p>Skip to content<div>{BODY}</div><p>Imprint</div>",
    "box inside": f"<div><p>{ONE}<table><tr><td><div>Yes.</div></table><p>{TWO}</div>",
    "sections": f"<section id=a><p>{ONE}<p>Yes.</section><section id=b><p>{TWO}</section>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Short note</table>",
    "interrupted": f"""<div class=t><p>{ONE}</p></div><div class=x>Buy now</div>
        <div class=t><p>Yes.</p></div><div class=t><p>{TWO}</p></div><div class=y>{OTHER}</div>""",
    "advert inside": f"""<article><p>{ONE}<div class="ad">{OTHER}</div><p>Yes.</p>{LINKS}
        <p hidden>{OTHER}</p><p style="display: none">{OTHER}<p>{TWO}""",
    "inside a form": f"<form><div>Sign in</div><article>{BODY}</article></form>",
    "breaks": f"<div>{ONE}<br><br>Yes.<br/>\n<br />{TWO.replace(' ', '<br>', 1)}</div>",
    "scripts": f"""<title>{OTHER}</title><style>p>b{{}}</style><SCRIPT>x="</p><p>{OTHER}"</SCRIPT>
        <!-- <p>{OTHER} --><noscript>{OTHER}</noscript><div title="a > b">{BODY}</div><!-- open""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extract_article_removes_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == TEXT
    assert extract_article(LAYOUTS[layout].replace("><", ">\n\n    <")) == TEXT


def test_extract_article_decodes_entities_and_normalizes_whitespace():
    page = """<article><header><h1><a href="/">A &amp; B</a></h1><p>By someone</p></header>
        <p> x&lt;p&gt;&#233;&#x1F600;&nbsp; un<b>bro</b>ken\n\t1 < 2 &amp;lt; <br>
        <p><b>No</article>"""
    assert extract_article(page) == "A & B\n\nx<p>é😀 unbroken 1 < 2 &lt;\n\nNo"


HTML_FRAGMENTS = "<div> </div> <p> </p> <nav> <article> </article> <br> <!-- --> < > = \" ' </b> text &#"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), "<a href=x>", " ", "9" * 5000])
    ).map("".join)
)
def test_arbitrary_markup_yields_trimmed_blocks(page):
    text = extract_article(page)
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string, text string", rows)
    )


def test_extract_main_text_returns_full_text_for_every_row(spark):
    long_row = (4, "u", "<div>" * 3000 + f"<p>{ONE}" * 5000)
    rows = [
        (1, "u", "<p>é😀"),
        (1, "u", "<p>é😀"),
        (None, None, None),
        (3, "u", LINKS),
        long_row,
    ]
    assert collect_sorted_rows(extract_main_text(create_pages_df(spark, rows))) == [
        (1, "u", "é😀", 2),
        (1, "u", "é😀", 2),
        (3, "u", "", 0),
        (4, "u", "\n\n".join([ONE] * 5000), 5000 * (len(ONE) + 2) - 2),
        (None, None, "", 0),
    ]
    assert collect_sorted_rows(extract_main_text(create_pages_df(spark, []))) == []


# Three synthetic languages that use real language codes and share half their syllables.
GENERATORS_BY_LANGUAGE = {
    code: TextGenerator(seed, f"ba de fi go {unique_syllables}".split())
    for seed, (code, unique_syllables) in enumerate(
        {"de": "sch ung ei tz", "en": "th ing wh ly", "fr": "eau oi é que"}.items()
    )
}


def build_page_html(text, declared_lang=None):
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><nav>menu</nav><p>{text}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generator.text(80), code)
        for code, generator in GENERATORS_BY_LANGUAGE.items()
        for n in range(40)
    ]
    rows_with_nulls = [(None, None, "en"), (1, "unlabelled", None)]
    return fit_language_model(documents(spark, rows + rows_with_nulls, ", lang string"))


def test_language_identification_prefers_text_and_falls_back_to_metadata(
    at_scale, model
):
    crawl = [
        (
            f"https://www.{code}-news.example/{n}",
            build_page_html(generator.text(15), code),
            code,
        )
        for code, generator in GENERATORS_BY_LANGUAGE.items()
        for n in range(40 if code == "en" else 30)
    ]
    cases = [
        (
            "https://www.de-news.example/x",
            build_page_html(GENERATORS_BY_LANGUAGE["fr"].text(60), "de"),
            "fr",
        ),
        ("HTTP://user@WWW.FR-NEWS.example:80/x", build_page_html(""), "fr"),
        ("https://shop.de-news.example/x", None, "de"),
        ("https://unknown.example.fr/", build_page_html("?"), "fr"),
        ("https://unknown.test/", build_page_html("", '"DE-at"'), "de"),
        (None, '<meta content="fr_FR" property="og:locale">', "fr"),
        ("not an address", build_page_html("", "xx"), "en"),
        (None, None, "en"),
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(crawl + cases)]
    predictions = identify_languages(
        create_pages_df(at_scale, [*rows, rows[-1]]), model
    )
    predictions = predictions.orderBy("page_id").collect()
    assert [row.lang for row in predictions] == [case[2] for case in crawl + cases] + [
        "en"
    ]
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)
    assert [tuple(row[4:]) for row in predictions[100:102]] == [
        ("fr", "de", "www.de-news.example"),
        (None, None, "www.fr-news.example"),
    ]


def test_language_declared_by_every_page_is_downweighted(spark, model):
    rows = [
        (n, f"http://{code}.example/", build_page_html(generator.text(30), "en"))
        for code, generator in GENERATORS_BY_LANGUAGE.items()
        for n in range(1, 30)
    ]
    rows.append((0, "http://de.example/", build_page_html("", "en")))
    predictions = identify_languages(create_pages_df(spark, rows), model)
    assert predictions.filter("page_id = 0").first().lang == "de"


def test_language_identification_handles_empty_input_and_empty_model(spark, model):
    assert (
        collect_sorted_rows(identify_languages(create_pages_df(spark, []), model)) == []
    )
    empty_model = fit_language_model(documents(spark, [], ", lang string"))
    predictions = identify_languages(
        create_pages_df(spark, [(1, "u", build_page_html("a", "en"))]), empty_model
    )
    assert predictions.first().lang == "und"
