"""Tests for main-text extraction on corpus pages and synthetic layouts, with and without semantic markup."""

import html
import re

from airledger.llm import queries
from airledger.llm.corpus import read_table
from airledger.llm.html_text import extract_main_text
from tests.llm.samples import PAGES_SCHEMA, collect_by_id, prose, with_clashing_columns

ONE, TWO, THREE, OTHER = (" ".join(prose(seed, 70).split()) for seed in range(4))
LINKS = "<ul>" + "<li><a href='/'>Another story, to be read next.</a>" * 12 + "</ul>"


def extract_texts(spark, *pages):
    pages_df = spark.createDataFrame(
        [(None, None, page) for page in pages], PAGES_SCHEMA
    )
    return [
        row[0]
        for row in with_clashing_columns(pages_df).select(extract_main_text()).collect()
    ]


def test_extracts_exact_article_text_from_corpus_pages(spark, corpus):
    actual = collect_by_id(queries.page_texts(spark, corpus), "page_id")
    for page in read_table(spark, corpus, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page.page_id) == (page.page_id, page.url, text, len(text))
    assert not actual


def test_finds_article_by_text_ratios_without_semantic_class_names(spark):
    page = f"""<body><div class="q"><div>Daily Planet</div>{LINKS}</div>
        <div class="z"><p>Buy one, get one free!</p></div>
        <div class="k"><h1>Title</h1><p>{ONE}<h2>Part two</h2><p>{TWO}<p>Yes.<ul><li>salt<li>oil</ul>
        <p>{THREE}</p>{LINKS}</div>
        <div class="w"><div class="v"><p>Great post, thanks.</div><div class="v"><p>I agree.</div></div>
        <div class="y">All rights reserved.</div>"""
    assert extract_texts(spark, page) == [
        f"Title {ONE} Part two {TWO} Yes. salt oil {THREE}"
    ]


def test_separates_unnamed_containers_and_keeps_trailing_table(spark):
    page = f"""<body><div><p>We use cookies.</p></div><div>{LINKS}</div>
        <div><p>{ONE}<p>{TWO}<ul>{"<li>item" * 20}</ul><table><tr><th>k<td>v</table></div>
        <div><p>Nice one!<p>Not bad.</div><div>All rights reserved.</div>"""
    assert extract_texts(spark, page) == [f"{ONE} {TWO}{' item' * 20} k v"]


def test_removes_boilerplate_even_when_longer_than_article(spark):
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div>
        <div class="with-sidebar"><article><header><h1>Title</h1></header><p>Short.</p>
        <div class="ad-slot">{OTHER}</div><form><p>Sign up now!</p><button>Go</button></form>
        <table><tr><td>a<td>b<tr><td>c</table><p hidden>{OTHER}</p><script>let p = "<p>{OTHER}</p>"</script>
        <section class="comments"><article><p>{OTHER}</p></article></section></article>
        <aside><p>{OTHER}</p></aside></div><footer>{OTHER}</footer><!-- {OTHER} -->"""
    assert extract_texts(spark, page) == ["Title Short. a b c"]


def test_keeps_article_when_page_is_wrapped_in_form(spark):
    assert extract_texts(spark, f"<form>{LINKS}<div><p>{ONE}<p>{TWO}</div></form>") == [
        f"{ONE} {TWO}"
    ]


def test_keeps_article_inside_wrapper_with_boilerplate_class_name(spark):
    post = f"<h1>Title</h1><p>{ONE}<p>{TWO}</p>"
    pages = [
        f'<div class="content-sidebar-wrap"><div>{post}</div><div class="sidebar">{OTHER}</div></div>',
        f'<article class="post comments-open">{post}<div class="comment">{OTHER}</div></article>',
    ]
    assert extract_texts(spark, *pages) == [f"Title {ONE} {TWO}"] * 2
    masthead = f'<div class="masthead"><h1>Site</h1><p>{OTHER}</div>'
    pages = [
        f"{masthead}<article>Short.</article>",
        '<div class="header"><h1>Site</h1><p>All the news</div>',
    ]
    assert extract_texts(spark, *pages) == ["Short.", ""]


def test_keeps_headline_outside_body_container(spark):
    body = f'<div class="k"><p>{ONE}<h2 id="social-life">Social life</h2><p>{TWO}</div>'
    pages = [
        f"<div><h1>Title</h1>{body}</div>",
        f'<div><div class="entry-header"><h1>Title</h1></div>{body}</div>',
        f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{body}</main>",
    ]
    assert extract_texts(spark, *pages) == [f"Title {ONE} Social life {TWO}"] * 3
    assert extract_texts(
        spark, f"<div><h1>Site</h1></div><div class=k><h2>Title</h2><p>{ONE}"
    ) == [f"Title {ONE}"]


def test_keeps_lead_paragraph_regardless_of_body_length(spark):
    lead = f'<div class="lead"><p>{ONE}</div>'
    advert = '<div class="z"><p>Buy one, get one free!</div>'
    for n_paragraphs in (2, 17, 50, 1_000):
        body = f'<div class="body">{f"<p>{TWO}" * n_paragraphs}</div>'
        pages = [
            f"<body>{lead}{body}{advert}{LINKS}",
            f"<div><div>{lead}</div><div>{advert}{body}</div>",
        ]
        assert (
            extract_texts(spark, *pages) == [" ".join([ONE, *[TWO] * n_paragraphs])] * 2
        )


def test_excludes_prose_outside_long_article(spark):
    post = f'<h1>Title</h1><div class="lead"><p>{ONE}</div><div class="body">{f"<p>{TWO}" * 50}</div>'
    pages = [
        f'<{tag}>{post}</{tag}><div class="w"><p>{OTHER}</div>'
        for tag in ("div", "article")
    ]
    assert extract_texts(spark, *pages) == [" ".join(["Title", ONE, *[TWO] * 50])] * 2


def test_removes_inline_boilerplate_but_keeps_code_comments(spark):
    page = f"""<article><p>{ONE} <span class="ad">Buy now!</span></p><amp-ad>Buy more!</amp-ad>
        <a class="share-button" href="/">Share</a><div role="dialog">Accept all.</div><video>No video.</video>
        <pre>x = 1 <span class="comment"># one</span></pre></article>"""
    assert extract_texts(spark, page) == [f"{ONE} x = 1 # one"]


def test_detects_comment_sections_by_heading_alone(spark):
    pages = [
        f"<article><p>{ONE}<section><h3><b>2 Comments</b></h3><p>{OTHER}</section><p>{TWO}</article>",
        f"<div><p>{ONE}<p>{TWO}<h2>Leave a reply</h2><p>{OTHER}</div>",
    ]
    assert extract_texts(spark, *pages) == [f"{ONE} {TWO}"] * 2
    assert extract_texts(spark, f"<p>{ONE}<h2>Comments in C</h2><p>{TWO}") == [
        f"{ONE} Comments in C {TWO}"
    ]


def test_separates_layout_table_columns(spark):
    page = f"<table><tr><td>{LINKS}<td><h1>Title</h1><p>{ONE}<p>{TWO}<td><p>Buy now, cheap.</table>"
    assert extract_texts(spark, page) == [f"Title {ONE} {TWO}"]


def test_handles_entities_inline_markup_and_whitespace(spark):
    page = "<ARTICLE><p> caf&eacute; &amp;amp;\n\tt<b>e</b>a&#33;<br>&lt;p&gt;<p><i>open<h2><a href=x>link"
    assert extract_texts(spark, page) == ["café &amp; tea! <p> open link"]


def test_handles_empty_malformed_deeply_nested_and_long_pages(spark):
    empty_pages = [
        None,
        "",
        "<",
        f"<nav>{LINKS}</nav><footer>{OTHER}</footer>",
        "<script>never closed",
    ]
    assert extract_texts(spark, *empty_pages) == ["", "", "<", "", ""]
    malformed_pages = [
        "no markup",
        "</p></div><![odd[ x ]]><p a b=>text",
        "<div>" * 20_000 + "deep",
    ]
    assert extract_texts(spark, *malformed_pages) == ["no markup", "text", "deep"]
    assert extract_texts(spark, "cut" + "<a " * 50_000, "off" + "<!--" * 50_000) == [
        "cut",
        "off",
    ]
    assert extract_texts(spark, "one</p>two", f"a&#{'9' * 5_000};b") == [
        "one two",
        "a\ufffdb",
    ]
    assert extract_texts(spark, f"<p>{ONE}" * 5_000) == [" ".join([ONE] * 5_000)]
    assert extract_texts(spark) == []
