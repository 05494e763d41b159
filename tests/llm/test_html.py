"""The sites, pages and reader comments in these tests are synthetic."""

from collections import Counter

import pytest

from octgrove.llm.html.content import extract_articles
from octgrove.llm.html.extraction import extract_main_text, infer_wrappers
from octgrove.llm.html.tokens import tokenize
from octgrove.llm.html.wrappers import infer_wrapper
from tests.llm.made_up import collect_row_counts, documents, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"

NAMED_TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{margin:0}}</style>
        <script>var t = "</p>";</script></head><body><header><h1>Site</h1></header>
        <nav><ul>{links}</ul></nav><!-- <p>{noise}</p> --><div class="ad">{noise}</div>
        <article><h1>{title}</h1>{body}</article><aside><p>{noise}</p></aside>
        <footer>&copy; {noise}</footer></body></html>""",
    "furniture inside the article": """<main><article><header><h1>{title}</h1><p>{noise}</p>
        </header><div class="shareBar">{noise}</div>{body}<form><label>Mail</label></form>
        <p hidden>{noise}</p><section><article><p>{noise}</p></article></section></article>
        </main>""",
    "named divisions": """<body class="has-sidebar"><form id="page"><div id="cookie-notice">{noise}
        </div><div class="layout left-sidebar"><div class="post"><h1>{title}</h1>
        <div class="body">{body}</div></div><div id="comments">{comments}</div></div></form>""",
    "headline above the text": """<div class="k1"><ul>{links}</ul></div><h1>{title}</h1>
        <div class="k2">{noise}</div><div class="text">{body}</div>""",
    "a form around the page": """<form id="page"><nav>{links}</nav><div id="content">
        <h2>{title}</h2>{body}</div><footer>{noise}</footer></form>""",
    "a frame named after its parts": """<div class="content-sidebar-wrap"><div class="post">
        <h2>{title}</h2>{body}</div><div class="sidebar">{noise}</div></div>""",
    "names of states": '<article class="post comments-open"><h2>{title}</h2>{body}</article>',
    "captions": """<article><h1>{title}</h1><div><small>Advertisement</small><p>{noise}</p></div>
        {body}<section><h3>Comments (4)</h3>{comments}</section></article>""",
    "accessible names": """<article><h1>{title}</h1><div aria-label="Sponsored">{noise}</div>{body}
        <div aria-hidden="true">{noise}</div><div itemprop="comment">{noise}</div></article>""",
    "inline and embedded furniture": """<article><h1>{title}<span class="ad"><span>Ad</span> {noise}
        </span></h1><ins class="advert">{noise}</ins>{body}<a class="share" href="/s">Share</a>
        <button><div>{noise}</div></button><video><p>{noise}</p></video></article>""",
}
UNNAMED_TEMPLATES = {
    "divisions": """<div>{links}</div><div><p>We use cookies to make this site better.</p></div>
        <div><h1>{title}</h1>{body}<div>Thanks for reading!</div></div><div>{comments}</div>
        <div><p>All rights reserved.</p></div>""",
    "numbered names": """<div class="c1"><p>{noise}</p></div><div class="c2 x7ad3f" id="p1234">
        <div class="c3"><h1>{title}</h1></div><div class="c4">{body}</div></div>
        <div class="c5">{comments}</div>""",
    "long comments": """<header><h1>{title}</h1></header><div>{body}</div>
        <div>{comments}{comments}{comments}<div><b>bo</b><p>{noise}</p></div></div>""",
    "notice in the text": "<article><h1>{title}</h1>{body}<p>Follow us for more.</p></article>",
    "table": """<TABLE><TR><TD>{links}<TD><H1>{title}</H1>{body}<TR><TD>Since 1998</TABLE>""",
    "flat": "<p>Welcome to my pages</p><ul>{links}</ul><h1>{title}</h1>{body}<p>Sign my book</p>",
}


def page(template, seed):
    """Render a page from the template and return its HTML and expected main text."""
    title, *paragraphs = generate_text(seed, 48 + 12 * (seed % 4)).split("\n")
    tags = ["p", "h2", "blockquote", "p", "p", "h2"] if seed % 2 else ["p"] * 6
    noise = generate_text(seed + 1000, 12)
    html = template.format(
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs)),
        links="".join(
            f'<li><a href="/{word}">{word}</a></li>' for word in noise.split()
        ),
        comments="".join(
            f"<div><b>ann</b><p>{noise} {n}</p></div>" for n in range(seed % 5)
        ),
        noise=noise,
    )
    return html, "\n\n".join([title, *paragraphs])


def extract_main_texts(*pages):
    return extract_articles(infer_wrapper(map(tokenize, pages)), len(pages))


@pytest.mark.parametrize("name", [*NAMED_TEMPLATES, *UNNAMED_TEMPLATES])
def test_extracts_articles_from_pages_sharing_a_template(name):
    template = (NAMED_TEMPLATES | UNNAMED_TEMPLATES)[name]
    pages, texts = zip(*(page(template, seed) for seed in range(8)))
    assert extract_main_texts(*pages) == list(texts)


@pytest.mark.parametrize("name", NAMED_TEMPLATES)
@pytest.mark.parametrize("copies", [1, 3])
def test_single_or_duplicated_page_is_not_treated_as_template(name, copies):
    html, text = page(NAMED_TEMPLATES[name], 3)
    assert extract_main_texts(*[html] * copies) == [text] * copies


def test_near_duplicate_pages_keep_shared_text():
    html, text = page(NAMED_TEMPLATES["semantic"], 2)
    pages = [
        html.replace("</article>", f"<p>edition {n}</p></article>") for n in range(12)
    ]
    assert extract_main_texts(*pages) == [f"{text}\n\nedition {n}" for n in range(12)]


@pytest.mark.parametrize(
    ("pages", "wrapper"),
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e"], "<h1>#text</>(<p>#text</>)+"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"],
            "<h1>#text</>(<h2>#text</>)?<p>#text</>",
        ),
        (["<h1>a</h1>", "<h1>c</h1><p>d<p>e"], "<h1>#text</>(<p>#text</>)*"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "((<dt>#text</>)?(<dd>#text</>)?)+"),
    ],
)
def test_wrapper_generalizes_mismatches_to_slots_optionals_and_repeats(pages, wrapper):
    assert str(infer_wrapper(map(tokenize, pages))) == wrapper


def test_handles_malformed_markup_entities_and_whitespace():
    html = """<article><p title="a > b"> R&amp;D\n\t caf&eacute; &#x1F600; 1 < 2<p><b>un<i>closed
        <br>line<p>see <a href='x'>this</a><svg><text>icon</text></svg> &lt;b&gt; for more</p></p>
        <ul><li>one<li>two</ul>left<br><br>right</article><script>never closed"""
    blocks = [
        "R&D café 😀 1 < 2",
        "unclosed line",
        "see this <b> for more",
        "one",
        "two",
    ]
    assert extract_main_texts(html) == ["\n\n".join([*blocks, "left", "right"])]


@pytest.mark.parametrize(
    "html",
    [
        '<article><h1>one</h1><h2 id="related-work">two</h2><p>three more</p></article>',
        '<article><h1>one</h1><h2><a class="header" href="#two">two</a></h2><p>three more',
        '<article><h1>one</h1><pre><span class="comment">two</span></pre><p>three more',
        '<h1>one</h1><div class="lead"><p>two</p></div><div class="body"><p>three more</p></div>',
        "<article><h1>one<svg/></h1><p>two<button></p><p>three more<svg></svg></article>",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(html):
    assert extract_main_texts(html) == ["one\n\ntwo\n\nthree more"]


def test_keeps_long_text_after_ad_caption():
    text = generate_text(0, 100).replace("\n", " ")
    assert extract_main_texts(f"<div><p>Advertisement</p><p>{text}</p></div>")[
        0
    ].endswith(text)


def test_boilerplate_only_page_yields_empty_text():
    html = '<div class="sidebar"><div class="content"><h2>About</h2><p>Who we are</p></div></div>'
    assert extract_main_texts(html) == [""]


def test_deeply_nested_and_long_pages_are_not_truncated():
    deep = "<article>" + "".join(f"<div>level {n}" for n in range(3000))
    wide = "<article>" + "".join(
        f"<h2>part {n}</h2><p>text {n}</p>" for n in range(10_000)
    )
    assert [text.count("\n\n") + 1 for text in extract_main_texts(deep, wide)] == [
        3000,
        20_000,
    ]


def test_extracts_text_for_every_row_and_splits_skewed_host(spark, either_limits):
    hot_rows = [
        (n, f"http://hot.example/{n}", *page(UNNAMED_TEMPLATES["flat"], n))
        for n in range(90)
    ]
    single_page = page(NAMED_TEMPLATES["semantic"], 0)
    edge_case_rows = [
        (None, None, *single_page),
        (91, "not a url", *single_page),
        (92, "https://user@HOT.example:8080", None, ""),
        (93, "http://other.example", "", ""),
        hot_rows[0],
    ]
    pages = documents(
        spark, [row[:3] for row in hot_rows + edge_case_rows], PAGE_SCHEMA
    )
    expected = Counter(
        (page_id, url, text, len(text))
        for page_id, url, _, text in hot_rows + edge_case_rows
    )
    assert collect_row_counts(extract_main_text(pages, group_pages=25)) == expected
    groups = (
        infer_wrappers(pages, group_pages=25).filter("host = 'hot.example'").collect()
    )
    assert (len(groups), sum(row.n_pages for row in groups)) == (4, 92)


def test_empty_input(spark):
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).count() == 0
