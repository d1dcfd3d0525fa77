"""Tests for leaf block and main text extraction on synthetic layouts not seen in training."""

import random

import pytest

from tests.llm.corpus import documents, generate_random_text
from tillroll.llm.html_blocks import extract_leaf_blocks
from tillroll.llm.html_extraction import MainTextExtractor
from tillroll.llm.queries import read_corpus_table

FIRST_PARAGRAPH = "The first paragraph runs on for a while, as paragraphs do, and then it comes to its end."
SECOND_PARAGRAPH = "The second one is no shorter, and it too says little that anybody would need to know."
BODY_HTML = f"<h1>A title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"A title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
COMMENT_HTML = "<p>I read all of this twice, and I must say that I disagree with every word of it.</p>"

LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main>{BODY_HTML}<aside>{COMMENT_HTML}</aside></main>",
    f"<div id='cookieBanner'>{COMMENT_HTML}</div><div class='post-body'>{BODY_HTML}</div><div>Imprint</div>",
    f"<article>{BODY_HTML}<section id='comments'><article>{COMMENT_HTML}</article></section></article>",
    f"<div class='page has-sidebar'><div role='main'>{BODY_HTML}<form>{COMMENT_HTML}</form></div></div>",
    f"<article><header><h1>A title</h1><p>By Someone</p></header><div>{FIRST_PARAGRAPH}</div>"
    f"<div class='ad-slot'>{COMMENT_HTML}</div><ul><li>{SECOND_PARAGRAPH}</ul><footer>Tags</footer></article>",
    f"<form><main><article>{BODY_HTML}</article><div>{COMMENT_HTML}</div></main><p>Sign in.</p></form>",
    f"<div>{COMMENT_HTML}</div><div>{BODY_HTML}</div><div><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div>",
    f"{NAV_LINKS_HTML}<div><h1>A title</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div>Imprint</div>",
    f"{NAV_LINKS_HTML}{BODY_HTML}{NAV_LINKS_HTML}",
    f"<div class='a'>{NAV_LINKS_HTML}</div><div class='b'>{BODY_HTML}</div><div class='c'>&copy; Site</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>&copy; Site</table>",
]


def extract_texts(spark, extractor, pages):
    df = documents(spark, list(enumerate(pages))).select(
        "doc_id", extractor.extract("text")
    )
    return [text for _, text in sorted(df.collect())]


@pytest.fixture(scope="module")
def extractor(spark, sample_data):
    return MainTextExtractor.fit(read_corpus_table(spark, sample_data, "pages"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;lt;\n\t<b>b</b>c&nbsp;&#x41;&eacute; </p>", ["a &lt; bc Aé"]),
        ("<div>a<p>b<p><b>c<br></div>d</p></i>", ["a", "b", "c", "d"]),
        pytest.param(
            f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"], id="overlong reference"
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p hidden>x<p style='display: none'>y<p>a<![odd[ z ]]> < b", ["a < b"]),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_extracts_main_text_from_unseen_layouts(spark, extractor):
    assert extract_texts(spark, extractor, LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<main>{BODY_HTML * 10_000}"
    nested_page = f"<main>{'<div><b>' * 20_000}{BODY_HTML}"
    pages = [
        None,
        "",
        "<p>Only this.",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        nested_page,
        nested_page,
        long_page,
    ]
    expected = [
        "",
        "",
        "Only this.",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "\n".join([EXPECTED_TEXT] * 10_000),
    ]
    assert extract_texts(spark, extractor, pages) == expected


def test_learns_from_explicit_labels(spark):
    rng = random.Random(0)

    def generate_page():
        quote = generate_random_text(rng, 12)
        boilerplate = generate_random_text(rng, 12)
        blocks = [f"<blockquote><p>{quote}</blockquote>", f"<p>{boilerplate}</p>"]
        return "".join(rng.sample(blocks, 2)), quote

    labelled_df = spark.createDataFrame(
        [generate_page() for _ in range(60)] + [(None, None)], ["html", "main"]
    )
    extractor = MainTextExtractor.fit(labelled_df, main_text_col="main")
    pages, quotes = zip(*[generate_page() for _ in range(10)])
    assert extract_texts(spark, extractor, pages) == list(quotes)


def test_falls_back_to_html_landmarks_without_training_data(spark):
    extractor = MainTextExtractor.fit(spark.createDataFrame([], "html string"))
    assert extract_texts(spark, extractor, LAYOUTS[:6]) == [EXPECTED_TEXT] * 6
