from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom.llm.corpus import read_corpus
from cataloom.llm.main_text import (
    PRIOR,
    extract_article,
    main_text,
    train_block_classifier,
)
from cataloom.llm.min_cut import source_side
from tests.llm.corpora import with_colliding_columns
from tests.support import to_multiset

# The pages, including their notices and reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town was under a foot of water."
SECOND_PARAGRAPH = "Nobody was hurt, though the baker lost a week of flour and the school stayed shut until Monday."
READER_COMMENT = "I have lived here for forty years and never saw anything like it, what a strange and dreadful week."
MENU = "<ul><li><a href=/>Home</a><li><a href='/a>b'>World news</a><li><a href=/c>Sport</a></ul>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><title>Site</title><style>p{{}}</style><script>a="</p><p>no"</script>
        <header><h1>The Daily</h1></header><nav>{MENU}</nav><main><article><header><h1>Flood</h1></header>{BODY}
        <footer>{READER_COMMENT}</footer><section id=comments><article><p>{READER_COMMENT}</p></article></section></article></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>&copy; The Daily</footer>""",
    "named divs": f"""<body class="has-sidebar"><div id=topMenu>{MENU}</div>
        <div class=cookie-notice><p>{READER_COMMENT}</p></div>
        <div class="post tag-social"><h1>Flood</h1><div class=entry>{BODY}</div></div>
        <div class=comment-list>{f"<p>{READER_COMMENT}</p>" * 9}</div>""",
    "nameless divs": f"""<div>{MENU}</div><div>We use cookies.</div><div class=x1><h1>Flood</h1>{BODY}</div>
        <div class=x2>{f"<div><a href=/u>Ann</a><p>{READER_COMMENT}</p></div>" * 3}</div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}<td><a href=/x>{READER_COMMENT}</a><tr><td>&copy; 2020</table>",
    "flat": f"{MENU}<h1>Flood</h1>{BODY}{MENU}<div>&copy; The Daily</div>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div><h1>Flood</h1>{BODY}</div><button>Send</button></form>",
    "site name as headline": f"""<div><div><h1>The Daily</h1></div>{MENU}<div><h2>Flood</h2>{BODY}</div>
        <div><div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div></div></div>""",
    "in parts": f"""{MENU}<div><div class=a><h1>Flood</h1></div><div class=b><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div>
        <div class=c>{MENU}</div><div class=b><p>{SECOND_PARAGRAPH}</p></div><div class=d><div>{READER_COMMENT}</div></div></div>""",
    "line breaks": f"""<table><tr><td>{MENU}<td><b>Flood</b><br><br>{FIRST_PARAGRAPH}<br> <br>Yes.<br/><br/>{SECOND_PARAGRAPH}
        <td>{READER_COMMENT}</table>""",
    "comments in main": f"""<p>{READER_COMMENT * 9}</p><main><div><h1>Flood</h1>{BODY}</div>
        <div><h3>7 answers</h3>{f"<div><b>Ann</b><p>{READER_COMMENT}</p></div>" * 7}</div></main>""",
    "nested articles": f"<article><h1>Flood</h1>{BODY}<article><p>{READER_COMMENT}</p></article></article>",
    "interrupted": f"""<article><h1><a href=/self>Flood</a></h1><p>{FIRST_PARAGRAPH}<div class=ad>{READER_COMMENT}</div><p><b>Yes.<br>
        <form><label>Your name</label><textarea><p>{READER_COMMENT}</textarea></form><p hidden>{READER_COMMENT}</p>
        <!-- <p>{READER_COMMENT}</p> --><p>{SECOND_PARAGRAPH}<svg><text>icon</text></svg></p>{MENU}</article>""",
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_block_classifier(
        read_corpus(spark, sample_dir, "pages"), sample_pages=100
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(trained, layout):
    assert (
        extract_article(LAYOUTS[layout])
        == extract_article(LAYOUTS[layout], trained)
        == ARTICLE
    )


def test_classifier_generalizes_from_tagged_to_untagged_articles(spark):
    body = (
        f"<p>{FIRST_PARAGRAPH}</p>"
        + f"<p><a href=/source>{SECOND_PARAGRAPH}</a></p>" * 6
    )
    pages = spark.createDataFrame(
        [(f"<nav>{MENU}</nav><article>{body}</article>",), (None,)] * 20, "html string"
    )
    assert SECOND_PARAGRAPH not in extract_article(f"{MENU}<div>{body}</div>")
    assert extract_article(
        f"{MENU}<div>{body}</div>", train_block_classifier(pages)
    ) == "\n".join([FIRST_PARAGRAPH, *[SECOND_PARAGRAPH] * 6])
    assert train_block_classifier(pages.limit(0)) == PRIOR


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<article><p> a &lt; b &amp;amp;\n\tc&#233;<i>d</i><br>e&nbsp;f < g</p><ul><li>one<li>two</ul></article>"
    assert extract_article(page) == "a < b &amp; céd e f < g\none\ntwo"


def test_ambiguous_block_is_classified_by_its_neighbours():
    ambiguous_block = "<div>Map</div>"
    assert "Map" in extract_article(
        f"<div><p>{FIRST_PARAGRAPH}</p>{ambiguous_block}<p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert "Map" not in extract_article(
        f"<div>{BODY}{MENU}{ambiguous_block}{MENU}</div>"
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=1, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_minimizes_labelling_cost(terminals, edges):
    edges = [edge for edge in edges if edge[0] < edge[1] < len(terminals)]

    def cost(labels):
        unary_cost = sum(
            abs(terminal)
            for terminal, label in zip(terminals, labels)
            if (terminal > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert tuple(source_side(terminals, edges)) == min(
        product((False, True), repeat=len(terminals)), key=cost
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&#1;!-",
                *"<p> </p> <li> <h1> </div> <div/> <a> <main> <nav> <td> <![ <script>".split(),
            ]
        )
    )
)
def test_handles_malformed_markup(parts):
    assert all(
        line == " ".join(line.split())
        for line in extract_article("".join(parts)).split("\n")
    )


def test_null_empty_duplicate_and_very_long_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, LAYOUTS["flat"]),
        (4, f"<nav>{MENU}</nav>"),
        (4, f"<nav>{MENU}</nav>"),
    ]
    rows += [
        (5, f"<article>{f'<p>{FIRST_PARAGRAPH}' * 30_000}</article>{MENU}"),
        (6, "<div>" * 30_000 + f"<p>{FIRST_PARAGRAPH}&#{'9' * 5000};"),
    ]
    rows += [(7, "<a x='" * 30_000), (8, "<!--" * 30_000)]
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    assert to_multiset(pages.select("page_id", main_text("html"))) == to_multiset(
        [
            (1, ""),
            (2, ""),
            (None, ARTICLE),
            (4, ""),
            (4, ""),
            (5, "\n".join([FIRST_PARAGRAPH] * 30_000)),
            (6, FIRST_PARAGRAPH + "�"),
            (7, ""),
            (8, ""),
        ]
    )
    assert pages.limit(0).select(main_text("html")).count() == 0
