"""Tests for main text extraction on synthetic page layouts absent from the training data."""

import html
import random
import re
from itertools import cycle

import pytest

from chartferry.llm.corpus import read_table
from chartferry.llm.decision_tree import classify
from chartferry.llm.html_blocks import extract_text_blocks
from chartferry.llm.html_extraction import (
    extract_main_text,
    load_labelled_blocks,
    train_block_tree,
)
from chartferry.llm.html_features import Features
from chartferry.llm.queries import page_texts
from tests.comparison import to_multiset
from tests.llm.texts import generate_prose

LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article>{article}</article>"
    "<section id='comments'><article><p>{other}</p></article></section></main>"
    "<aside><p>{other}</p></aside><footer>{other}</footer>",
    "<div class='cookie-banner'>{other}</div><div class='page has-sidebar'>{menu}"
    "<div class='post-body'>{article}<div class='adSlot'>{other}</div></div>"
    "<div id='sidebar'>{other}</div><ol class='comment-list'><li>{other}</ol></div>",
    "<form id='page'><nav>{menu}</nav><div>{article}</div></form><footer>{short}</footer>",
    "<div>{menu}</div><div>{short}</div><div>{article}</div><div>{menu}</div><div>{short}</div>",
    "<table><tr><td>{menu}<td>{article}<td>{menu}<tr><td>{short}</table>",
    "<div>{other}</div><article>{article}<form><label>{short}</label><button>Send</button></form>"
    "<aside>{other}</aside><p hidden>{other}</p><footer>{short}</footer></article>",
    "{menu}<article>{article}</article><div><h3>Replies</h3><div><p>{other}</p></div></div>",
    "<div>{menu}</div><div>{article}</div><div><div>{other}</div><div>{other}</div></div>",
    "<div>{short}</div><div><h1>{title}</h1>{lines}</div><div>{menu}</div><div>{short}</div>",
    "<nav>{menu}</nav><div><h1>{title}</h1>{sections}</div><div>{other}</div>",
    "<main><h1>{title}</h1><div class='entry-content'>{sections}</div><p>{short}</p></main>",
    "{menu}<div>{short}</div>{article}<hr><div>{short}</div>",
    # Misleading class names, and boilerplate with no identifying class.
    "<nav>{menu}</nav><h1>{title}</h1><article class='post comments-open'>{body}</article>",
    "<div class='content-sidebar-wrap'><article><h2>{title}</h2>{body}</article>"
    "<aside>{other}</aside></div><div>{short}</div>",
    "<div class='content-sidebar-wrap'><div><h2>{title}</h2>{body}</div></div><div>{menu}</div>",
    "<article><h1>{title}</h1>{chapters}</article>",
    "<article><h1>{title}</h1>{highlighted}</article>",
    "<div>{menu}</div><h1>{title}</h1>{divs}<footer>{short}</footer>",
    "<div><h2>{title}</h2>{bare_divs}</div><div>{menu}</div>",
    "<main>{article}<div><h2>Comments</h2><div class='note'><p>{other}</p></div></div></main>",
    "<main>{article}<h3>2 Comments</h3><div class='c'>{other}</div><p>{other}</p></main>",
]
SHAPES = {
    "body": "<p>{}</p>",
    "sections": "<section><p>{}</p></section>",
    "chapters": "<section id='{1}'><p>{0}</p></section>",
    "divs": "<div><p>{}</p></div>",
    "bare_divs": "<div>{}</div>",
}
CHAPTERS = ["background", "related-work", "side-effects"]


def run_extraction(spark, pages, tree=None):
    pages_df = spark.createDataFrame(
        [(page, 1) for page in pages], "html string, text int"
    )
    rows = extract_main_text(pages_df.coalesce(2), tree or train_block_tree()).collect()
    return [row.text for row in rows]


def test_extracts_articles_from_sample_pages(spark, larger_export):
    expected = []
    for page_id, url, page in read_table(spark, larger_export, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, larger_export)) == to_multiset(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, layout):
    rng = random.Random(16)
    pages, expected = [], []
    for _ in range(40):
        lengths = [
            rng.randint(3, 10),
            70,
            *rng.choices([2, 9, 30, 90], k=rng.randint(1, 6)),
            50,
        ]
        title, *paragraphs = texts = [generate_prose(rng, length) for length in lengths]
        article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        menu = "".join(
            f"<li><a href='/{n}'>{generate_prose(rng, 2)}</a>" for n in range(5)
        )
        parts = {
            "menu": f"<ul>{menu}</ul>",
            "other": generate_prose(rng, 45),
            "short": generate_prose(rng, 7),
        }
        parts["lines"] = "<br><br>".join(paragraphs)
        for name, template in SHAPES.items():
            parts[name] = "".join(map(template.format, paragraphs, cycle(CHAPTERS)))
        parts["highlighted"] = re.sub(
            r" (\w+) ", r" <span class=search>\1</span> ", parts["body"]
        )
        pages.append(
            f"<html><body>{layout.format(article=article, title=title, **parts)}"
        )
        expected.append(" ".join(texts))
    assert run_extraction(spark, pages) == expected


def test_keeps_link_between_paragraphs_and_drops_link_lists(spark):
    text = generate_prose(random.Random(19), 50)
    link = "<p><a href='/'>Linked words</a></p>"
    page = (
        f"<article><h1>Title</h1><p>{text}</p>{link}<p>{text}</p>{link * 3}</article>"
    )
    expected = [f"Title {text} Linked words {text}"]
    assert run_extraction(spark, [page]) == expected
    neighbour_cols = [
        name for name in Features._fields if name.startswith(("previous", "next"))
    ]
    ablated_tree = train_block_tree(
        load_labelled_blocks().assign(**dict.fromkeys(neighbour_cols, 0))
    )
    assert run_extraction(spark, [page], ablated_tree) != expected


@pytest.mark.parametrize(
    "footer", ["<div>联系我们 关于本站</div>", "<p>版权所有 某某公司</p>"]
)
def test_cjk_text_length_is_measured_in_characters(spark, footer):
    text = "今天天气很好，我们去公园散步，看到了很多花。" * 4
    page = f"<div><a href='/'>首页</a></div><h1>公园</h1><p>{text}</p><p>{text}</p>{footer}"
    assert run_extraction(spark, [page]) == [f"公园 {text} {text}"]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_keeps_short_first_and_last_paragraphs(spark, wrapper):
    texts = [
        generate_prose(random.Random(21), length) for length in (3, 90, 30, 20, 60, 2)
    ]
    page = "".join(map(SHAPES["divs"].format, texts))
    assert run_extraction(spark, [f"<{wrapper}>{page}</{wrapper}>"]) == [
        " ".join(texts)
    ]


def test_selects_first_article_on_tie(spark):
    page = "".join(
        f"<article><h1>{n}</h1><p>{f'{n} ' * 30}</p></article>" for n in ("one", "two")
    )
    assert run_extraction(spark, [page]) == [" ".join(["one"] * 31)]


def test_removes_boilerplate_regardless_of_markup_and_neighbours(spark):
    rng = random.Random(20)
    text = generate_prose(random.Random(20), 60)
    templates = [
        "<h1>{}</h1>",
        "<h2>{}</h2>",
        "<p>{}</p>",
        "<div>{}</div>",
        "<li><a href='/'>{}</a>",
    ]
    pages = []
    for _ in range(200):
        filler = "".join(
            rng.choice(templates).format("junk " * n)
            for n in rng.choices([1, 6, 30], k=3)
        )
        tag = rng.choice(["aside", "ul class='share'", "figure id='ad'"])
        boilerplate = f"<{tag}>{filler}</{tag.split()[0]}>"
        pages.append(
            f"{boilerplate}<article><p>{text}</p>{boilerplate}<p>{text}</p></article>{boilerplate}"
        )
    assert set(run_extraction(spark, pages)) == {f"{text} {text}"}


def test_tree_classifies_held_out_pages_accurately():
    blocks, n_correct = load_labelled_blocks(), 0
    for page, held_out in blocks.groupby("page"):
        tree = train_block_tree(blocks[blocks["page"] != page])
        features = held_out[list(Features._fields)].to_numpy(float)
        n_correct += (classify(tree, features) == held_out["content"]).sum()
    assert n_correct / len(blocks) > 0.9


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>un<b>bro</b>ken<br>line\n\t two<p>next", ["unbroken line two", "next"]),
        ("a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy", ["a <b> &amp; é😀 ©"]),
        ("1 < 2 <a title='x > y' href=/it's>and</a> 3 > 2", ["1 < 2 and 3 > 2"]),
        ("a<SCRIPT>'</p><!--'</ScRiPt >b<!-- <p>x</p> -->c<style>p{}", ["abc"]),
        (
            "<title>t</title><svg><text>x</text></svg><svg/>a<div style='display: none'>b",
            ["a"],
        ),
        ("</div></b>stray<p>ends<div class='", ["stray", "ends"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
)
def test_extracts_visible_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(random.Random(17), 200_000)
    degenerate = [
        None,
        "",
        "<",
        "<nav><a href='/'>Home</a></nav>",
        '<a b="' * 20_000,
        "<!--" * 20_000,
    ]
    nested = "<div>" * 20_000 + f"<article><p>{long_text}" + "</span>" * 20_000
    assert run_extraction(spark, [*degenerate, nested, nested]) == [
        "",
        "",
        "<",
        "",
        "",
        "",
        long_text,
        long_text,
    ]
    assert run_extraction(spark, [None]) == [""]
    assert run_extraction(spark, []) == []
