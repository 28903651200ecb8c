"""The page reader: blocks, the network's gradients and accuracy on pages it never saw. All pages are made up but one table's."""

from __future__ import annotations

import random
import re
from html import unescape

import numpy as np
import pytest

from strata.llm.block_model import fit, gradients, label_steps, new_model
from strata.llm.html_blocks import blocks_of
from strata.llm.main_text import corpus_words, extract_main_text, fit_page_reader, run_main_text, steps_of
from strata.llm.page_layouts import made_up_page


@pytest.fixture(scope="module")
def reader():
    return fit_page_reader([f"word{i}" for i in range(500)])


def texts(html: str | None) -> list[str]:
    return [block.text for block in blocks_of(html)]


def test_blocks_follow_the_tags():
    assert texts("<p>a<b>b</b>c<br>d &amp;amp; \n &eacute;&#33;<p>e</div>f<ul><li>g<li><a href=x>h</a></ul>") == ["abc d &amp; é!", "e", "f", "g", "h"]
    assert texts("<head><title>t</title></head><script>var a = '<p>no</p>'</script><!-- <p>no --><style>p{}</style>1 < 2") == ["1 < 2"]
    assert texts("<table><tr><td>a<td>b<tr><td>c</table><pre>x\n\ty</pre>") == ["a", "b", "c", "x y"]
    assert texts(None) == texts("") == texts("<p> &nbsp; </p>") == texts("<script>x") == []
    assert [b.linked for b in blocks_of("<p>ab <a>cd</a>")] == [2]
    assert texts("<div>" * 20_000 + "deep" + "<b>" * 20_000 + "er") == ["deeper"]
    assert len(texts("<p>" + "long " * 400_000)[0]) == 5 * 400_000 - 1


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = {name: rng.normal(0, 0.5, value.shape) for name, value in new_model(3, 1, 2, 4).items()}
    x, labels = rng.normal(size=(3, 6, 5)), rng.integers(0, 2, (3, 6))
    real = np.arange(6) < np.array([6, 3, 1])[:, None]
    _, by_input, found = gradients(model, x, real, labels)
    for name, slope in found.items():
        for place in list(np.ndindex(slope.shape))[:: max(1, slope.size // 7)]:
            shifted = []
            for change in (1e-5, -1e-5):
                other = {**model, name: model[name].copy()}
                other[name][place] += change
                shifted.append(gradients(other, x, real, labels)[0])
            assert slope[place] == pytest.approx((shifted[0] - shifted[1]) / 2e-5, abs=1e-7)
    moved = x.copy()
    moved[1, 2, 3] += 1e-5
    assert by_input[1, 2, 3] == pytest.approx((gradients(model, moved, real, labels)[0] - gradients(model, x, real, labels)[0]) / 1e-5, abs=1e-5)


def test_labels_come_from_the_whole_page():
    """Equal blocks differ in label by what the page's last block says."""
    rng = random.Random(1)
    pages = [["<p>same</p>"] * rng.randint(1, 9) + [f"<h2>{rng.choice('ab')}</h2>"] for _ in range(600)]
    steps = steps_of([blocks_of("".join(page)) for page in pages])
    labels = np.array([page[-1] == "<h2>a</h2>" for page in pages for _ in page], np.float32)
    model = fit(steps, labels, 16_384, rounds=12)
    assert ((label_steps(model, steps) >= 0.5) == labels).mean() > 0.99


def test_held_out_pages(reader):
    made = [made_up_page(random.Random(1000 + i), ["other", "words", "here"]) for i in range(400)]
    found = label_steps(reader, steps_of([blocks_of(html) for html, _ in made])) >= 0.5
    assert (found == np.array([x for _, marks in made for x in marks])).mean() > 0.985


def test_page_of_another_make(spark, reader):
    html = """<html><body class="single has-sidebar"><div id="cookie-banner"><p>We use cookies.</p><button>OK</button></div>
    <header class="masthead"><a href="/">The Paper</a></header><nav><ul><li><a>News</a><li><a>Sport</a></ul></nav>
    <div class="content-wrap"><main><article class="post-4711"><h1>Rain &amp; wind</h1><p>It rained for <i>three</i> days
    in the north.</p><div class="advertisement">Buy umbrellas now, they are cheap.</div><p>Roads are closed.</p></article>
    <section id="comments"><h3>2 comments</h3><p>I stayed at home all day and read this paper.</p></section></main>
    <aside class="sidebar"><h4>Most read</h4><p>Snow may follow by the weekend.</p></aside></div>
    <form><label>Your email</label></form><footer>© The Paper</footer></body></html>"""
    rows = [(1, "u", html, "x"), (2, None, None, None), (None, "u", "", "x"), (3, "u", "<nav>Home</nav>", "x"), (3, "u", html, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    article = "Rain & wind\n\nIt rained for three days in the north.\n\nRoads are closed."
    got = extract_main_text(pages, reader)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, "u", article), (2, None, ""), (None, "u", ""), (3, "u", ""), (3, "u", article)], key=repr)
    assert extract_main_text(pages.limit(0), reader).count() == 0
    assert corpus_words(pages.limit(0)) == []


def test_articles_of_the_table_are_found_whole(spark, tables_small):
    """Its pages hold their main text in one ``article`` of headings and paragraphs."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables_small}/pages.parquet").collect()}
    for row in run_main_text(spark, tables_small).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
