"""Main text of pages; all pages are made up for the tests."""

import pytest

from tessera.llm import main_text
from tessera.llm.main_text import Weights, best_run, blocks_of

PAGE = (
    "<html><head><title>Not this</title><style>p{}</style></head><body class='has-sidebar'>"
    "<nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>{}"
    "<div id='comments'><p>First!</p></div><footer>&copy; us</footer></body></html>"
)


def text_of(page):
    blocks = blocks_of(page)
    start, end = best_run(blocks, Weights())
    return "\n".join(b.text() for b in blocks[start:end])


@pytest.mark.parametrize("body, text", [
    ("<article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<br>Four<p>Five</article>", "A & B\nOne two three. Four\nFive"),
    ("<article><header>By Ann<h1>Title</h1></header><p>Text</p></article>", "Title\nText"),
    ("<article><p>Before</p><div class=ad>Buy it now, buy it now</div><p>After</p></article>", "Before\nAfter"),
    ("<article><p>Kept</p><form><label>Mail</label><button>Go</button></form><script>x='</p>'</script></article>", "Kept"),
    ("<div class=body><p>No mark, but many words in a row.</p><p>And more.</p></div>",
     "No mark, but many words in a row.\nAnd more."),
    ("<article><p>1 &lt; 2 < 3 &#233;</p></article>", "1 < 2 < 3 é"),
    ("<article><p title='a > b'>Quoted</p><p hidden>Hidden</p></article>", "Quoted"),
    ("<article></article>", ""),
])
def test_article_without_the_rest(body, text):
    assert text_of(PAGE.replace("{}", body)) == text


@pytest.mark.parametrize("page", ["", " \n", "<p", "<!--", "<script>", "</p></p>", "<p>" * 3000, "<a \"" * 500])
def test_broken_pages_have_no_text(page):
    assert text_of(page) == ""


def test_cut_off_page_keeps_its_text():
    assert text_of("<") == "<"
    assert text_of("<nav><a>x</a></nav><article><p>One &am") == "One &am"


def test_best_run_equals_trying_all_runs():
    import random
    rng = random.Random(3)
    for _ in range(300):
        blocks = [main_text.Block(words=rng.randint(1, 9), tags=rng.randint(0, 30), edges=rng.random() < 0.1)
                  for _ in range(rng.randint(1, 9))]

        def score(start, end, blocks=blocks):
            return sum(b.words for b in blocks[start:end]) - sum(b.tags / 4 + b.edges * 20 for b in blocks[start + 1 : end])

        best = max(score(i, j) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1))
        assert score(*best_run(blocks, Weights())) == pytest.approx(best)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, PAGE.replace("{}", "<article><p>Hi</p></article>"), "x")]
    pages = spark.createDataFrame([*rows, rows[-1]], "id long, html string, main_text string")
    weights = main_text.train(pages, "html")
    assert weights in main_text.CANDIDATES
    got = main_text.extract(pages, "html", weights).select("id", "main_text").collect()
    assert sorted(map(tuple, got)) == [(1, ""), (2, ""), (3, "Hi"), (3, "Hi")]
    assert main_text.train(pages.limit(0), "html") == main_text.CANDIDATES[0]
    assert main_text.extract(pages.limit(0), "html", weights).count() == 0
