import random

from feedkit.llm import main_text
from tests.llm.helpers import prose

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def page(rng, k):
    """A made-up page and its article's text."""
    texts = [" ".join(prose(rng, rng.choice([4, 30, 80]))) for _ in range(rng.randrange(2, 7))]
    menu = "".join(f"<li><a href='/{i}'>{w}</a></li>" for i, w in enumerate(prose(rng, 6)))
    body = f"<h1>{texts[0]} &amp; more</h1>" + "".join(
        f"<p>{t[:9]}<b>{t[9:]}</b><br>" + ("<!-- ad --><script>if (a<b) '</p>'</script>" if i else "") for i, t in enumerate(texts[1:]))
    html = (f"<!DOCTYPE html><html><head><title>{texts[0]}</title><style>p{{}}</style></head><body><nav><ul>{menu}</ul></nav>"
            f"<div class=\"ad\">{' '.join(prose(rng, 12))}</div><article>\n {body}</article>"
            f"<div id='comments'><p>{' '.join(prose(rng, 15))}</p></div><footer>&copy; {' '.join(prose(rng, 5))}</footer></body></html>")
    return (k, f"http://a.org/{k}", html), " ".join([texts[0], "& more", *texts[1:]])


def test_articles_are_found_whole(spark):
    rng = random.Random(2)
    made = [page(rng, k) for k in range(150)]
    odd = [(900, None, None), (901, "u", ""), (902, "u", "<nav>a</nav><article>cut o"), (None, "u", "<article><p>" + "long " * 50_000)]
    pages = spark.createDataFrame([p for p, _ in made] + odd + odd[:1], SCHEMA).selectExpr("*", "1 AS text", "2 AS labels")
    found = main_text.extract_main_text(pages).collect()
    assert len(found) == 155 and all(r.n_chars == len(r.text) for r in found)
    by_id = {r.page_id: r.text for r in found}
    assert sum(by_id[p[0]] == text for p, text in made) >= 148
    assert by_id[900] == by_id[901] == "" and by_id[None] == ("long " * 50_000).strip()
    assert main_text.extract_main_text(pages.where("false")).collect() == []
    plain = main_text.extract_main_text(pages.where("page_id < 0").union(spark.createDataFrame([(1, "u", "<p>a<i>b</i>\n c<style>x</style>")], SCHEMA).selectExpr("*", "1", "2")))
    assert plain.first().text == "ab c"


def test_asides_in_the_article_and_pages_without_a_mark(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for k in range(200):
        (_, url, html), want[k] = page(rng, k)
        if k % 2:
            html = html.replace("</article>", f"<aside>{' '.join(prose(rng, 20))}</aside><div class='comments'><p>"
                                              f"{' '.join(prose(rng, rng.choice([10, 200])))}</p></div></article>")
        if k % 4 > 1:
            html = html.replace("<article>", "<div>").replace("</article>", "</div>")
        rows.append((k, url, html))
    found = main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    right = [r.page_id for r in found if r.text == want[r.page_id]]
    assert all(sum(k % 4 == kind for k in right) >= 48 for kind in range(4))


def test_nothing_is_kept_below_what_is_left_out():
    import numpy as np

    parsed = main_text.parse("<div>some text<p>a paragraph</p></div><div>b</div>")
    kept = main_text.decode(parsed, np.array([0.9, 0.01, 0.6, 0.9]))
    assert kept.tolist() == [True, False, False, True]


def test_icons_do_not_swallow_what_follows():
    import numpy as np

    for html in ("<p>a <svg class='i'/>b</p><p>c</p>", "<p>a <svg><path d='m'></p><p>b</p><object data=x>c", "<p>a <canvas>b</p><p>c <canvas>no</canvas></p>",
                 "<p>a <svg><svg><text>no</text></svg><text>no</text></svg>b</p><template><p>no</p></template>c"):
        parsed = main_text.parse(html)
        assert main_text.text_of(parsed, main_text.decode(parsed, np.ones(len(parsed)))).split() == ["a", "b", "c"], html


def test_only_the_article_of_unusual_pages(spark):
    """Made-up pages: one inside a form, headers, footers and replies inside the article."""
    rng = random.Random(8)
    made = [page(rng, k) for k in range(120)]
    rows, want = [p for p, _ in made], {}
    for k in range(200, 240):
        (_, url, html), want[k] = page(rng, k)
        if k % 4 == 0:
            html = html.replace("<body>", "<body><form action='/'><input name=state>").replace("</body>", "</form></body>")
        elif k % 4 == 1:
            html = html.replace("<article>", "<article><header>By a writer</header>").replace("</article>", "<footer>Filed under w1</footer></article>")
        elif k % 4 == 2:
            html = html.replace("</article>", f"<article class='reply'><p>{' '.join(prose(rng, 60))}</p></article></article>")
        else:
            html = html.replace("</article>", "<form><label>Your name</label><p>Write to us</p><input></form></article>")
        rows.append((k, url, html))
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [k for k in want if found[k] != want[k]] == []


def test_menus_and_footers_go_when_no_page_marks_its_article(spark):
    html = ("<body class='with-sidebar'><nav>Home</nav><div class=menu>More</div><h1>One</h1><p>two three four five six</p>"
            "<div id=comments>No</div><footer>2020</footer></body>")
    found = main_text.extract_main_text(spark.createDataFrame([(1, "u", html)], SCHEMA)).first()
    assert found.text == "One two three four five six"
