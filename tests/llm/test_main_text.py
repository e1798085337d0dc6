"""Main text of made-up pages whose articles are known, and tree matching against the plain recursion."""

from __future__ import annotations

import html
import random
from functools import cache

from wordloom.llm import main_text as M

PAGES = "page_id long, url string, html string, text string, host int"


def sentences(draw, n):
    return " ".join(" ".join(draw.choices("the cat <b> sat & ran über das Haus".split(), k=draw.randint(6, 20))) + "." for _ in range(n))


def texts(spark, rows):
    got = M.main_texts(spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES)).collect()
    assert len(got) == len(rows)
    return {r.page_id: r.text for r in got}


def test_repeated_parts_without_telling_names_are_template(spark):
    draw = random.Random(1)
    notes = [sentences(draw, 2) for _ in range(4)]
    rows, want = [], {}
    for k in range(60):
        paragraphs = [sentences(draw, draw.randint(1, 4)) for _ in range(draw.randint(1, 9))]
        links = "".join(f"<li><a href='/{x}'>Part {draw.randint(1, 999)}</a>" for x in range(6))
        body = "".join(f"<p>{html.escape(x)}\n" for x in paragraphs)
        page = f"<div class=x1><div>Our site</div><div>{html.escape(draw.choice(notes))}</div></div><div class=x2>{links}</div>"
        page += f"<div class=x3><h2>Title {k}</h2><div class=x4>{body}</div><p>Read it again</p></div><div>{html.escape(draw.choice(notes))}</div>"
        rows.append((k, f"https://a.example/{k}", page))
        want[k] = "\n\n".join([f"Title {k}", *(" ".join(x.split()) for x in paragraphs)])
    assert texts(spark, rows) == want


def test_named_parts_go_on_single_pages(spark):
    article = "<article class=with-sidebar><header><h1>A &amp; B</h1></header><p>One\n <i>t</i>wo<br>three &#8364;<p>four<ul><li>five<li>six</ul></article>"
    around = """<!DOCTYPE html><head><title>A</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div><div id=ad_7>Buy</div><!-- x -->
        <div class="page sidebar-left">%s<form>Mail <input></form><aside>More</aside></div>
        <section id="comments"><article class="comment"><p>I think so too</p></article></section><p hidden>Hidden</p><footer>&copy; Us"""
    rows = [
        (1, "https://b.example/", around % article), (2, "odd address", "plain text &lt; only"), (3, None, None), (4, "https://c.example/", ""),
        (5, "https://d.example/", "<nav>only a menu</nav>"), (None, "https://e.example/", "<p>x"), (7, "https://f.example/", "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end"),
    ]
    assert texts(spark, rows) == {
        1: "A & B\n\nOne two three €\n\nfour\n\nfive\n\nsix", 2: "plain text < only", 3: "", 4: "", 5: "", None: "x", 7: "deep\n\nend",
    }


def test_copies_of_one_article_stay(spark):
    rows = [(k % 20, "https://a.example/x", "<nav>Menu</nav><article><h1>Same</h1><p>text</article>") for k in range(40)]
    assert set(texts(spark, rows[:20]).values()) == {"Same\n\ntext"}
    assert M.main_texts(spark.createDataFrame(rows[:0], "page_id long, url string, html string")).count() == 0


def tree(draw, n):
    return [(-1, "page"), *((draw.randrange(k), draw.choice("abcd")) for k in range(1, n))]


def test_matches_are_the_largest_ones():
    draw = random.Random(3)
    for _ in range(300):
        a, b = tree(draw, draw.randint(1, 25)), tree(draw, draw.randint(1, 25))
        below_a, below_b = M.children(a), M.children(b)

        @cache
        def size(i, j):
            if a[i][1] != b[j][1]:
                return 0
            rows = [[0] * (len(below_b[j]) + 1)]
            for x in below_a[i]:
                row = [0]
                for k, y in enumerate(below_b[j]):
                    row.append(max(row[-1], rows[-1][k + 1], rows[-1][k] + size(x, y)))
                rows.append(row)
            return rows[-1][-1] + 1

        found = M.match(a, b)
        assert len(found) == len(set(found.values())) == size(0, 0)
        assert all(a[x][1] == b[y][1] and (x == 0 or found[a[x][0]] == b[y][0]) for x, y in found.items())
        both = M.merge(a, b)
        assert len(M.match(b, both)) == len(b) and len(both) == len(a) + len(b) - len(found)
