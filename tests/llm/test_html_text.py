"""Made-up pages of several layouts: the article must come out whole, and nothing else."""

import random

import pytest

from shelfcheck.llm import html_text as H

WORDS = "sun rain wind snow hail mist storm cloud dew frost".split()


def words(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def semantic(rng, title, paragraphs):
    menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in rng.sample(WORDS, 4))
    body = "".join(f"<p>{p}</p>" if rng.random() < 0.8 else f"<p><b>{p}<br>" for p in paragraphs)
    end = rng.choice(["</body></html>", ""])
    return (
        f'<!DOCTYPE html><html><head><title>{title} | site</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>'
        f'<nav><ul>{menu}</ul></nav><!-- ad --><div class="ad">{words(rng, 60)}</div><article><h1>{title}</h1>{body}</article>'
        f'<section id="comments"><article><p>{words(rng, 200)}</p></article></section><footer>&copy; {words(rng, 5)}</footer>{end}'
    )


def plain(rng, title, paragraphs):
    """No article tag, and a menu and a last line that only their repetition gives away."""
    body = "".join(f"<div class='par'>{p}</div>" for p in paragraphs)
    return (
        f"<body><table><tr><td><p>Home</p><p>All weather of the week</p></td></tr></table><div id='top'><h1>{title}</h1></div><div id='story'>{body}</div>"
        f"<form><p>{words(rng, 90)}</p></form><div class='siteNotice'>{words(rng, 80)}</div><p>All rights reserved, as ever and everywhere</p>"
    )


def flat(rng, title, paragraphs):
    return f"<p>Home</p><p>Contact</p><h1>{title}</h1>" + "".join(f"<p>{p}" for p in paragraphs) + "<p>All rights reserved"


@pytest.mark.parametrize("layout", [semantic, plain, flat])
def test_articles_come_out_whole(spark, scratch, layout):
    rng = random.Random(3)
    rows, want = [], {}
    for i in range(40):
        title, paragraphs = f"Day {i}", [f"{words(rng, rng.randrange(1, 40))} {i}" for _ in range(rng.randrange(1, 6))] + ["Same on every page."]
        source = layout(rng, title, [p.replace("mist", "mist &amp;\n<i>fog</i>") for p in paragraphs])
        rows.append((i, f"https://{'a' if i % 3 else 'b'}.example.org/{i}", source, "x"))
        want[i] = "\n".join([title, *(p.replace("mist", "mist & fog") for p in paragraphs)])
    if layout is flat:  # there, repetition alone tells the template
        want = {i: t.removesuffix("\nSame on every page.") for i, t in want.items()}
    got = H.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3), scratch).collect()
    assert {r.page_id: r.text for r in got} == want


def test_odd_pages(spark, scratch):
    lone = "<div><p>Only one &lt;page&gt;</p></div>"
    rows = [(1, "http://x.org/", None), (2, "http://x.org/a", ""), (3, None, lone), (3, None, lone), (4, "no address", "no tags & no end <"), (5, "http://y.org", "<script>x</script><nav>menu</nav>"), (None, "http://z.org", "<p>a<p>b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted(((r.page_id, r.text) for r in H.main_texts(pages, scratch + "/a").collect()), key=str)
    assert got == sorted([(1, ""), (2, ""), (3, "Only one <page>"), (3, "Only one <page>"), (4, "no tags & no end <"), (5, ""), (None, "a\nb")], key=str)
    assert H.main_texts(pages.limit(0), scratch + "/b").count() == 0
