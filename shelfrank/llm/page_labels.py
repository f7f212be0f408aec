"""Labelled pages for training the main-text extractor.

A page is put together from regions whose text is known to belong to the
article or not. The words are made up.
"""

from __future__ import annotations

import random

# Regions around or inside an article that aren't part of its text. {t} is some text, {s} a few words.
OTHER = """
<nav><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li><li><a href="/c">{s}</a></li></ul></nav>
<div class="menu"><a href="/a">{s}</a> <a href="/b">{s}</a></div>
<div id="navigation"><ul><li><a href="/">{s}</a></li><li>{s}</li></ul></div>
<header><a href="/">{s}</a><p>{s}</p></header>
<header><h1>{s}</h1><p>{t}</p></header>
<div class="header"><h2>{s}</h2><p>{s}</p></div>
<div class="breadcrumb"><a href="/">{s}</a> <a href="/x">{s}</a></div>
<footer><p>&copy; {s}</p></footer>
<footer>&copy; {s} &middot; {t}</footer>
<div class="footer"><p>{t}</p><a href="/p">{s}</a></div>
<aside><h3>{s}</h3><p>{t}</p></aside>
<aside class="related"><ul><li><a href="/r">{s}</a></li><li><a href="/q">{s}</a></li></ul></aside>
<div class="sidebar"><h3>{s}</h3><p>{t}</p></div>
<div class="widget"><p>{t}</p></div>
<div class="ad">{t}</div>
<div class="ads"><p>{t}</p></div>
<div class="advert"><p>{s}</p></div>
<div class="advertisement"><p>{t}</p></div>
<div class="promo"><a href="/buy">{t}</a></div>
<div class="sponsored"><p>{t}</p></div>
<div class="banner"><p>{t}</p></div>
<div class="cookie notice"><p>{t}</p><button>{s}</button></div>
<div class="cookie consent"><p>{t}</p></div>
<div class="notice"><p>{t}</p></div>
<div class="popup modal"><p>{t}</p></div>
<div class="newsletter subscribe"><p>{t}</p></div>
<form action="/s"><label>{s}</label><input name="q"><button>{s}</button></form>
<form><p>{t}</p><select><option>{s}</option><option>{s}</option></select></form>
<div class="share social"><a href="/f">{s}</a><a href="/t">{s}</a></div>
<section class="comments"><h2>{s}</h2><div class="comment"><p>{t}</p></div><div class="comment"><p>{t}</p></div></section>
<div id="comments"><ol><li>{t}</li><li>{t}</li></ol></div>
<div class="comment"><p>{t}</p></div>
<div class="replies"><article class="reply"><p>{t}</p></article></div>
""".strip().splitlines()

# What an article is made of.
PARTS = """
<h1>{s}</h1>
<h2>{s}</h2>
<p>{t}</p>
<p>{t}</p>
<p>{t}</p>
<p>{s}</p>
<p><b>{s}<br>
<p>{t} <a href="/x">{s}</a> {t}</p>
<div>{t}</div>
<ul><li>{s}</li><li>{t}</li></ul>
<blockquote>{t}</blockquote>
<table><tr><td>{s}</td><td>{s}</td></tr></table>
<pre>{t}</pre>
""".strip().splitlines()

WRAPPERS = """
<article>|</article>
<article>|</article>
<article class="post">|</article>
<main>|</main>
<main><article>|</article></main>
<div class="content">|</div>
<div id="content"><div class="entry">|</div></div>
<div class="article body">|</div>
<div class="post">|</div>
<section>|</section>
<div>|</div>
""".strip().splitlines()


def labelled_pages(count: int = 240, seed: int = 5) -> list[list[tuple[str, int]]]:
    """Pages as lists of (html, label); label 1 marks the article's own text.

    Markup without text has label 1 too; it makes no block.
    """
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioulnrstdmk") for _ in range(draw.randint(1, 9)))
    words = lambda a, b: " ".join(word() for _ in range(draw.randint(a, b))).capitalize() + draw.choice(["", ".", ".", "!"])
    fill = lambda region: "".join(
        x if k % 2 == 0 else words(1, 5) if x == "s" else words(1, 60)
        for k, x in enumerate(region.replace("{s}", "\0s\0").replace("{t}", "\0t\0").split("\0"))
    )
    pages = []
    for _ in range(count):
        before, after = draw.choice(WRAPPERS).split("|")
        page = [(fill(draw.choice(OTHER)), 0) for _ in range(draw.randint(0, 4))] + [(before, 1)]
        for _ in range(draw.randint(1, 9)):
            page.append((fill(draw.choice(PARTS)), 1))
            if draw.random() < 0.12:
                page.append((fill(draw.choice(OTHER)), 0))
        page.append((after, 1))
        pages.append(page + [(fill(draw.choice(OTHER)), 0) for _ in range(draw.randint(0, 4))])
    return pages
