"""Labelled web pages to train the main-text model on, put together from marked fragments with made-up words.

A page is a series of fragments around and inside a main part. Elements with the attribute ``data-main`` hold main
text ("1") or something else ("0"); the innermost one counts.
"""

from __future__ import annotations

import random

#: What stands around an article. {s} is a sentence, {w} a few words.
AROUND = [
    '<nav><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li><li><a href="/c">{w}</a></li></ul></nav>',
    '<header><a href="/">{w}</a><p>{s}</p></header>',
    '<div class="header"><span>{w}</span></div>',
    '<div class="menu"><a href="/x">{w}</a> <a href="/y">{w}</a></div>',
    '<ul class="breadcrumb"><li><a href="/">{w}</a></li><li>{w}</li></ul>',
    '<footer>&copy; {w}. {s}</footer>',
    '<footer><p>{s}</p><a href="/terms">{w}</a></footer>',
    '<div id="footer"><p>{s} {s}</p></div>',
    '<div class="copyright legal">&copy; {w}</div>',
]
#: What may also interrupt an article.
INSIDE = [
    '<div class="ad">{s}</div>',
    '<div class="ads advert advertisement"><p>{s} {s}</p></div>',
    '<div class="banner promo sponsor sponsored"><a href="/buy">{s}</a></div>',
    '<aside><h3>{w}</h3><p>{s} {s}</p></aside>',
    '<div class="sidebar widget"><h3>{w}</h3><p>{s}</p></div>',
    '<div id="sidebar"><ul><li>{w}</li><li>{s}</li></ul></div>',
    '<form><label>{w}</label><p>{s}</p><button>{w}</button></form>',
    '<form class="search login"><select><option>{w}</option></select></form>',
    '<div class="newsletter subscribe signup"><p>{s}</p></div>',
    '<div class="cookie consent notice"><p>{s} {s}</p></div>',
    '<div role="alert" class="alert warning popup modal"><p>{s}</p></div>',
    '<div class="notice">{s}</div>',
    '<div class="share social"><a href="/s">{w}</a></div>',
    '<div class="related recommended"><h3>{w}</h3><a href="/r">{s}</a></div>',
    '<div class="pagination pager tags"><a href="/2">{w}</a></div>',
    '<section class="comments"><h3>{w}</h3><div class="comment"><p>{s} {s}</p></div><p>{s}</p></section>',
    '<div id="comments" class="comment reply"><p>{s} {s} {s}</p></div>',
    '<section class="discussion responses"><article class="comment"><p>{s} {s}</p></article></section>',
]
#: Elements that hold an article.
MAIN = [
    "<article>{}</article>", "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>",
    '<div class="content">{}</div>', '<div id="content" class="post entry"><div class="body text">{}</div></div>',
    '<div class="article story">{}</div>', "<div>{}</div>", "<section>{}</section>",
]
#: Parts of an article.
PARTS = [
    "<p>{s}</p>", "<p>{w}</p>", "<p>{s} {s} {s}</p>", "<p><b>{s}<br><p>{s} {s}</p>", "<h2>{w}</h2>", '<p>{s} <a href="/in">{w}</a> {s}</p>',
    "<ul><li>{s}</li><li>{w}</li></ul>", "<blockquote>{s}</blockquote>", "<pre>{w}</pre>", "<table><tr><td>{w}</td><td>{w}</td></tr></table>",
    "<figure><figcaption>{s}</figcaption></figure>", "<div>{s} {s}</div>", "{s}",
]
HEADINGS = ["<h1>{w}</h1>", "<h1>{s}</h1>", "<header><h1>{w}</h1></header>", ""]


def _filled(fragment: str, draw: random.Random) -> str:
    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("abdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most)))

    while "{s}" in fragment:
        fragment = fragment.replace("{s}", words(2, 25).capitalize() + draw.choice("...!?"), 1)
    while "{w}" in fragment:
        fragment = fragment.replace("{w}", words(1, 5).capitalize(), 1)
    return fragment


def labelled_pages(count: int = 250, seed: int = 11) -> list[str]:
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        other = lambda pool, most: [f'<div data-main="0">{x}</div>' for x in draw.sample(pool, draw.randint(0, most))]
        body = [draw.choice(HEADINGS), *draw.choices(PARTS, k=draw.randint(1, 8))]
        for x in other(INSIDE, 2):
            body.insert(draw.randint(1, len(body)), x)
        main = f'<div data-main="1">{draw.choice(MAIN).format("".join(body))}</div>'
        before, after = other(AROUND[:5], 3) + other(INSIDE, 2), other(INSIDE, 3) + other(AROUND[5:], 2)
        pages.append(f"<html><body>{_filled(''.join([*before, main, *after]), draw)}</body></html>")
    return pages
