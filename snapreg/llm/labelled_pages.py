"""Small labelled web pages for training the main-text model.

The pages are written for this purpose; their text is invented.  Blocks of
main text carry the attribute ``data-main``, which the model never sees.
Pages combine every way of marking up an article with every set of
surroundings and with boxes inside the article, so no single tag or class name
decides.
"""

from __future__ import annotations

from collections.abc import Iterator

ARTICLES = (
    ("<article>{}</article>", "p"), ("<main><article class='post'>{}</article></main>", "p"),
    ("<main>{}</main>", "p"), ("<div class='content'>{}</div>", "p"), ("<div id='main-content'><div class='entry'>{}</div></div>", "p"),
    ("<div class='article-body'>{}</div>", "div"), ("<section class='story'>{}</section>", "p"),
    ("<table><tr><td class='text'>{}</td></tr></table>", "p"), ("<div>{}</div>", "p"),
)
PROSE = """The river rose by two metres in one night, and the old bridge was closed to all traffic until engineers could look
at it. Most of the orchard had been planted by her grandfather, who kept a notebook in which every tree had a page of its own.
El tren salió tarde porque la nieve había cubierto las vías, y los viajeros esperaron en la pequeña estación. Nobody answered.
Der Garten liegt hinter dem Haus, und im Sommer sitzen dort die Nachbarn, bis es dunkel wird. Why? On Monday they will vote.
Le marché ouvre à sept heures, mais les premiers clients arrivent bien avant, quand les étals sont encore vides.""".split()
# Every {} takes a few words or many, so that the length of a text alone says little.
BEFORE = (
    "<nav><ul><li><a href='/a'>{}</a></li><li><a href='/b'>News</a></li><li><a href='/c'>{}</a></li></ul></nav>",
    "<header><a href='/'>The Daily Page</a><p>{}</p></header>",
    "<div class='menu'><a href='/x'>Sport</a> <a href='/y'>{}</a></div><div class='ad'>{}</div>",
    "<div class='cookie-notice'><p>{}</p><button>Accept</button></div><nav><a href='/n'>{}</a></nav>",
    "<div class='banner ads'><p>{}</p></div><div class='ad'>{}</div>",
)
AFTER = (
    "<footer>© 2020 The Daily Page · {}</footer>",
    "<aside class='sidebar'><h3>{}</h3><ul><li><a href='/1'>{}</a></li><li><a href='/2'>The lost key</a></li></ul></aside>",
    "<section class='comments'><h3>3 comments</h3><div class='comment'><p>{}</p></div><div class='comment'><p>{}</p></div></section>",
    "<form action='/s'><label>Your address</label><p>{}</p><button>Subscribe</button></form><footer>{}</footer>",
    "<div class='related'><a href='/3'>{}</a></div><div id='footer'><p>{}</p></div>",
    "<div class='share'>{}</div><div class='comments-area'><p>{}</p></div><footer><p>{}</p></footer>",
)
# Boxes that stand between the paragraphs of an article without belonging to it.
BOXES = (
    "<aside><a href='/4'>{}</a></aside>", "<aside class='{name}'><h3>{}</h3><p>{}</p></aside>", "<div class='{name}'>{}</div>",
    "<div class='{name}'><p>{}</p></div>", "<section class='{name} box'><h4>{}</h4><p>{}</p></section>", "<div id='{name}'><a href='/5'>{}</a></div>",
    "<form class='{name}'><p>{}</p><button>Send</button></form>", "<ul class='{name}'><li><a href='/6'>{}</a></li></ul>",
)
BOX_NAMES = """ad ads advert advertisement adverts sponsored sponsor promo promotion banner newsletter subscribe subscription signup
related recommended more links share sharing social sidebar widget foot footer bottom copyright legal disclaimer cookie cookies consent
notice alert popup modal overlay comments comment replies discussion respond nav menu breadcrumb breadcrumbs pagination pager tags toolbar
login search feedback donate""".split()
LENGTHS = (9, 2, 30, 5, 1, 70, 14, 3, 45, 7, 20)


def labelled_pages(rounds: int = 3) -> Iterator[str]:
    """Every article form with surroundings and texts that change from page to page."""
    number = at = boxes = 0

    def words() -> str:
        nonlocal at
        at += 1
        first = at * 17 % len(PROSE)
        return " ".join((PROSE * 3)[first:first + LENGTHS[at % len(LENGTHS)]])

    def filled(part: str) -> str:
        return "".join(x + words() for x in part.split("{}")[:-1]) + part.split("{}")[-1]

    for wrapper, tag in ARTICLES * rounds:
        for k in range(len(BEFORE)):
            number += 1
            body = f"<h1 data-main>{words()}</h1>" if number % 4 else f"<h2 data-main>{words()}</h2>"
            for place in range(1 + number % 6):
                body += f"<{tag} data-main>{words()}</{tag}>"
                if (number + place) % 3 == 0:
                    boxes += 1
                    body += filled(BOXES[boxes % len(BOXES)].replace("{name}", BOX_NAMES[boxes * 7 % len(BOX_NAMES)]))
            if number % 3 == 0:
                body += f"<ul><li data-main>{words()}</li><li data-main>{words()}</li></ul>"
            if number % 5 == 0:
                body += f"<blockquote data-main>{words()}</blockquote>"
            before = filled(BEFORE[k] + (BEFORE[(k + 2) % len(BEFORE)] if number % 2 else ""))
            after = filled(AFTER[number % len(AFTER)] + (AFTER[(number + 2) % len(AFTER)] if number % 3 else ""))
            yield f"<html><head><title>{words()}</title></head><body>{before}{wrapper.format(body)}{after}</body></html>"
