"""Hand-labelled templates of common page layouts, used to generate the default training blocks.

``{+5-80}`` expands to 5 to 80 words of article content and ``{-1-3}`` to 1 to 3 words of
boilerplate. Sections in square brackets repeat zero to five times, and sections in parentheses
are optional.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

from martkit.llm.html_blocks import extract_block_features

LINKS = "<ul><li><a href>{-1-2}</a></li>[<li><a href>{-1-3}</a></li>]</ul>"
LINK_ROW = "<div><a href>{-1-2}</a>[ | <a href>{-1-2}</a>]</div>"
TEASERS = (
    "<h3>{-1-3}</h3><ul><li><a href>{-4-14}</a></li>[<li><a href>{-4-14}</a></li>]</ul>"
)
COMMENTS = (
    "<h3>{-1-3}</h3>[<div><div>(<a href>{-1-2}</a>) {-1-5}</div><p>{-2-150}</p></div>]"
)
SIGNED_COMMENTS = "[<div><div><a href>{-1-2}</a> {-1-4}</div><p>{-2-90}</p></div>]"
PROSE = (
    "<p>{+1-200}</p>[<p>{+1-300}</p>](<h2>{+1-9}</h2><p>{+10-90} <a href>{+1-4}</a> {+1-40}</p>)"
    "(<ul><li>{+1-20}</li><li>{+1-20}</li></ul>)(<blockquote>{+3-60}</blockquote>)[<p>{+1-120}</p>]"
)
RICH_PROSE = (
    f"{PROSE}(<div class=advert>{{-1-60}}</div>)(<p>{{+1-6}} <a href>{{+1-4}}</a> {{+1-3}}</p>)"
    "(<table><tr><td>{+1-6}<td>{+1-6}</table>)(<div>{+1-150}</div>)(<pre>{+2-50}</pre>)"
    "(<p>{+5-200}</p><ol>[<li>{+1-2}</li>]</ol>)"
)
TITLE = "<h1>{+1-16}</h1>"
LINKED_PROSE = (
    "(<p><a href>{+2-14}</a></p>)(<h2><a href>{+1-8}</a></h2>)(<p><a href>{+4-14}</a> {+1-3}</p>)"
    "<ul>[<li><a href>{+1-4}</a> {+1-12}</li>]</ul>[<p>{+1-12} <a href>{+1-5}</a></p>]"
    "(<div>{+2-40} <a href>{+1-5}</a></div>)(<aside><p>{-3-60}</p></aside>)(<p>{+1-60}</p>)"
)

PAGE_TEMPLATES = (
    # Semantic elements.
    f"<header><h1>{{-1-4}}</h1><p>{{-3-12}}</p><nav>{LINKS}</nav></header><main><article>"
    f"<header>{TITLE}</header>{RICH_PROSE}<footer>{{-3-25}}</footer></article>"
    f"<section id=comments>{COMMENTS}</section></main><aside>{TEASERS}<p>{{-10-90}}</p></aside>"
    "<footer><p>{-4-60}</p></footer>",
    f"<nav>{LINKS}</nav>(<div class=cookie-notice><p>{{-8-60}}</p></div>)<article>{TITLE}"
    f"{RICH_PROSE}({LINK_ROW})</article><form><p>{{-2-30}}</p></form><footer>{{-2-40}}</footer>",
    f"<nav>{LINKS}</nav><article><h1><a href>{{+1-12}}</a></h1>{LINKED_PROSE}<div>{PROSE}</div>"
    f"{LINKED_PROSE}</article>(<footer>{LINKS}</footer>)",
    f"<header>{LINKS}</header><main>{TITLE}{LINKED_PROSE}<section>{PROSE}</section>({LINK_ROW})"
    f"{LINKED_PROSE}</main>(<footer>{LINKS}</footer>)",
    # An explicitly tagged article surrounded by generic markup.
    f"{LINK_ROW}(<div>{{-3-50}}</div>)<article>{TITLE}{RICH_PROSE}({LINKS})</article>"
    f"(<div>{COMMENTS}</div>)<div>{TEASERS}</div>(<p>{{-3-50}}</p>)",
    f"{LINKS}<main>(<p>{{-3-30}}</p>)<div class=post>{TITLE}{RICH_PROSE}</div><div>{COMMENTS}</div>"
    "</main><div>{-3-30}</div>",
    f"(<div>{{-2-30}}</div>){LINKS}<article>({TITLE})<p>{{+1-30}}</p></article>"
    "(<div>{-2-30}</div>)",
    f"({LINK_ROW})<header><h1>{{-1-8}}</h1></header>"
    f"<div><article>{{+1-200}}</article></div>{LINKS}",
    f"({LINK_ROW}){TITLE}<article>{PROSE}</article><div>{{-3-30}}</div>",
    # Class names and ids only.
    f"<div id=header>{{-1-6}}<div class=menu>{LINKS}</div></div><div id=content>{TITLE}"
    f"<div class=entry>{RICH_PROSE}</div><div class=comments>{COMMENTS}</div></div>"
    f"<div id=sidebar>{TEASERS}<p>{{-5-80}}</p></div><div id=footer>{{-3-50}}</div>",
    f"{LINK_ROW}(<p>{{-3-40}}</p>)<div id=main>({LINK_ROW}){TITLE}{RICH_PROSE}({LINKS})</div>"
    f"<div>{TEASERS}(<p>{{-5-60}}</p>)</div><div>{{-3-40}}</div>",
    f"<div class=navbar>{LINKS}</div><div>{TITLE}{RICH_PROSE}</div>"
    f"<div class=related>({LINKS}){TEASERS}</div><div class=footer>{{-3-40}}</div>",
    # No semantic markup.
    f"<div>(<h1>{{-1-4}}</h1>){{-1-5}}</div>{LINKS}(<div>{{-5-25}}</div>)"
    f"<div>{TITLE}<p>{{+60-200}}</p>{PROSE}</div>"
    f"<div>{TEASERS}</div>{LINK_ROW}<div><p>{{-3-25}}</p></div>",
    f"<table><tr><td>{LINKS}</td><td>{TITLE}<div>{{+40-200}}</div>[<div>{{+8-200}}</div>]</td>"
    f"<td>{TEASERS}</td></tr></table><center>{{-3-20}}</center>",
    f"{LINK_ROW}{TITLE}<p>{{+30-200}}</p>{PROSE}{LINK_ROW}<div>{{-2-14}}</div>",
    f"{LINKS}<div>({TITLE})<p>{{+30-200}}</p>{PROSE}</div>{LINKS}(<div>{{-3-25}}</div>)",
    f"{LINKS}<div>{TITLE}<div>{{+30-200}}</div>[<div>{{+15-200}}</div>]</div>{LINK_ROW}",
    f"(<div><p>{{-10-50}} <a href>{{-1-2}}</a></p></div>)"
    f"(<h1>{{-1-4}}</h1>)(<p>{{-3-10}}</p>){LINKS}"
    f"(<div>{{-3-30}}</div>){TITLE}<p>{{+30-200}}</p>{PROSE}(<div>{{-3-30}}</div>)"
    f"(<div>{SIGNED_COMMENTS}</div>){TEASERS}(<div>{{-3-30}}</div>)",
    f"{LINKS}<div>{TITLE}{LINKED_PROSE}{RICH_PROSE}({LINK_ROW}){LINKED_PROSE}</div>"
    f"<div>{SIGNED_COMMENTS}</div>{LINK_ROW}",
    # No article.
    f"<div>{{-1-4}}</div>{LINKS}{TEASERS}{TEASERS}{LINK_ROW}<div>{{-2-12}}</div>",
    # Article only.
    f"({TITLE}){PROSE}",
    f"<p>{{+1-60}} <a href>{{+1-4}}</a></p>{LINKED_PROSE}",
    f"<article>({TITLE})({RICH_PROSE}){LINKED_PROSE}</article>",
    "<p>{+1-40}</p>",
    "{+1-200}[<div>{+1-200}</div>]",
)


def generate_example_blocks(
    num_variants: int = 25,
) -> Iterator[tuple[tuple[float, ...], bool]]:
    """Yield ``(features, label)`` for each block in ``num_variants`` variants of each template."""
    rng = random.Random(0)

    def expand_placeholder(match: re.Match) -> str:
        min_words = int(match[2])
        max_words = int(match[3])
        count = round(min_words * (max_words / min_words) ** rng.random())
        return ("keep " if match[1] == "+" else "drop ") * count

    for template in PAGE_TEMPLATES * num_variants:
        page = re.sub(
            r"\[(.*?)\]", lambda match: match[1] * int(6 * rng.random()), template
        )
        page = re.sub(r"\((.*?)\)", lambda match: match[1] * (rng.random() < 0.5), page)
        for text, features in extract_block_features(
            re.sub(r"\{([+-])(\d+)-(\d+)\}", expand_placeholder, page)
        ):
            yield features, text.startswith("keep")
