"""Small pages made up for training the page model; data-main marks what is content."""

_TEXT = (
    "The council met on Monday to discuss the bridge over the river. Work starts in spring, and it will take two years.",
    "Residents asked how traffic would be led around the site; the mayor promised a plan before the summer.",
    "Short paragraph, still part of the story.",
)
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sports", "Weather", "Contact"))
_ARTICLE = "<h1>A new bridge</h1>" + "".join(f"<p>{x}</p>" for x in _TEXT)
_REST = "<h2>What comes next</h2><ul><li>Plans are shown in May.</li><li>Building begins in June.</li></ul>"
_QUOTE = "<blockquote><p>We have waited long for this, said one of them.</p></blockquote>"
_COMMENT = "<p>I think that is a great idea, thanks for the report!</p><p>It costs too much, as always. Who pays for it?</p>"


def _no(tag: str, names: str, inner: str) -> str:
    return f'<{tag} {names} data-main="no">{inner}</{tag}>'


def _page(before: str, main: str, inner: str, after: str) -> str:
    close = main.split()[0]
    return f'<html><body>{before}<{main} data-main="yes">{inner}</{close}>{after}</body></html>'


_MENU = [
    _no("nav", 'class="menu"', f"<ul>{_LINKS}</ul>"),
    _no("div", 'class="navigation navbar"', f"<ul>{_LINKS}</ul>"),
    _no("div", 'id="menu" role="navigation"', f"<ul>{_LINKS}</ul>"),
    _no("div", 'class="breadcrumbs"', '<a href="/">Home</a> <a href="/news">News</a>'),
]
_TOP = [
    _no("header", 'class="site-header"', '<h1>The Daily Page</h1><p>All the news of the valley</p>'),
    _no("div", 'class="header masthead" role="banner"', '<a href="/">The Daily Page</a>'),
    _no("div", 'class="cookie-notice consent"', "<p>We use cookies to improve this site. Please accept them to go on.</p>"),
    _no("div", 'class="notice alert banner"', "<p>This site will be closed for maintenance on Sunday night.</p>"),
    _no("div", 'class="ad advert advertisement"', "<p>Buy two pairs of shoes and get one more for free, only this week.</p>"),
]
_SIDE = [
    _no("aside", 'class="sidebar"', f"<h3>Most read</h3><ul>{_LINKS}</ul><p>Follow us for more stories like this.</p>"),
    _no("div", 'class="sidebar widget" role="complementary"', f"<h3>About</h3><p>We report from the valley.</p><ul>{_LINKS}</ul>"),
    _no("div", 'class="related recommended"', f"<h3>Read more</h3><ul>{_LINKS}</ul>"),
    _no("div", 'class="share social"', '<a href="/share">Share</a> <a href="/mail">Mail</a>'),
    _no("div", 'class="promo sponsored teaser"', "<p>Our partner offers holidays at the lake for half the price.</p>"),
]
_END = [
    _no("section", 'id="comments" class="comments"', f"<h2>Comments</h2><div class='comment'>{_COMMENT}</div>"),
    _no("div", 'class="comment-list discussion replies"', f"<ol><li>{_COMMENT}</li></ol>"),
    _no("form", 'class="newsletter subscribe"', "<p>Get our letter every morning.</p><label>Mail</label><input name=m>"),
    _no("form", 'class="search login"', "<p>Search this site</p><input name=q>"),
    _no("footer", 'class="site-footer"', f"<p>Copyright The Daily Page. All rights reserved.</p><ul>{_LINKS}</ul>"),
    _no("div", 'id="footer" class="footer copyright legal" role="contentinfo"', "<p>Copyright. Imprint and terms of use.</p>"),
    _no("div", 'class="popup modal overlay"', "<p>Subscribe now and read everything for one month.</p>"),
]
# Within the article itself.
_INSIDE = [
    _no("div", 'class="comments"', f"<h2>Comments</h2>{_COMMENT}"),
    _no("article", 'class="comment"', _COMMENT),
    _no("div", 'class="related"', f"<h3>Related</h3><ul>{_LINKS}</ul>"),
    _no("div", 'class="ad"', "<p>Two shoes for the price of one.</p>"),
    "<p>The river is low" + _no("span", 'class="advert"', "Buy a boat today!") + " at this time of the year, said the engineer.</p>",
]
_MAINS = (
    "article",
    "main",
    'div class="content"',
    'div id="main" class="article-body"',
    'div class="post entry story text"',
    "section",
)

LABELLED_PAGES = tuple(
    _page(
        _MENU[i % len(_MENU)] + _TOP[i % len(_TOP)],
        _MAINS[i % len(_MAINS)],
        _ARTICLE + (_SIDE[(i + 2) % len(_SIDE)] if i % 3 == 0 else "") + (_REST if i % 2 else _QUOTE)
        + (_END[(i + 1) % len(_END)] if i % 4 == 0 else "") + _INSIDE[i % len(_INSIDE)],
        _SIDE[i % len(_SIDE)] + _END[i % len(_END)],
    )
    for i in range(60)
)
