"""URL rules against trying every rule, and page texts against the text that pages were made from."""

import random
from dataclasses import replace

from tillroll.llm import html_text, url_filter


def plain_rule(host, path):
    fits = [(len(r.name), r.name, r.verdict) for r in url_filter.SITE_RULES
            if (host == (h := r.name.split("/", 1)[0]) or host.endswith("." + h)) and path.startswith(r.name[len(h):])]
    return max(fits)[1:] if fits else None


def test_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(3)
    urls = ["".join(rng.choice(part) for part in (
        ["http://", "HTTPS://", "://", "", "//"], ["", "www.", "WWW.", "a.b.", "my"],
        ["example.com", "Example.COM", "example.net", "com", "net", "example.com:80", "casino.org", "mycasinos.org", "é.net"],
        ["/en/1", "/es/", "/fr/x", "/en", "", "/EN/1", "/a/en/", "/x-casino.html"], ["", "?a=/en/", "#top", "?", "\n"]))
        for _ in range(3000)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "url as rule", "1 as host")
    for r in url_filter.judge(pages).collect():
        rest = (urls[r.page_id] or "").partition("://")[2].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        assert (r.host, r.path) == (host.lower(), slash + path)
        rule = plain_rule(r.host, r.path)
        word = not rule and ("casino.org" in host and "mycasinos" not in host and "mycasino" not in host or "-casino." in path)
        assert (r.rule, r.verdict) == (rule or (None, "block" if word else "allow"))
    assert url_filter.judge(pages.limit(0)).count() == 0


def made_up_rules(rng, words, count):
    """Rules of one to four words, with gaps and open ends, made up for the test."""
    names = {" ".join(rng.choice(["", "", "* "]) + rng.choice(words) + rng.choice(["", "", "", "*"])
                      for _ in range(rng.randint(1, 4))) for _ in range(count)}
    return tuple(url_filter.words_rule(rng.choice(["allow", "block"]), n) for n in sorted(names))


def plain_words_fit(name, url):
    """Whether a url holds the words of a rule, by walking over its tokens."""
    tokens, steps, gap = url_filter.TOKEN.findall(url.lower()), [], True
    for word in name.split():
        if word != "*":
            steps.append((word, gap))
        gap = word == "*"
    places = {-1}
    for word, gap in steps:
        def same(t):
            return t.startswith(word[:-1]) if word.endswith("*") else t == word
        places = {i for i, t in enumerate(tokens) if same(t) and any(p < i if gap else p == i - 1 for p in places)}
    return bool(places)


def test_thousands_of_word_rules_equal_trying_each_and_few_expressions_run(spark):
    rng = random.Random(8)
    words = [a + b for a in ("go", "ba", "ri", "ka", "lo", "mu", "ze", "pi") for b in ("n", "st", "x7", "rk", "l", "d2", "mm", "q")]
    common = words[:4]
    rules = made_up_rules(rng, words + common * 8, 4000)
    urls = ["https://" + "".join(rng.choice(common * 8 + words) + rng.choice("./-_?=&%") for _ in range(rng.randint(1, 9)))
            for _ in range(150)] + ["https://", "x", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge(pages, (), rules).collect():
        whole = (urls[r.page_id] or "").partition("://")[2]
        fits = [(len(x.name), x.name, x.verdict) for x in rules if plain_words_fit(x.name, whole)]
        assert (r.word_rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), urls[r.page_id]
    several = tuple(r for r in rules if len(set(r.tokens)) > 1)
    counts = url_filter.token_counts(pages, several)
    index = url_filter.RuleIndex(several, counts)
    for token, filed in index.by_token.items():
        assert all(counts.get(token, 0) == min(counts.get(t, 0) for t in r.tokens) for r in filed)
    by_first_token = url_filter.RuleIndex(tuple(replace(r, tokens=r.tokens[:1]) for r in several), {})
    runs, more_runs = (sum(len(i.candidates(u)) for u in urls if u) for i in (index, by_first_token))
    assert runs < more_runs and runs < len(urls) * len(several) / 10


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies</div>
<div class="ad">Buy &lt;now&gt;</div><%s><h1>A &amp; B</h1><p><b>First  line<br>goes&nbsp;on<br><p>Second <a href='>'>with link</a>, end.</p>
<!-- <p>hidden</p> --><p>No.</p><ul><li>one<li>two</ul><form>Name <input></form><table><tr><td>x<td>y</table></%s>
<aside>More to read</aside><section class="comments"><p>A reader's long comment about everything in this article.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_article_text_only(spark):
    want = "A & B\nFirst line goes on\nSecond with link, end.\nNo.\none\ntwo\nx\ny"
    for name in ("article", "div", "main"):
        assert html_text.main_text(PAGE % (name, name)) == want
    rows = [(1, "u", PAGE % ("article", "article")), (2, None, None), (3, "u", ""), (4, "u", "<"), (5, "u", "plain  text"),
            (6, "u", "<p>" * 3000 + "deep"), (7, "u", "<a b='" + "<x>" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "url as text", "url as n_chars")
    got = {r.page_id: r for r in html_text.extract(pages).collect()}
    assert got[1].text == want and got[1].n_chars == len(want)
    assert [got[i].text for i in (2, 3, 4, 5, 6)] == ["", "", "<", "plain text", "deep"]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_wrappers_named_like_frames_keep_the_article():
    text = "The article goes on for a while, as articles do, and then it ends."
    frames = '<nav><a href="/">Home</a></nav><div class="sidebar">More to read</div>'
    for wrapper in ('div class="content has-sidebar"', "form", 'div id="share"><form'):
        for name in ("article", "main", "div"):
            page = f"<body><{wrapper}>{frames}<{name}><p>{text}</p><p>{text}</p></{name}></form></div><footer>Us</footer></body>"
            assert html_text.main_text(page) == f"{text}\n{text}"
    # Comments and teasers stay out although they are articles of their own and longer than the text.
    for name in ("article", "main"):
        page = f'<{name}><p>{text}</p></{name}><div class="comments"><article>{text * 9}</article></div>'
        assert html_text.main_text(page) == text
    assert html_text.main_text(f'<div><p>{text}</p></div><div class="comments"><p>{text * 5}</p></div>') == text
